"""Tests for disk cleanup in the corpus pipeline."""

import corpus_pipeline
from tests.llm.corpora import create_documents_df
from tests.support import leaving_shuffles_below


def test_completed_stage_cleans_up_shuffle_files(spark, tmp_path, monkeypatch):
    create_documents_df(spark, ["one", "two"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stages = [("deal", lambda spark, docs, sf_dir: docs.repartition(2, "text"))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with leaving_shuffles_below(spark, 1):
        assert len(corpus_pipeline.run(spark, str(tmp_path)).collect()) == 2
