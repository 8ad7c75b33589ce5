"""Tests for source mixing, using a reference that sorts each source independently."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from shelfwise.llm import mixing
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    doc_counts = {"Z": 4, "a": 3000, "b": 1200, "é": 900, None: 200}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * int(rng.paretovariate(1.5) * 4), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (9001, None, None, "a"),
        (9002, "", None, "b"),
        (None, "w " * 9000, None, "a"),
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def allocated(docs):
    result_df = mixing.allocate_copies(
        docs.repartition(3), mixing.cyclic_weights(docs, (5, 2, 1))
    )
    assert "Python" not in get_physical_plan(result_df)
    pdf = result_df.withColumn("draw", xxhash64(lit(42), "doc_id", "text")).toPandas()
    return pdf.fillna({"source": "none"}).rename(columns={"size": "words"})


def test_targets_are_proportional_to_weights_and_capped_at_3x_source_size(allocated):
    sources = allocated.groupby("source").first()
    assert (
        sources.source_size.to_dict()
        == allocated.groupby("source").words.sum().to_dict()
    )
    assert sources.target.sum() == pytest.approx(allocated.words.sum())
    assert sources.target["Z"] == 3 * sources.source_size["Z"]
    target_per_weight = sources.target["a"] / 2
    for name, weight in {"Z": 5, "a": 2, "b": 1, "é": 5, "none": 2}.items():
        limit = 3 * sources.source_size[name]
        assert sources.target[name] == pytest.approx(
            min(weight * target_per_weight, limit)
        )
    assert (sources.target < 3 * sources.source_size).sum() > 1


def test_sample_is_pareto_order_prefix_closest_to_target(allocated):
    for _, source in allocated[allocated.words > 0].groupby("source"):
        full_copies, remainder = divmod(source.target.iloc[0], source.words.sum())
        inclusion_probs = remainder * source.words / (source.words**2).sum()
        uniform = (source.draw.astype("uint64") // 2**12 + 0.5) / 2**52
        ranks = (
            uniform / (1 - uniform) / (inclusion_probs / (1 - inclusion_probs))
        ).where(inclusion_probs < 1, 0)
        ordered = source.loc[ranks.sort_values().index]
        is_sampled = ordered.words.cumsum() - ordered.words / 2 <= remainder
        assert list(ordered.copies) == list(full_copies + is_sampled)
        target_error = (source.copies * source.words).sum() - source.target.iloc[0]
        assert abs(target_error) <= source.words.max() / 2
    assert set(allocated.copies[allocated.words == 0]) == {0}


def test_sampling_probability_is_proportional_to_document_size(spark):
    rows = [(doc_id, "w " * (1 + doc_id % 2 * 2), None, "s") for doc_id in range(6000)]
    weights_df = create_df(spark, "source string, weight double", [("s", 1.0)])
    allocated_df = mixing.allocate_copies(
        create_df(spark, DOCUMENTS_SCHEMA, rows), weights_df, share=0.5
    )
    sampling_rates = dict(allocated_df.groupBy("size").avg("copies").collect())
    assert sampling_rates == pytest.approx(
        {1: 0.2, 3: 0.6}, abs=3 * math.sqrt(0.25 / 3000)
    )


def test_mix_repeats_rows_unchanged(spark):
    rows = [(1, "a b", None, None)] * 2 + [(2, "c d e f g h i j", "en", "unweighted")]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + [(3, None, None, "wordless")])
    )
    weights_df = create_df(
        spark, "source string, weight int", [(None, 1), ("wordless", 9)]
    )
    assert to_multiset(mixing.mix(docs, weights_df)) == Counter(
        {tuple(docs.first()): 6}
    )


def test_empty_input_returns_no_rows(docs):
    empty_df = docs.limit(0)
    assert mixing.mix(empty_df, mixing.cyclic_weights(empty_df, [1])).collect() == []
