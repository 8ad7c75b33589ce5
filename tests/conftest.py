"""Fixtures shared by all tests."""

import pytest

from shelfwise.sources.storage import Folder, materialize
from tests.awkward_tables import generate_edge_case_tables
from tests.support import create_local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def casual_ratings(spark):
    """Return a materialized, unsorted ratings table with about five books per user."""
    ratings_df = spark.range(60_000, numPartitions=2).selectExpr(
        "string(pmod(xxhash64(id, 1), 12000)) AS user_id",
        "lpad(pmod(xxhash64(id, 2), 30000) * 7919, 10, '0') AS isbn",
        "int(4 + id % 7) AS book_rating",
    )
    return materialize(ratings_df, "ratings")
