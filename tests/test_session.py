"""Tests for running Spark jobs concurrently."""

from threading import Barrier

import pytest

from shelfwise.session import run_concurrently


def test_threads_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def set_owner(name):
        inherited_owner = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited_owner, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert run_concurrently(spark, set_owner, "abc") == [
        ("caller", name) for name in "abc"
    ]


def test_thread_exception_propagates_to_the_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])
