"""Concurrent actions inherit the caller's context and propagate failures."""

import time

import pytest

from tillhouse.concurrency import run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import create_scratch_dir, scratch_scope


def test_actions_inherit_local_properties_and_scratch_scope(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        with scratch_scope(spark):
            actions = [
                lambda: sc.getLocalProperty("spark.scheduler.pool"),
                lambda: create_scratch_dir(spark, "test"),
            ]
            pool, scratch_dir = run_concurrently(spark, actions)
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert pool == "nightly"
    assert not filesystem.exists(spark, scratch_dir)


def test_exception_is_raised_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))]
        )
    assert completed
