from contextlib import ExitStack

import pytest

from platebook.session import preferring, run_concurrently


def test_preferred_config_is_scoped_to_block_and_does_not_override_session(spark):
    unset_key = "spark.sql.files.maxPartitionNum"
    configured_key = "spark.sql.shuffle.partitions"
    with preferring(spark, unset_key, 3), preferring(spark, configured_key, 3):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("3", "8")
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )


def test_preferred_config_stays_set_until_last_overlapping_block_exits(spark):
    key = "spark.sql.files.maxPartitionNum"
    with ExitStack() as stack:
        with preferring(spark, key, 3):
            stack.enter_context(preferring(spark, key, 3))
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) is None


def test_run_concurrently_returns_results_in_input_order(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]


def test_run_concurrently_raises_after_other_jobs_finish(spark):
    counts = []

    def job(divisor):
        counts.append(spark.range(6 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 2])
    assert counts == [3]
