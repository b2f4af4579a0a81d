"""Helpers for shuffle partitioning and table partitions."""

from pyspark.sql import Column, DataFrame, SparkSession


def get_task_count(spark: SparkSession) -> int:
    """Return the greater of the session's shuffle partition count and the cluster's default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism, by ``keys`` if given, before a step with high fan-out.

    Spark sizes tasks by input bytes, so it would otherwise run such a step on too few tasks.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def collect_distinct_periods(rows: DataFrame, period: Column | str) -> set:
    """Collect the distinct days or months in ``rows`` to identify their table partitions."""
    return {value for (value,) in rows.select(period).distinct().collect()}
