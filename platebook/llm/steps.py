"""Shared steps for corpus operators: materializing, sampling and joining results back to documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from platebook.llm.bloom import BloomFilter
from platebook.llm.columns import unique_column_name
from platebook.operators.joins import lookup
from platebook.sources.scratch import checkpoint, materialize, eager_shuffle_cleanup

_SAMPLE_HASH_RANGE = 1 << 40


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and immediately clean up its upstream shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def sample_per_label(
    df: DataFrame, label_col: str, key_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct ``key_col`` values per non-null label, choosing those with the lowest hashes.

    Keys are downsampled to about twice the limit and deduplicated before ranking, which bounds the rows ranked
    per label in a task regardless of skew.
    """
    labelled = df.select(
        col(label_col).alias("label"), col(key_col).alias("key")
    ).dropna()
    sample_hash = pmod(xxhash64("key"), _SAMPLE_HASH_RANGE)
    key_counts = checkpoint(
        labelled.groupBy("label").agg(approx_count_distinct("key").alias("size"))
    )
    return (
        lookup(labelled, key_counts, "label", "inner")
        .filter(sample_hash / _SAMPLE_HASH_RANGE * col("size") < 2 * limit + 20)
        .select("label", "key")
        .distinct()
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("label").orderBy(sample_hash, "key")),
        )
        .filter(col("rank") <= limit)
        .select(col("label").alias(label_col), col("key").alias(key_col))
    )


def join_results(
    docs: DataFrame, join_key: Column, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``results``, a materialized table of (unique key, value), adding the value as ``output_col``.

    Unmatched documents get null. Only documents that pass a Bloom filter on the result keys are shuffled.
    """
    result_key_col = unique_column_name(docs, f"{output_col}_key")
    results = results.toDF(result_key_col, output_col)
    unmatched, candidates = BloomFilter.of_keys(results, col(result_key_col)).split(
        docs, join_key
    )
    joined = candidates.join(results, join_key == col(result_key_col), "left").drop(
        result_key_col
    )
    return joined.union(unmatched.withColumn(output_col, lit(None)))
