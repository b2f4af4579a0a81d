"""String and set similarity search without all-pairs comparison."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    overlay,
    pmod,
    sequence,
    sha2,
    when,
    xxhash64,
)

from platebook.operators.joins import lookup, tiled_join
from platebook.operators.partitions import spread
from platebook.sources.scratch import checkpoint, materialize

MINHASH_BANDS = 48
MINHASH_ROWS = 3
"""At a Jaccard index of 0.5, two sets share a band with probability 99.8% if large, or 95.6% at six elements."""

SETS_PER_TILE = 500
"""Approximate number of sets per join tile. A band shared by more sets is split across several tasks."""

_DIGEST_LENGTH = 64


def with_edit_groups(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into one row per edit group, ``(place, rest)``, that its string belongs to.

    A group contains ``rest`` and every string that yields it when the character at ``place`` is deleted.
    Two distinct strings share a group if and only if their Levenshtein distance is 1, so neighbour queries
    can use an aggregation instead of generating pairs.
    """
    text, position = col(column), col("place")
    deletion_variant = when(
        position <= length(text), overlay(text, lit(""), position, lit(1))
    )
    return (
        df.withColumn("place", explode(sequence(lit(1), length(text) + 1)))
        .withColumn(
            "rest",
            explode(array(_hash_long_text(text), _hash_long_text(deletion_variant))),
        )
        .filter(col("rest").isNotNull())
    )


def similar_sets(
    elements: DataFrame,
    min_jaccard: float,
    min_size: int = 5,
    tile_size: int = SETS_PER_TILE,
) -> DataFrame:
    """Find pairs of sets, given as distinct ``(set_id, element)`` rows, with Jaccard index >= ``min_jaccard``.

    MinHash LSH generates candidate pairs, which are then verified exactly, so there may be a few false
    negatives but no false positives. The bands are tuned for sets of five or more elements and an index of
    at least 0.5; recall drops below that. ``elements`` is read several times and should be materialized.

    Columns: ``set_a``, ``set_b`` (with ``set_a < set_b``), ``shared`` and ``jaccard``.
    """
    bands = materialize(minhash_bands(elements, min_size))
    shared_bands = bands.groupBy("band").count().filter(col("count") > 1)
    tile_counts = checkpoint(
        shared_bands.select("band", ceil(col("count") / tile_size).alias("tiles"))
    )
    band_members = materialize(
        lookup(bands, tile_counts, "band", "inner").select(
            "set_id", "size", "band", "tiles"
        )
    )
    join_sides = (
        band_members.toDF(side, f"{side}_size", "band", "tiles")
        for side in ("small", "large")
    )
    candidates = materialize(
        tiled_join(*join_sides, ["band"])
        .filter(array("small_size", "small") < array("large_size", "large"))
        .filter(col("small_size") >= min_jaccard * col("large_size"))
        .drop("band")
        .distinct()
    )
    union_size = col("small_size") + col("large_size") - col("shared")
    return (
        candidates.join(
            elements.select(col("set_id").alias("small"), "element"), "small"
        )
        .join(
            elements.select(col("set_id").alias("large"), "element"),
            ["large", "element"],
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .select(
            least("small", "large").alias("set_a"),
            greatest("small", "large").alias("set_b"),
            "shared",
            (col("shared") / union_size).alias("jaccard"),
        )
        .filter(col("jaccard") >= min_jaccard)
    )


def minhash_bands(elements: DataFrame, min_size: int) -> DataFrame:
    """Return one ``(set_id, size, band)`` row per LSH band of each set with at least ``min_size`` elements.

    Each band hashes the elements into three bins and takes the minimum hash per bin (Li, Owen and Zhang,
    "One permutation hashing", 2012). Sets that share a band therefore share three distinct elements, so one
    or two elements common to nearly all sets cannot produce a candidate pair.
    """
    hash_bin = pmod("draw", lit(MINHASH_ROWS))
    min_hashes = [
        F.min(when(hash_bin == bin_index, col("draw")))
        for bin_index in range(MINHASH_ROWS)
    ]
    return (
        spread(elements.select("set_id", xxhash64("element").alias("digest")), "set_id")
        .withColumn("size", count("*").over(Window.partitionBy("set_id")))
        .filter(col("size") >= min_size)
        .withColumn("seed", explode(sequence(lit(1), lit(MINHASH_BANDS))))
        .withColumn("draw", xxhash64("digest", "seed"))
        .groupBy("set_id", "size", "seed")
        .agg(array(*min_hashes).alias("hands"))
        .filter(forall("hands", isnotnull))
        .select("set_id", "size", xxhash64("hands").alias("band"))
    )


def intersection_sizes(elements: DataFrame, tile_size: int = 2048) -> DataFrame:
    """Compute exact intersection sizes for a moderate number of large sets, given as ``(set_id, element)`` rows.

    Columns: ``set_a``, ``set_b`` and ``shared``, with ``set_a <= set_b`` and ``shared > 0``. A set paired with
    itself gives its size. Each task multiplies its binary membership matrix by its transpose, ``tile_size``
    elements and sets at a time, and emits only the counts. This avoids exploding each element into set pairs.
    """

    def count_intersections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["sets"][i : i + tile_size]
            for batch in batches
            for i in range(0, len(batch), tile_size)
        )
        for chunk in chunks:
            set_ids, set_index = np.unique(
                chunk.flatten().to_numpy(), return_inverse=True
            )
            membership = np.zeros((len(set_ids), len(chunk)), dtype=np.float32)
            membership[
                set_index,
                np.repeat(np.arange(len(chunk)), chunk.value_lengths().to_numpy()),
            ] = 1
            for start in range(0, len(set_ids), tile_size):
                counts = np.triu(
                    membership[start : start + tile_size] @ membership[start:].T
                )
                a, b = np.nonzero(counts)
                columns = [
                    set_ids[start + a],
                    set_ids[start + b],
                    counts[a, b].astype(np.int64),
                ]
                yield pa.record_batch(columns, names=["set_a", "set_b", "shared"])

    return (
        spread(elements.distinct(), "element")
        .groupBy("element")
        .agg(collect_list("set_id").alias("sets"))
        .select("sets")
        .mapInArrow(count_intersections, "set_a long, set_b long, shared long")
        .groupBy("set_a", "set_b")
        .agg(F.sum("shared").alias("shared"))
    )


def _hash_long_text(text: Column) -> Column:
    """Replace long strings with their SHA-256 digest, so the edit groups of a malformed reading use linear space."""
    return when(length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
