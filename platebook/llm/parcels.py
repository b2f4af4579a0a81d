"""Shuffle a few numeric values per token while keeping disk usage within a bounded multiple of the corpus size.

Values with the same destination are packed into one row. Keys are processed one range at a time, and each range's
shuffle files are released before the next range starts. Every key belongs to exactly one range.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from platebook.llm.words import group_offsets
from platebook.operators.partitions import get_task_count

BYTES_PER_TOKEN = 6
"""Shuffle budget for one range, in bytes per corpus token: about the size of the plain text."""

SMALL_BYTES = 128 << 20
"""Shuffles up to this size are not worth splitting into ranges."""

SHARD_KEYS = 1 << 20
"""Approximate maximum number of keys that a task holds in memory at once."""

_MIN_KEYS_PER_TASK = 1 << 12
# Task startup costs about as much as processing half a million keys, so a core only gets another task per this many.
_TARGET_KEYS_PER_TASK = 1 << 21


@dataclass(frozen=True)
class KeyRange:
    """The 64-bit hashes from ``low`` to ``high`` inclusive, split into ``shards`` spread evenly across ``tasks``."""

    low: int
    high: int
    shards: int
    tasks: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return (self.low <= keys) & (keys <= self.high)

    def by_shard(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.tasks, "shard").groupBy("shard")


def plan_key_ranges(
    spark: SparkSession, keys: int, key_bytes: int, num_tokens: int, min_ranges: int = 1
) -> list[KeyRange]:
    """Split the hash space into ranges for shuffling ``keys`` keys of ``key_bytes`` each from ``num_tokens`` tokens.

    Returns at least ``min_ranges`` ranges.
    """
    num_ranges = max(
        math.ceil(keys * key_bytes / max(num_tokens * BYTES_PER_TOKEN, SMALL_BYTES)),
        min_ranges,
    )
    num_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = keys // num_ranges // num_cores // _TARGET_KEYS_PER_TASK + 1
    num_tasks = min(
        get_task_count(spark),
        num_cores * tasks_per_core,
        keys // num_ranges // _MIN_KEYS_PER_TASK + 1,
    )
    num_shards = num_tasks * (keys // num_ranges // num_tasks // SHARD_KEYS + 1)
    boundaries = [
        (index << 64) // num_ranges - (1 << 63) for index in range(num_ranges + 1)
    ]
    return [
        KeyRange(start, stop - 1, num_shards, num_tasks)
        for start, stop in pairwise(boundaries)
    ]


def fast_mod(keys: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``keys % divisor``. In NumPy, floor division by a scalar is several times faster than modulo."""
    multiples = keys // divisor
    multiples *= divisor
    return np.subtract(keys, multiples, out=multiples)


def parcels(
    destination_ids: np.ndarray, **fields: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the distinct destination ids (small non-negative integers) and each field's values packed by id."""
    sizes = np.bincount(destination_ids)
    order = np.argsort(
        destination_ids.astype(np.min_scalar_type(len(sizes))), kind="stable"
    )
    distinct_ids = np.flatnonzero(sizes)
    return distinct_ids.astype(np.int32), {
        name: pack_groups(sizes[distinct_ids], values[order])
        for name, values in fields.items()
    }


def pack_groups(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each group into one binary value. Spark copies binary values in bulk, but arrays element by element."""
    offsets = pa.array(group_offsets(counts) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(values)]
    )


def unpack_groups(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack all groups in a binary column into one flat array. This is zero-copy for a single chunk."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    _, offsets, values = column.buffers()
    if not len(column) or values is None:
        return np.empty(0, dtype)
    offset_type = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)
    return np.frombuffer(values[offsets[column.offset] : offsets[-1]], dtype)
