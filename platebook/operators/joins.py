"""Skew-resistant joins that balance work across tasks."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from platebook.operators.partitions import spread, get_task_count
from platebook.sources.scratch import checkpoint

HOT_KEY_SHARE = 0.001
"""The fraction of rows at which a key counts as hot, which allows at most 1,000 hot keys."""

_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = StringType | BinaryType | StructType | ArrayType | MapType


def lookup(
    rows: DataFrame, members: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``members`` (``left``, ``inner``, ``left_semi`` or ``left_anti``) without skew.

    ``members`` is scanned to estimate its size, so it should be materialized or checkpointed. If it fits
    the session's broadcast threshold, it is broadcast and ``rows`` is not shuffled. Otherwise both sides
    are shuffled, with hot keys salted across all partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(members):
        return rows.join(broadcast(members), keys, how)
    return _salted_join(rows, members, keys, how)


def semi_join(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``members`` on a non-null key, optimized for when nearly all rows match.

    If ``members`` is too large to broadcast, the few unmatched keys are computed once and anti-joined
    instead. This still avoids shuffling ``rows``, however often the result is read.
    """
    if can_broadcast(members):
        return rows.join(broadcast(members), key, "left_semi")
    unmatched_keys = rows.select(key).distinct().join(members, key, "left_anti")
    return lookup(rows, checkpoint(unmatched_keys), key, "left_anti")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted many-to-many inner join. Both sides need a ``tiles`` column with each key's tile count.

    Small inputs can produce a large output, so Spark would not detect the skew. Each tile holds a subset
    of a key's left rows and a replica of all its right rows, and can run in a separate task.
    """
    salted_left = left.withColumn("tiles", pmod(xxhash64(*left.columns), "tiles"))
    replicated_right = right.withColumn(
        "tiles", explode(sequence(lit(0), col("tiles") - 1))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication and could trigger a broadcast.
    return (
        spread(salted_left, *keys, "tiles")
        .join(replicated_right.hint("merge"), [*keys, "tiles"])
        .drop("tiles")
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the size estimated over all rows and nested values fits the broadcast threshold."""
    threshold = _get_broadcast_threshold(rows.sparkSession)
    return threshold >= 0 and _estimate_size_bytes(rows) <= threshold


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _estimate_size_bytes(rows: DataFrame) -> int:
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in rows.columns)
    return (
        rows.agg(
            F.sum(_estimate_record_bytes(map(col, quoted_names), rows.schema))
        ).first()[0]
        or 0
    )


def _estimate_record_bytes(values: Iterable[Column], schema: StructType) -> Column:
    size_bytes = lit(_BYTES_PER_FIELD * len(schema)).cast("long")
    for value, field in zip(values, schema, strict=True):
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            size_bytes += _estimate_content_bytes(value, field.dataType)
    return size_bytes


def _estimate_content_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size beyond its fixed field width, including nested values; 0 for null."""
    zero = lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return coalesce(octet_length(value), zero)
        case StructType():
            return _estimate_record_bytes(
                (value[name] for name in data_type.names), data_type
            )
        case ArrayType(elementType=element_type):
            content_bytes = aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_content_bytes(x, element_type),
            )
            return coalesce(
                content_bytes + size(value).cast("long") * _BYTES_PER_FIELD, zero
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _estimate_content_bytes(map_entries(value), ArrayType(entry_type))
    return zero


def _salted_join(
    rows: DataFrame, members: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys in ``rows`` and replicates their ``members`` across all salts."""
    num_salts = get_task_count(rows.sparkSession)
    # Cast so that equal keys hash identically even if their type widths differ between the two sides.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    hot_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    # Salting by input partition distributes even identical rows and is stable across task retries.
    row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    member_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salt = "_salt"
    while salt in (name.lower() for name in rows.columns + members.columns):
        salt = f"_{salt}"
    return (
        rows.withColumn(salt, row_salt)
        .join(members.withColumn(salt, member_salts), [*keys, salt], how)
        .drop(salt)
    )
