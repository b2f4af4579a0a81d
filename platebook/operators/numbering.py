"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, and each partition is processed independently and then offset by the totals
of the preceding partitions. Only those totals, one per partition, are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
    stack,
    when,
)

from platebook.operators.joins import lookup
from platebook.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1

_ID_BLOCK_BITS = 20


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, starting at ``after + 1``.

    The sorted rows are checkpointed, so the numbering is stable across reads.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    partitioned = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), output_col: row_index}
        )
    )
    row_number = (
        _compute_range_offset(partitioned, lit(1)) + col(output_col) + lit(after + 1)
    )
    return partitioned.withColumn(output_col, row_number).drop("_range")


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    *aggregates: Column
) -> DataFrame:
    """Number rows from 1 by ``order_by`` within each non-null key and add its ``aggregates``, at any group size."""
    numbered = with_row_number(df, [*keys, *order_by], output_col)
    groups = checkpoint(
        numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"), *aggregates)
    )
    return (
        lookup(numbered, groups, keys)
        .withColumn(output_col, col(output_col) - col("_first") + 1)
        .drop("_first")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of integer column ``value_col``, including rows tied on ``order_by``."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    local_total = F.sum(value_col).over(Window.partitionBy("_range").orderBy(*order_by))
    running_total = _compute_range_offset(partitioned, col(value_col)) + local_total
    return partitioned.withColumn(output_col, running_total).drop("_range")


def count_ids_in_ranges(ids: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the unique ``id`` values in each ``(range_id, low, high)`` range with ``low <= high``.

    Ranges may overlap. To avoid a range join, each count is the difference between the cumulative id counts
    at the range's endpoints. A block of ids containing no endpoint is pre-aggregated into one row.
    """
    # Sort order at the same position: range start (side -1), id (side 0), range end (side 1).
    endpoints = ranges.filter(col("low") <= col("high")).select(
        "range_id",
        stack(lit(2), "low", lit(-1), "high", lit(1)).alias("position", "side"),
    )
    split_blocks = endpoints.select(
        shiftright("position", _ID_BLOCK_BITS).alias("block"),
        lit(True).alias("is_split"),
    ).distinct()
    ids_with_block = ids.select("id", shiftright("id", _ID_BLOCK_BITS).alias("block"))
    position = when(col("is_split"), col("id")).otherwise(
        shiftleft("block", _ID_BLOCK_BITS)
    )
    id_counts = (
        lookup(ids_with_block, checkpoint(split_blocks), "block")
        .groupBy(position.alias("position"))
        .agg(count("*").alias("ids"), lit(0).alias("side"))
    )
    events = id_counts.unionByName(
        endpoints.withColumn("ids", lit(0)), allowMissingColumns=True
    )
    return (
        with_running_total(events, ["position", "side"], "ids", "ids_so_far")
        .filter(col("side") != 0)
        .groupBy("range_id")
        .agg(F.sum(col("side") * col("ids_so_far")).alias("ids"))
    )


def _compute_range_offset(partitioned: DataFrame, value: Column) -> Column:
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return lit(list(offsets)).cast("array<long>")[col("_range")]
