"""Skew-resistant sessionization and lag/lead operations on each key's ordered events.

A window partitioned only by key sends all rows of a hot key, such as a vehicle parked in front of a camera,
to one task. These operators also bucket by time, so a task handles either one time slice of a key or a row
count bounded by the length of the history, regardless of the number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from platebook.functions.clock import HOUR, time_bucket
from platebook.operators.numbering import with_row_number

SLICE_SECONDS = 4 * HOUR

SKEW_THRESHOLD_ROWS = 50_000
"""A key's time slice with fewer rows than this is always processed by a single task."""

_SKEW_BUCKETS = 4096


def aggregate_to_spans(
    events: DataFrame, keys: Sequence[str], gap_seconds: int, *measures: Column
) -> DataFrame:
    """Aggregate events by ``second`` into one span per key and time bucket (``cell``) of ``gap_seconds``.

    Events in a bucket are at most ``gap_seconds`` apart, so no session ends inside a span. Partial
    aggregation runs before the shuffle, and the result has at most one row per key and bucket.
    """
    return events.groupBy(
        *keys, time_bucket(col("second"), gap_seconds).alias("cell")
    ).agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        *measures,
    )


def with_inactivity_gap(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``pause``, the seconds from the end of a key's earlier spans to each span's start; null for the first."""
    preceding_window = _time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return spans.withColumn(
        "pause", col("first_second") - F.max("last_second").over(preceding_window)
    )


def with_session(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Add a ``session`` number that starts at 1 per key and increments after each gap over ``gap_seconds``."""
    cumulative_window = _time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_breaks = count_if(col("pause") > gap_seconds).over(cumulative_window)
    return (
        with_inactivity_gap(spans, keys)
        .withColumn("session", session_breaks + 1)
        .drop("pause")
    )


def with_previous(
    events: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    max_gap: int,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add the key's ``previous`` event if it is at most ``max_gap`` seconds earlier, otherwise null.

    Events are ordered by ``second`` and the tie breakers, which are also the fields of ``previous``. Each
    time slice is sorted independently and overlaps the end of the preceding slice. ``events`` is read
    more than once, so it should be materialized or cheap to compute.
    """
    return _with_adjacent_events(
        events, keys, tie_breakers, max_gap, {"previous": 1}, skew_threshold
    )


def with_neighbours(
    events: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    max_gap: int,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Like :func:`with_previous`, but also add the ``next`` event using the same sort."""
    return _with_adjacent_events(
        events, keys, tie_breakers, max_gap, {"previous": 1, "next": -1}, skew_threshold
    )


def with_history(
    events: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    value_col: str,
    depth: int,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add a ``history`` array with the non-null ``value_col`` of up to ``depth`` preceding events, oldest first.

    The lookback has no time limit. Most events get their history from their own time slice. The first few
    in a slice use a second window, which contains only the first and last ``depth`` events of each slice.
    ``events`` is read more than once.
    """
    order_by = ["second", *tie_breakers]
    lags = {f"_back_{offset}": offset for offset in range(depth, 0, -1)}
    sliced = events.withColumn("_slice", time_bucket(col("second"), SLICE_SECONDS))
    lagged = _with_lags(
        sliced,
        [*keys, "_slice"],
        order_by,
        col(value_col),
        lags | {"_ahead": -depth},
        skew_threshold,
    )
    is_head = isnull(f"_back_{depth}")
    is_tail = isnull("_ahead")
    boundary_window = Window.partitionBy(
        *keys, when(~is_head & ~is_tail, xxhash64(*order_by))
    ).orderBy(*order_by)
    cross_slice_history = array(
        *(lag(value_col, offset).over(boundary_window) for offset in lags.values())
    )
    return (
        lagged.withColumn(
            "history", when(is_head, cross_slice_history).otherwise(array(*lags))
        )
        .withColumn("history", array_compact("history"))
        .select(*events.columns, "history")
    )


def _with_adjacent_events(
    events: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    max_gap: int,
    lags: dict[str, int],
    skew_threshold: int,
) -> DataFrame:
    width = max(SLICE_SECONDS, max_gap)
    second = col("second")
    order_by = ["second", *tie_breakers]
    time_offsets = [0, *(offset * max_gap for offset in lags.values())]
    slices = sequence(
        time_bucket(second + min(time_offsets), width),
        time_bucket(second + max(time_offsets), width),
    )
    sliced = events.withColumn("_slice", explode(slices))
    return (
        _with_lags(
            sliced, [*keys, "_slice"], order_by, struct(*order_by), lags, skew_threshold
        )
        .filter(col("_slice") == time_bucket(second, width))
        .withColumns(
            {
                name: when(F.abs(second - col(name)["second"]) <= max_gap, col(name))
                for name in lags
            }
        )
        .drop("_slice")
    )


def _with_lags(
    df: DataFrame,
    group_by: list[str],
    order_by: list[str],
    value: Column,
    lags: dict[str, int],
    skew_threshold: int,
) -> DataFrame:
    """Add a column for each name in ``lags``, holding ``value`` lagged by that offset within the group.

    Skewed groups, caused for example by a stuck clock, bypass the window. Their rows are numbered in
    parallel and self-joined on row number instead.
    """
    bucket = pmod(xxhash64(*group_by), lit(_SKEW_BUCKETS))
    skewed_buckets = _find_skewed_buckets(df, bucket, skew_threshold)
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    non_skewed = (
        df.filter(~bucket.isin(skewed_buckets))
        .repartition(*group_by)
        .withColumns(
            {name: lag(value, offset).over(window) for name, offset in lags.items()}
        )
    )
    if not skewed_buckets:
        return non_skewed
    # Using the input partition as the last sort key distributes even identical rows across tasks.
    skewed = df.filter(bucket.isin(skewed_buckets)).withColumn(
        "_input", spark_partition_id()
    )
    skewed = numbered = with_row_number(skewed, [*group_by, *order_by, "_input"], "_at")
    for name, offset in lags.items():
        lagged = numbered.select(
            *group_by, (col("_at") + offset).alias("_at"), value.alias(name)
        )
        skewed = skewed.join(lagged, [*group_by, "_at"], "left")
    return non_skewed.union(skewed.select(*non_skewed.columns))


def _find_skewed_buckets(df: DataFrame, bucket: Column, min_rows: int) -> list[int]:
    """Return the buckets whose row count exceeds both ``min_rows`` and ten times the mean bucket size."""
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(min_rows, 10 * sum(bucket_sizes.values()) / _SKEW_BUCKETS)
    return [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]


def _time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("first_second", "last_second")
