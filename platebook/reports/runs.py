"""Lineage and pending-work reports for the runs recorded in the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    when,
)

from platebook.functions.clock import to_epoch_seconds
from platebook.operators.facts import filter_active
from platebook.operators.ledger import (
    Bounds,
    RunKind,
    get_latest_successful_runs,
    count_leftover_rows,
    filter_by_kind,
    get_successful_runs,
    unfinished,
)
from platebook.operators.numbering import count_ids_in_ranges
from platebook.sources.scratch import checkpoint

_OBSERVED_BOUNDS = ("min_log_id", "max_log_id", "min_date_key", "max_date_key")
_FILTER_TERMS = 32


def next_load(raw: DataFrame, ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row with the next load's id range and counts of pending rows, unfinished runs and leftover facts."""
    loads = filter_by_kind(ledger, RunKind.LOAD)
    last_run_id, watermark = get_latest_successful_runs(loads).select(
        "id", "end_log_id"
    ).first() or (None, None)
    is_pending = lit(True) if watermark is None else col("id") > watermark
    start_id = col("min_id") if watermark is None else lit(watermark + 1).cast("long")
    has_pending = col("pending_rows") > 0
    return raw.agg(
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        count_if(is_pending).alias("pending_rows"),
    ).select(
        "min_id",
        "max_id",
        lit(last_run_id).cast("long").alias("last_run_id"),
        when(has_pending, start_id).alias("start_log_id"),
        when(has_pending, col("max_id")).alias("end_log_id"),
        "pending_rows",
        unfinished(loads).agg(count("*")).scalar().alias("unfinished_runs"),
        count_leftover_rows(facts, ledger).scalar().alias("leftover_facts"),
    )


def changed_windows(
    ledger: DataFrame, facts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the current bounds of the facts in each successful refresh's window and whether they have changed."""
    refreshes = get_successful_runs(
        filter_by_kind(ledger, RunKind.DAILY_REFRESH, RunKind.MONTHLY_REFRESH)
    )
    daily_bounds = checkpoint(
        filter_active(facts)
        .groupBy("date_key")
        .agg(F.min("log_id").alias("min_log_id"), F.max("log_id").alias("max_log_id"))
        .join(calendar, "date_key", "left_semi")
        .withColumn("year", _year_from_date_key("date_key"))
    )
    # Explode each window into the years it spans to turn the range join into an equi-join on year.
    years = lit(
        [row.year for row in daily_bounds.select("year").distinct().collect()]
    ).cast("array<long>")
    window_years = F.filter(
        years, lambda year: year.between(*map(_year_from_date_key, Bounds._fields[2:]))
    )
    observed_bounds = (
        refreshes.withColumn("year", explode(window_years))
        .join(daily_bounds, "year")
        .filter(col("date_key").between(col("start_date_key"), col("end_date_key")))
        .groupBy("id")
        .agg(
            F.min("min_log_id"),
            F.max("max_log_id"),
            F.min("date_key"),
            F.max("date_key"),
        )
        .toDF("id", *_OBSERVED_BOUNDS)
    )
    has_changed = col("min_log_id").isNotNull() & (
        array(*_OBSERVED_BOUNDS) != array(*Bounds._fields)
    )
    return (
        refreshes.join(observed_bounds, "id", "left")
        .join(
            get_latest_successful_runs(refreshes).select(
                "id", lit(True).alias("is_latest")
            ),
            "id",
            "left",
        )
        .select(
            col("id").alias("process_id"),
            "process_config_id",
            *_OBSERVED_BOUNDS,
            has_changed.alias("changed"),
            col("is_latest").isNotNull().alias("is_latest"),
        )
    )


def rows_written(facts: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Count the rows in each table, active rows and months written per ``process_id``."""

    def count_by_process(df: DataFrame, name: str, *extra_aggs: Column) -> DataFrame:
        counts = (count("*").alias(name), count_if("is_active").alias("active_rows"))
        return df.groupBy("process_id").agg(*counts, *extra_aggs)

    month_count = count_distinct("calendar_year_month").alias("months_written")
    count_cols = (
        "fact_rows",
        "daily_rows",
        "monthly_rows",
        "active_rows",
        "months_written",
    )
    return (
        count_by_process(facts, "fact_rows")
        .unionByName(count_by_process(daily, "daily_rows"), allowMissingColumns=True)
        .unionByName(
            count_by_process(monthly, "monthly_rows", month_count),
            allowMissingColumns=True,
        )
        .groupBy("process_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def lineage(
    ledger: DataFrame,
    raw: DataFrame,
    facts: DataFrame,
    daily: DataFrame,
    monthly: DataFrame,
) -> DataFrame:
    """Return each run with its duration, the raw row count in its id range and its row count in each table."""
    ranges = ledger.select("id", "start_log_id", "end_log_id").toDF(
        "range_id", "low", "high"
    )
    raw_counts = count_ids_in_ranges(raw, ranges).toDF("process_id", "raw_rows")
    duration = to_epoch_seconds(col("updated_at")) - to_epoch_seconds(col("created_at"))
    return (
        ledger.select(
            col("id").alias("process_id"),
            "process_config_id",
            "status",
            duration.alias("seconds"),
        )
        .join(raw_counts, "process_id", "left")
        .join(rows_written(facts, daily, monthly), "process_id", "left")
        .fillna(0)
    )


def lineage_for_runs(
    runs: DataFrame, raw: DataFrame, *output_tables: DataFrame
) -> DataFrame:
    """Compute :func:`lineage` for a subset of runs, with predicate pushdown on their ids and log id ranges.

    The filters have one predicate per run. Above ``_FILTER_TERMS`` runs, each bucket of runs shares a covering range.
    """
    runs = checkpoint(runs)
    bucket = col("id") if runs.count() <= _FILTER_TERMS else pmod("id", _FILTER_TERMS)
    bounds = (F.min("id"), F.max("id"), F.min("start_log_id"), F.max("end_log_id"))
    run_filter = log_id_filter = lit(False)
    for _, min_run_id, max_run_id, min_log_id, max_log_id in (
        runs.groupBy(bucket).agg(*bounds).collect()
    ):
        run_filter |= col("process_id").between(min_run_id, max_run_id)
        if None not in (min_log_id, max_log_id):
            log_id_filter |= col("id").between(min_log_id, max_log_id)
    return lineage(
        runs,
        raw.filter(log_id_filter),
        *(df.filter(run_filter) for df in output_tables),
    )


def _year_from_date_key(name: str) -> Column:
    return floor(col(name) / 10000)
