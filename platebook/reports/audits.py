"""Data quality and reconciliation checks for the raw log, fact table and summaries."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from platebook.functions.dates import month_label, month_index
from platebook.functions.images import NO_IMAGE
from platebook.functions.text import fold, is_blank
from platebook.operators.days import TRAILING_DAYS, build_date_key_lookup
from platebook.operators.facts import filter_active
from platebook.operators.joins import lookup
from platebook.operators.ledger import get_load_dates
from platebook.operators.summaries import get_row_weight
from platebook.schemas import UNMATCHED_KEY


def raw_log_quality(raw_logs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count null or blank plates, missing images, unmatched dates and duplicate requests per location and month."""
    return (
        raw_logs.groupBy("plate", "location", "image", "area", "created_at")
        .agg(count("*").alias("copies"))
        .withColumn("full_date", col("created_at").cast("date"))
        .join(build_date_key_lookup(calendar), "full_date", "left")
        .groupBy(
            fold(col("location")).alias("location"),
            trunc("full_date", "month").alias("log_month"),
        )
        .agg(
            F.sum("copies").alias("sightings"),
            _count_source_rows_where(col("plate").isNull()).alias("null_plates"),
            _count_source_rows_where(is_blank(col("plate"))).alias("blank_plates"),
            _count_source_rows_where(col("image") == NO_IMAGE).alias("without_image"),
            _count_source_rows_where(col("date_key").isNull()).alias("off_calendar"),
            F.sum(col("copies") - 1).alias("resent"),
        )
        .withColumn("log_month", month_label(col("log_month")))
    )


def shared_image_names(raw_logs: DataFrame) -> DataFrame:
    """Find image names shared by multiple sightings. A store keyed by name retains only the latest file."""
    return (
        raw_logs.filter(col("image") != NO_IMAGE)
        .groupBy("image")
        .agg(
            count("*").alias("sightings"),
            F.min("id").alias("first_id"),
            F.max("id").alias("surviving_id"),
        )
        .filter(col("sightings") > 1)
    )


def reconcile_raw_with_facts(
    raw_logs: DataFrame, facts: DataFrame, mark: int | None
) -> DataFrame:
    """Find raw rows up to the load watermark whose active fact is ``missing``, ``repeated`` or ``altered``."""
    loaded_logs = raw_logs.filter(col("id") <= mark).select(
        col("id").alias("log_id"),
        struct("created_at", "image", "area").alias("original"),
    )
    fact_payload = struct(col("captured_at").alias("created_at"), "image", "area")
    facts_by_log_id = (
        filter_active(facts)
        .filter(col("log_id").between(loaded_logs.agg(F.min("log_id")).scalar(), mark))
        .groupBy("log_id")
        .agg(count("*"), count_distinct("process_id"), F.max(fact_payload))
        .toDF("log_id", "fact_rows", "runs", "content")
    )
    mismatch_type = (
        when(col("fact_rows") == 0, "missing")
        .when(col("fact_rows") > 1, "repeated")
        .when(col("content") != col("original"), "altered")
    )
    return (
        loaded_logs.join(facts_by_log_id, "log_id", "left")
        .fillna(0, ["fact_rows", "runs"])
        .select("log_id", mismatch_type.alias("problem"), "fact_rows", "runs")
        .filter(col("problem").isNotNull())
    )


def key_resolution(
    facts: DataFrame, calendar: DataFrame, plates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count active facts with resolved, ``UNMATCHED_KEY`` and dangling foreign keys per run and dimension."""
    dimensions = {"date": calendar, "plate": plates, "location": locations}
    key_dfs = (
        df.select(lit(index), f"{name}_key")
        for index, (name, df) in enumerate(dimensions.items())
    )
    members = (
        reduce(DataFrame.union, key_dfs)
        .toDF("place", "key")
        .withColumn("is_member", lit(True))
    )
    is_unresolved = col("key") == UNMATCHED_KEY
    is_member = col("is_member").isNotNull()
    return (
        filter_active(facts)
        .select(
            "process_id",
            posexplode(array(*(f"{name}_key" for name in dimensions))).alias(
                "place", "key"
            ),
        )
        .groupBy("process_id", "place", "key")
        .agg(count("*").alias("copies"))
        .join(members, ["place", "key"], "left")
        .groupBy("process_id", lit(list(dimensions))[col("place")].alias("dimension"))
        .agg(
            _count_source_rows_where(~is_unresolved & is_member).alias("resolved"),
            _count_source_rows_where(is_unresolved).alias("unresolved"),
            _count_source_rows_where(~is_unresolved & ~is_member).alias("dangling"),
        )
    )


def load_delays(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report load latency per location, including how many facts missed the regular refresh windows."""
    capture_date = col("captured_at").cast("date")
    load_date = col("load_date")
    delay_days = greatest(datediff(load_date, capture_date), lit(0))
    return (
        lookup(
            filter_active(facts, "date_key"),
            get_load_dates(ledger),
            "process_id",
            "inner",
        )
        .groupBy("location_key")
        .agg(
            count("*").alias("facts"),
            F.max(delay_days).alias("max_delay_days"),
            count_if(delay_days == 0).alias("same_day"),
            count_if(delay_days >= TRAILING_DAYS).alias("past_daily_window"),
            count_if(month_index(load_date) - month_index(capture_date) > 1).alias(
                "past_monthly_window"
            ),
        )
    )


def compare_summary_to_facts(
    summary: DataFrame, facts: DataFrame, period_col: str
) -> DataFrame:
    """Return the ``stored`` summary count and ``actual`` fact count per group, null if missing on that side."""
    group_keys = (period_col, "plate_key", "location_key")
    summary_counts = filter_active(summary).select(
        *group_keys, col("counts").alias("stored")
    )
    fact_counts = filter_active(facts).select(
        *group_keys, get_row_weight(facts).alias("actual")
    )
    return (
        summary_counts.unionByName(fact_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(F.sum("stored").alias("stored"), F.sum("actual").alias("actual"))
    )


def daily_drift(daily_summary: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile the daily summary with the facts, reporting totals and group-level mismatch counts per day."""
    stored_count = col("stored")
    actual_count = col("actual")
    return (
        compare_summary_to_facts(daily_summary, facts, "date_key")
        .filter(col("date_key") != UNMATCHED_KEY)
        .groupBy("date_key")
        .agg(
            F.sum(stored_count).alias("stored_total"),
            F.sum(actual_count).alias("fact_total"),
            count_if(stored_count == actual_count).alias("equal_groups"),
            count_if(stored_count != actual_count).alias("differing_groups"),
            count_if(stored_count.isNull()).alias("missing_groups"),
            count_if(actual_count.isNull()).alias("surplus_groups"),
        )
        .fillna(0)
    )


def find_stale_periods(
    summary: DataFrame,
    facts: DataFrame,
    period_col: str,
    changed_periods: Collection = (),
) -> set:
    """Return the summarised periods that are in ``changed_periods`` or have facts loaded after their last refresh."""

    def get_latest_run_ids(df: DataFrame, alias: str) -> DataFrame:
        return (
            filter_active(df).groupBy(period_col).agg(F.max("process_id").alias(alias))
        )

    runs = get_latest_run_ids(summary, "refreshed_by").join(
        get_latest_run_ids(facts, "loaded_by"), period_col, "left"
    )
    has_late_facts = col("loaded_by") > col("refreshed_by")
    return {
        period
        for period, is_stale in runs.select(period_col, has_late_facts).collect()
        if is_stale or period in changed_periods
    }


def compare_daily_to_monthly(
    daily_summary: DataFrame, monthly_summary: DataFrame
) -> DataFrame:
    """Return the groups whose daily summary counts do not sum to their monthly summary count."""
    group_keys = ("calendar_year_month", "plate_key", "location_key")
    daily_with_month = filter_active(daily_summary).withColumn(
        "calendar_year_month", month_label(col("full_date"))
    )
    return (
        daily_with_month.select(
            *group_keys,
            col("counts").alias("daily_counts"),
            lit(0).alias("monthly_counts"),
        )
        .union(filter_active(monthly_summary).select(*group_keys, lit(0), "counts"))
        .filter(col("calendar_year_month").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.sum("daily_counts").alias("daily_counts"),
            F.sum("monthly_counts").alias("monthly_counts"),
        )
        .withColumn("difference", col("monthly_counts") - col("daily_counts"))
        .filter(col("difference") != 0)
    )


def _count_source_rows_where(condition: Column) -> Column:
    """Count the source rows matching ``condition`` by summing the pre-aggregated ``copies`` column."""
    return F.sum(when(condition, col("copies")).otherwise(0))
