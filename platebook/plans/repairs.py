"""On-demand repair jobs for the star schema."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from platebook.functions.clock import SYSTEM_CLOCK, Clock
from platebook.functions.dates import month_label
from platebook.operators.dimensions import (
    Dimension,
    resolve_surviving_members,
    with_date_key,
)
from platebook.operators.facts import filter_active, to_facts
from platebook.operators.joins import lookup
from platebook.operators.ledger import (
    Bounds,
    RunKind,
    get_id_bounds,
    get_load_watermark,
)
from platebook.operators.partitions import collect_distinct_periods
from platebook.plans.days import extend_calendar
from platebook.plans.load import resolve_keys
from platebook.plans.periods import (
    EXPIRED_COUNTS,
    mark_days_stale,
    get_unexpired_raw_rows,
)
from platebook.plans.runs import recorded_run, filter_by_run
from platebook.reports.audits import reconcile_raw_with_facts
from platebook.schemas import (
    CALENDAR,
    DAILY,
    FACTS,
    LEDGER,
    MONTHLY,
    UNMATCHED_KEY,
    RUN_TRACKED_TABLES,
)
from platebook.session import run_concurrently
from platebook.sources.scratch import checkpoint, materialize
from platebook.sources.warehouse import Warehouse

_MOVED_METRIC_TABLES = {
    "facts_moved": FACTS,
    "daily_moved": DAILY,
    "monthly_moved": MONTHLY,
}


def merge_duplicates(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Deduplicate a dimension by merging members with the same value into the lowest key, and retire null members.

    The dimension, facts and summaries are updated atomically, and counts are preserved. Returns each
    retired member with its replacement and the number of rows remapped.
    """
    key = dimension.key
    with warehouse.change() as change:
        is_retired = (col(key) != col("survivor")) | col(dimension.label).isNull()
        retired = materialize(
            resolve_surviving_members(change.read(dimension.table), dimension).filter(
                is_retired
            )
        )
        report = retired
        for metric, table in _MOVED_METRIC_TABLES.items():
            report = report.join(
                change.read(table).groupBy(key).agg(count("*").alias(metric)),
                key,
                "left",
            )
        if not retired.isEmpty():
            find_references = partial(lookup, members=retired, on=key, how="left_semi")
            remap_table = partial(
                change.rewrite,
                find=find_references,
                edit=partial(_remap_to_surviving_members, retired, dimension),
            )
            run_concurrently(
                change.spark, remap_table, (*RUN_TRACKED_TABLES, EXPIRED_COUNTS)
            )
            change.overwrite(
                dimension.table,
                change.read(dimension.table).join(retired, key, "left_anti"),
            )
    return report.fillna(0, list(_MOVED_METRIC_TABLES)).withColumnsRenamed(
        {key: "old_key", "survivor": "new_key"}
    )


def rekey_undated_facts(warehouse: Warehouse, begin: date, end: date) -> DataFrame:
    """Fill calendar gaps from ``begin`` to ``end`` and backfill the date key of undated facts that now match.

    Returns the days and months whose counts need a refresh, with the number of ``facts`` added to each day.
    They are recomputed by the next refresh or restatement that covers them.
    """
    extend_calendar(warehouse, begin, end)
    with warehouse.change() as change:
        undated_facts = change.read(FACTS, [UNMATCHED_KEY]).drop("date_key")
        rekeyed_facts = with_date_key(
            undated_facts, change.read(CALENDAR), moment="captured_at"
        )
        affected_days = checkpoint(
            rekeyed_facts.filter(col("date_key") != UNMATCHED_KEY)
            .groupBy("date_key", col("captured_at").cast("date").alias("full_date"))
            .agg(count("*").alias("facts"))
            .withColumn("calendar_year_month", month_label(col("full_date")))
        )
        if date_keys := collect_distinct_periods(affected_days, "date_key"):
            change.replace_partitions(FACTS, [UNMATCHED_KEY], rekeyed_facts)
            mark_days_stale(change, date_keys)
    return affected_days


def repair_facts(warehouse: Warehouse, clock: Clock = SYSTEM_CLOCK) -> DataFrame:
    """Reload the raw rows whose published fact is missing, duplicated or altered, as one recorded run.

    Each row's existing facts are replaced with one new fact, and the load watermark is unchanged. Rows
    before the retention cutoff are skipped, so expired facts are never restored.

    Returns the days whose counts need a refresh, with the number of published facts removed and added for each.
    """
    with warehouse.change() as change:
        raw = get_unexpired_raw_rows(change)
        original_facts = change.read(FACTS)
        log_ids = checkpoint(
            reconcile_raw_with_facts(
                raw, original_facts, get_load_watermark(change.read(LEDGER))
            ).select("log_id")
        )
        batch = materialize(lookup(raw, log_ids.toDF("id"), "id", "left_semi"))
        bounds, run = Bounds(*get_id_bounds(batch).first()), None
        if not bounds.is_empty:
            with recorded_run(change, RunKind.REPAIR, bounds, clock) as run:
                keyed_rows = resolve_keys(change, batch)
                change.delete_matching(FACTS, log_ids)
                change.append(FACTS, to_facts(keyed_rows, run.id))
        added = filter_by_run(change.unpublished(FACTS), run).select(
            "date_key", lit(True).alias("is_new")
        )
        removed = lookup(
            filter_active(original_facts), log_ids, "log_id", "left_semi"
        ).select("date_key", lit(False))
        affected_days = checkpoint(
            added.union(removed)
            .groupBy("date_key")
            .agg(
                count_if(~col("is_new")).alias("facts_removed"),
                count_if("is_new").alias("facts_added"),
            )
        )
        if run:
            mark_days_stale(change, collect_distinct_periods(affected_days, "date_key"))
    return affected_days


def _remap_to_surviving_members(
    retired: DataFrame, dimension: Dimension, rows: DataFrame
) -> DataFrame:
    """Replace each retired member's key, and its label if the column exists, with the surviving member's."""
    joined = lookup(
        rows,
        retired.withColumnRenamed(dimension.label, "survivor_label"),
        dimension.key,
    )
    if dimension.label in rows.columns:
        label = when(col("survivor").isNull(), col(dimension.label)).otherwise(
            col("survivor_label")
        )
        joined = joined.withColumn(dimension.label, label)
    return joined.withColumn(dimension.key, coalesce("survivor", dimension.key))
