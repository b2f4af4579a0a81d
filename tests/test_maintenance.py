"""Test the data written by the repair jobs. Their reports are covered by the SQL comparison tests."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyarrow.parquet import read_table
from pyspark.sql.functions import col, hll_sketch_estimate

from platebook.operators.days import DateWindow
from platebook.operators.dimensions import LOCATION, PLATE
from platebook.operators.facts import filter_active
from platebook.operators.ledger import get_load_watermark, unfinished
from platebook.plans import maintenance, repairs
from platebook.plans.days import extend_calendar
from platebook.plans.erasure import ERASED_IMAGES, erase_plates
from platebook.plans.load import load_new_sightings
from platebook.plans.recovery import recover
from platebook.plans.sketches import PLATE_SKETCHES, refresh_sketches
from platebook.queries.sql_parts import folded
from platebook.reports.audits import reconcile_raw_with_facts
from platebook.schemas import (
    DAILY,
    FACTS,
    LEDGER,
    MONTHLY,
    PLATES,
    RAW_LOGS,
    RUN_TRACKED_TABLES,
)
from platebook.sources.tables import RowCountError
from platebook.sources.warehouse import Change, Warehouse
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    collect_sorted_rows,
    append_rows,
    list_data_files,
)


@pytest.fixture
def adopted(spark, odd_snapshot, tmp_path):
    return Warehouse.adopt(spark, str(tmp_path), odd_snapshot)


def make_fact(log_id, day, is_active=True):
    return (
        at(f"2024-08-0{day}"),
        log_id,
        "",
        None,
        20240800 + day,
        log_id,
        1,
        log_id,
        is_active,
    )


def test_recovery_preserves_watermark_and_successful_and_unknown_runs(
    adopted, odd_snapshot
):
    watermark = get_load_watermark(adopted.read(LEDGER))
    recover(adopted)
    for table in RUN_TRACKED_TABLES:
        assert_matches_sql(
            adopted.read(table),
            f"FROM {table.name} WHERE process_id NOT IN (3, 7, 8, 9)",
            odd_snapshot,
        )
    assert unfinished(adopted.read(LEDGER)).isEmpty()
    assert get_load_watermark(adopted.read(LEDGER)) == watermark
    assert {row[2:] for row in collect_sorted_rows(recover(adopted))} == {
        ("ER", False, 0, 0, 0)
    }


def test_merging_duplicate_plates_rekeys_rows_without_data_loss(adopted, odd_snapshot):
    repairs.merge_duplicates(adopted, PLATE)
    key_expr = "CASE plate_key WHEN 2 THEN 1 WHEN 7 THEN 5 WHEN 6 THEN -100 ELSE plate_key END AS plate_key"
    label_expr = "CASE plate_key WHEN 2 THEN '51A-12345' WHEN 7 THEN '' ELSE plate_number END AS plate_number"
    assert_matches_sql(
        adopted.read(PLATES),
        "FROM dim_plate WHERE plate_key NOT IN (2, 6, 7)",
        odd_snapshot,
    )
    assert_matches_sql(
        adopted.read(FACTS),
        f"SELECT * REPLACE ({key_expr}) FROM fct_logs",
        odd_snapshot,
    )
    for table in (DAILY, MONTHLY):
        assert_matches_sql(
            adopted.read(table),
            f"SELECT * REPLACE ({key_expr}, {label_expr}) FROM {table.name}",
            odd_snapshot,
        )
    assert repairs.merge_duplicates(adopted, PLATE).isEmpty()


def test_merging_duplicate_locations_updates_only_location_keys(adopted, odd_snapshot):
    repairs.merge_duplicates(adopted, LOCATION)
    key_expr = "CASE location_key WHEN 3 THEN 2 WHEN 4 THEN -100 ELSE location_key END AS location_key"
    for table in RUN_TRACKED_TABLES:
        assert_matches_sql(
            adopted.read(table),
            f"SELECT * REPLACE ({key_expr}) FROM {table.name}",
            odd_snapshot,
        )


def test_repair_resolves_all_discrepancies_and_preserves_valid_facts(adopted):
    def find_discrepancies():
        return reconcile_raw_with_facts(
            adopted.read(RAW_LOGS), adopted.read(FACTS), watermark
        )

    watermark = get_load_watermark(adopted.read(LEDGER))
    before_df = adopted.read(FACTS)
    is_valid = ~col("log_id").isin(
        [log_id for (log_id,) in collect_sorted_rows(find_discrepancies(), "log_id")]
    )
    assert not repairs.repair_facts(adopted).isEmpty()
    assert find_discrepancies().isEmpty()
    assert collect_sorted_rows(
        adopted.read(FACTS).filter(is_valid)
    ) == collect_sorted_rows(before_df.filter(is_valid))

    runs = collect_sorted_rows(adopted.read(LEDGER))
    assert repairs.repair_facts(adopted).isEmpty()
    assert collect_sorted_rows(adopted.read(LEDGER)) == runs
    assert get_load_watermark(adopted.read(LEDGER)) == watermark


def test_rekeying_updates_only_date_keys_and_reports_affected_dates(adopted):
    def count_by_date_key(facts_df):
        return Counter(key for (key,) in collect_sorted_rows(facts_df, "date_key"))

    before_df = adopted.read(FACTS)
    report_df = repairs.rekey_undated_facts(
        adopted, date(2024, 5, 1), date(2024, 5, 31)
    )
    after_df = adopted.read(FACTS)
    rekeyed_counts = count_by_date_key(after_df) - count_by_date_key(before_df)
    assert collect_sorted_rows(after_df.drop("date_key")) == collect_sorted_rows(
        before_df.drop("date_key")
    )
    assert (
        dict(collect_sorted_rows(report_df, "date_key", "facts")) == rekeyed_counts
        and 20240501 in rekeyed_counts
    )
    assert repairs.rekey_undated_facts(
        adopted, date(2024, 5, 1), date(2024, 5, 31)
    ).isEmpty()


def test_compaction_writes_one_file_per_small_partition(warehouse):
    for batch in range(4):
        append_rows(
            warehouse,
            FACTS,
            [
                make_fact(batch, 1),
                make_fact(batch, 1),
                make_fact(batch + 10, 2, is_active=batch > 0),
            ],
        )
    active_rows = collect_sorted_rows(filter_active(warehouse.read(FACTS)))
    for _ in range(2):
        maintenance.compact_facts(warehouse)
        assert collect_sorted_rows(warehouse.read(FACTS)) == active_rows
    partition_dirs = sorted(
        Path(file).parent.name for file in warehouse.read(FACTS).inputFiles()
    )
    assert partition_dirs == ["date_key=20240801", "date_key=20240802"]


def test_compaction_skips_partition_stored_in_single_directory(warehouse):
    append_rows(warehouse, FACTS, [make_fact(1, 1), make_fact(2, 2)])
    append_rows(warehouse, FACTS, [make_fact(3, 2)])
    (original_file,) = warehouse.read(FACTS, [20240801]).inputFiles()
    maintenance.compact_facts(warehouse)
    files = warehouse.read(FACTS).inputFiles()
    assert original_file in files and len(files) == 2


def test_compaction_that_loses_rows_is_not_committed(warehouse, monkeypatch):
    def merge_with_data_loss(change, table):
        change.overwrite(table, change.read(table).limit(1))

    append_rows(warehouse, FACTS, [make_fact(1, 1), make_fact(2, 1)])
    monkeypatch.setattr(Change, "merge_parts", merge_with_data_loss)
    with pytest.raises(RowCountError):
        maintenance.compact(warehouse, FACTS)
    assert warehouse.read(FACTS).count() == 2


def test_expiry_retains_recent_facts_and_records_released_images_once(
    adopted, odd_snapshot
):
    cutoff = "2024-07-31 00:00:00"
    maintenance.expire_facts(adopted, at(cutoff))
    rerun_report_df = maintenance.expire_facts(adopted, at(cutoff))
    assert set(
        collect_sorted_rows(rerun_report_df, "expired_rows", "images_released")
    ) == {(0, 0)}
    assert_matches_sql(
        adopted.read(FACTS),
        f"FROM fct_logs WHERE captured_at >= '{cutoff}'",
        odd_snapshot,
    )
    released_images_sql = f"""
        SELECT DISTINCT image, date_key FROM fct_logs QUALIFY max(captured_at) OVER (PARTITION BY image) < '{cutoff}'
    """
    assert_matches_sql(
        adopted.read(maintenance.RELEASED_IMAGES), released_images_sql, odd_snapshot
    )
    assert not adopted.read(maintenance.RELEASED_IMAGES).isEmpty()


def sum_counts_by_partition(warehouse, table):
    return dict(
        collect_sorted_rows(
            warehouse.read(table).groupBy(table.partition_by).sum("counts")
        )
    )


def test_erasure_removes_plate_from_all_files_and_preserves_other_rows(
    adopted, odd_snapshot
):
    plates_df = make_df(
        adopted.spark,
        "plate string",
        [("51a-12345 ",), ("51A-12345",), (None,), ("unknown",)],
    )
    erase_plates(adopted, plates_df)
    raw_ids_sql = f"SELECT id FROM raw_logs WHERE {folded('plate')} = '51A-12345'"
    erase_predicate = f"plate_key IN (1, 2) OR log_id IN ({raw_ids_sql})"
    assert_matches_sql(
        adopted.read(RAW_LOGS),
        f"FROM raw_logs WHERE id NOT IN ({raw_ids_sql})",
        odd_snapshot,
    )
    assert_matches_sql(
        adopted.read(FACTS),
        f"FROM fct_logs WHERE NOT ({erase_predicate})",
        odd_snapshot,
    )
    for file in list_data_files(adopted):
        rows = read_table(file, partitioning=None).to_pylist()
        assert all(
            "51A-12345" not in (row.get("plate"), row.get("plate_number"))
            for row in rows
        )

    assert set(
        collect_sorted_rows(erase_plates(adopted, plates_df), "removed_rows", "images")
    ) == {(0, 0)}
    images_sql = f"SELECT image FROM raw_logs WHERE id IN ({raw_ids_sql}) UNION SELECT image FROM fct_logs WHERE {erase_predicate}"
    assert_matches_sql(
        adopted.read(ERASED_IMAGES),
        f"FROM ({images_sql}) WHERE image <> ''",
        odd_snapshot,
    )


def test_sketches_can_be_refreshed_for_date_window(warehouse):
    append_rows(warehouse, FACTS, [make_fact(1, 1), make_fact(2, 2)])
    refresh_sketches(warehouse)
    append_rows(warehouse, FACTS, [make_fact(3, 1), make_fact(4, 2), make_fact(4, 2)])
    refresh_sketches(warehouse, DateWindow(date(2024, 8, 2), date(2024, 8, 2)))
    sketches_df = warehouse.read(PLATE_SKETCHES).select(
        "full_date", "sightings", hll_sketch_estimate("sketch")
    )
    assert collect_sorted_rows(sketches_df) == [
        (date(2024, 8, 1), 1, 1),
        (date(2024, 8, 2), 3, 2),
    ]
