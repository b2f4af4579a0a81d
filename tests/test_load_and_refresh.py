"""Test loads, refreshes, failure recovery and late-arriving data on a small warehouse."""

from datetime import date
from itertools import pairwise

import pytest
from pyarrow.parquet import read_metadata

from platebook.functions.clock import Clock
from platebook.operators.facts import raw_rows_in_range
from platebook.operators.ledger import get_successful_runs
from platebook.plans.days import extend_calendar
from platebook.plans.load import extend_dimensions, load_new_sightings
from platebook.plans.recovery import roll_back_unfinished
from platebook.queries import sql_parts
from platebook.queries.load import get_labelled_facts
from platebook.schemas import (
    CALENDAR,
    DAILY,
    FACTS,
    LEDGER,
    LOCATIONS,
    MONTHLY,
    PLATES,
    RAW_LOGS,
)
from platebook.sources.tables import read_plain_table
from platebook.sources.versions import ConcurrentChangeError
from platebook.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    append_rows,
    list_data_files,
)

CLOCK = Clock(at("2015-09-01 23:00:00"))

FIRST_ROWS = [
    (
        1,
        "51A-12345",
        "GATE1",
        "GATE1-51A-12345-20150831080000.jpg",
        "north",
        at("2015-08-31 08:00:00"),
    ),
    (2, "51A-12345", "GATE1", "", "south", at("2015-08-31 23:59:59")),
    (3, "51A-12345", "GATE1", "", "north", at("2015-09-01 00:00:00")),
    (4, "30E-67890", "GATE2", "", None, at("2015-09-01 09:30:00")),
    (5, "30E-67890", "GATE2", "", None, at("2015-09-01 09:30:00")),
    (6, "51A-12345", "GATE2", "", "north", at("2015-09-01 10:00:00")),
]
LATER_ROWS = [
    (8, "51a-12345 ", "gate1", "", "north", at("2015-09-01 18:00:00")),
    (9, "29B-00001", "GATE3", "", "east", at("2015-09-02 07:15:00")),
    (10, None, "GATE1", "", "north", at("2015-09-02 08:00:00")),
    (11, "", None, "", None, at("2015-09-02 09:00:00")),
    (12, "51A-12345", "GATE1", "", "north", at("2015-09-02 12:00:00")),
    (13, "30E-67890", "GATE2", "", None, at("2016-01-01 00:00:01")),
]


class SimulatedCrash(BaseException):
    """Simulate a process crash by aborting a job without triggering its cleanup."""


def make_failing_audit(error):
    def audit(df):
        assert not df.isEmpty()
        raise error

    return audit


@pytest.fixture
def loaded(warehouse):
    extend_calendar(warehouse, date(2015, 1, 1), date(2015, 12, 31))
    append_rows(warehouse, RAW_LOGS, FIRST_ROWS)
    load_new_sightings(warehouse, CLOCK)
    return warehouse


@pytest.mark.parametrize("cuts", [(), (3, 150), (299,)])
def test_loaded_facts_are_independent_of_batch_boundaries(
    warehouse, odd_snapshot, cuts
):
    adopted = Warehouse.adopt(
        warehouse.spark, warehouse.root.uri, odd_snapshot, [CALENDAR, PLATES, LOCATIONS]
    )
    raw_df = read_plain_table(warehouse.spark, odd_snapshot, RAW_LOGS)
    for prev_end_id, end_id in pairwise([-1, *cuts, 2**63 - 1]):
        with adopted.change() as change:
            change.append(RAW_LOGS, raw_rows_in_range(raw_df, prev_end_id + 1, end_id))
        load_new_sightings(adopted)
    facts_df = get_labelled_facts(adopted, adopted.read(FACTS)).drop(
        "plate_key", "location_key"
    )
    sql = f"SELECT * EXCLUDE (plate_key, location_key) FROM ({sql_parts.loaded_facts_sql('raw_logs')})"
    assert_matches_sql(facts_df, sql, odd_snapshot)


def test_load_records_no_run_when_log_ends_below_watermark(warehouse):
    append_rows(warehouse, RAW_LOGS, FIRST_ROWS)
    append_rows(
        warehouse, LEDGER, [(1, 1, "SU", 1, 50, None, None, CLOCK.now(), CLOCK.now())]
    )
    assert load_new_sightings(warehouse) is None


def test_id_zero_is_loaded_once_with_lowest_matching_surrogate_key(warehouse):
    append_rows(warehouse, PLATES, [(7, "51a-12345"), (4, "51A-12345 ")])
    append_rows(warehouse, RAW_LOGS, [(0, *FIRST_ROWS[0][1:])])
    load_new_sightings(warehouse)
    assert load_new_sightings(warehouse) is None
    assert collect_sorted_rows(warehouse.read(FACTS), "log_id", "plate_key") == [(0, 4)]


def test_extending_dimensions_and_calendar_is_idempotent(warehouse):
    for _ in range(2):
        extend_dimensions(warehouse, make_df(warehouse.spark, RAW_LOGS, LATER_ROWS))
    assert collect_sorted_rows(warehouse.read(LOCATIONS)) == [
        (1, "GATE2"),
        (2, "GATE3"),
        (3, "gate1"),
    ]
    inserted_counts = [
        extend_calendar(warehouse, date(2015, 1, 1), date(2015, 1, end_day))
        for end_day in (10, 15, 15)
    ]
    assert inserted_counts == [10, 5, 0]
    assert warehouse.read(CALENDAR).count() == 15


@pytest.mark.parametrize(
    ("error", "status"), [(ValueError, "ER"), (SimulatedCrash, "PS")]
)
def test_failed_load_commits_no_facts_and_retry_reuses_surrogate_keys(
    loaded, error, status
):
    append_rows(loaded, RAW_LOGS, LATER_ROWS)
    with pytest.raises(error):
        load_new_sightings(loaded, audit=make_failing_audit(error))
    plate_rows = collect_sorted_rows(loaded.read(PLATES))
    assert len(plate_rows) == 4
    assert loaded.read(FACTS).count() == 6
    assert collect_sorted_rows(loaded.read(LEDGER), "id", "status") == [
        (1, "SU"),
        (2, status),
    ]

    retry_run = load_new_sightings(loaded)
    assert (retry_run.id, *retry_run.bounds[:2]) == (3, 7, 13)
    assert collect_sorted_rows(loaded.read(LEDGER), "id", "status") == [
        (1, "SU"),
        (2, "ER"),
        (3, "SU"),
    ]
    assert collect_sorted_rows(loaded.read(FACTS), "log_id") == [
        row[:1] for row in FIRST_ROWS + LATER_ROWS
    ]
    assert collect_sorted_rows(loaded.read(PLATES)) == plate_rows


def test_rollback_rewrites_only_adopted_files_with_uncommitted_rows(spark, tmp_path):
    def make_facts(run_id, *log_ids):
        return [
            (
                CLOCK.now(),
                log_id,
                "",
                None,
                20150900 + log_id,
                1,
                1,
                run_id,
                run_id == 1,
            )
            for log_id in log_ids
        ]

    source_dir = tmp_path / "old tables"
    for rows in (
        make_facts(1, 1, 2),
        make_facts(1, 3, 4),
        make_facts(1, 5) + make_facts(2, 6, 7),
    ):
        make_df(spark, FACTS, rows).coalesce(1).write.mode("append").parquet(
            str(source_dir / "fct_logs.parquet")
        )
    runs = [
        (run_id, 1, status, 1, 5, None, None, CLOCK.now(), CLOCK.now())
        for run_id, status in ((1, "SU"), (2, "LR"))
    ]
    make_df(spark, LEDGER, runs).write.parquet(str(source_dir / "ctrl_process.parquet"))
    adopted = Warehouse.adopt(
        spark, str(tmp_path / "new"), str(source_dir), [FACTS, LEDGER]
    )

    load_new_sightings(adopted)
    assert collect_sorted_rows(adopted.read(FACTS)) == make_facts(1, 1, 2, 3, 4, 5)
    assert collect_sorted_rows(adopted.read(LEDGER), "id", "status") == [
        (1, "SU"),
        (2, "ER"),
    ]
    (rewritten_file,) = (
        file for file in list_data_files(adopted) if FACTS.name in file.parts
    )
    assert read_metadata(rewritten_file).num_rows == 1


def test_recovery_after_crashed_load_scans_no_facts_and_appends_one_ledger_entry(
    loaded, monkeypatch
):
    append_rows(loaded, RAW_LOGS, LATER_ROWS)
    with pytest.raises(SimulatedCrash):
        load_new_sightings(loaded, audit=make_failing_audit(SimulatedCrash))
    scanned_tables = set()
    original_scan = loaded.scan
    files_before = list_data_files(loaded)
    monkeypatch.setattr(
        loaded,
        "scan",
        lambda table, *args: scanned_tables.add(table) or original_scan(table, *args),
    )

    roll_back_unfinished(loaded)
    assert scanned_tables == {LEDGER}
    assert (
        sum(
            read_metadata(file).num_rows
            for file in list_data_files(loaded) - files_before
        )
        == 1
    )
    assert collect_sorted_rows(loaded.read(LEDGER), "id", "status") == [
        (1, "SU"),
        (2, "ER"),
    ]
    assert "Join" not in get_executed_plan(get_successful_runs(loaded.read(LEDGER)))


def test_rows_ingested_during_load_are_deferred_to_next_load(loaded):
    append_rows(loaded, RAW_LOGS, LATER_ROWS[:2])
    assert load_new_sightings(
        loaded, audit=lambda _: append_rows(loaded, RAW_LOGS, LATER_ROWS[2:])
    ).bounds[:2] == (7, 9)
    assert load_new_sightings(loaded).bounds[:2] == (10, 13)
    assert collect_sorted_rows(loaded.read(FACTS), "log_id") == [
        row[:1] for row in FIRST_ROWS + LATER_ROWS
    ]


def test_only_one_of_two_concurrent_loads_commits(loaded):
    append_rows(loaded, RAW_LOGS, LATER_ROWS)
    with pytest.raises(ConcurrentChangeError):
        load_new_sightings(loaded, audit=lambda _: load_new_sightings(loaded))
    assert collect_sorted_rows(loaded.read(LEDGER), "id", "status") == [
        (1, "SU"),
        (2, "ER"),
        (3, "SU"),
    ]
    assert collect_sorted_rows(loaded.read(FACTS), "log_id") == [
        row[:1] for row in FIRST_ROWS + LATER_ROWS
    ]
