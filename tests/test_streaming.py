"""Test stream restarts, duplicates and late data. Full-table results are covered by the SQL comparison tests."""

from datetime import UTC, date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyarrow.parquet import read_metadata
from pyspark.errors import StreamingQueryException

from platebook.functions.clock import Clock
from platebook.operators.ledger import get_load_watermark
from platebook.plans.days import extend_calendar
from platebook.schemas import (
    CAPTURE_FILES,
    CAPTURES,
    DAILY,
    FACTS,
    LEDGER,
    MONTHLY,
    PLATES,
    RAW_LOGS,
)
from platebook.sources.warehouse import Change
from platebook.streaming import counts, ingest, plates
from platebook.streaming.batches import read_parquet_stream
from platebook.streaming.load import stream_sightings
from platebook.streaming.replay import replay
from tests.support import at, make_df, collect_sorted_rows, append_rows, list_data_files

NOON = at("2024-08-01 12:00:00")
NOON_UTC = NOON.replace(tzinfo=UTC)


def raw(id, minutes=0, plate="A", location="GATE1"):
    return (id, plate, location, "", None, NOON + timedelta(minutes=minutes))


def replay_batches(warehouse, job, batches_by_table, **options):
    dfs_by_table = {
        table: [make_df(warehouse.spark, table, rows) for rows in batches]
        for table, batches in batches_by_table.items()
    }
    replay(warehouse.spark, dfs_by_table, partial(job, warehouse, **options))


def test_latest_file_is_kept_regardless_of_arrival_order(warehouse):
    def make_capture(capture_id):
        return (capture_id, "A", None, "G", NOON_UTC)

    def make_file(capture_id, seq):
        return (f"{capture_id}/{seq}.jpg", capture_id, seq, NOON_UTC, bytes([seq]))

    batches_by_table = {
        CAPTURES: [
            [make_capture("a")],
            [make_capture("a"), make_capture("c")],
            [make_capture("b")],
        ],
        CAPTURE_FILES: [
            [make_file("b", 10), make_file("a", 1)],
            [make_file("b", 9), make_file("d", 1)],
            [make_file("a", 2)],
        ],
    }
    replay_batches(warehouse, ingest.stream_attachments, batches_by_table)
    assert collect_sorted_rows(
        ingest.attachment_outcomes(warehouse), "capture_id", "outcome", "file_count"
    ) == [
        ("a", "attached", 2),
        ("b", "attached", 2),
        ("c", "no_file", 0),
        ("d", "orphan", 1),
    ]
    stored_rows = collect_sorted_rows(
        warehouse.read(ingest.LAST_FILES), "capture_id", "content"
    )
    assert stored_rows == [("a", bytes([2])), ("b", bytes([10])), ("d", bytes([1]))]


def test_duplicate_and_out_of_order_rows_are_loaded_and_counted_once(warehouse):
    extend_calendar(warehouse, date(2024, 8, 1), date(2024, 8, 1))
    first_batch = [raw(1), raw(5, plate="B"), raw(5, plate="B")]
    replay_batches(
        warehouse,
        stream_sightings,
        {RAW_LOGS: [first_batch, first_batch, [raw(3, plate="a ")]]},
        with_counts=True,
    )
    assert collect_sorted_rows(
        warehouse.read(FACTS), "log_id", "plate_key", "process_id"
    ) == [(1, 1, 1), (3, 1, 2), (5, 2, 1)]
    assert collect_sorted_rows(warehouse.read(PLATES)) == [(1, "A"), (2, "B")]
    assert get_load_watermark(warehouse.read(LEDGER)) == 5
    for table in (DAILY, MONTHLY):
        assert collect_sorted_rows(warehouse.read(table), "plate_number", "counts") == [
            ("A", 2),
            ("B", 1),
        ]


@pytest.mark.parametrize(
    "after_publishing", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (counts.stream_volume, counts.LOCATION_VOLUME),
        (plates.stream_last_seen, plates.LAST_SEEN),
    ],
)
def test_interrupted_batch_is_applied_exactly_once(
    warehouse, tmp_path, monkeypatch, job, table, after_publishing
):
    input_dir = str(tmp_path / "inbox")
    original_publish = Change.publish

    def append_and_run(rows):
        make_df(warehouse.spark, RAW_LOGS, rows).write.mode("append").parquet(input_dir)
        job(
            warehouse, read_parquet_stream(warehouse.spark, input_dir, RAW_LOGS)
        ).awaitTermination()

    def interrupt_publish(change):
        if after_publishing:
            original_publish(change)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Change, "publish", interrupt_publish)
        append_and_run([raw(1), raw(2)])
    append_and_run([raw(3)])
    assert set(collect_sorted_rows(warehouse.read(table), "sightings")) == {(3,)}


@pytest.mark.parametrize(
    "notes",
    [{"last batch": 7}, {"last batch": 0, "checkpoint": "another"}],
    ids=["old", "lost"],
)
def test_stream_fails_on_stale_or_lost_checkpoint(warehouse, notes):
    with warehouse.change() as change:
        change.notes.update(
            {f"{name} of location_volume": value for name, value in notes.items()}
        )
    with pytest.raises(StreamingQueryException, match="already applied"):
        replay_batches(warehouse, counts.stream_volume, {RAW_LOGS: [[raw(1)]]})


@pytest.mark.parametrize(
    ("job", "inputs", "output", "amount"),
    [
        (plates.stream_last_seen, [RAW_LOGS], plates.LAST_SEEN, "sightings"),
        (counts.stream_summaries, [FACTS], MONTHLY, "counts"),
        (
            ingest.stream_attachments,
            [CAPTURES, CAPTURE_FILES],
            ingest.ATTACHMENTS,
            "file_count",
        ),
    ],
    ids=["last seen", "summaries", "attachments"],
)
def test_small_batch_does_not_rewrite_large_table(
    warehouse, tmp_path, job, inputs, output, amount
):
    def run_and_count_written_rows(batch_size):
        rows_by_table = {
            RAW_LOGS: [raw(key, plate=str(key)) for key in range(batch_size)],
            FACTS: [
                (NOON, key, "", None, 20240801, key, 1, 1, True)
                for key in range(batch_size)
            ],
            CAPTURES: [
                (str(key), "A", None, "G", NOON_UTC) for key in range(batch_size)
            ],
            CAPTURE_FILES: [
                (f"{key}/{batch_size}.jpg", str(key), batch_size, NOON_UTC, b"")
                for key in range(batch_size)
            ],
        }
        spark = warehouse.spark
        files_before = list_data_files(warehouse)
        for table in inputs:
            make_df(spark, table, rows_by_table[table]).write.mode("append").parquet(
                str(tmp_path / table.name)
            )
        job(
            warehouse,
            *(
                read_parquet_stream(spark, str(tmp_path / table.name), table)
                for table in inputs
            ),
        ).awaitTermination()
        return sum(
            read_metadata(file).num_rows
            for file in list_data_files(warehouse) - files_before
        )

    extend_calendar(warehouse, date(2024, 8, 1), date(2024, 8, 1))
    assert run_and_count_written_rows(5000) >= 5000
    assert run_and_count_written_rows(1) <= 4
    assert collect_sorted_rows(warehouse.read(output).groupBy(amount).count()) == [
        (1, 4999),
        (2, 1),
    ]


def test_facts_outside_window_are_deferred_until_backfilled(warehouse):
    def make_fact(day):
        return (NOON, day, "", None, 20240800 + day, 1, 1, 1, True)

    extend_calendar(warehouse, date(2024, 8, 1), date(2024, 8, 9))
    append_rows(
        warehouse,
        LEDGER,
        [(1, 1, "SU", 1, 9, None, None, at("2024-08-04"), at("2024-08-04"))],
    )
    replay_batches(
        warehouse,
        counts.stream_recent_days,
        {FACTS: [[make_fact(1), make_fact(2), make_fact(4), make_fact(5)]]},
        clock=Clock(NOON),
    )
    assert collect_sorted_rows(warehouse.read(DAILY), "date_key") == [
        (20240802,),
        (20240804,),
    ]
    assert collect_sorted_rows(counts.deferred_days(warehouse)) == [
        (20240801, 1),
        (20240805, 1),
    ]

    assert counts.count_deferred_facts(warehouse) is not None
    assert counts.count_deferred_facts(warehouse) is None
    assert collect_sorted_rows(warehouse.read(DAILY), "date_key", "counts") == [
        (20240800 + day, 1) for day in (1, 2, 4, 5)
    ]


def test_late_sighting_merges_visits_and_rewrites_only_affected_partitions(warehouse):
    midnight, last_winter = -12 * 60, -200 * 24 * 60
    first_batch = [
        raw(1, midnight - 30),
        raw(2, midnight + 30),
        raw(3, midnight + 61),
        raw(4, last_winter),
    ]
    replay_batches(
        warehouse,
        plates.stream_visits,
        {RAW_LOGS: [first_batch, [raw(5, midnight, plate="a")]]},
    )
    assert collect_sorted_rows(
        warehouse.read(plates.VISITS), "started_at", "ended_at", "sightings"
    ) == [
        (at("2024-01-14 12:00:00"), at("2024-01-14 12:00:00"), 1),
        (at("2024-07-31 23:30:00"), at("2024-08-01 00:30:00"), 3),
        (at("2024-08-01 01:01:00"), at("2024-08-01 01:01:00"), 1),
    ]
    rewritten_partitions = [Path(folder).name for folder in warehouse.unused_folders()]
    assert rewritten_partitions == ["started_day=20240731", "started_day=20240801"]


def test_parked_vehicle_visit_spans_multiple_days(warehouse):
    minutes_per_batch = [range(0, 1441, 30), range(1470, 5001, 30), [5010]]
    replay_batches(
        warehouse,
        plates.stream_visits,
        {
            RAW_LOGS: [
                [raw(minute, minute) for minute in minutes]
                for minutes in minutes_per_batch
            ]
        },
    )
    visits = collect_sorted_rows(
        warehouse.read(plates.VISITS), "started_at", "ended_at", "sightings"
    )
    assert visits == [(NOON, NOON + timedelta(minutes=5010), 168)]
