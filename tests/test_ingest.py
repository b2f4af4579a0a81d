from datetime import UTC

import pytest

from platebook.functions.clock import Clock
from platebook.operators.captures import parse_lines
from platebook.plans import cycle
from platebook.plans.images import IMAGES, PENDING_FILES, with_images
from platebook.plans.load import load_new_sightings
from platebook.plans.maintenance import purge_raw_log
from platebook.schemas import (
    CAPTURE_FILES,
    CAPTURES,
    DAILY,
    FACTS,
    LEDGER,
    MONTHLY,
    RAW_LOGS,
)
from platebook.sources.spool import read_captures, read_lines, read_uploads
from tests.support import at, make_df, collect_sorted_rows

CLOCK = Clock(at("2015-09-01 12:00:00"))
MORNING = at("2015-08-31 01:00:00.7").replace(tzinfo=UTC)

REQUESTS = [
    ("b", None, "north", "GATE1", MORNING),
    ("a", "51A-12345", None, "GATE1", None),
    ("c", None, "north", "GATE1", MORNING),
    ("b", None, "north", "GATE1", MORNING),
]
FILES = [
    ("b/9.jpg", "b", 9, MORNING, b"nine"),
    ("b/10.jpg", "b", 10, MORNING, b"ten"),
    ("b/10.png", "b", 10, MORNING, b""),
    ("c/1.jpg", "c", 1, MORNING, b"\x00\xff"),
    ("z/1.jpg", "z", 1, MORNING, b"orphan"),
]


@pytest.fixture
def delivery(spark):
    return make_df(spark, CAPTURES, REQUESTS), make_df(spark, CAPTURE_FILES, FILES)


def test_parse_lines_preserves_numeric_literals_verbatim(spark):
    values = [
        "1.50",
        "1e3",
        "30E12345",
        "-0",
        "12345678901234567890123",
        "true",
        '[1.50,{"a":"2.0","b":1E2}]',
    ]
    lines = [
        (f'{{"area": "\\"9.0\\\\", "plate": {value}, "location": "1.0"}}',)
        for value in values
    ]
    parsed_df = parse_lines(make_df(spark, "body string", lines), CLOCK)
    assert collect_sorted_rows(parsed_df, "plate", "area", "location") == [
        (value, '"9.0\\', "1.0") for value in sorted(values)
    ]


def test_parse_lines_strictly_validates_json_and_timestamps(spark):
    # All input lines, including the malformed ones, are synthetic test data.
    expected_ts = at("2015-08-31 08:00:00")
    expected = {
        '{"plate": "A\\u00c9", "received_at": "2015-08-31T01:00:00.9Z"}': (
            "accepted",
            "AÉ",
            expected_ts,
        ),
        ' {"received_at": "2015-08-31T03:00+02:00", "plate": 51} ': (
            "accepted",
            "51",
            expected_ts,
        ),
        '{"received_at": "2015-08-30T19:30:00-0530", "plate": [1]}': (
            "accepted",
            "[1]",
            expected_ts,
        ),
        '{"received_at": "20250113T101010Z"}': (
            "accepted",
            None,
            at("2025-01-13 17:10:10"),
        ),
        '{"received_at": "20150831T0800+07"}': ("accepted", None, expected_ts),
        '{"received_at": "20150231T080000Z"}': ("bad_time", None, None),
        '{"Plate": "A", "camera": {"plate": "B"}, "received_at": null}': (
            "accepted",
            None,
            CLOCK.now(),
        ),
        '{"plate": "A", "received_at": "2015-02-30T08:00:00Z"}': (
            "bad_time",
            None,
            None,
        ),
        '{"received_at": "2015-08-31T08:00:00"}': ("bad_time", None, None),
        '{"received_at": "2015-08-31"}': ("bad_time", None, None),
        '{"received_at": ""}': ("bad_time", None, None),
        '{"received_at": 1441000000}': ("bad_time", None, None),
    }
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        "[{}]",
        "{} x",
        "{}]",
        "{},{}",
        "{},0]",
        '{"plate": "A"',
        "{'plate': 1}",
    ]
    malformed += [
        '{"plate": 01}',
        '{"plate": 1.}',
        '{"plate": 1e}',
        '{"plate": 1-2}',
        "{1: 2}",
    ]
    expected |= dict.fromkeys(malformed, ("malformed", None, None))
    parsed_df = parse_lines(make_df(spark, "body string", zip(expected)), CLOCK)
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            parsed_df, "body", "outcome", "plate", "created_at"
        )
    } == expected


def test_read_uploads_reads_images_from_capture_directories(spark, tmp_path):
    for name, content in {
        "b/1.jpg": b"\xff\x00",
        "b/12.png": b"",
        "b/notes.txt": b"no upload",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    uploads_df = read_uploads(spark, str(tmp_path))
    assert collect_sorted_rows(uploads_df, "path", "capture_id", "seq", "content") == [
        ("b/1.jpg", "b", 1, b"\xff\x00"),
        ("b/12.png", "b", 12, b""),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_read_captures_supports_each_file_format(
    spark, tmp_path, delivery, file_format
):
    requests_dir = str(tmp_path / "requests")
    delivery[0].write.format(file_format).option("header", True).save(requests_dir)
    assert collect_sorted_rows(
        read_captures(spark, requests_dir, file_format)
    ) == collect_sorted_rows(delivery[0])


def test_cycle_resumes_with_correct_counts_after_failure_at_each_stage(
    warehouse, delivery, monkeypatch
):
    def run():
        return cycle.run_cycle(warehouse.spark, warehouse.root.uri, *delivery, CLOCK)

    def fail_stage(*args, **kwargs):
        raise InterruptedError

    for stage in (
        "ingest_captures",
        "load_new_sightings",
        "refresh_daily",
        "refresh_monthly",
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(cycle, stage, fail_stage)
            run()
    assert run().monthly is not None
    assert run() == (None, None, None)
    assert collect_sorted_rows(
        warehouse.read(LEDGER), "process_config_id", "status"
    ) == [(1, "SU"), (2, "SU"), (3, "SU")]
    for table in (DAILY, MONTHLY):
        assert collect_sorted_rows(warehouse.read(table), "plate_number", "counts") == [
            (None, 2),
            ("51A-12345", 1),
        ]
