import json
import shutil
from pathlib import Path

import pytest

from platebook.cli import main
from platebook.functions.clock import Clock
from platebook.plans.images import IMAGES, RECEIPTS
from platebook.schemas import CALENDAR, CORE_TABLES, DAILY, RAW_LOGS
from platebook.sources.warehouse import Warehouse
from platebook.streaming.plates import LAST_SEEN
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([*map(str, args), "--now", "2025-01-12T12:00:00"])
        return capsys.readouterr().out

    return run_command


def test_query_defaults_to_current_time(spark, odd_snapshot, tmp_path):
    started_at = Clock().now()
    main(
        ["query", odd_snapshot, "image_file_name", "--output", str(tmp_path / "names")]
    )
    timestamps = {
        image[-18:-4]
        for (image,) in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "names")), "image"
        )
    }
    assert any(
        f"{started_at:%Y%m%d%H%M%S}" <= timestamp <= f"{Clock().now():%Y%m%d%H%M%S}"
        for timestamp in timestamps
    )


def test_adopted_tables_can_be_exported_imported_and_streamed(
    spark, tmp_path, odd_snapshot, run
):
    source_root = tmp_path / "first"
    target_root = tmp_path / "second"
    run("adopt", source_root, odd_snapshot)
    run("compact", source_root)
    run("export-dump", source_root, tmp_path / "dump")
    run("import-dump", target_root, tmp_path / "dump")
    source, target = (
        Warehouse(spark, str(root)) for root in (source_root, target_root)
    )
    assert collect_sorted_rows(target.read(RAW_LOGS)) == collect_sorted_rows(
        source.read(RAW_LOGS)
    )
    assert not any(
        odd_snapshot in file
        for table in CORE_TABLES
        for file in source.read(table).inputFiles()
    )
    assert "pending_rows" in run("status", target_root)

    target.read(RAW_LOGS).write.parquet(str(tmp_path / "inbox" / RAW_LOGS.name))
    run("stream", target_root, "last-seen", tmp_path / "inbox", "--files-per-batch", 1)
    assert ("51A-12345",) in collect_sorted_rows(target.read(LAST_SEEN), "plate")


def test_warehouse_works_without_paths_listed_as_unused(spark, tmp_path, run):
    root = tmp_path / "warehouse"
    copy_root = tmp_path / "copy"
    for end_date in ("2025-01-10", "2025-01-20"):
        run("calendar", root, "2025-01-01", end_date)
    run("compact", root, "--table", CALENDAR.name)
    unused_paths = {
        Path(line.removeprefix("file:")) for line in run("unused", root).split()
    }
    shutil.copytree(
        root,
        copy_root,
        ignore=lambda directory, names: [
            name for name in names if Path(directory, name) in unused_paths
        ],
    )
    assert len(unused_paths) == 4
    assert run("calendar", copy_root, "2025-01-01", "2025-01-31") == "Added 11 days.\n"
    assert Warehouse(spark, str(copy_root)).read(CALENDAR).count() == 31


def test_query_accepts_command_line_parameters(odd_snapshot, run):
    output = run(
        "query",
        odd_snapshot,
        "search_sightings",
        "--set",
        "pattern=77c-*6",
        "--set",
        "start=2024-04-15",
    )
    assert "77C-55556" in output
    assert "77C-55555" not in output and "2024-03" not in output


@pytest.mark.parametrize(
    "words", [["no_such_query"], ["daily_counts", "--set", "colour=red"]]
)
def test_rejects_unknown_query_or_parameter(tmp_path, run, words):
    with pytest.raises(SystemExit):
        run("query", tmp_path, *words)


def test_rejects_nonexistent_warehouse_path(tmp_path, run):
    with pytest.raises(SystemExit, match="holds no warehouse"):
        run("load", tmp_path / "wharehouse")
