from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platebook.schemas import FACTS, LONG, PLATES, STRING, Table, columns
from platebook.session import run_concurrently
from platebook.sources.folders import Folder
from platebook.sources.scratch import new_scratch_path, get_scratch_dir
from platebook.sources.versions import ConcurrentChangeError
from platebook.sources.warehouse import FOLDERS_PER_MERGE, Warehouse
from tests.support import make_df, get_executed_plan, collect_sorted_rows, append_rows

NOTES = Table("notes", columns(month=STRING, number=LONG), partition_by="month")


def files_in(folder) -> set[Path]:
    return set(Path(str(folder).removeprefix("file:")).rglob("*.parquet"))


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(FACTS).dtypes == make_df(warehouse.spark, FACTS, []).dtypes
    assert warehouse.read(FACTS).isEmpty()


def test_multi_table_writes_are_atomic(warehouse):
    with warehouse.change() as change:
        change.append(NOTES, make_df(warehouse.spark, NOTES, [("may", 1)]))
        change.append(PLATES, make_df(warehouse.spark, PLATES, [(1, "A")]))
        assert collect_sorted_rows(change.read(NOTES)) == [("may", 1)]
        assert warehouse.read(NOTES).isEmpty() and warehouse.read(PLATES).isEmpty()
    reopened = Warehouse(warehouse.spark, warehouse.root.uri)
    assert collect_sorted_rows(reopened.read(NOTES)) == [("may", 1)]
    assert collect_sorted_rows(reopened.read(PLATES)) == [(1, "A")]


def test_reads_use_snapshot_isolation(warehouse):
    append_rows(warehouse, NOTES, [("may", 1)])
    snapshot_df = warehouse.read(NOTES)
    with warehouse.change() as change:
        change.overwrite(NOTES, snapshot_df.withColumn("number", col("number") + 1))
    assert collect_sorted_rows(snapshot_df) == [("may", 1)]
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("may", 2)]


def test_failed_change_rolls_back_rows_and_files(warehouse):
    append_rows(warehouse, NOTES, [("may", 1)])
    files_before = files_in(warehouse.root.uri)
    with pytest.raises(KeyError), warehouse.change() as change:
        change.overwrite(NOTES, make_df(warehouse.spark, NOTES, [("may", 2)]))
        raise KeyError
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("may", 1)]
    assert files_in(warehouse.root.uri) == files_before


def test_delete_rewrites_only_folders_with_matching_rows(warehouse):
    append_rows(
        warehouse,
        NOTES,
        [("may", 1), ("a/b: 100%", 2), ("a/b: 100%", 3), (None, 2), (None, None)],
    )
    (untouched_file,) = warehouse.read(NOTES, ["may"]).inputFiles()
    with warehouse.change() as change:
        assert change.delete(NOTES, col("number") == 2) == 2
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (None, None),
        ("a/b: 100%", 3),
        ("may", 1),
    ]
    assert untouched_file in warehouse.read(NOTES).inputFiles()


def test_replace_partitions_clears_listed_partitions_without_new_rows(warehouse):
    append_rows(warehouse, NOTES, [("april", 1), ("a=b", 2), ("may", 3), (None, 4)])
    with warehouse.change() as change:
        change.replace_partitions(
            NOTES, ["april", "a=b"], make_df(warehouse.spark, NOTES, [("april", 9)])
        )
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (None, 4),
        ("april", 9),
        ("may", 3),
    ]


def test_read_can_select_null_partition(warehouse):
    append_rows(warehouse, NOTES, [("april", 1), ("may", 2), (None, 3)])
    assert collect_sorted_rows(warehouse.read(NOTES, [None, "may"])) == [
        (None, 3),
        ("may", 2),
    ]
    assert warehouse.read(NOTES, []).isEmpty()


def test_unpublished_returns_only_uncommitted_rows(warehouse):
    append_rows(warehouse, NOTES, [("may", 1)])
    with warehouse.change() as change:
        change.append(NOTES, make_df(warehouse.spark, NOTES, [("may", 2)]))
        assert collect_sorted_rows(change.unpublished(NOTES)) == [("may", 2)]
        change.publish()
        assert change.unpublished(NOTES).isEmpty()


def test_unused_folders_lists_exactly_the_unreferenced_folders(warehouse):
    append_rows(warehouse, NOTES, [("april", 1), ("may", 2)])
    append_rows(warehouse, PLATES, [(1, "A")])
    assert warehouse.unused_folders() == []
    with warehouse.change() as change:
        change.delete(NOTES, col("number") == 1)
        change.append(NOTES, make_df(warehouse.spark, NOTES, [("june", 3)]))
        change.overwrite(PLATES, make_df(warehouse.spark, PLATES, [(2, "B")]))
    unused_files = set().union(*map(files_in, warehouse.unused_folders()))
    active_file_names = {
        Path(uri).name
        for table in (NOTES, PLATES)
        for uri in warehouse.read(table).inputFiles()
    }
    assert len(unused_files) == 2
    assert {
        path.name for path in files_in(warehouse.root.uri) - unused_files
    } == active_file_names


def test_identity_value_is_not_reused_after_delete(warehouse):
    append_rows(warehouse, PLATES, [(1, "A"), (9, "B")])
    with warehouse.change() as change:
        change.delete(PLATES, col("plate_key") == 9)
    with warehouse.change() as change:
        assert change.highest(PLATES) == 9


def test_read_above_watermark_skips_older_files(warehouse):
    append_rows(warehouse, PLATES, [(1, "A"), (2, "B")])
    older_files = set(warehouse.read(PLATES).inputFiles())
    append_rows(warehouse, PLATES, [(3, "C"), (4, "D")])
    with warehouse.change() as change:
        assert collect_sorted_rows(change.read_above(PLATES, 3)) == [(4, "D")]
        assert older_files.isdisjoint(change.read_above(PLATES, 2).inputFiles())
        assert change.read_above(PLATES, None).count() == 4


def test_compaction_skips_large_folders(warehouse):
    append_rows(warehouse, NOTES, [("may", number * 7919) for number in range(20_000)])
    large_files = set(warehouse.read(NOTES).inputFiles())
    for number in range(3):
        append_rows(warehouse, NOTES, [("may", number)])
    with warehouse.change() as change:
        change.merge_parts(NOTES, small_bytes=10_000)
    files = set(warehouse.read(NOTES).inputFiles())
    assert large_files < files and len(files - large_files) == 1
    assert warehouse.read(NOTES).count() == 20_003


def test_accumulated_rows_are_aggregated_by_key_and_compacted(warehouse):
    totals_table = replace(
        NOTES,
        combine=lambda df: df.groupBy("month").agg(F.sum("number").alias("number")),
    )
    append_rows(warehouse, totals_table, [("april", 100), ("may", 100)])
    for _ in range(FOLDERS_PER_MERGE):
        with warehouse.change() as change:
            change.accumulate(
                totals_table, make_df(warehouse.spark, totals_table, [("may", 1)])
            )
    assert collect_sorted_rows(warehouse.read(totals_table)) == [
        ("april", 100),
        ("may", 100 + FOLDERS_PER_MERGE),
    ]
    assert len(warehouse.read(totals_table).inputFiles()) == 3
    assert "Exchange" not in get_executed_plan(warehouse.read(totals_table, ["april"]))


def test_compacted_folder_can_be_compacted_again(warehouse, monkeypatch):
    monkeypatch.setattr("platebook.sources.warehouse.FOLDERS_PER_MERGE", 2)
    totals_table = replace(
        NOTES,
        combine=lambda df: df.groupBy("month").agg(F.sum("number").alias("number")),
    )
    for _ in range(3):
        with warehouse.change() as change:
            change.accumulate(
                totals_table, make_df(warehouse.spark, totals_table, [("may", 1)])
            )
    assert collect_sorted_rows(warehouse.read(totals_table)) == [("may", 3)]
    assert len(warehouse.read(totals_table).inputFiles()) == 1


def test_reads_legacy_version_file_with_extra_field_per_folder(warehouse):
    append_rows(warehouse, NOTES, [("may", 1)])
    legacy_version = warehouse.versions.latest()
    legacy_version["parts"]["notes"][0].insert(4, 1)
    warehouse.versions.publish(warehouse.versions.latest(), legacy_version)
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("may", 1)]


def test_concurrent_overwrite_of_version_file_is_detected(warehouse, monkeypatch):
    monkeypatch.setattr(Folder, "read_text", lambda folder, name: "theirs")
    with pytest.raises(FileExistsError):
        warehouse.root.create_text("version", "ours")


def test_conflicting_concurrent_write_is_rejected(warehouse):
    with pytest.raises(ConcurrentChangeError), warehouse.change() as stale_change:
        stale_change.append(NOTES, make_df(warehouse.spark, NOTES, [("may", 1)]))
        append_rows(warehouse, NOTES, [("may", 2)])
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("may", 2)]


def test_non_conflicting_concurrent_writes_succeed(warehouse):
    def write_notes(key):
        for count in range(10):
            with warehouse.change() as change:
                change.notes[key] = count

    run_concurrently(warehouse.spark, write_notes, "abcd")
    assert warehouse.versions.latest()["notes"] == dict.fromkeys("abcd", 9)


def test_adopted_source_files_are_not_modified(spark, tmp_path):
    source_dir = tmp_path / "old tables"
    make_df(spark, NOTES, [("april", 1), ("may", 2)]).write.parquet(
        str(source_dir / "notes.parquet")
    )
    original_contents = {
        path: path.read_bytes() for path in files_in(source_dir) if path.is_file()
    }
    warehouse = Warehouse.adopt(spark, str(tmp_path / "new"), str(source_dir), [NOTES])
    with warehouse.change() as change:
        change.replace_partitions(NOTES, ["may"], make_df(spark, NOTES, [("may", 3)]))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("april", 1), ("may", 3)]
    assert original_contents == {
        path: path.read_bytes() for path in files_in(source_dir) if path.is_file()
    }
    with pytest.raises(FileExistsError):
        Warehouse.adopt(spark, str(tmp_path / "new"), str(source_dir), [NOTES])


def test_adopted_files_support_repeated_copy_on_write_and_compaction(spark, tmp_path):
    make_df(spark, NOTES, [("april", 1), ("may", 2), ("may", 3)]).coalesce(
        1
    ).write.parquet(f"{tmp_path}/notes.parquet")
    warehouse = Warehouse.adopt(
        spark, str(tmp_path / "ware house"), str(tmp_path), [NOTES]
    )
    for number in (1, 2):
        superseded_files = files_in(warehouse.root.uri)
        with warehouse.change() as change:
            assert change.delete(NOTES, col("number") == number) == 1
    assert {
        Path(uri.removeprefix("file:")) for uri in warehouse.unused_folders()
    } == superseded_files
    with warehouse.change() as change:
        change.merge_parts(NOTES)
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("may", 3)]
    assert len(warehouse.read(NOTES).inputFiles()) == 1


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
