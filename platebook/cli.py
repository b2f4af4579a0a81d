"""Run one job on a warehouse directory. Every command is safe to rerun, so any scheduler can call it."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from platebook.functions.clock import DEFAULT_ZONE, Clock
from platebook.functions.dates import FISCAL_OFFSET_MONTHS
from platebook.operators.days import DateWindow
from platebook.operators.dimensions import DIMENSIONS
from platebook.operators.facts import filter_active
from platebook.plans import (
    cycle,
    days,
    erasure,
    images,
    ingest,
    load,
    maintenance,
    periods,
    recovery,
    refresh,
    repairs,
    sketches,
    transfer,
)
from platebook.queries.catalog import all_queries
from platebook.reports.runs import next_load
from platebook.schemas import (
    CAPTURE_FILES,
    CAPTURES,
    CORE_TABLES,
    DAILY,
    FACTS,
    LEDGER,
    MONTHLY,
    RAW_LOGS,
)
from platebook.session import build_session
from platebook.sources import dumps, spool
from platebook.sources.database import Database
from platebook.sources.warehouse import Warehouse
from platebook.streaming import counts
from platebook.streaming.batches import read_parquet_stream
from platebook.streaming.ingest import (
    ATTACHMENTS,
    LAST_FILES,
    stream_attachments,
    stream_requests,
)
from platebook.streaming.load import stream_sightings
from platebook.streaming.plates import (
    LAST_SEEN,
    VISITS,
    stream_last_seen,
    stream_visits,
)

Handler = Callable[[Warehouse, argparse.Namespace], object]

_COMMANDS: dict[str, tuple[Handler, dict[str, dict]]] = {}

# All other commands require an existing warehouse, so that a mistyped path is not mistaken for "no new data".
_BOOTSTRAP_COMMANDS = "adopt migrate cycle calendar ingest ingest-lines import-dump import-database stream query".split()

_DATE_ARG = {"type": date.fromisoformat}
_KEY_VALUE_ARG = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
_REFRESH_ARGS = {
    "--as-of": _DATE_ARG | {"help": "the day to refresh for (default: today)"},
    "--force": {
        "action": "store_true",
        "help": "refresh even if the window looks unchanged",
    },
}
_INPUT_ARGS = {
    "--format": {"default": "parquet", "choices": ["parquet", "orc", "json", "csv"]},
    "--uploads": {"help": "a folder of <capture_id>/<seq>.<ext> files"},
}
_DATABASE_ARGS = {
    "url": {"help": "a JDBC URL"},
    "--options": {
        "type": Path,
        "help": "a JSON file of JDBC options, such as user and password",
    },
}

# Parsers for query parameters, keyed by the type of the parameter's default. A date window is "first,last".
_PARSERS = {
    str: str,
    tuple: lambda text: tuple(text.split(",")),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    DateWindow: lambda text: DateWindow(*map(date.fromisoformat, text.split(","))),
}

_DIMENSIONS = {dimension.source: dimension for dimension in DIMENSIONS}

_LINE_TABLES = (ingest.LINE_RECEIPTS, ingest.QUARANTINE, ingest.SPOOL_FILES)
_INGEST_TABLES = (images.RECEIPTS, images.IMAGES, images.PENDING_FILES, *_LINE_TABLES)
_REMOVAL_TABLES = (
    maintenance.RELEASED_IMAGES,
    periods.EXPIRED_COUNTS,
    erasure.ERASED_IMAGES,
)
_DERIVED_TABLES = (transfer.WIDE_FACTS, sketches.PLATE_SKETCHES, *_REMOVAL_TABLES)
_STREAMED_TABLES = (
    ATTACHMENTS,
    LAST_FILES,
    counts.DEFERRED_FACTS,
    counts.LOCATION_VOLUME,
    LAST_SEEN,
    VISITS,
)
_TABLES = {
    table.name: table
    for table in CORE_TABLES + _INGEST_TABLES + _DERIVED_TABLES + _STREAMED_TABLES
}

# Streaming jobs and their source tables.
_STREAMS = {
    "requests": (stream_requests, [CAPTURES]),
    "attachments": (stream_attachments, [CAPTURES, CAPTURE_FILES]),
    "sightings": (stream_sightings, [RAW_LOGS]),
    "sightings-and-summaries": (
        partial(stream_sightings, with_counts=True),
        [RAW_LOGS],
    ),
    "summaries": (counts.stream_summaries, [FACTS]),
    "recent-days": (counts.stream_recent_days, [FACTS]),
    "volume": (counts.stream_volume, [RAW_LOGS]),
    "last-seen": (stream_last_seen, [RAW_LOGS]),
    "visits": (stream_visits, [RAW_LOGS]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the selected job and output the result."""
    args = _build_parser().parse_args(argv)
    args.clock = Clock(args.now, args.zone)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("platebook").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(args.master, _parse_assignments(args.conf)), args.warehouse
    )
    if args.command not in _BOOTSTRAP_COMMANDS and not warehouse.exists():
        raise SystemExit(f"{args.warehouse} holds no warehouse.")
    result = args.handler(warehouse, args)
    if not isinstance(result, DataFrame):
        print("Done." if result is None else result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platebook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("warehouse", help="the warehouse folder")
        for flag, settings in arguments.items():
            subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--zone", default=DEFAULT_ZONE, help="the time zone of the cameras"
        )
        subparser.add_argument(
            "--now", type=datetime.fromisoformat, help="run as of this local time"
        )
        subparser.add_argument(
            "--output", help="write a resulting table to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        subparser.add_argument("--conf", **_KEY_VALUE_ARG, help="a Spark setting")
    return parser


def _command(
    name: str, arguments: dict[str, dict] | None = None
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments or {})
        return handler

    return register


@_command("adopt", {"source": {"help": "a folder of <table>.parquet"}})
def _adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create a warehouse from existing Parquet tables."""
    Warehouse.adopt(warehouse.spark, warehouse.root.uri, args.source)


@_command("migrate", _DATABASE_ARGS)
def _migrate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create a warehouse from the tables of a relational database."""
    transfer.migrate_from_database(warehouse, _database_from_args(args))


@_command(
    "cycle", {"captures": {"nargs": "?", "help": "request records"}} | _INPUT_ARGS
)
def _cycle(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Recover, extend the calendar, ingest, load and refresh."""
    runs = cycle.run_cycle(
        warehouse.spark, warehouse.root.uri, *_read_inputs(warehouse, args), args.clock
    )
    return "\n".join(str(run) for run in runs if run) or "Nothing to do."


@_command(
    "maintain",
    {"begin": _DATE_ARG, "end": _DATE_ARG, "cutoff": {"type": datetime.fromisoformat}},
)
def _maintain(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fill calendar gaps, repair, recompute summaries, expire facts before a cutoff and purge."""
    cycle.run_maintenance(
        warehouse.spark,
        warehouse.root.uri,
        args.begin,
        args.end,
        args.cutoff,
        args.clock,
    )


@_command(
    "calendar",
    {
        "begin": _DATE_ARG,
        "end": _DATE_ARG,
        "--fiscal-offset": {"type": int, "default": FISCAL_OFFSET_MONTHS},
    },
)
def _calendar(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Add the missing dates in a range to the calendar."""
    return f"Added {days.extend_calendar(warehouse, args.begin, args.end, args.fiscal_offset)} days."


@_command("ingest", {"captures": {"help": "request records"}} | _INPUT_ARGS)
def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append camera requests to the raw log and store their images."""
    ingest.ingest_captures(warehouse, *_read_inputs(warehouse, args), args.clock)


@_command("ingest-lines", {"path": {"help": "JSON-lines files"}})
def _ingest_lines(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append JSON lines to the raw log and quarantine malformed records."""
    ingest.ingest_lines(
        warehouse, spool.read_lines(warehouse.spark, args.path), args.clock
    )


@_command("import-dump", {"path": {"help": "CSV files"}})
def _import_dump(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append a CSV dump to the raw log."""
    transfer.import_dump(warehouse, args.path)


@_command("export-dump", {"path": {"help": "a new folder"}})
def _export_dump(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the raw log as a CSV dump."""
    dumps.write_dump(warehouse.read(RAW_LOGS), args.path)


@_command("import-database", _DATABASE_ARGS | {"--table": {"default": RAW_LOGS.name}})
def _import_database(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append the new rows of a relational table to the raw log."""
    transfer.import_from_database(warehouse, _database_from_args(args), args.table)


@_command(
    "export-database",
    _DATABASE_ARGS
    | {"--daily": {"default": DAILY.name}, "--monthly": {"default": MONTHLY.name}},
)
def _export_database(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite two relational tables with the published daily and monthly summaries."""
    transfer.export_summaries(
        warehouse, _database_from_args(args), args.daily, args.monthly
    )


@_command("load")
def _load(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Load new raw rows into the star schema."""
    return load.load_new_sightings(warehouse, args.clock) or "No new sightings."


@_command(
    "refresh-daily",
    {"start": _DATE_ARG | {"nargs": "?"}, "end": _DATE_ARG | {"nargs": "?"}}
    | _REFRESH_ARGS,
)
def _refresh_daily(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Refresh the daily summary for a date range (default: the last three days)."""
    options = {"as_of": args.as_of, "clock": args.clock, "force": args.force}
    return (
        refresh.refresh_daily(warehouse, args.start, args.end, **options)
        or "Nothing to refresh."
    )


@_command("refresh-monthly", _REFRESH_ARGS)
def _refresh_monthly(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Refresh the monthly summary for the current and previous months."""
    options = {"as_of": args.as_of, "clock": args.clock, "force": args.force}
    return refresh.refresh_monthly(warehouse, **options) or "Nothing to refresh."


@_command("rebuild-daily")
def _rebuild_daily(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Rebuild the daily summary for every day that has facts."""
    return refresh.rebuild_daily(warehouse, args.clock) or "Nothing to refresh."


@_command("rebuild-monthly")
def _rebuild_monthly(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Rebuild the monthly summary for every month that has facts."""
    return refresh.rebuild_monthly(warehouse, args.clock) or "Nothing to refresh."


@_command("restate-days")
def _restate_days(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Recompute the daily summaries affected by late-arriving facts."""
    return refresh.restate_late_days(warehouse, args.clock)


@_command("restate-months")
def _restate_months(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Recompute the monthly summaries affected by late-arriving facts."""
    return refresh.restate_late_months(warehouse, args.clock)


@_command("count-deferred")
def _count_deferred(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Aggregate the facts deferred by the recent-days stream."""
    return counts.count_deferred_facts(warehouse, args.clock) or "No deferred facts."


@_command(
    "publish-wide", {"months": {"nargs": "*", "help": "such as 2024-08; default: all"}}
)
def _publish_wide_facts(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the wide, denormalized fact table."""
    transfer.publish_wide_facts(warehouse, args.months or None)


@_command(
    "sketch",
    {
        "--days": {
            "type": _PARSERS[DateWindow],
            "metavar": "FIRST,LAST",
            "help": "default: all",
        }
    },
)
def _rebuild_sketches(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the daily sketches of distinct plates."""
    sketches.refresh_sketches(warehouse, args.days)


@_command("recover")
def _recover(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Roll back failed or incomplete runs."""
    return recovery.recover(warehouse, args.clock)


@_command("merge", {"dimension": {"choices": list(_DIMENSIONS)}})
def _merge(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Deduplicate a dimension by merging members with the same value."""
    return repairs.merge_duplicates(warehouse, _DIMENSIONS[args.dimension])


@_command("repair")
def _repair(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Reload raw rows whose fact is missing, duplicated or modified."""
    return repairs.repair_facts(warehouse, args.clock)


@_command("rekey", {"begin": _DATE_ARG, "end": _DATE_ARG})
def _rekey(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Fill calendar gaps in a date range and backfill missing date keys in the fact table."""
    return repairs.rekey_undated_facts(warehouse, args.begin, args.end)


@_command(
    "compact",
    {
        "--table": {
            "action": "append",
            "choices": list(_TABLES),
            "help": "default: all tables",
        }
    },
)
def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact small files."""
    for name in args.table or _TABLES:
        if name == FACTS.name:
            maintenance.compact_facts(warehouse)
        else:
            maintenance.compact(warehouse, _TABLES[name])


@_command("expire", {"cutoff": {"type": datetime.fromisoformat}})
def _expire(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Delete the facts captured before a cutoff."""
    return maintenance.expire_facts(warehouse, args.cutoff)


@_command("purge")
def _purge(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Delete raw rows that have been successfully loaded into the fact table."""
    return f"Purged {maintenance.purge_raw_log(warehouse)} raw rows."


@_command("erase", {"plates": {"help": "a text file with a plate on each line"}})
def _erase(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Erase the given plates and their images from all tables."""
    return erasure.erase_plates(
        warehouse, warehouse.spark.read.text(args.plates).filter("trim(value) <> ''")
    )


@_command(
    "pictures",
    {"condition": {"help": 'Spark SQL over the facts, such as "log_id = 7"'}},
)
def _fetch_images(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Fetch the sightings that match a condition, with their stored images."""
    return images.with_images(
        warehouse, filter_active(warehouse.read(FACTS)).filter(args.condition)
    )


@_command("unused")
def _list_unused_paths(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """List the directories and version files no longer referenced by any table."""
    return "\n".join(warehouse.unused_folders() + warehouse.versions.superseded())


@_command("status")
def _status(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show what the next load would process."""
    return next_load(*(warehouse.read(table) for table in (RAW_LOGS, LEDGER, FACTS)))


@_command(
    "stream",
    {
        "job": {"choices": list(_STREAMS)},
        "inbox": {
            "help": "the folder in whose <table>/ subfolders Parquet files arrive"
        },
        "--every": {
            "help": 'keep running at this interval, such as "1 minute"; default: stop when caught up'
        },
        "--files-per-batch": {
            "type": int,
            "help": "work off a backlog in batches of this many files",
        },
    },
)
def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job."""
    job, tables = _STREAMS[args.job]
    inputs = (
        read_parquet_stream(
            warehouse.spark, f"{args.inbox}/{table.name}", table, args.files_per_batch
        )
        for table in tables
    )
    options = (
        {"clock": args.clock} if "clock" in inspect.signature(job).parameters else {}
    )
    job(warehouse, *inputs, every=args.every, **options).awaitTermination()


@_command(
    "sql", {"statement": {"help": "a Spark SQL query over the warehouse's tables"}}
)
def _sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Query the tables with SQL."""
    warehouse.create_views(_TABLES.values())
    return warehouse.spark.sql(args.statement)


@_command(
    "query",
    {
        "name": {
            "choices": list(all_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "--set": _KEY_VALUE_ARG | {"help": "a parameter of the query"},
    },
)
def _query(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a named, read-only query on a warehouse or a directory of Parquet tables."""
    query = all_queries()[args.name]
    parameters = inspect.signature(query).parameters
    param_parsers = {
        name: parse
        for name, param in parameters.items()
        if (parse := _PARSERS.get(type(param.default)))
    }
    options = {"clock": args.clock} if "clock" in parameters else {}
    for name, raw_value in _parse_assignments(args.set).items():
        if name not in param_parsers:
            raise SystemExit(
                f"{args.name} has no parameter {name!r}. It takes: {', '.join(param_parsers) or 'none'}."
            )
        options[name] = param_parsers[name](raw_value)
    return query(warehouse.spark, warehouse.root.uri, **options)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    if malformed := [text for text in assignments if "=" not in text]:
        raise SystemExit(f"Expected NAME=VALUE, not {malformed[0]!r}.")
    return dict(text.split("=", 1) for text in assignments)


def _read_inputs(
    warehouse: Warehouse, args: argparse.Namespace
) -> tuple[DataFrame | None, DataFrame | None]:
    return (
        (
            spool.read_captures(warehouse.spark, args.captures, args.format)
            if args.captures
            else None
        ),
        spool.read_uploads(warehouse.spark, args.uploads) if args.uploads else None,
    )


def _database_from_args(args: argparse.Namespace) -> Database:
    return Database(
        args.url, json.loads(args.options.read_text()) if args.options else {}
    )
