"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, lit

from siltline.jobs import bronze, flat, inspection, quarantine
from siltline.operators.flatten import FlatLayout
from siltline.plans import all_plans
from siltline.session import build_session
from siltline.sources.avro_schemas import read_schema_file
from siltline.sources.landing import read_parquet_landing
from siltline.streaming.ingest import Failure, Ingest, drain_all, run_continuously
from siltline.streaming.settings import ingests_from_settings
from siltline.tables import catalog
from siltline.tables.spec import RETAINED_COMMITS
from siltline.tables.table import Table

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = build_session(
        f"siltline {args.name}",
        metastore_uri=args.metastore,
        storage_settings=dict(args.storage),
    )
    return args.command(spark, args) or 0


def ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stream the topics of a settings file into their tables."""
    ingests = _build_ingests(spark, args)
    if args.every:
        for event in run_continuously(spark, ingests, args.every):
            if isinstance(event, Failure):
                _print_json(name=event.name, outcome="failed")
                print(f"{event.name}: {event.error}", file=sys.stderr)
            else:
                _print_json(**event._asdict())
        return 0
    results = drain_all(spark, ingests)
    for name, _, counts, error in results:
        _print_json(name=name, outcome="failed" if error else "ok", **counts._asdict())
        if error:
            print(f"{name}: {error}", file=sys.stderr)
    return int(any(result.error for result in results))


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry the quarantined messages of stopped ingests under their present settings."""
    for ingest_job in _build_ingests(
        spark, args, **({"lenient": True} if args.lenient else {})
    ):
        _print_json(
            name=ingest_job.name,
            recovered=quarantine.replay(spark, ingest_job.load).count(),
        )


def load_parquet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert Parquet landing files of change envelopes into a bronze table."""
    _print_json(
        version=bronze.load_parquet_landing(
            spark, args.landing, args.table, args.path
        ).version
    )


def load_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep every change in JSON-lines landing files in a log table."""
    envelope_schema = read_schema_file(args.schema)
    _print_json(
        version=bronze.load_json_change_log(
            spark, args.landing, envelope_schema, args.path, args.table
        ).version
    )


def flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten a whole catalog table of JSON documents into a typed table."""
    _print_json(
        version=flat.flatten_table(
            spark, args.source, args.table, args.path, args.layout
        ).version
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a flat table up to date with what changed in its bronze table."""
    target = Table(spark, flat.flat_spec(args.path, args.table))
    _print_json(
        version=flat.refresh_flat(Table.open(spark, args.bronze), target, args.layout)
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a range of days of a bronze table from landed changes."""
    table = Table.open(spark, args.path, args.table)
    _print_json(
        version=bronze.backfill(
            table, read_parquet_landing(spark, args.landing), args.first, args.last
        )
    )


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the documents that landed changes delete from all days of a bronze table."""
    table = Table.open(spark, args.path, args.table)
    _print_json(
        version=bronze.purge_deleted(table, read_parquet_landing(spark, args.landing))
    )


def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or update a table's entry in the catalog."""
    changes = catalog.sync(Table.open(spark, args.path).snapshot(), args.table)
    _print_json(
        added=len(changes.added), moved=len(changes.moved), dropped=len(changes.dropped)
    )


def preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a table's schema and its newest rows."""
    table = Table.open(spark, args.path)
    sort_order = [desc(name) for name in table.spec.order_by] or [lit(True)]
    inspection.preview(table.read(), sort_order, args.rows).show(
        args.rows, truncate=False
    )


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that a bronze table of JSON text shows the same rows by its path and by its catalog name."""
    dfs_by_source = {
        "path": Table.open(spark, args.path).read(),
        "catalog": spark.table(args.table),
    }
    _print_json(
        agreeing_partitions=inspection.verify_reads(dfs_by_source).count()
        // len(dfs_by_source)
    )


def expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders and files of a table that its latest commits no longer use."""
    for path in Table.open(
        spark, args.path, keep_commits=args.keep_commits
    ).expired_paths():
        print(path)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job or report on a folder of captured feeds."""
    plan = all_plans()[args.plan]
    defaults = plan.__kwdefaults__ or {}
    if unknown_params := dict(args.set).keys() - defaults.keys():
        raise SystemExit(
            f"{args.plan} takes {sorted(defaults)}, not {sorted(unknown_params)}"
        )
    result_df = plan(
        spark,
        args.feeds,
        **{name: _parse_like_default(defaults[name], text) for name, text in args.set},
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _build_ingests(
    spark: SparkSession, args: argparse.Namespace, **overrides: Any
) -> list[Ingest]:
    tables = args.settings["tables"]
    if unknown_tables := set(args.only or ()) - tables.keys():
        raise SystemExit(f"the settings have no tables {sorted(unknown_tables)}")
    selected_tables = {name: tables[name] | overrides for name in args.only or tables}
    return ingests_from_settings(spark, args.settings | {"tables": selected_tables})


def _print_json(**values: Any) -> None:
    print(json.dumps(values), flush=True)


def _parse_like_default(default: Any, text: str) -> Any:
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def _toml(path: str) -> dict[str, Any]:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _layout(path: str) -> FlatLayout:
    return FlatLayout.from_settings(_toml(path))


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "settings": {
        "type": _toml,
        "help": "TOML file with [common] and [tables.NAME] settings",
    },
    "plan": {
        "choices": sorted(all_plans()),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
    "--only": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "these tables of the settings file, by default all",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running with a batch every INTERVAL, such as '2 minutes'",
    },
    "--lenient": {
        "action": "store_true",
        "help": "accept wrapped envelopes, missing times and plain ids",
    },
    "--landing": {
        "required": True,
        "help": "a landing area, or the folder of one of its days",
    },
    "--source": {"required": True, "help": "catalog name of the table of documents"},
    "--bronze": {"required": True, "help": "folder of the bronze table"},
    "--path": {"required": True, "help": "folder of the table"},
    "--table": {
        "required": True,
        "help": "catalog name of the table, as database.table",
    },
    "--schema": {
        "default": "document_envelope",
        "help": "Avro schema file of the envelopes",
    },
    "--layout": {
        "type": _layout,
        "default": flat.RELEASE_LAYOUT,
        "help": "TOML file of columns",
    },
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day, included",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last day, included",
    },
    "--rows": {"type": int, "default": 10, "help": "how many rows to show"},
    "--keep-commits": {
        "type": int,
        "default": RETAINED_COMMITS,
        "help": "how many commits must stay readable",
    },
    "--feeds": {"required": True, "help": "folder with the feeds as NAME.parquet"},
    "--set": {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "PARAMETER=VALUE",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}

_COMMANDS: dict[Command, tuple[str, ...]] = {
    ingest: ("settings", "--only", "--every"),
    replay: ("settings", "--only", "--lenient"),
    load_parquet: ("--landing", "--table", "--path"),
    load_json: ("--landing", "--table", "--path", "--schema"),
    flatten: ("--source", "--table", "--path", "--layout"),
    refresh: ("--bronze", "--table", "--path", "--layout"),
    backfill: ("--landing", "--table", "--path", "--first", "--last"),
    purge: ("--landing", "--table", "--path"),
    sync: ("--table", "--path"),
    preview: ("--path", "--rows"),
    verify: ("--table", "--path"),
    expired: ("--path", "--keep-commits"),
    run: ("plan", "--feeds", "--set", "--output", "--rows"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="siltline", description="Turn database change feeds into tables."
    )
    parser.add_argument(
        "--metastore", metavar="URI", help="register tables in this Hive metastore"
    )
    parser.add_argument(
        "--storage",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Hadoop file-system setting",
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
