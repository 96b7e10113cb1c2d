"""Command-line interface: ``python -m lettermend replay|stream|query ...``."""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import SparkSession

from lettermend.plans.replay import replay
from lettermend.queries import get_queries
from lettermend.session import build_session
from lettermend.settings import (
    Settings,
    SettingsError,
    read_environment_settings,
    parse_settings_file,
)
from lettermend.sources import layouts
from lettermend.sources.files import HadoopFileSystem
from lettermend.sources.warehouse import Warehouse
from lettermend.streaming.batches import arrivals
from lettermend.streaming.replay import start_replay_stream

# Distinct exit codes let a scheduler tell a run with failed letters from one that never started.
EXIT_BAD_SETTINGS = 1
EXIT_FAILED_LETTERS = 2


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        self.exit(EXIT_BAD_SETTINGS, f"{self.prog}: {message}\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Settings are validated before any table is read."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(args.log_level)
    if args.command == "query":
        return _run_query(args)
    try:
        settings = _settings(args)
    except (SettingsError, OSError) as error:
        parser.error(str(error))
    if args.command == "stream" and settings.dry_run:
        parser.error("a stream cannot be a dry run")
    if not (args.state or settings.dry_run):
        parser.error("--state is required unless this is a dry run")

    spark = _get_spark_session()
    warehouse = Warehouse(spark, settings, args.tables, args.state)
    if args.command == "stream":
        letters_df = arrivals(spark, args.arrivals, layouts.LETTERS_SCHEMA)
        start_replay_stream(
            letters_df, warehouse, interval=args.interval
        ).awaitTermination()
        return 0
    counters = replay(warehouse).counters
    print(json.dumps(counters))
    return EXIT_FAILED_LETTERS if counters["failed"] else 0


def _run_query(args: argparse.Namespace) -> int:
    result_df = get_queries()[args.name](_get_spark_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="lettermend", description="Repair and replay dead letters.")
    commands = parser.add_subparsers(dest="command", required=True)
    batch = commands.add_parser(
        "replay", help="replay the due letters once", allow_abbrev=False
    )
    stream = commands.add_parser(
        "stream", help="replay letters as they arrive", allow_abbrev=False
    )
    stream.add_argument(
        "--arrivals", required=True, help="folder in which letter files land"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every, say, "1 minute"'
    )
    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name", choices=get_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument(
        "--output", help="new folder for the result; by default its top is shown"
    )
    for command in (batch, stream, query):
        command.add_argument(
            "--tables", required=True, help="folder of the Parquet tables"
        )
        command.add_argument(
            "--log-level", default="INFO", choices=("INFO", "WARNING", "ERROR")
        )
    for command in (batch, stream):
        command.add_argument(
            "--state", help="folder for everything that the job writes"
        )
        command.add_argument("--settings", help="JSON or YAML settings file")
        overrides = command.add_argument_group(
            "settings, which override file and environment"
        )
        for setting in fields(Settings):
            flag_kwargs = (
                {"nargs": "?", "const": "true"} if setting.type is bool else {}
            )
            overrides.add_argument(f"--{setting.name.replace('_', '-')}", **flag_kwargs)
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    path = args.settings
    file_settings = parse_settings_file(path, _read_text(path)) if path else {}
    cli_settings = {
        setting.name: getattr(args, setting.name) for setting in fields(Settings)
    }
    return Settings.load(
        file_settings, read_environment_settings(os.environ), cli_settings
    )


def _read_text(path: str) -> str:
    """Read a text file from a local path or any file system accessible to the cluster."""
    return (
        HadoopFileSystem(_get_spark_session(), path).read_text(path)
        if "://" in path
        else Path(path).read_text()
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
