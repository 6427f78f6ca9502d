"""Load retail sales into a star schema, keep it up to date and report on it.

Specify a warehouse as a folder, catalog:NAMESPACE or a jdbc: URL.
Specify a message log as a folder or kafka://SERVERS/TOPIC.
"""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import ConfigurationError, TillstarError
from tillstar.jobs import JOBS, JOBS_BY_TOPIC, STREAM_JOBS, get_doc_summary
from tillstar.model.star import STAR_TABLES
from tillstar.model.table import Table
from tillstar.plans.ad_hoc import run_sql
from tillstar.plans.loads.intake import PUBLISHED_FILES
from tillstar.plans.loads.publishing import publish_exports
from tillstar.plans.loads.rollback import withdraw_file
from tillstar.plans.loads.staging import stage_exports, stage_table
from tillstar.plans.loads.star import (
    STAGING_FEED,
    load_new_rows,
    load_star_strictly,
    read_staging,
)
from tillstar.plans.loads.syncing import sync_staging
from tillstar.plans.quality.star_audits import assert_key_constraints, count_rows
from tillstar.plans.reports.refresh import control_totals, refresh_marts
from tillstar.session import build_session
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.messages import FolderLog, MessageLog
from tillstar.sources.topics import KafkaLog
from tillstar.sources.warehouse import ParquetWarehouse, Warehouse
from tillstar.streaming.redrive import redrive
from tillstar.streaming.runner import MESSAGE_FEED, Stream
from tillstar.streaming.sinks import REDRIVES, read_feed_rows
from tillstar.streaming.star import reset_star_schema


class Places:
    """Opens the warehouses and message logs for a command. Spark starts on first use."""

    def __init__(
        self, settings: Mapping[str, str], connections_file: Path | None
    ) -> None:
        self._settings = settings
        self._options = (
            json.loads(connections_file.read_text()) if connections_file else {}
        )

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(settings=self._settings)

    def warehouse(self, name: str) -> Warehouse:
        return open_warehouse(self.spark, name, self._options.get(name))

    def location(self, name: str) -> Location:
        """Resolve a location, keeping folders as paths since some jobs also use non-table files."""
        warehouse = self.warehouse(name)
        return name if isinstance(warehouse, ParquetWarehouse) else warehouse

    def log(self, name: str, files_per_batch: int | None = None) -> MessageLog:
        if not name.startswith("kafka://"):
            return FolderLog(self.spark, name, files_per_batch=files_per_batch)
        servers, _, topic = name.removeprefix("kafka://").partition("/")
        if not topic:
            raise ConfigurationError(f"{name} names no topic")
        return KafkaLog(self.spark, servers, topic, self._options.get(name))


def _show(df: DataFrame, num_rows: int = 50) -> None:
    df.show(num_rows, truncate=False)


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df, args.rows)


def _stage(places: Places, args: Namespace) -> None:
    """Append a folder's new CSV exports to the staging table."""
    stage_exports(args.folder, places.warehouse(args.target), args.abort, args.pattern)


def _stage_table(places: Places, args: Namespace) -> None:
    """Append an external table with the 50 record fields to the staging table."""
    source = places.warehouse(args.source)
    columns = {
        field.name: field.dataType
        for field in source.stored_schema(Table(args.table, {}))
    }
    stage_table(
        source.read(Table(args.table, columns)),
        args.table,
        places.warehouse(args.target),
    )


def _sync(places: Places, args: Namespace) -> None:
    """Incrementally stage new rows from an external table with the 50 record fields."""
    source = places.warehouse(args.source)
    target = places.warehouse(args.target)
    synced_df = sync_staging(places.spark, source, target, args.table)
    _show(synced_df.groupBy("pull_no").count().orderBy("pull_no", ascending=False))


def _withdraw(places: Places, args: Namespace) -> None:
    """Roll back a file that was loaded into the star schema by mistake."""
    staging_df = read_staging(places.spark, places.warehouse(args.source))
    withdraw_file(star := places.warehouse(args.star), staging_df, args.file, args.feed)
    _show(count_rows(star))


def _redrive(places: Places, args: Namespace) -> None:
    """Load quarantined messages that become valid sales after truncating oversized values."""
    redrive(star := places.warehouse(args.star), args.feed)
    _show(read_feed_rows(star, REDRIVES, args.feed).groupBy("recovered").count())


def _load(places: Places, args: Namespace) -> None:
    """Load staged sales into the fact and dimension tables."""
    if args.abort and not args.strict:
        raise ConfigurationError("--abort applies to a --strict load only")
    staging_df = read_staging(places.spark, places.warehouse(args.source))
    star = places.warehouse(args.star)
    if args.strict:
        load_star_strictly(staging_df, star, args.feed, args.abort)
    else:
        load_new_rows(staging_df, star, args.feed)
    _show(count_rows(star))


def _marts(places: Places, args: Namespace) -> None:
    """Rebuild the eleven report marts from the star schema."""
    marts = places.warehouse(args.target)
    refresh_marts(places.warehouse(args.star), marts)
    _show(control_totals(marts))


def _audit(places: Places, args: Namespace) -> None:
    """Validate key uniqueness and referential integrity in the star schema."""
    assert_key_constraints(places.warehouse(args.star))
    print("all keys hold")


def _copy(places: Places, args: Namespace) -> None:
    """Copy the star schema tables to another warehouse, skipping existing rows."""
    star = places.warehouse(args.star)
    target = places.warehouse(args.target)
    star.require(*STAR_TABLES)
    target.copy_from(star, *STAR_TABLES)
    _show(count_rows(target))


def _reset(places: Places, args: Namespace) -> None:
    """Empty the star and the stream's tables. Start the stream with a new checkpoint afterwards."""
    reset_star_schema(places.warehouse(args.star))


def _publish(places: Places, args: Namespace) -> None:
    """Publish each record of a folder's new CSV exports as a JSON message."""
    ledger = places.warehouse(args.ledger)
    sent_count = publish_exports(
        args.folder, places.log(args.log), ledger, args.pattern
    )
    _show(ledger.read(PUBLISHED_FILES).orderBy("last_position", ascending=False))
    print(f"{sent_count} messages sent")


def _peek(places: Places, args: Namespace) -> None:
    """Show the first messages of a log."""
    _show(places.log(args.log).read().orderBy("msg_offset"), args.rows)


def _stream(places: Places, args: Namespace) -> None:
    """Run a streaming job until it has caught up with the log, or indefinitely with --every."""
    log = places.log(args.log, args.files_per_batch)
    stream = Stream(log, places.warehouse(args.target), args.checkpoint, args.feed)
    stream.run(STREAM_JOBS[args.keep], args.every)


def _run(places: Places, args: Namespace) -> None:
    """Run a job by name and show or save its result."""
    if args.job not in JOBS:
        raise ConfigurationError(
            f"there is no job {args.job}; `tillstar jobs` lists them"
        )
    job = JOBS[args.job]
    cli_options = {
        name: getattr(args, name) for name in ("checkpoint", "feed", "pattern")
    }
    cli_options["target"] = args.target and places.location(args.target)
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise ConfigurationError(f"{args.job} takes no --{unsupported[0]}")
    _show_or_save(job(places.spark, places.location(args.source), **job_kwargs), args)


def _sql(places: Places, args: Namespace) -> None:
    """Run a SQL query that references the warehouse's tables by name."""
    _show_or_save(run_sql(places.warehouse(args.warehouse), args.query), args)


def _jobs(places: Places, args: Namespace) -> None:
    """List the jobs available to `run`."""
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:30}{get_doc_summary(job)}")


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillstar", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--connections",
        type=Path,
        help="JSON file with options, such as passwords, per name",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=get_doc_summary(handler), description=get_doc_summary(handler)
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    feed_help = "a name for this source of sales, under which they are loaded once"
    stage = add_command("stage", _stage, "folder", "target")
    stage.add_argument(
        "--abort", action="store_true", help="stop at the first malformed file"
    )
    add_command("stage-table", _stage_table, "source", "table", "target")
    add_command("sync", _sync, "source", "table", "target")
    load = add_command("load", _load, "source", "star")
    load.add_argument(
        "--strict", action="store_true", help="quarantine rows with a bad value"
    )
    load.add_argument(
        "--abort", action="store_true", help="fail instead of quarantining"
    )
    for subparser in (
        load,
        add_command("withdraw", _withdraw, "source", "star", "file"),
    ):
        subparser.add_argument("--feed", default=STAGING_FEED, help=feed_help)
    add_command("marts", _marts, "star", "target")
    add_command("audit", _audit, "star")
    add_command("copy", _copy, "star", "target")
    add_command("reset", _reset, "star")
    publish = add_command("publish", _publish, "folder", "log", "ledger")
    add_command("peek", _peek, "log").add_argument(
        "--rows", type=int, default=5, help="how many to show"
    )
    stream = add_command("stream", _stream, "log", "target", "checkpoint")
    stream.add_argument(
        "--keep", choices=STREAM_JOBS, default="star", help="what to keep current"
    )
    stream.add_argument("--every", metavar="INTERVAL", help="such as '30 seconds'")
    for subparser in (stream, add_command("redrive", _redrive, "star")):
        subparser.add_argument("--feed", default=MESSAGE_FEED, help=feed_help)
    stream.add_argument(
        "--files-per-batch", type=int, help="work off a folder's backlog in parts"
    )
    run = add_command("run", _run, "job", "source")
    run.add_argument(
        "--target", help="where the job keeps its tables; scratch space by default"
    )
    run.add_argument(
        "--checkpoint", help="a folder from which a stream job can be resumed"
    )
    run.add_argument("--feed", help=feed_help)
    for subparser in (stage, publish, run):
        subparser.add_argument(
            "--pattern", help="a wildcard that chooses among the folder's files"
        )
    for subparser in (run, add_command("sql", _sql, "warehouse", "query")):
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )
        subparser.add_argument(
            "--output", help="save the whole result in this new Parquet folder"
        )
    add_command("jobs", _jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        args.command(Places(dict(args.conf or ()), args.connections), args)
    except TillstarError as error:
        print(f"tillstar: {error}", file=sys.stderr)
        return 1
    return 0
