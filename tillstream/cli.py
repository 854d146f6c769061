"""The command line: `python -m tillstream COMMAND`, or `spark-submit tillstream/__main__.py COMMAND`."""

import argparse
import inspect
import logging
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tillstream import schemas
from tillstream.config import Feeds, load_settings, with_overrides
from tillstream.errors import ConfigurationError, TillstreamError
from tillstream.functions.instants import in_date_range
from tillstream.lake import Lake
from tillstream.plans import repair
from tillstream.plans.compaction import TARGET_FILE_BYTES, compact
from tillstream.plans.dashboard import Dashboard
from tillstream.plans.end_to_end import run_all_layers
from tillstream.plans.replay import cold_replay, compare_gold
from tillstream.plans.saved_sql import list_bundled_reports, run_saved_sql
from tillstream.queries import catalog
from tillstream.queries.inputs import get_table_paths
from tillstream.queries.parameters import get_parameter_defaults, parse_arguments
from tillstream.session import build_session
from tillstream.sources import writers
from tillstream.sources.tables import read_date_range, read_table, require_table
from tillstream.streaming import bronze, gold, silver
from tillstream.streaming.flows import Flow, run_flows
from tillstream.streaming.monitors import MONITORS
from tillstream.streaming.progress import read_progress

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[Lake, Arguments], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _list_queries()
        return 0
    try:
        settings = with_overrides(
            load_settings(args.config), _parse_key_value_pairs(args.set, "--set")
        )
        logging.basicConfig(format="%(asctime)s %(levelname)-7s %(name)s  %(message)s")
        logging.getLogger(__package__).setLevel(settings.log_level.upper())
        lake = Lake.open(build_session(f"tillstream {args.name}"), settings)
        logger.info("running %s on %s with %s", args.name, lake.build, settings)
        args.command(lake, args)
    except TillstreamError as error:
        print(f"tillstream: {error}", file=sys.stderr)
        return 2
    return 0


def _bronze(lake: Lake, args: Arguments) -> None:
    """Stream the landing files, the topic or both into Bronze."""
    lake = lake.with_settings(feeds=Feeds.TOPIC) if args.topic else lake
    _stream(lake, bronze.flows(lake), lake.settings.bronze_trigger, args)


def _silver(lake: Lake, args: Arguments) -> None:
    """Stream Bronze into Silver and the quarantine."""
    _stream(lake, silver.flows(lake), lake.settings.trigger, args)


def _gold(lake: Lake, args: Arguments) -> None:
    """Stream Silver into the four Gold tables."""
    _stream(lake, [gold.flow(lake)], lake.settings.trigger, args)


def _monitor(lake: Lake, args: Arguments) -> None:
    """Run streaming monitors."""
    _stream(
        lake,
        [MONITORS[name](lake) for name in dict.fromkeys(args.monitors)],
        lake.settings.trigger,
        args,
    )


def _run(lake: Lake, args: Arguments) -> None:
    """Carry what has landed through Bronze, Silver and Gold, and stop."""
    run_all_layers(lake)


def _replay(lake: Lake, args: Arguments) -> None:
    """Rebuild Silver and Gold from Bronze in a new folder, and point readers there."""
    cold_replay(lake)


def _compare(lake: Lake, args: Arguments) -> None:
    """Compare the Gold tables of an earlier build with the current ones, after a replay."""
    _write_or_show(
        compare_gold(replace(lake, build=args.build or lake.settings.root), lake), args
    )


def _backfill(lake: Lake, args: Arguments) -> None:
    """Rebuild a range of Silver's dates from Bronze."""
    repair.backfill_silver(lake, args.first, args.last or args.first)


def _merge(lake: Lake, args: Arguments) -> None:
    """Add the new events of a Bronze table to Silver, however late they are."""
    if args.source:
        require_table(lake.spark, args.source, schemas.BRONZE, "The table to merge")
        rows = read_table(lake.spark, args.source, schemas.BRONZE)
    else:
        lake.require_bronze()
        rows = lake.read_bronze()
    repair.merge_into_silver(
        lake,
        (
            rows.where(in_date_range("_ingest_ts", args.since, date.max))
            if args.since
            else rows
        ),
    )


def _upsert(lake: Lake, args: Arguments) -> None:
    """Recompute a range of dates of the Gold tables from Silver, late rows included."""
    require_table(lake.spark, lake.silver, schemas.SILVER_CORE, "Silver")
    repair.upsert_gold(
        lake,
        read_date_range(lake.spark, lake.silver, schemas.SILVER, args.first, args.last),
    )


def _readmit(lake: Lake, args: Arguments) -> None:
    """Add the quarantined events that only misspell their channel to Silver, for good."""
    if args.preview:
        repair.readmit(lake.read_quarantine(), lake.read_silver(), args.preview)
    else:
        repair.readmit_into_silver(lake)


def _compact(lake: Lake, args: Arguments) -> None:
    """Copy Silver, or another date-partitioned table, into few large files."""
    compact(
        lake.spark,
        args.source or lake.silver,
        args.target,
        args.date_column,
        args.file_mb * 2**20,
    )


def _dashboard(lake: Lake, args: Arguments) -> None:
    """Print the dashboard's headline, trend and recent rows."""
    dashboard = Dashboard(lake)
    with _stop_on_signal() as stop:
        while True:
            for dataset in (dashboard.headline, dashboard.trend, dashboard.recent_rows):
                print(dataset.__name__)
                dataset().show(args.rows, truncate=False)
            if not args.watch or stop.wait(lake.settings.dashboard_refresh_ms / 1000):
                return


def _progress(lake: Lake, args: Arguments) -> None:
    """List the streams' batches, newest first: rows, throughput, watermark, state and late drops."""
    _write_or_show(
        read_progress(lake.spark, lake.progress).orderBy("started_at", ascending=False),
        args,
    )


def _sql(lake: Lake, args: Arguments) -> None:
    """Run a saved SQL file against the Gold tables."""
    _write_or_show(run_saved_sql(lake, args.report), args)


def _query(lake: Lake, args: Arguments) -> None:
    """Run a ready-made query on the lake, or on a folder of tables."""
    query = catalog()[args.query]
    arguments = parse_arguments(query, _parse_key_value_pairs(args.arg, "--arg"))
    _write_or_show(
        query(lake.spark, args.data_dir or get_table_paths(lake), **arguments), args
    )


def _list_queries() -> None:
    for name, query in catalog().items():
        print(f"{name}: {inspect.getdoc(query)}")
        for parameter, default in get_parameter_defaults(query).items():
            print(f"    --arg {parameter}=..., by default {default}")


def _stream(lake: Lake, flows: Sequence[Flow], trigger: str, args: Arguments) -> None:
    with _stop_on_signal() as stop:
        run_flows(lake, flows, None if args.once else trigger, stop)


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        writers.create(rows, args.output)
    else:
        rows.show(args.rows, truncate=False)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """An event that Ctrl-C or SIGTERM sets, so that a job can stop in good order."""
    stop = threading.Event()
    previous = {
        number: signal.signal(number, lambda *_: stop.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for number, handler in previous.items():
            signal.signal(number, handler)


def _parse_key_value_pairs(texts: Sequence[str], option: str) -> dict[str, str]:
    if malformed := [text for text in texts if "=" not in text]:
        raise ConfigurationError(f"{option} takes NAME=VALUE, not {malformed[0]}")
    return dict(text.split("=", 1) for text in texts)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Layered analytics for retail order events."
    )
    parser.add_argument("--config", metavar="FILE", help="a TOML file of settings")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override one setting",
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=list(parents), help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser

    streams, dates, prints, writes = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    streams.add_argument(
        "--once", action="store_true", help="stop when the present input is done"
    )
    dates.add_argument(
        "first", type=date.fromisoformat, help="the first date, as YYYY-MM-DD"
    )
    dates.add_argument(
        "last",
        type=date.fromisoformat,
        nargs="?",
        help="the last date; by default the first",
    )
    prints.add_argument("--rows", type=int, default=100, help="how many rows to print")
    writes.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to a new Parquet folder instead",
    )

    add(_bronze, streams).add_argument(
        "--topic", action="store_true", help="read only the topic"
    )
    add(_silver, streams)
    add(_gold, streams)
    add(_monitor, streams).add_argument("monitors", nargs="+", choices=MONITORS)
    add(_run)
    add(_replay)
    add(_compare, prints, writes).add_argument(
        "build", nargs="?", help="its folder; by default the root"
    )
    add(_backfill, dates)
    merge = add(_merge)
    merge.add_argument(
        "source", nargs="?", help="a table with Bronze's columns; by default Bronze"
    )
    merge.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="only rows ingested from this date on",
    )
    add(_upsert, dates)
    add(_readmit).add_argument(
        "--preview",
        metavar="FOLDER",
        help="only write them and the rest to a new folder",
    )
    compaction = add(_compact)
    compaction.add_argument("target", help="a new folder")
    compaction.add_argument("--source", help="the table; by default Silver")
    compaction.add_argument("--date-column", default="event_date")
    compaction.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="the size of a file",
    )
    add(_dashboard, prints).add_argument(
        "--watch", action="store_true", help="refresh until stopped"
    )
    add(_progress, prints, writes)
    add(_sql, prints, writes).add_argument(
        "report", help=f"a file, or one of: {', '.join(list_bundled_reports())}"
    )
    query = add(_query, prints, writes)
    query.add_argument(
        "query", choices=catalog(), metavar="QUERY", help="a name that `queries` lists"
    )
    query.add_argument(
        "--data-dir", help="a folder of <table>.parquet; by default the lake's tables"
    )
    query.add_argument(
        "--arg",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
