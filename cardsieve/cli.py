"""Command-line interface for the warehouse jobs: `python -m cardsieve COMMAND --warehouse PATH ...`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardsieve.analytics.drift import compute_feed_drift
from cardsieve.operators.rules import DEFAULT_THRESHOLDS, RuleThresholds
from cardsieve.period import Period
from cardsieve.plans import maintenance, reporting
from cardsieve.plans.backlog import catch_up
from cardsieve.plans.bootstrap import bootstrap
from cardsieve.plans.daily import run_daily
from cardsieve.plans.ingest import get_failed_files, ingest
from cardsieve.plans.upkeep import run_maintenance
from cardsieve.queries.catalog import get_all_queries
from cardsieve.schemas import TERMINALS_FEED, TRANSACTIONS_FEED
from cardsieve.session import build_session
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.landing import Landing
from cardsieve.sources.tables import TRANSACTIONS, Table
from cardsieve.sources.warehouse import Warehouse
from cardsieve.storage import Location
from cardsieve.streaming.loads import landing_transactions_stream

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    spark = spark or build_session()
    if "landing" in options and not Location(spark, options.landing).exists():
        parser.error(f"there is no landing folder {options.landing}")
    if "query" in options:
        _write_or_show(
            get_all_queries()[options.query](spark, options.dataset), options.output
        )
    else:
        options.run(Warehouse(spark, options.warehouse), options)


def _daily(warehouse: Warehouse, options: Options) -> None:
    """Set up what is missing, load the landing files and rebuild the report."""
    result = run_daily(
        warehouse.spark,
        options.landing,
        warehouse.root,
        options.settings,
        options.now,
        _read_seeds(warehouse, options),
        _build_limits(options),
        options.wave_ends,
        options.by_date,
    )
    _print_files(result.files, result.file_errors)
    _print_period(result.period)


def _setup(warehouse: Warehouse, options: Options) -> None:
    """Create missing tables and seed the empty master tables."""
    result = bootstrap(warehouse, _read_seeds(warehouse, options), options.replace)
    result.inventory().orderBy("table_name").show(truncate=False)


def _attach(warehouse: Warehouse, options: Options) -> None:
    """Take over the tables exported from another warehouse, without copying them."""
    Dataset(warehouse.spark, options.dataset).attach_to(warehouse)


def _ingest(warehouse: Warehouse, options: Options) -> None:
    """Load and archive the landing files."""
    landing = Landing(warehouse.spark, options.landing)
    files_df = ingest(
        warehouse, landing, options.now, options.wave_ends, by_date=options.by_date
    )
    _print_files(files_df, get_failed_files(files_df))


def _report(warehouse: Warehouse, options: Options) -> None:
    """Search the configured period for fraud and rebuild that part of the report."""
    _print_period(
        reporting.run_report(
            warehouse, options.settings, options.now, _build_limits(options)
        )
    )


def _refresh(warehouse: Warehouse, options: Options) -> None:
    """Search the whole history and rebuild the report days that gain hits."""
    days = reporting.refresh_report(warehouse, options.now, _build_limits(options))
    print(f"Report days rebuilt: {len(days)}")


def _backlog(warehouse: Warehouse, options: Options) -> None:
    """Load and search a dataset's staged feeds day by day."""
    days = catch_up(warehouse, Dataset(warehouse.spark, options.dataset).staged_feeds())
    print(f"Days worked off: {len(days)}")


def _update(warehouse: Warehouse, options: Options) -> None:
    """Merge a dataset's changes into the cards, accounts and clients."""
    updates_df = Dataset(warehouse.spark, options.dataset)["master_updates"]
    maintenance.update_master_data(warehouse, updates_df)


def _watch(warehouse: Warehouse, options: Options) -> None:
    """Keep loading transaction files as they arrive."""
    job = landing_transactions_stream(
        warehouse, Landing(warehouse.spark, options.landing)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(**trigger).awaitTermination()


def _repair(warehouse: Warehouse, options: Options) -> None:
    """Work a dataset's staged terminal snapshots that came too late into the history."""
    late_snapshots_df = _read_staged_feed(warehouse, options, TERMINALS_FEED)
    print(
        f"Terminal versions: {maintenance.repair_terminal_history(warehouse, late_snapshots_df).count()}"
    )


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Store each transaction once, in one folder per day, and give control totals by day."""
    _write_or_show(
        maintenance.compact_transactions(warehouse).orderBy("trans_day"), options.output
    )


def _maintain(warehouse: Warehouse, options: Options) -> None:
    """Repair, compact and refresh in one change, and tell by day what that did."""
    summary_df = run_maintenance(
        warehouse,
        _read_staged_feed(warehouse, options, TERMINALS_FEED),
        options.now,
        _build_limits(options),
    )
    _write_or_show(summary_df.orderBy("trans_day"), options.output)


def _drift(warehouse: Warehouse, options: Options) -> None:
    """Measure how far a dataset's staged transactions differ from the stored ones, the farthest first."""
    drift_df = compute_feed_drift(
        _read_staged_feed(warehouse, options, TRANSACTIONS_FEED),
        warehouse.read(TRANSACTIONS),
    )
    _write_or_show(drift_df.orderBy("distance", ascending=False), options.output)


def _tidy(warehouse: Warehouse, options: Options) -> None:
    """Merge the small folders that many loads leave, and list the folders no longer in use."""
    maintenance.merge_small_folders(warehouse)
    for folder in warehouse.retired_folders():
        print(folder)


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Run Spark SQL on the warehouse's tables."""
    warehouse.current().register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--warehouse": {"required": True, "help": "the folder of the stored tables"},
        "--landing": {
            "required": True,
            "help": "the folder that feed files are delivered to",
        },
        "--dataset": {"required": True, "help": "a folder of Parquet tables"},
        "--seeds": {
            "help": "a folder with stg_cards, stg_accounts and stg_clients as Parquet"
        },
        "--settings": {"help": "the JSON file with the report period"},
        "--now": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "run time",
        },
        "--city-minutes": {
            "type": _parse_minutes,
            "default": DEFAULT_THRESHOLDS.city_window,
        },
        "--probe-minutes": {
            "type": _parse_minutes,
            "default": DEFAULT_THRESHOLDS.probe_window,
        },
        "--probe-chain": {"type": int, "default": DEFAULT_THRESHOLDS.probe_chain},
        "--wave-ends": {
            "type": date.fromisoformat,
            "nargs": "+",
            "default": (),
            "help": "file dates after which a backlog is cut into waves that finish one by one",
        },
        "--by-date": {
            "action": "store_true",
            "help": "finish each file date before the next begins",
        },
        "--replace": {"action": "store_true", "help": "start again from empty tables"},
        "--every": {
            "help": "such as '5 minutes'; without it, load what is there and stop"
        },
        "--output": {
            "help": "a new folder for the whole result; without it, show the first rows"
        },
        "statement": {},
    }
    detection_options = ("--now", "--city-minutes", "--probe-minutes", "--probe-chain")
    commands: dict[str, tuple[Callable[[Warehouse, Options], None], Sequence[str]]] = {
        "daily": (
            _daily,
            (
                "--landing",
                "--settings",
                "--seeds",
                "--wave-ends",
                "--by-date",
                *detection_options,
            ),
        ),
        "setup": (_setup, ("--seeds", "--replace")),
        "attach": (_attach, ("--dataset",)),
        "ingest": (_ingest, ("--landing", "--now", "--wave-ends", "--by-date")),
        "report": (_report, ("--settings", *detection_options)),
        "refresh": (_refresh, detection_options),
        "backlog": (_backlog, ("--dataset",)),
        "update": (_update, ("--dataset",)),
        "watch": (_watch, ("--landing", "--every")),
        "repair": (_repair, ("--dataset",)),
        "compact": (_compact, ("--output",)),
        "maintain": (_maintain, ("--dataset", "--output", *detection_options)),
        "drift": (_drift, ("--dataset", "--output")),
        "tidy": (_tidy, ()),
        "sql": (_sql, ("--output", "statement")),
    }
    parser = argparse.ArgumentParser(
        prog="cardsieve", description="Card fraud warehouse jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, command_options) in commands.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in ("--warehouse", *command_options):
            command.add_argument(option, **options[option])

    command = subparsers.add_parser(
        "query", help="Run a ready-made query on a dataset."
    )
    command.add_argument(
        "query", choices=sorted(get_all_queries()), metavar="NAME", help="%(choices)s"
    )
    for option in ("--dataset", "--output"):
        command.add_argument(option, **options[option])
    return parser


def _read_seeds(warehouse: Warehouse, options: Options) -> dict[Table, DataFrame]:
    return Dataset(warehouse.spark, options.seeds).seeds() if options.seeds else {}


def _read_staged_feed(warehouse: Warehouse, options: Options, feed: str) -> DataFrame:
    return Dataset(warehouse.spark, options.dataset).staged_feeds(feed)[feed]


def _build_limits(options: Options) -> RuleThresholds:
    return RuleThresholds(
        options.city_minutes, options.probe_minutes, options.probe_chain
    )


def _print_files(files_df: DataFrame, errors_df: DataFrame) -> None:
    print(f"Files handled: {files_df.count()}")
    for folder, name, error in errors_df.toLocalIterator():
        print(f"  {error}: {folder}/{name}")


def _print_period(period: Period | None) -> None:
    if period:
        print(f"Report rebuilt from {period.start} up to {period.end}")
    else:
        print("No report: there are no dated transactions")
