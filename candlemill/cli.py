"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from candlemill.errors import JobError
from candlemill.operators.feed import Download
from candlemill.operators.marts import latest_bars
from candlemill.plans import bronze, daily, gold, landing, serving, silver
from candlemill.plans.reporting import Reports, log
from candlemill.queries.dataset import RUN_DATE_SETTING, Dataset
from candlemill.queries.index import QUERIES
from candlemill.schemas import BAR_UPDATES
from candlemill.session import build_session
from candlemill.settings import HISTORY_START, QualityLimits
from candlemill.sources.folders import require_disjoint_paths, write_folder
from candlemill.sources.inputs import read_table
from candlemill.sources.tables import bronze_table, silver_table
from candlemill.sources.text_files import read_lines
from candlemill.streaming import layers, monitors, prices
from candlemill.streaming.running import FILES_PER_BATCH, StreamJob

Arguments = argparse.Namespace

_STREAM_JOBS = (
    "raw",
    "bronze",
    "silver",
    "quality",
    "silences",
    "current",
    "alerts",
    "turnover",
)
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "a name shown by 'list'",
    },
    "job": {"choices": _STREAM_JOBS, "help": "the table to keep current"},
    "layer": {"choices": ("bronze", "silver"), "help": "the kind of table"},
    "statement": {"help": "SQL over the staging view"},
    "ticker": {"help": "the instrument's code"},
    "--data": {
        "required": True,
        "help": "folder of input tables, each called <name>.<format>",
    },
    "--root": {
        "required": True,
        "help": "folder for raw, bronze, silver and the reports",
    },
    "--raw": {"required": True, "help": "the landing folder"},
    "--bronze": {"required": True, "help": "the bronze folder"},
    "--silver": {"required": True, "help": "the silver folder"},
    "--updates": {"required": True, "help": "Parquet file or folder of bar updates"},
    "--files": {"required": True, "help": "end-of-day text files"},
    "--source": {"required": True, "help": "folder to read"},
    "--target": {"required": True, "help": "folder to write"},
    "--set-aside": {"required": True, "help": "folder for what is not let through"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--first": {"required": True, "help": "first day of the range", **_DATE_OPTION},
    "--last": {"required": True, "help": "last day of the range", **_DATE_OPTION},
    "--start": {"default": HISTORY_START, "help": "first day to land", **_DATE_OPTION},
    "--run-date": {
        "default": date.today(),
        "help": "the day of the run (default: today)",
        **_DATE_OPTION,
    },
    "--view": {
        "default": serving.STAGING_VIEW,
        "help": "name of the view (default: %(default)s)",
    },
    "--reports": {"help": "folder for the reports (default: the shared folder)"},
    "--output": {
        "help": "write the result to this folder instead of showing its first rows"
    },
    "--every": {"help": "keep running at an interval such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "input files per batch",
    },
    "--until": {
        "dest": "run_date",
        "default": date.max,
        "help": "run date, if any",
        **_DATE_OPTION,
    },
    "--large-files": {
        "action": "store_true",
        "help": "files by month, not one per ticker",
    },
    "--ticker-buckets": {"type": int, "help": "folders per month for large files"},
    "--preview": {
        "metavar": "TICKER",
        "help": "log the newest silver rows of this ticker",
    },
    "--stop-on-failure": {
        "action": "store_true",
        "help": "write nothing if a check fails",
    },
}


def _get_dataset(spark: SparkSession, args: Arguments) -> Dataset:
    spark.conf.set(RUN_DATE_SETTING, args.run_date.isoformat())
    return Dataset(spark, args.data)


def _load_download(spark: SparkSession, args: Arguments) -> Download:
    return replace(_get_dataset(spark, args).download(), start=args.start)


def _layout(args: Arguments) -> dict[str, int | None]:
    return {"by_ticker": not args.large_files, "ticker_buckets": args.ticker_buckets}


def _show_or_write(result: DataFrame, source: str, output: str | None) -> None:
    if output is None:
        result.show(truncate=False)
    else:
        require_disjoint_paths(result.sparkSession, source, output)
        write_folder(result, output)


def _run_daily(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline, from the feed through raw, bronze and silver to the staging view."""
    load = daily.DailyLoad(
        args.root, **_layout(args), view=args.view, preview=args.preview
    )
    load.run(_load_download(spark, args))


def _run_land(spark: SparkSession, args: Arguments) -> None:
    """Write a download to the landing folder, overwriting only the tickers it contains."""
    landing.land_download(_load_download(spark, args), args.raw, Reports(args.reports))


def _run_land_text(spark: SparkSession, args: Arguments) -> None:
    """Parse end-of-day text files and quarantine malformed lines."""
    require_disjoint_paths(spark, args.files, args.target, args.set_aside)
    landing.ingest_lines(read_lines(spark, args.files), args.target, args.set_aside)


def _run_bronze(spark: SparkSession, args: Arguments) -> None:
    """Clean, validate and deduplicate the raw bars into bronze."""
    bronze.build_bronze(
        args.raw,
        bronze_table(spark, args.bronze, **_layout(args)),
        QualityLimits(args.run_date),
        stop_on_failure=args.stop_on_failure,
        reports=Reports(args.reports),
    )


def _run_strict_bronze(spark: SparkSession, args: Arguments) -> None:
    """Build bronze from valid rows only and quarantine the rest."""
    table = bronze_table(spark, args.bronze, **_layout(args))
    bronze.build_strict_bronze(
        args.raw, table, args.set_aside, QualityLimits(args.run_date)
    )


def _run_gated_bronze(spark: SparkSession, args: Arguments) -> None:
    """Build bronze from the daily deliveries within the null threshold and quarantine the rest."""
    require_disjoint_paths(spark, args.updates, args.bronze, args.set_aside)
    table = bronze_table(spark, args.bronze, **_layout(args))
    updates = read_table(spark, BAR_UPDATES, args.updates)
    gate_results = bronze.load_deliveries(
        updates, table, args.set_aside, QualityLimits()
    )
    Reports().show("held_back", gate_results.filter("NOT published"))


def _run_silver(spark: SparkSession, args: Arguments) -> None:
    """Compute indicators for all bronze bars and write them to silver."""
    target = silver_table(spark, args.silver, **_layout(args))
    silver.build_silver(bronze_table(spark, args.bronze), target, args.preview)


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert new, late and corrected bars into bronze, and refresh the affected silver rows."""
    updates = read_table(spark, BAR_UPDATES, args.updates)
    changed = bronze.merge_updates(updates, bronze_table(spark, args.bronze))
    silver.refresh_silver(changed, silver_table(spark, args.silver))


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one date range of silver from bronze."""
    source = bronze_table(spark, args.bronze)
    target = silver_table(spark, args.silver)
    silver.backfill_silver(source, target, args.first, args.last)


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Write a compacted copy of silver with a few files per month."""
    silver.compact_by_month(silver_table(spark, args.silver), args.target)


def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Copy a table to another folder, in either layout."""
    if args.layer == "bronze":
        table = bronze.with_provenance(
            bronze_table(spark, args.source, **_layout(args))
        )
    else:
        table = silver_table(spark, args.source, **_layout(args))
    table.export(args.target)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Register the staging view over the silver folder in the shared catalog."""
    serving.register_staging(silver_table(spark, args.silver), args.view)


def _run_gold(spark: SparkSession, args: Arguments) -> None:
    """Load the gold fact and dimension tables from the staging view in the catalog."""
    data = _get_dataset(spark, args)
    layer = gold.GoldLayer(spark, args.target)
    layer.load(
        data.table("sector_map"), data.table("trading_days"), data.limits, args.view
    )


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Publish the staging view over silver and run a SQL statement against it."""
    serving.publish_staging(silver_table(spark, args.silver).read(), args.view)
    _show_or_write(spark.sql(args.statement), args.silver, args.output)


def _latest(spark: SparkSession, args: Arguments) -> None:
    """Show the latest silver rows for one ticker."""
    latest_bars(silver_table(spark, args.silver).read(), args.ticker).show(
        truncate=False
    )


def _build_stream_job(data: Dataset, job: str, path: str, files: int) -> StreamJob:
    if job == "raw":
        return layers.land_feed(data.download(data.stream("feed_bars", files)), path)
    spark = data.spark
    limits = data.limits
    updates = data.stream("bar_updates", files)
    match job:
        case "bronze":
            return layers.keep_bronze(
                updates, bronze_table(spark, path, by_ticker=False)
            )
        case "silver":
            return layers.keep_silver(
                updates, silver_table(spark, path, by_ticker=False)
            )
        case "quality":
            return monitors.monitor_quality(updates, path, limits)
        case "silences":
            return monitors.monitor_update_gaps(updates, path)
        case "current":
            return prices.upsert_current_bars(updates, path, limits)
        case "alerts":
            return prices.alert_on_moves(updates, path, limits)
        case _:
            return prices.maintain_sector_turnover(
                updates, path, data.table("sector_map"), limits
            )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Update a table incrementally as new files arrive, resuming from the checkpoint."""
    job = _build_stream_job(
        _get_dataset(spark, args), args.job, args.target, args.files_per_batch
    )
    if args.every:
        job.run_every(args.every, args.checkpoint).awaitTermination()
    else:
        job.run_to_end(args.checkpoint).show(truncate=False)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of input tables."""
    _show_or_write(
        QUERIES[args.name](spark, _get_dataset(spark, args).folder),
        args.data,
        args.output,
    )


_LAYOUT_OPTIONS = " --large-files --ticker-buckets"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "daily": (
        _run_daily,
        "--data --root --start --run-date --view --preview" + _LAYOUT_OPTIONS,
    ),
    "land": (_run_land, "--data --raw --start --run-date --reports"),
    "land-text": (_run_land_text, "--files --target --set-aside"),
    "bronze": (
        _run_bronze,
        "--raw --bronze --run-date --reports --stop-on-failure" + _LAYOUT_OPTIONS,
    ),
    "strict-bronze": (
        _run_strict_bronze,
        "--raw --bronze --set-aside --run-date" + _LAYOUT_OPTIONS,
    ),
    "gated-bronze": (
        _run_gated_bronze,
        "--updates --bronze --set-aside" + _LAYOUT_OPTIONS,
    ),
    "silver": (_run_silver, "--bronze --silver --preview" + _LAYOUT_OPTIONS),
    "merge": (_run_merge, "--updates --bronze --silver"),
    "backfill": (_run_backfill, "--bronze --silver --first --last"),
    "compact": (_run_compact, "--silver --target"),
    "export": (_run_export, "layer --source --target" + _LAYOUT_OPTIONS),
    "publish": (_publish, "--silver --view"),
    "gold": (_run_gold, "--data --target --view --run-date"),
    "sql": (_run_sql, "statement --silver --view --output"),
    "latest": (_latest, "ticker --silver"),
    "stream": (
        _run_stream,
        "job --data --target --checkpoint --every --files-per-batch --until",
    ),
    "query": (_run_query, "name --data --output --run-date"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Share price jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not started by spark-submit")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options.split():
            command.add_argument(option, **_OPTIONS[option])
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{query.__doc__}")
        return 0
    logging.basicConfig(
        stream=sys.stdout, format="%(asctime)s %(levelname)s %(message)s"
    )
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (JobError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
