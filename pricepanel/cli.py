"""Command-line interface. Configure the master, memory and credentials via ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators.comovement import BENCHMARK
from pricepanel.plans.compaction import compact, land_deliveries, landing_table
from pricepanel.plans.daily_job import JobPaths, run_daily_job
from pricepanel.plans.report import sort_section
from pricepanel.plans.upsert import merge_updates
from pricepanel.queries.catalog import QUERIES
from pricepanel.sources.file_checks import audit_files, check_files
from pricepanel.sources.monthly_table import MAX_FILE_ROWS, MonthlyTable
from pricepanel.sources.raw_folder import RawFolder
from pricepanel.sources.schemas import DELIVERY_SCHEMA
from pricepanel.streaming.alerts import ExtremeMovesJob
from pricepanel.streaming.bars import CurrentBarsJob
from pricepanel.streaming.benchmark import BenchmarkPricesJob
from pricepanel.streaming.feed import FILES_PER_BATCH, read_feed
from pricepanel.streaming.file_ingest import FileIngestJob
from pricepanel.streaming.seasonality import MonthlySeasonalityJob
from pricepanel.streaming.volatility import LatestVolatilityJob
from pricepanel.streaming.weekly import WeeklyBarsJob

STREAM_JOBS = {
    "bars": CurrentBarsJob,
    "seasonality": MonthlySeasonalityJob,
    "volatility": LatestVolatilityJob,
    "alerts": ExtremeMovesJob,
    "weekly": WeeklyBarsJob,
    "benchmark": BenchmarkPricesJob,
}


def _read_manifest(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if not args.manifest:
        return None
    return spark.read.text(args.manifest).filter("value != ''").toDF("file_name")


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Load raw price files, and write the curated table, the analyses and the load audit."""
    build_paths = JobPaths.between_roots if args.roots else JobPaths.between_folders
    paths = build_paths(args.source, args.target)
    paths = replace(
        paths, reports=args.reports or paths.reports, quarantine=args.quarantine
    )
    result = run_daily_job(
        spark,
        paths,
        _read_manifest(spark, args),
        args.benchmark,
        args.strict,
        args.max_file_rows,
    )
    for name, analysis in result.analyses.items():
        print(name)
        sort_section(name, analysis).show(args.rows, truncate=False)


def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each expected raw file as loaded, empty or missing."""
    return audit_files(RawFolder(spark, args.source, _read_manifest(spark, args)))


def _run_check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report whether each raw file follows the declared schema."""
    return check_files(RawFolder(spark, args.source, _read_manifest(spark, args)))


def _run_upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet table of deliveries into the curated table."""
    table = MonthlyTable(spark, args.target, max_file_rows=args.max_file_rows)
    months = merge_updates(
        table, spark.read.schema(DELIVERY_SCHEMA).parquet(args.source)
    )
    print(f"Rewrote {len(months)} months")


def _run_land(spark: SparkSession, args: Namespace) -> None:
    """Append a Parquet table of deliveries to the landing table."""
    table = landing_table(spark, args.target, args.max_file_rows)
    land_deliveries(table, spark.read.schema(DELIVERY_SCHEMA).parquet(args.source))


def _run_compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the landing table in place."""
    return compact(landing_table(spark, args.table, args.max_file_rows))


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the curated table, registered as curated_prices."""
    MonthlyTable(spark, args.table).register("curated_prices")
    return spark.sql(args.statement)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data folder."""
    return QUERIES[args.name](spark, args.data_dir)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on a folder of deliveries, or of raw price files."""
    if args.job == "files":
        job = FileIngestJob(spark, args.target, args.files_per_batch)
        source = RawFolder(spark, args.source, _read_manifest(spark, args))
    else:
        job = STREAM_JOBS[args.job](spark, args.target)
        source = read_feed(spark, args.source, args.files_per_batch)
    job.start(source, args.every).awaitTermination()
    return job.result()


_ARGUMENTS = {
    "source": {"help": "path or URI to read"},
    "target": {"help": "path or URI to write"},
    "table": {"help": "path or URI of the table"},
    "statement": {"help": "the SQL text"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder with the input tables"},
    "job": {"choices": ["files", *STREAM_JOBS]},
    "--roots": {
        "action": "store_true",
        "help": "read the files from raw/ under the source",
    },
    "--manifest": {
        "help": "text file with one file name per line (default: all coin_*.csv)"
    },
    "--benchmark": {
        "default": BENCHMARK,
        "help": "the asset that others are compared with",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if a file breaks the declared schema",
    },
    "--reports": {"help": "where to write the analyses"},
    "--quarantine": {"help": "where to write the lines that cleaning drops"},
    "--max-file-rows": {
        "type": int,
        "default": MAX_FILE_ROWS,
        "help": "row cap of a data file",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes' (default: catch up)"
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "bounds a micro-batch",
    },
    "--save": {"help": "write the result to a new Parquet table instead of showing it"},
    "--rows": {"type": int, "default": 25, "help": "rows to show of each result"},
}
_COMMANDS = {
    "daily": (
        _run_daily,
        "source target --roots --manifest --benchmark --strict --reports --quarantine "
        "--max-file-rows --rows",
    ),
    "audit": (_run_audit, "source --manifest --save --rows"),
    "check": (_run_check, "source --manifest --save --rows"),
    "upsert": (_run_upsert, "source target --max-file-rows"),
    "land": (_run_land, "source target --max-file-rows"),
    "compact": (_run_compact, "table --max-file-rows --save --rows"),
    "sql": (_run_sql, "table statement --save --rows"),
    "query": (_run_query, "name data_dir --save --rows"),
    "stream": (
        _run_stream,
        "job source target --manifest --every --files-per-batch --save --rows",
    ),
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="pricepanel", description="Analytics for daily price series."
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web UI during the run"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, and show or save its result if it has one."""
    result = args.handler(spark, args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, exiting with a non-zero status on failure."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricepanel").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"pricepanel {args.command}")
    with builder.config("spark.ui.enabled", args.ui).getOrCreate() as spark:
        run(spark, args)
