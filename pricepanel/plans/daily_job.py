"""Daily batch job that builds the curated table and standard analyses from raw price files."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.concurrency import map_concurrently
from pricepanel.operators.cleaning import drop_invalid_bars
from pricepanel.operators.comovement import BENCHMARK
from pricepanel.operators.features import RETURN, with_row_features
from pricepanel.operators.ordering import with_lag
from pricepanel.plans.report import report_sections
from pricepanel.sources.file_checks import audit_files, rejected_lines
from pricepanel.sources.monthly_table import MAX_FILE_ROWS, MonthlyTable
from pricepanel.sources.price_csv import read_price_files
from pricepanel.sources.raw_folder import RawFolder, log_skipped_files
from pricepanel.sources.storage import cached, join_path, save_table, scratch_folder

log = logging.getLogger(__name__)

# Enough for centuries of daily bars. Larger assets must have duplicates and are split across tasks.
MAX_SERIES_LINES = 100_000


@dataclass(frozen=True)
class JobPaths:
    """Input and output locations: plain paths, or URIs of any scheme that Hadoop supports.

    Credentials are never passed here; Hadoop reads them from the environment.
    """

    raw: str
    table: str
    reports: str | None = None
    quarantine: str | None = None
    audit: str | None = None

    @classmethod
    def between_folders(cls, raw: str, output: str) -> JobPaths:
        """Build paths with ``processed/``, ``reports/`` and ``load_audit/`` under ``output``."""
        table = join_path(output, "processed")
        reports = join_path(output, "reports")
        return cls(str(raw), table, reports, audit=join_path(output, "load_audit"))

    @classmethod
    def between_roots(cls, source: str, target: str) -> JobPaths:
        """Build the object-store layout: ``raw/`` under ``source``, outputs under ``target``."""
        return cls.between_folders(join_path(source, "raw"), target)


@dataclass(frozen=True)
class JobResult:
    """The output table, its standard analyses keyed by name, and the per-file load audit."""

    table: MonthlyTable
    analyses: dict[str, DataFrame]
    audit: DataFrame


def _line_order() -> list[Column | str]:
    """Return sort keys that order duplicate dates by row number (nulls last), then by close."""
    return ["date", F.isnull("sno"), "sno", "close"]


def build_line_features(
    lines: DataFrame,
    audit: DataFrame | None = None,
    max_series_lines: int = MAX_SERIES_LINES,
) -> DataFrame:
    """Derive features from raw lines. Files have no arrival order, so duplicate dates are kept.

    If provided, the load ``audit`` avoids counting the lines to find skewed assets.
    """
    counts = lines.withColumn("n_rows", F.lit(1)) if audit is None else audit
    asset_counts = counts.groupBy("asset").agg(F.sum("n_rows").alias("n_rows"))
    skewed_assets = asset_counts.filter(F.col("n_rows") > max_series_lines).select(
        "asset"
    )
    lines = drop_invalid_bars(lines)
    prev_close = F.lag("close").over(
        Window.partitionBy("asset").orderBy(*_line_order())
    )
    if skewed_assets.isEmpty():
        return with_row_features(lines.withColumn("prev_close", prev_close))
    regular_lagged = lines.join(skewed_assets, "asset", "left_anti").withColumn(
        "prev_close", prev_close
    )
    skewed_lines = lines.join(skewed_assets, "asset", "left_semi")
    skewed_lagged = with_lag(
        skewed_lines, "prev_close", "close", "asset", _line_order()
    )
    return with_row_features(regular_lagged.unionByName(skewed_lagged))


def _write_analyses(
    table: MonthlyTable, uri: str, benchmark: str
) -> dict[str, DataFrame]:
    spark = table.spark
    with cached(
        table.read().select("asset", "date", "sno", "close", RETURN)
    ) as returns:
        sections = report_sections(returns, benchmark, _line_order())

        def write_section(name: str) -> DataFrame:
            return save_table(sections[name], join_path(uri, name))

        return dict(zip(sections, map_concurrently(spark, write_section, sections)))


def run_daily_job(
    spark: SparkSession,
    paths: JobPaths,
    manifest: DataFrame | Iterable[str] | None = None,
    benchmark: str = BENCHMARK,
    strict: bool = False,
    max_file_rows: int = MAX_FILE_ROWS,
) -> JobResult:
    """Load the listed files, derive their features once, and write the table and the analyses.

    Missing or empty files are skipped with a warning. Analyses, rejected lines and the load audit
    are written to their locations in ``paths``, if configured. Every output is fully overwritten,
    so reruns are idempotent, even after an interruption. Failures are logged and re-raised.
    """
    try:
        folder = RawFolder(spark, paths.raw, manifest)
        table = MonthlyTable(spark, paths.table, max_file_rows=max_file_rows)
        with cached(read_price_files(folder, strict, on_missing="ignore")) as lines:
            audit_uri = paths.audit or scratch_folder(spark, "audit")
            audit = save_table(audit_files(folder, lines), audit_uri)
            log_skipped_files(audit.filter("status != 'loaded'"))
            table.overwrite(build_line_features(lines.drop("file_name"), audit))
        analyses = (
            _write_analyses(table, paths.reports, benchmark) if paths.reports else {}
        )
        if paths.quarantine:
            save_table(rejected_lines(folder), paths.quarantine)
    except Exception:
        log.exception("The price job from %s to %s failed", paths.raw, paths.table)
        raise
    log.info("Wrote the curated table to %s", paths.table)
    return JobResult(table, analyses, audit)
