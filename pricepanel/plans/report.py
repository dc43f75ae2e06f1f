"""Standard analyses of a feature table, as separate tables or a single long-format report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.concurrency import map_concurrently
from pricepanel.functions.numeric import basis_points
from pricepanel.functions.statistics import stddev_from_sums
from pricepanel.operators import comovement, extremes, summary, volatility
from pricepanel.operators.cleaning import union_panels
from pricepanel.operators.comovement import BENCHMARK
from pricepanel.operators.features import RETURN, with_calendar, with_labels
from pricepanel.operators.ordering import with_row_number
from pricepanel.sources.storage import materialize

LOAD_AUDIT = "source_load_audit"

# Each section's sort expression (descending), followed by the tie-breaker columns.
_SECTION_RANK_EXPRS = {
    "monthly_seasonality": "-month",
    "weekday_seasonality": "-day_of_week",
    "weekday_seasonality_asset": "-day_of_week",
    "latest_volatility_top": "rolling_volatility_pct",
    "top_gains": "daily_change_pct",
    "top_losses": "nanvl(-daily_change_pct, NULL)",
    "benchmark_comovement": "mean_cross_product",
    "panel_coverage": "n_rows",
    "asset_summary": "volatility_pct",
    "volatility_ranking": "volatility_pct",
    LOAD_AUDIT: "double(NULL)",
}
_TIEBREAK_COLUMNS = {
    "file_name": "string",
    "asset": "string",
    "date": "date",
    "close": "double",
}


def _daily_totals(returns: DataFrame, benchmark: str) -> DataFrame:
    """Pre-aggregate returns per date, separately for the benchmark and all other assets."""
    return (
        returns.withColumn("points", basis_points(RETURN))
        .groupBy("date", (F.col("asset") == benchmark).alias("is_benchmark"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(points) AS n"),
            F.expr("sum(points) AS total"),
            F.expr("sum(points * points) AS squares"),
        )
    )


def _seasonality(daily_totals: DataFrame, *period_cols: str) -> DataFrame:
    stddev = stddev_from_sums(F.sum("n"), F.sum("total"), F.sum("squares"))
    return daily_totals.groupBy(*period_cols).agg(
        F.expr("round(try_divide(sum(total), sum(n)) / 100, 2) AS mean_return_pct"),
        F.round(stddev / 100, 2).alias("volatility_pct"),
        F.expr("sum(n_rows) AS n_rows"),
    )


def report_sections(
    returns: DataFrame,
    benchmark: str = BENCHMARK,
    order: Sequence[Column | str] = ("date",),
) -> dict[str, DataFrame]:
    """Return the standard analyses by name, unsorted. Materialize or cache ``returns`` first.

    Daily and per-asset aggregates are computed once and reused by six of the ten sections.
    ``order`` sorts an asset's rows and only needs tie-breakers if there are duplicate dates.
    """
    aggregates = [_daily_totals(returns, benchmark), summary.asset_measures(returns)]
    daily_totals, asset_stats = map_concurrently(
        returns.sparkSession, lambda df: materialize(df, "totals"), aggregates
    )
    # This table's size is bounded by the number of dates; one partition avoids further shuffles.
    daily_totals = with_labels(with_calendar(daily_totals.coalesce(1)))
    benchmark_totals = daily_totals.filter("is_benchmark")
    weekday_cols = ("day_of_week", "day_name")
    return {
        "monthly_seasonality": _seasonality(daily_totals, "month", "month_name"),
        "weekday_seasonality": _seasonality(daily_totals, *weekday_cols),
        "weekday_seasonality_asset": _seasonality(benchmark_totals, *weekday_cols).drop(
            "n_rows"
        ),
        "latest_volatility_top": volatility.latest_volatility_top(returns, order=order),
        "top_gains": extremes.top_gains(returns),
        "top_losses": extremes.top_losses(returns),
        "benchmark_comovement": comovement.comovement_measures(returns, benchmark),
        "panel_coverage": summary.panel_coverage(daily_totals, weight=F.col("n_rows")),
        "asset_summary": asset_stats,
        "volatility_ranking": asset_stats.select("asset", "volatility_pct"),
    }


def sort_section(name: str, section: DataFrame) -> DataFrame:
    """Sort a section in report order."""
    tiebreak_cols = [
        column for column in _TIEBREAK_COLUMNS if column in section.columns
    ]
    return section.orderBy(
        F.expr(_SECTION_RANK_EXPRS[name]).desc_nulls_last(), *tiebreak_cols
    )


def _to_report_schema(name: str, section: DataFrame) -> DataFrame:
    dtypes = dict(section.dtypes)

    def column_or_null(*candidates: str) -> str:
        return next((column for column in candidates if column in dtypes), "NULL")

    measures = ", ".join(
        f"'{column}', double({column})"
        for column in dtypes
        if dtypes[column] in ("double", "bigint")
    )
    return section.selectExpr(
        f"'{name}' AS section",
        f"double({_SECTION_RANK_EXPRS[name]}) AS rank_by",
        *(
            f"{dtype}({column_or_null(column)}) AS {column}"
            for column, dtype in _TIEBREAK_COLUMNS.items()
        ),
        f"int({column_or_null('month', 'day_of_week')}) AS period",
        f"string({column_or_null('status')}) AS status",
        f"map({measures}) AS measures",
    )


def long_report(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot to one row per section, result row and measure, with its position in the section.

    If the sections include the load audit, the output also has ``file_name`` and ``status``.
    """
    combined = union_panels(
        *(_to_report_schema(name, section) for name, section in sections.items())
    )
    audit_cols = ["file_name", "status"] if LOAD_AUDIT in sections else []
    return (
        with_row_number(
            combined,
            "position",
            "section",
            [F.desc_nulls_last("rank_by"), *_TIEBREAK_COLUMNS],
        )
        .selectExpr("*", "explode(measures) AS (measure, value)")
        .select(
            "section",
            "position",
            "measure",
            "asset",
            "date",
            "period",
            "value",
            *audit_cols,
        )
    )
