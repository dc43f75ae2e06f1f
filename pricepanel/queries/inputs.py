"""Shared query inputs: DataFrame loaders and the equivalent SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.functions.dates import DAY_NAMES, MONTH_NAMES
from pricepanel.operators.cleaning import current_bars
from pricepanel.operators.features import feature_table, with_returns
from pricepanel.sources.archive import restore_files
from pricepanel.sources.raw_folder import RawFolder
from pricepanel.sources.schemas import FEATURE_SCHEMA, MEASURES, PRICE_FILE_SCHEMA
from pricepanel.sources.storage import scratch_folder
from pricepanel.sources.tables import read_table


def load_bars(spark: SparkSession, data_dir: str, finite: bool = False) -> DataFrame:
    """Load deduplicated bars without name or symbol. ``finite`` excludes non-finite closes."""
    return current_bars(
        read_table(spark, data_dir, "price_bars").drop("name", "symbol"), finite
    )


def load_features(
    spark: SparkSession, data_dir: str, finite: bool = False
) -> DataFrame:
    """Load deduplicated bars with all feature table columns."""
    bars = current_bars(read_table(spark, data_dir, "price_bars"), finite)
    return feature_table(bars).select(FEATURE_SCHEMA.names)


def load_returns(spark: SparkSession, data_dir: str, finite: bool = False) -> DataFrame:
    """Load deduplicated bars with their daily returns."""
    return with_returns(load_bars(spark, data_dir, finite))


def restore_raw_folder(spark: SparkSession, data_dir: str) -> RawFolder:
    """Restore the archived price files to a scratch folder and attach the manifest."""
    uri = scratch_folder(spark, "raw")
    restore_files(read_table(spark, data_dir, "price_files"), uri)
    return RawFolder(spark, uri, read_table(spark, data_dir, "file_manifest"))


def sql_round(expr: str, scale: int = 2) -> str:
    """Round a double's shortest decimal form to match Spark; DuckDB rounds the binary value."""
    decimal_expr = f"try_cast(({expr})::VARCHAR AS DECIMAL(38, 19))"
    return f"coalesce(round({decimal_expr}, {scale})::DOUBLE, {expr})"


def sql_stddev(over_clause: str = "") -> str:
    """Build SQL for the sample stddev of ``r``, propagating NaN where DuckDB would raise."""
    has_non_finite = (
        f"count(r) {over_clause} > 1 AND NOT bool_and(isfinite(r)) {over_clause}"
    )
    return f"if({has_non_finite}, 'NaN', stddev_samp(if(isfinite(r), r, NULL)) {over_clause})"


def sql_volatility(over_clause: str = "") -> str:
    return sql_round(sql_stddev(over_clause))


def sql_date(expr: str) -> str:
    return rf"try_cast(regexp_extract(trim({expr}), '^(\d{{4}}-\d\d-\d\d)([ T]\d.*)?$', 1) AS DATE)"


def sql_number(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
    return f"if(regexp_full_match(trim({expr}), '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"


def sql_typed_cells(positions: dict[str, object]) -> str:
    """Build a SELECT list of typed columns and the asset from column positions in ``cells``."""
    fields = {name: f"cells[{positions[name]}]" for name in PRICE_FILE_SCHEMA.names}
    measures = ", ".join(f'{sql_number(fields[name])} AS "{name}"' for name in MEASURES)
    return f"""
        {sql_number(fields["sno"])} AS sno, nullif({fields["name"]}, '') AS name,
        nullif({fields["symbol"]}, '') AS symbol, {sql_date(fields["date"])} AS date, {measures},
        {ASSET_OF_FILE} AS asset"""


def _build_returns_cte(close_predicate: str) -> str:
    return f"""
WITH RECURSIVE bars AS (
    SELECT * FROM price_bars WHERE date IS NOT NULL AND {close_predicate}
    QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY load_seq DESC) = 1
), linked AS (
    SELECT *, lag(close) OVER (PARTITION BY asset ORDER BY date) AS prev_close FROM bars
), returns AS (
    SELECT *, {CALENDAR}, {DAILY_CHANGE} AS r FROM linked
), moves AS (
    SELECT * FROM returns WHERE r IS NOT NULL
), aligned AS (
    SELECT a.*, b.r AS benchmark_r, b.close AS benchmark_close
    FROM returns a JOIN returns b ON a.date = b.date AND b.asset = 'Bitcoin' AND a.asset != b.asset
)"""


ASSET_OF_FILE = "replace(replace(file_name, 'coin_', ''), '.csv', '')"
DAILY_CHANGE = sql_round("(close - prev_close) / nullif(prev_close, 0) * 100")
DAILY_RANGE = sql_round("(high - low) / nullif(low, 0) * 100")
MEAN_RETURN = f"{sql_round('avg(r)')} AS mean_return_pct"
VOLATILITY = f"{sql_volatility()} AS volatility_pct"

CALENDAR = f"""
    year(date)::INT AS year, month(date)::INT AS month, (dayofweek(date) + 1)::INT AS day_of_week,
    day(date)::INT AS day, {DAY_NAMES["pt"]}[dayofweek(date) + 1] AS day_name,
    {MONTH_NAMES["pt"]}[month(date)] AS month_name"""

# Both define the CTEs bars, returns (daily return as r), moves (non-null returns) and
# aligned (returns joined to the benchmark on date).
WITH_RETURNS = _build_returns_cte("close IS NOT NULL")
WITH_FINITE_RETURNS = _build_returns_cte("isfinite(close)")

# Defines the CTEs listed (files in the manifest), lines (non-blank lines; place = 1 is the
# header) and panel (typed data rows).
WITH_LINES = rf"""
WITH listed AS (
    SELECT * FROM price_files WHERE file_name IN (SELECT file_name FROM file_manifest)
), split AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_name, regexp_split_to_array(content, '\r?\n') AS parts FROM listed)
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
        [trim(c, '"') FOR c IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS cells
    FROM split WHERE trim(line) != ''
), panel AS (
    SELECT {sql_typed_cells({name: n for n, name in enumerate(PRICE_FILE_SCHEMA.names, start=1)})}
    FROM lines WHERE place > 1
)"""
