"""Test data builders and assertions with floating-point tolerance."""

import datetime as dt
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricepanel.operators.features import RETURN, with_returns
from pricepanel.queries.inputs import WITH_FINITE_RETURNS
from pricepanel.sources.schemas import DELIVERY_SCHEMA, PRICE_FILE_HEADER
from pricepanel.sources.tables import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
START = dt.date(2021, 1, 1)


def day(offset: int) -> dt.date:
    return START + dt.timedelta(days=int(offset))


def _make_df(spark, records: list[dict], schema: StructType):
    """Build a DataFrame via Arrow, which embeds the rows in the plan so scans need no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _make_series_df(spark, column, series):
    records = [
        {
            "asset": asset,
            "date": day(offset),
            column: None if value is None else float(value),
        }
        for asset, values in series.items()
        for offset, value in (
            values.items() if isinstance(values, dict) else enumerate(values)
        )
    ]
    return _make_df(
        spark, records, StructType.fromDDL(f"asset string, date date, {column} double")
    )


def make_bars(spark, **closes):
    """Build bars from each asset's closes: a list starting at day 0, or a dict keyed by day offset."""
    return _make_series_df(spark, "close", closes)


def make_returns_from_closes(spark, **closes):
    return with_returns(make_bars(spark, **closes))


def make_returns(spark, **returns):
    """Build a DataFrame from explicit daily returns, using the same input format as ``make_bars``."""
    return _make_series_df(spark, RETURN, returns).selectExpr("*", "1D AS close")


def make_deliveries(spark, *records):
    """Build deliveries from ``(load_seq, asset, day offset, close)``, each loaded the next day."""
    deliveries = [
        {
            "load_seq": load_seq,
            "asset": asset,
            "date": day(offset),
            "close": float(close),
            "loaded_at": dt.datetime.combine(day(offset + 1), dt.time()),
        }
        for load_seq, asset, offset, close in records
    ]
    return _make_df(spark, deliveries, DELIVERY_SCHEMA)


def make_price_csv(*closes, header=PRICE_FILE_HEADER) -> str:
    """Return the contents of a price CSV with the given closes, starting at day 0."""
    lines = [
        f"{n},Name,SYM,{day(n)},9,1,2,{close},3,4" for n, close in enumerate(closes)
    ]
    return "\n".join([header, *lines, ""])


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


@contextmanager
def corrupted_files(paths):
    """Temporarily corrupt files so that any job that reads one fails."""
    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path in originals:
        path.write_bytes(b"damaged")
    yield
    for path, content in originals.items():
        path.write_bytes(content)


def measure_shuffle_bytes(spark, job) -> int:
    """Run a job and return the number of shuffle bytes written."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


class Stopped(Exception):
    """Raised by tests to simulate a job being killed."""


def rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def reference_returns(data_dir) -> pd.DataFrame:
    """Compute a dataset's finite returns ``r`` in DuckDB, independently of Spark."""
    columns = "asset, date, year, month, day_of_week, r"
    sql = f"{WITH_FINITE_RETURNS} SELECT {columns} FROM moves ORDER BY asset, date"
    return run_sql(data_dir, sql).to_pandas()


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        if math.isnan(actual) or math.isnan(expected):
            return math.isnan(actual) and math.isnan(expected)
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row):
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        str(row),
    )


def assert_rows(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that two lists of tuples match, ignoring order by default. NaNs compare equal."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order. Float tolerance is 1e-9."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col == expected_col, field.name


def assert_matches_sql(result, data_dir, sql: str):
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))
