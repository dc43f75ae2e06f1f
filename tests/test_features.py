"""Tests for cleaning and feature derivation, using inputs small enough to check by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricepanel.functions.parsing import (
    split_cells,
    normalize_name,
    normalize_name_expr,
)
from pricepanel.operators.cleaning import (
    coerce_types,
    current_bars,
    normalize_columns,
    union_panels,
)
from pricepanel.operators.features import RETURN, feature_table, with_returns
from pricepanel.queries.inputs import load_features
from pricepanel.sources.schemas import FEATURE_SCHEMA
from tests.helpers import (
    INF,
    NAN,
    assert_rows,
    make_bars,
    day,
    make_returns_from_closes,
    rows,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_sql_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_normalize_columns_renames_columns_and_preserves_values(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4)], [" Close ", "Market-Cap", "Adj Close", "CLOSE"]
    )
    normalized = normalize_columns(df)
    assert normalized.columns == ["close", "market_cap", "adj_close", "close"]
    assert normalize_columns(normalized).columns == normalized.columns
    assert rows(normalized) == [(1, 2, 3, 4)]


def test_normalize_name_expr_matches_normalize_name(spark):
    names = ["", " ", "\tOpen \N{NO-BREAK SPACE}", "Preço - Médio", "a.b"]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    assert rows(df, normalize_name_expr("name")) == [
        (normalize_name(name),) for name in names
    ]


def test_split_cells_splits_on_unquoted_commas(spark):
    lines = spark.createDataFrame([(',a, b ,"c,d","e""f",',), ("one",)], "line string")
    assert rows(lines, split_cells("line")) == [
        (["", "a", " b ", "c,d", 'e"f', ""],),
        (["one"],),
    ]


@pytest.mark.usefixtures("any_sql_mode")
def test_coerce_types_parses_only_valid_dates(spark):
    valid = ["2024-02-29", " 2024-02-29 ", "2024-02-29 23:59:59", "2024-02-29T00:00:00"]
    invalid = [
        None,
        "",
        "2024",
        "2024-2-9",
        "2023-02-29",
        "01/03/2024",
        "2024-02-29x",
        "unknown",
    ]
    df = spark.createDataFrame([(cell,) for cell in valid + invalid], "date string")
    assert rows(coerce_types(df)) == [(dt.date(2024, 2, 29),)] * 4 + [(None,)] * 8


@pytest.mark.usefixtures("any_sql_mode")
def test_coerce_types_parses_only_decimals_and_nan(spark):
    cases = {"1": 1.0, " -1.5 ": -1.5, "+.5": 0.5, "2.": 2.0, "1e-7": 1e-7, "NaN": NAN}
    cases |= dict.fromkeys(
        [None, "", "-", ".", "$1.5", "1,001.50", "1d", "0x10", "Infinity", "1e"]
    )
    cases |= dict.fromkeys(["0x1p3", "-0X1P3", "1 2", "1_000", "--1", "nan", "-inf"])
    df = spark.createDataFrame([(cell,) for cell in cases], "close string")
    assert_rows(
        rows(coerce_types(df)), [(value,) for value in cases.values()], ordered=True
    )


def test_coerce_types_casts_non_strings_and_ignores_unknown_columns(spark):
    schema = "date timestamp_ntz, close int, adj_close string"
    typed = coerce_types(
        spark.createDataFrame([(dt.datetime(2021, 1, 1, 23), 3, " 1")], schema)
    )
    assert typed.dtypes == [
        ("date", "date"),
        ("close", "double"),
        ("adj_close", "string"),
    ]
    assert rows(typed) == [(day(0), 3.0, " 1")]


@pytest.mark.parametrize("extra", ["volume double", "name string"])
def test_current_bars_keeps_entire_latest_valid_row(spark, extra):
    other_value = 5.0 if extra.endswith("double") else "old"
    deliveries = spark.createDataFrame(
        [
            (1, "A", day(0), 10.0, other_value),
            (2, "A", day(0), 11.0, None),
            (2, "A", day(0), 11.0, None),
            (3, "A", day(0), NAN, other_value),
            (4, "A", day(0), None, other_value),
            (5, "A", None, 12.0, other_value),
            (6, "a", day(0), INF, other_value),
        ],
        f"load_seq bigint, asset string, date date, close double, {extra}",
    )
    assert rows(current_bars(deliveries, finite=True)) == [("A", day(0), 2, 11.0, None)]
    assert_rows(
        rows(current_bars(deliveries), "asset", "close"), [("A", NAN), ("a", INF)]
    )


def test_union_panels_matches_columns_by_name_and_keeps_duplicates(spark):
    first = spark.createDataFrame([("A", 1.0)], "asset string, close double")
    second = spark.createDataFrame([(2.0, "B")], "open double, asset string")
    expected = [("A", 1.0, None), ("B", None, 2.0), ("A", 1.0, None)]
    assert rows(union_panels(first, second, first)) == expected


@pytest.mark.usefixtures("any_sql_mode")
def test_division_by_zero_returns_null_and_nan_propagates(spark):
    bars = make_bars(spark, A=[4, 0, 2, NAN, 3, 6]).selectExpr(
        "*", "1D AS high", "close AS low"
    )
    features = feature_table(bars).orderBy("date")
    expected = [(None, -75.0), (-100.0, None), (None, -50.0), (NAN, NAN), (NAN, -66.67)]
    assert_rows(rows(features, RETURN, "daily_range_pct")[:5], expected, ordered=True)


def test_returns_use_previous_valid_close_across_gaps(spark):
    features = feature_table(make_bars(spark, A={0: 10, 1: None, 9: 15})).orderBy(
        "date"
    )
    assert rows(features, "prev_close", RETURN) == [(None, None), (10.0, 50.0)]
    assert "daily_range_pct" not in features.columns


def test_returns_round_half_away_from_zero_unless_scale_is_none(spark):
    bars = make_bars(spark, Up=[800, 801], Down=[800, 799])
    not_null = F.isnotnull(RETURN)
    assert_rows(rows(with_returns(bars).filter(not_null), RETURN), [(0.13,), (-0.13,)])
    assert_rows(
        rows(with_returns(bars, scale=None).filter(not_null), RETURN),
        [(0.125,), (-0.125,)],
    )


@pytest.mark.parametrize(
    ("locale", "labels"), [("pt", ("Sábado", "Março")), ("en", ("Saturday", "March"))]
)
def test_calendar_parts_and_labels(spark, locale, labels):
    features = feature_table(make_bars(spark, A={64: 1}), locale)
    columns = ["year", "month", "day_of_week", "day", "day_name", "month_name"]
    assert rows(features, *columns) == [(2021, 3, 7, 6, *labels)]


def test_feature_table_accepts_raw_column_names_and_string_values(spark):
    panel = spark.createDataFrame(
        [
            ("A", "2021-01-02", "12", "x"),
            ("A", "2021-01-01", "10", "y"),
            ("A", "?", "9", "z"),
        ],
        ["Asset", " Date", "CLOSE", "Adj. Close"],
    )
    features = feature_table(panel).orderBy("date")
    assert rows(features, RETURN, "`adj._close`") == [(None, "y"), (20.0, "x")]


def test_returns_are_invariant_to_row_order_price_scale_and_later_bars(spark):
    closes = [10, 12, 9, 13.5, 13.5]
    expected = rows(make_returns_from_closes(spark, A=closes), "date", RETURN)
    doubled = make_bars(spark, A=[2 * close for close in closes] + [1]).orderBy(
        F.desc("date")
    )
    actual = with_returns(doubled.repartition(3)).filter(F.col("date") < day(5))
    assert_rows(rows(actual, "date", RETURN), expected)


def test_feature_table_matches_declared_schema(spark, sample_dir):
    assert (
        load_features(spark, sample_dir).schema.simpleString()
        == FEATURE_SCHEMA.simpleString()
    )
