"""Load price CSV files into a single typed panel."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.parsing import (
    asset_from_file_name,
    parse_cell,
    split_cells,
    normalize_name_expr,
)
from pricepanel.sources.file_checks import require_valid_files
from pricepanel.sources.raw_folder import RawFolder, data_cells
from pricepanel.sources.schemas import PRICE_FILE_SCHEMA
from pricepanel.sources.storage import materialize

# Maps alternative header spellings to canonical column names.
HEADER_ALIASES = {"market_cap": "marketcap"}


def _cast_cells(cells_df: DataFrame, date_format: str | None = None) -> DataFrame:
    typed_columns = [
        parse_cell(field.name, field.dataType, date_format).alias(field.name)
        for field in PRICE_FILE_SCHEMA
    ]
    return cells_df.select(
        *typed_columns, asset_from_file_name("file_name").alias("asset"), "file_name"
    )


def parse_lines(lines_df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse a batch or streaming DataFrame of raw CSV lines using the price file schema."""
    return _cast_cells(data_cells(lines_df, PRICE_FILE_SCHEMA.names), date_format)


def read_price_files(
    folder: RawFolder,
    strict: bool = False,
    on_missing: Literal["skip", "fail", "ignore"] = "skip",
    date_format: str | None = None,
) -> DataFrame:
    """Return one row per data line, with the schema columns, ``asset`` and ``file_name``.

    Cells map to columns by position, regardless of the header. A malformed cell becomes null without
    affecting the rest of the row. ``strict`` raises an error listing the invalid files instead.
    """
    folder.require_files(on_missing)
    if strict:
        require_valid_files(folder, date_format)
    return parse_lines(folder.lines(), date_format)


def header_cells(headers_df: DataFrame) -> DataFrame:
    """Return one row per file and header cell, with its position, raw name and normalized name."""
    exploded_cells = F.posexplode(split_cells("header")).alias("index", "raw_name")
    return headers_df.select("file_name", exploded_cells).select(
        "file_name",
        F.expr("index + 1 AS position"),
        "raw_name",
        normalize_name_expr("raw_name").alias("column_name"),
    )


def read_price_files_by_header(folder: RawFolder) -> DataFrame:
    """Read files like :func:`read_price_files`, but map columns by normalized header name.

    Duplicate names use the first occurrence, unknown columns are ignored and missing ones are null.
    All layouts are read in one scan, so the query plan does not grow with the number of layouts.
    """
    folder.require_files()
    position_exprs = [
        F.expr(f"min(position) FILTER (WHERE column_name = '{name}')")
        for name in PRICE_FILE_SCHEMA.names
    ]
    headers_df = folder.lines().filter("is_header").withColumnRenamed("line", "header")
    cells_df = header_cells(headers_df).replace(HEADER_ALIASES, subset=["column_name"])
    layouts_df = cells_df.groupBy("file_name").agg(
        F.array(*position_exprs).alias("places")
    )
    layouts_df = materialize(layouts_df, "layouts")

    max_position = F.max(F.array_max("places"))
    cell_columns = [
        f"cell_{i}" for i in range(layouts_df.agg(max_position).first()[0] or 1)
    ]
    select_exprs = [
        f"get(cells, places[{i}] - 1) AS {name}"
        for i, name in enumerate(PRICE_FILE_SCHEMA.names)
    ]
    return _cast_cells(
        data_cells(folder.lines(layouts_df), cell_columns, "places")
        .select("file_name", "places", F.array(*cell_columns).alias("cells"))
        .selectExpr("file_name", *select_exprs)
    )
