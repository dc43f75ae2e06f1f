"""Data quality checks for raw files: load audit, schema validation and rejected lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricepanel.functions.parsing import (
    asset_from_file_name,
    is_blank,
    parse_cell,
    parse_date,
    parse_number,
)
from pricepanel.sources.raw_folder import MAX_REPORTED_FILES, RawFolder, data_lines
from pricepanel.sources.schemas import (
    CSV_DIALECT,
    PRICE_FILE_SCHEMA,
    PRICE_FILE_HEADER,
    text_schema,
)
from pricepanel.sources.storage import materialize


class InvalidPriceFileError(ValueError):
    """Raised when a strict load encounters a file that does not match the declared schema."""


def _parse_cells(line_col: str) -> Column:
    """Parse a CSV line into ten string fields, setting ``misshapen`` if the field count differs."""
    schema = text_schema(*PRICE_FILE_SCHEMA.names, "misshapen").toDDL()
    return F.from_csv(
        line_col, schema, {**CSV_DIALECT, "columnNameOfCorruptRecord": "misshapen"}
    )


def audit_files(folder: RawFolder, loaded: DataFrame | None = None) -> DataFrame:
    """Report each expected file as ``loaded``, ``empty`` or ``missing``, with its data line count.

    Pass the rows already ``loaded`` from the folder, if available, to avoid reading it again.
    """
    loaded = data_lines(folder.lines()) if loaded is None else loaded
    return folder.files.join(
        loaded.groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        asset_from_file_name("file_name").alias("asset"),
        F.expr("nvl2(count, 'loaded', nvl2(n_bytes, 'empty', 'missing')) AS status"),
        F.expr("coalesce(count, nvl2(n_bytes, 0, NULL)) AS n_rows"),
    )


def check_files(folder: RawFolder, date_format: str | None = None) -> DataFrame:
    """Validate each existing file's header and count the lines that violate the schema.

    A line is invalid if it does not have exactly ten fields, or a non-empty field fails to parse.
    """
    is_invalid = F.expr("cells.misshapen IS NOT NULL")
    for field in PRICE_FILE_SCHEMA:
        if not isinstance(field.dataType, StringType):
            cell = f"cells.{field.name}"
            is_invalid |= F.isnotnull(cell) & F.isnull(
                parse_cell(cell, field.dataType, date_format)
            )
    header_text = F.concat_ws(
        ",", *(f"cells.{name}" for name in PRICE_FILE_SCHEMA.names)
    )
    header_matches = F.isnull("cells.misshapen") & header_text.rlike(
        rf"(?i)^{PRICE_FILE_HEADER}\z"
    )
    is_header = F.col("is_header")
    counts = (
        folder.lines()
        .filter(~is_blank("line"))
        .withColumn("cells", _parse_cells("line"))
        .groupBy("file_name")
        .agg(
            F.bool_or(is_header & header_matches).alias("header_ok"),
            F.count_if(~is_header).alias("n_lines"),
            F.count_if(~is_header & is_invalid).alias("n_bad_lines"),
        )
    )
    return (
        folder.files.filter("n_bytes IS NOT NULL")
        .select("file_name")
        .join(counts, "file_name", "left")
        .fillna({"header_ok": True, "n_lines": 0, "n_bad_lines": 0})
        .withColumn("accepted", F.expr("header_ok AND n_bad_lines = 0"))
    )


def require_valid_files(folder: RawFolder, date_format: str | None = None) -> None:
    """Raise an error listing the first invalid files if any file fails :func:`check_files`."""
    invalid_files = (
        check_files(folder, date_format).filter("NOT accepted").orderBy("file_name")
    )
    errors = [
        f"{name} (header {'ok' if header_ok else 'wrong'}, {n_bad} bad lines)"
        for name, header_ok, _, n_bad, _ in invalid_files.take(MAX_REPORTED_FILES)
    ]
    if errors:
        raise InvalidPriceFileError(
            "Files break the declared schema: " + "; ".join(errors)
        )


def rejected_lines(folder: RawFolder) -> DataFrame:
    """Return the data lines dropped by cleaning, with their raw text, line number and reason.

    Line numbers are 1-based and include the header and blank lines. They are computed in one pass
    that aggregates each block's non-rejected lines into a count, so no file is sorted or collected.
    """
    is_data = ~F.col("is_header") & ~is_blank("line")
    reason = F.when(F.isnull(parse_date("cells.date")), "bad_date").when(
        F.isnull(parse_number("cells.close")), "bad_close"
    )
    line_groups = materialize(
        folder.lines()
        .withColumn("cells", _parse_cells("line"))
        .withColumn("reason", F.when(is_data, reason))
        .groupBy(
            "file_name",
            "block",
            "reason",
            F.expr("nvl2(reason, seq, NULL) AS rejected_seq"),
            F.expr("nvl2(reason, line, NULL) AS line"),
        )
        .count(),
        "line-groups",
    )
    line_offset = (
        "sum(n) OVER (PARTITION BY file_name ORDER BY block) - n AS lines_before"
    )
    block_counts = line_groups.groupBy("file_name", "block").agg(
        F.sum("count").alias("n")
    )
    return (
        line_groups.filter("reason IS NOT NULL")
        .join(
            block_counts.selectExpr("file_name", "block", line_offset),
            ["file_name", "block"],
        )
        .selectExpr(
            "file_name", "lines_before + rejected_seq + 1 AS line_no", "line", "reason"
        )
    )
