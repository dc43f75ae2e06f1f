"""Parsing rules for text cells, shared by all loaders and checks for consistency.

Spark's casts alone are too permissive for price feeds: they accept ``2024`` as a date and ``1d`` as
a number. A cell is cast only if it matches the expected format.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType

from pricepanel.functions.numeric import as_column

_DATE = r"^\s*((?!0000)\d{4}-\d\d-\d\d)(?:[ T]\d.*)?\s*$"
_NUMBER = r"^\s*+(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+|NaN)\s*+$"
_CELL_AFTER_COMMA = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'


def parse_date(cell: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring any time component; return null if invalid."""
    return F.regexp_extract(cell, _DATE, 1).try_cast("date")


def parse_number(cell: Column | str) -> Column:
    """Parse ``NaN`` or a decimal number with optional sign and exponent; return null if invalid."""
    cell = as_column(cell)
    # Fast path: any other format the cast accepts is hexadecimal or ends in a letter, so most
    # cells can skip the regex, which is more expensive than the cast.
    is_plain = (
        F.substring(cell, -1, 1).between("0", "9")
        & ~cell.contains("x")
        & ~cell.contains("X")
    )
    return F.when(is_plain | cell.rlike(_NUMBER), cell.try_cast("double"))


def parse_cell(
    cell: Column | str, data_type: DataType, date_format: str | None = None
) -> Column:
    """Parse a text cell as the declared type; return null if empty or malformed."""
    if isinstance(data_type, DateType):
        return F.try_to_date(cell, date_format) if date_format else parse_date(cell)
    if isinstance(data_type, DoubleType):
        return parse_number(cell)
    return F.nullif(cell, F.lit(""))


def is_blank(line: Column | str) -> Column:
    """Return true for lines of only spaces and control characters, which the CSV reader skips."""
    return ~as_column(line).rlike(r"[^\x00-\x20]")


def split_cells(line: Column | str) -> Column:
    """Split a CSV line into any number of cells, removing enclosing quotes."""

    def unquote(cell: Column) -> Column:
        unquoted = F.regexp_replace(F.regexp_extract(cell, '^"(.*)"$', 1), '""', '"')
        return F.when(cell.rlike('^".*"$'), unquoted).otherwise(cell)

    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA))
    return F.transform(cells, unquote)


def normalize_name(name: str) -> str:
    """Trim and lowercase a column name, and replace spaces and hyphens with underscores."""
    return name.strip().lower().translate(str.maketrans(" -", "__"))


def normalize_name_expr(cell: Column | str) -> Column:
    """Apply the rules of :func:`normalize_name` as a column expression."""
    trimmed = F.regexp_replace(cell, r"(?U)^\s+|\s+$", "")
    name = F.translate(trimmed, f"{ascii_uppercase} -", f"{ascii_lowercase}__")
    # The first call to lower takes seconds to load Unicode tables, so limit it to non-ASCII names.
    return F.when(name.rlike(r"\P{ASCII}"), F.lower(name)).otherwise(name)


def asset_from_file_name(file_name: Column | str) -> Column:
    """Derive the series key from a price file name by removing any ``coin_`` and ``.csv``."""
    return F.replace(F.replace(file_name, F.lit("coin_")), F.lit(".csv"))
