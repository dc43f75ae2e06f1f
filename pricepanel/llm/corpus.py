"""Shared input and output handling for document operators.

A documents table has an integer ``doc_id``, a ``text`` column and any extra columns. Unless an
operator documents otherwise:

- Null text is treated as empty, and text is never truncated. Invalid UTF-8 bytes are decoded as
  the replacement character.
- A document is keyed by its id and text. Rows that match on both get the same result, and rows
  that share only the id are separate documents.
- A null id is treated as the largest id and restored to null in the result.
- Extra columns never collide with an operator's internal columns, whatever their names. Reports
  omit them, and functions that return the cleaned corpus pass them through unchanged. The exception
  is a numeric ``n_chars``, which is recomputed when the text is shortened.
- Empty input returns an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from pricepanel.llm.arrays import changes, lengths_to_offsets, find_run_bounds
from pricepanel.operators.bloom import might_contain

DOC_KEY = ["doc_id", "text_hash"]
_NULL_ID_SENTINEL = 2**63 - 1
# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _key_columns() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc_id"), F.xxhash64(_text_or_empty()).alias("text_hash")]


def to_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select :data:`DOC_KEY` and ``text`` for every row, filling in any nulls."""
    return docs.select(
        *_key_columns(), F.make_valid_utf8(_text_or_empty()).alias("text"), *extra_cols
    )


def restore_doc_id(col_name: str = "doc_id") -> Column:
    """Convert the sentinel id from :func:`to_keyed_texts` back to null."""
    return F.nullif(F.col(col_name), F.lit(_NULL_ID_SENTINEL)).alias(col_name)


def to_keyed_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select :data:`DOC_KEY` and nest the input in a ``row`` struct to avoid name collisions."""
    return docs.select(*_key_columns(), F.struct("*").alias("row"), *extra_cols)


def restore_rows(rows: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct from :func:`to_keyed_rows` back into the input columns."""
    return rows.select("row.*")


def restore_rows_without_lines(rows: DataFrame, line_numbers_col: str) -> DataFrame:
    """Restore keyed rows, dropping the 0-based lines listed in an array column; null keeps all."""
    remaining_sql = f"array_except(sequence(0, size(lines) - 1), {line_numbers_col})"
    rows = rows.withColumn(
        "lines", F.when(F.isnotnull(line_numbers_col), F.split("row.text", "\n"))
    )
    rows = rows.withColumn(
        "cut", F.array_join(F.expr(f"transform({remaining_sql}, n -> lines[n])"), "\n")
    )
    row = F.col("row").withField("text", F.coalesce("cut", "row.text"))
    for field in rows.schema["row"].dataType:
        if field.name == "n_chars" and isinstance(field.dataType, NumericType):
            n_chars = F.coalesce(F.length("cut").cast(field.dataType), "row.n_chars")
            row = row.withField("n_chars", n_chars)
    return restore_rows(rows.select(row.alias("row")))


def left_join_sparse(texts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join a materialized table that covers a minority of the documents.

    A Bloom filter limits the shuffle to the texts that may have a match.
    """
    may_match = might_contain(annotations)
    joined = texts.where(may_match).join(annotations, DOC_KEY, "left")
    return joined.unionByName(texts.where(~may_match), allowMissingColumns=True)


def split_batch_by_size(
    batch: pa.RecordBatch, n_bytes: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks at row boundaries, given each row's text size in bytes."""
    for first, last in zip(
        *find_run_bounds(
            changes(lengths_to_offsets(n_bytes.to_numpy())[:-1] // _CHUNK_BYTES)
        )
    ):
        yield batch.slice(first, last - first + 1)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Split batches at row boundaries and yield each chunk's UTF-8 encoded texts and its rows."""
    for batch in batches:
        for chunk in split_batch_by_size(batch, pc.binary_length(batch["text"])):
            yield chunk["text"].cast(pa.binary()).to_pylist(), chunk


def map_texts(
    rows: DataFrame,
    map_fn: Callable[[list[bytes], pa.RecordBatch], dict[str, Any]],
    output_ddl: str,
    keep: Sequence[str] = tuple(DOC_KEY),
) -> DataFrame:
    """Apply ``map_fn`` to text chunks; return the ``keep`` columns, then those in ``output_ddl``.

    For each output column, ``map_fn`` returns either one value per text, or any number of values
    along with a ``row`` array that gives the index of each value's source text.
    """
    schema = StructType(
        [*(rows.schema[name] for name in keep), *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, chunk in iter_text_chunks(batches):
            computed_cols = map_fn(texts, chunk)
            row_indices = computed_cols.pop("row", np.arange(len(texts)))
            passthrough_cols = {name: chunk[name].take(row_indices) for name in keep}
            yield pa.RecordBatch.from_pydict(
                passthrough_cols | computed_cols, arrow_schema
            )

    return rows.mapInArrow(map_batches, schema)
