"""Ingestion and validation queries for the raw price files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.functions.parsing import asset_from_file_name
from pricepanel.queries.inputs import (
    ASSET_OF_FILE,
    WITH_LINES,
    restore_raw_folder,
    sql_date,
    sql_number,
    sql_typed_cells,
)
from pricepanel.sources import file_checks, price_csv
from pricepanel.sources.archive import archived_headers
from pricepanel.sources.raw_folder import RawFolder
from pricepanel.sources.schemas import PRICE_FILE_SCHEMA
from pricepanel.sources.storage import save_table, scratch_folder
from pricepanel.sources.tables import read_table


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in the manifest, applying the schema by position and adding the asset."""
    return price_csv.read_price_files(restore_raw_folder(spark, data_dir)).drop(
        "file_name"
    )


LOAD_PRICE_FILES_SQL = f"{WITH_LINES} SELECT * FROM panel"


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every ``coin_*.csv`` in the folder like ``load_price_files``, but without a manifest."""
    folder = RawFolder(spark, restore_raw_folder(spark, data_dir).location.uri)
    return price_csv.read_price_files(folder).drop("file_name")


CSV_TYPED_SCAN_SQL = f"""
WITH file_manifest AS (SELECT file_name FROM price_files WHERE file_name GLOB 'coin_*.csv')
SELECT * FROM ({LOAD_PRICE_FILES_SQL})
"""


def load_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in the manifest, mapping columns by each file's header."""
    folder = restore_raw_folder(spark, data_dir)
    return price_csv.read_price_files_by_header(folder).drop("file_name")


LOAD_FILES_BY_HEADER_SQL = f"""{WITH_LINES}, headers AS (
    SELECT file_name, [
        regexp_replace(translate(lower(trim(cell)), ' -', '__'), '^market_cap$', 'marketcap')
        FOR cell IN cells] AS names
    FROM lines WHERE place = 1
)
SELECT {sql_typed_cells({name: f"list_position(names, '{name}')" for name in PRICE_FILE_SCHEMA.names})}
FROM lines JOIN headers USING (file_name) WHERE place > 1
"""


def asset_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the asset key from each downloaded file's name."""
    asset = asset_from_file_name("file_name").alias("asset")
    return read_table(spark, data_dir, "price_files").select("file_name", asset)


ASSET_FROM_FILENAME_SQL = f"SELECT file_name, {ASSET_OF_FILE} AS asset FROM price_files"


def source_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each file in the manifest: loaded, empty or missing."""
    return file_checks.audit_files(restore_raw_folder(spark, data_dir))


SOURCE_LOAD_AUDIT_SQL = f"""{WITH_LINES}, counts AS (
    SELECT file_name, count(*) FILTER (place > 1) AS n_rows
    FROM listed LEFT JOIN lines USING (file_name) GROUP BY ALL
)
SELECT DISTINCT file_name, {ASSET_OF_FILE} AS asset,
    CASE WHEN n_rows > 0 THEN 'loaded' WHEN n_rows = 0 THEN 'empty' ELSE 'missing' END AS status,
    n_rows
FROM file_manifest LEFT JOIN counts USING (file_name)
"""


def strict_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in the manifest passes schema validation for a strict load."""
    return file_checks.check_files(restore_raw_folder(spark, data_dir))


STRICT_FILE_CHECK_SQL = f"""{WITH_LINES}
SELECT file_name,
    count(*) FILTER (place = 1 AND [lower(c) FOR c IN cells] != {PRICE_FILE_SCHEMA.names}) = 0
        AS header_ok,
    count(*) FILTER (place > 1) AS n_lines,
    count(*) FILTER (place > 1 AND (
        len(cells) != 10
        OR (cells[4] != '' AND {sql_date("cells[4]")} IS NULL)
        OR len([c FOR c IN cells[:1] || cells[5:] IF c != '' AND {sql_number("c")} IS NULL]) > 0
    )) AS n_bad_lines,
    header_ok AND n_bad_lines = 0 AS accepted
FROM listed LEFT JOIN lines USING (file_name) GROUP BY file_name
"""


def rejected_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw lines dropped by cleaning, with their file, line number and reason."""
    folder = restore_raw_folder(spark, data_dir)
    return save_table(
        file_checks.rejected_lines(folder), scratch_folder(spark, "quarantine")
    )


REJECTED_LINE_QUARANTINE_SQL = f"""{WITH_LINES}
SELECT file_name, line_no, line,
    CASE WHEN {sql_date("cells[4]")} IS NULL THEN 'bad_date'
         WHEN {sql_number("cells[8]")} IS NULL THEN 'bad_close' END AS reason
FROM lines WHERE place > 1 AND reason IS NOT NULL
"""


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column name for each header field of the files in the manifest."""
    manifest = read_table(spark, data_dir, "file_manifest")
    headers = archived_headers(read_table(spark, data_dir, "price_files"))
    return price_csv.header_cells(headers.join(manifest.distinct(), "file_name"))


NORMALIZE_COLUMNS_SQL = f"""{WITH_LINES}
SELECT *, translate(lower(trim(raw_name)), ' -', '__') AS column_name
FROM (
    SELECT file_name, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS raw_name
    FROM lines WHERE place = 1
)
"""
