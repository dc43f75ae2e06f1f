"""Tests for reading price file directories, using synthetic and deliberately malformed data."""

import datetime as dt
import gzip

import pytest
from pyspark.errors import PythonException

from pricepanel.sources.archive import restore_files
from pricepanel.sources.file_checks import (
    InvalidPriceFileError,
    audit_files,
    check_files,
    rejected_lines,
)
from pricepanel.sources.price_csv import read_price_files, read_price_files_by_header
from pricepanel.sources.raw_folder import RawFolder
from pricepanel.sources.schemas import PRICE_FILE_HEADER
from tests.helpers import assert_rows, day, make_price_csv, rows, write_files
from tests.made_up import EDGE_CASE_FILE_NAMES, MANIFEST, PRICE_FILES, UNRELATED_FILES

SWAPPED_HEADER = PRICE_FILE_HEADER.replace("High,Low", "Low,High")


def test_restore_files_preserves_exact_content(spark, tmp_path):
    files_df = spark.createDataFrame(
        PRICE_FILES.items(), "file_name string, content string"
    )
    folder = tmp_path / "a folder #1"
    assert restore_files(files_df, f"file://{folder}") == len(PRICE_FILES)
    assert {
        path.name: path.read_bytes().decode() for path in folder.iterdir()
    } == PRICE_FILES


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../out.csv", "x")], "file_name string, content string"
    )
    with pytest.raises(PythonException, match="not the name of a file"):
        restore_files(files_df, str(tmp_path / "raw"))
    assert not (tmp_path / "out.csv").exists()


def test_missing_and_empty_files_are_skipped_with_warning(spark, tmp_path, caplog):
    uri = write_files(
        tmp_path, {"coin_A#1.csv": make_price_csv(5), "coin_Empty.csv": ""}
    )
    folder = RawFolder(spark, uri, ["coin_A#1.csv", "coin_Empty.csv", "coin_Gone.csv"])
    assert rows(read_price_files(folder), "asset", "close") == [("A#1", 5.0)]
    assert "missing file 'coin_Gone.csv'" in caplog.text
    assert "empty file 'coin_Empty.csv'" in caplog.text
    with pytest.raises(FileNotFoundError, match=r"\['coin_Gone.csv'\]"):
        read_price_files(folder, on_missing="fail")


@pytest.mark.parametrize("manifest", [["coin_Gone.csv"], [], None])
def test_load_raises_when_no_files_match(spark, tmp_path, manifest):
    folder = RawFolder(spark, write_files(tmp_path, {"notes.txt": "x"}), manifest)
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        read_price_files(folder)


def test_files_not_in_manifest_are_never_opened(spark, tmp_path):
    uri = write_files(
        tmp_path, {"coin_A.csv": make_price_csv(5), "broken.csv.gz": "not gzip"}
    )
    folder = RawFolder(spark, uri, ["coin_A.csv"])
    assert rows(read_price_files(folder, strict=True), "asset") == [("A",)]


def test_all_files_not_in_manifest_are_excluded(spark, tmp_path):
    files = {f"coin_{asset}.csv": make_price_csv(5) for asset in "ABCDEFGH"}
    uri = write_files(tmp_path, files | UNRELATED_FILES)
    folder = RawFolder(spark, uri, ["coin_B.csv", "coin_D.csv", "coin_G.csv"])
    assert_rows(rows(read_price_files(folder), "asset"), [("B",), ("D",), ("G",)])


def test_manifest_files_with_edge_case_names_are_read(spark, tmp_path):
    content = make_price_csv(5, "?", header=SWAPPED_HEADER)
    uri = write_files(tmp_path, dict.fromkeys(EDGE_CASE_FILE_NAMES, content))
    folder = RawFolder(spark, uri, EDGE_CASE_FILE_NAMES)

    def assert_row_per_file(df, **values):
        expected = [(name, *values.values()) for name in EDGE_CASE_FILE_NAMES]
        assert_rows(rows(df, "file_name", *values), expected)

    assert_row_per_file(read_price_files(folder).dropna(), high=9.0)
    assert_row_per_file(read_price_files_by_header(folder).dropna(), high=1.0)
    assert_row_per_file(audit_files(folder), status="loaded", n_rows=2)
    assert_row_per_file(check_files(folder), header_ok=False, n_lines=2, n_bad_lines=1)
    assert_row_per_file(rejected_lines(folder), line_no=3)


def test_reads_gzip_and_reports_corrupt_file_name(spark, tmp_path):
    uri = write_files(tmp_path, {"broken.csv.gz": "not gzip"})
    (tmp_path / "good.csv.gz").write_bytes(
        gzip.compress(make_price_csv(*range(50)).encode())
    )
    assert (
        read_price_files(RawFolder(spark, uri, ["good.csv.gz"], block_bytes=99)).count()
        == 50
    )
    with pytest.raises(PythonException, match="Cannot read 'broken.csv.gz'"):
        audit_files(RawFolder(spark, uri, ["broken.csv.gz"])).collect()


def test_bare_carriage_return_is_not_a_line_separator(spark, tmp_path):
    content = make_price_csv(5, "?").replace("\n", "\r\n").replace("0,Name", "0,Na\rme")
    folder = RawFolder(spark, write_files(tmp_path, {"coin_A.csv": content}))
    assert_rows(
        rows(read_price_files(folder), "name", "close"),
        [("Na\rme", 5.0), ("Name", None)],
    )
    assert rows(rejected_lines(folder), "line_no", "line") == [
        (3, content.split("\r\n")[2])
    ]


def test_columns_map_by_position_unless_read_by_header(spark, tmp_path):
    files = {"coin_A.csv": make_price_csv(5, header=SWAPPED_HEADER)}
    folder = RawFolder(spark, write_files(tmp_path, files))
    assert rows(read_price_files(folder), "high", "low") == [(9.0, 1.0)]
    assert rows(read_price_files_by_header(folder), "high", "low") == [(1.0, 9.0)]


@pytest.mark.parametrize(
    "content",
    [
        make_price_csv(5, header=SWAPPED_HEADER),
        make_price_csv("$3"),
        make_price_csv(5) + "1,A\n",
    ],
)
def test_strict_load_reports_invalid_file_name(spark, tmp_path, content):
    files = {"coin_Good.csv": make_price_csv(5), "coin_Bad.csv": content}
    with pytest.raises(InvalidPriceFileError, match="coin_Bad.csv") as exc_info:
        read_price_files(RawFolder(spark, write_files(tmp_path, files)), strict=True)
    assert "coin_Good.csv" not in str(exc_info.value)


def test_load_supports_custom_date_format(spark, tmp_path):
    content = make_price_csv(5).replace(str(day(0)), "03/01/2021")
    folder = RawFolder(spark, write_files(tmp_path, {"coin_A.csv": content}))
    prices_df = read_price_files(folder, strict=True, date_format="dd/MM/yyyy")
    assert rows(prices_df, "date") == [(dt.date(2021, 1, 3),)]


def test_valid_and_rejected_counts_sum_to_audit_count(spark, tmp_path):
    folder = RawFolder(spark, write_files(tmp_path, PRICE_FILES), MANIFEST)
    valid_count = (
        read_price_files(folder)
        .dropna(subset="date")
        .filter("close IS NOT NULL")
        .count()
    )
    audit_count = sum(row.n_rows or 0 for row in audit_files(folder).collect())
    assert valid_count + rejected_lines(folder).count() == audit_count


def test_splitting_file_into_blocks_preserves_results(spark, tmp_path):
    closes = ["?" if i % 7 == 0 else i for i in range(200)]
    content = "\n" * 700 + make_price_csv(*closes, header=SWAPPED_HEADER)
    folder = RawFolder(
        spark, write_files(tmp_path, {"coin_A.csv": content}), block_bytes=500
    )
    assert folder.lines().select("block").distinct().count() > 10

    numbered_lines = enumerate(content.split("\n"), start=1)
    expected = [
        (line_no, line, "bad_close") for line_no, line in numbered_lines if "?" in line
    ]
    assert_rows(rows(rejected_lines(folder), "line_no", "line", "reason"), expected)
    assert rows(check_files(folder)) == [
        ("coin_A.csv", False, 200, len(expected), False)
    ]
    assert rows(read_price_files_by_header(folder), "high") == [(1.0,)] * 200
