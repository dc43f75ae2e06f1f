"""End-to-end tests for the daily batch job and the CLI, using synthetic files."""

from pathlib import Path

import pytest

from pricepanel import cli
from pricepanel.operators.features import RETURN
from pricepanel.plans.daily_job import JobPaths, build_line_features, run_daily_job
from pricepanel.queries.jobs import storage_report_job
from pricepanel.sources.file_checks import InvalidPriceFileError
from pricepanel.sources.price_csv import read_price_files
from pricepanel.sources.raw_folder import RawFolder
from tests.helpers import (
    assert_rows,
    make_deliveries,
    make_price_csv,
    rows,
    write_files,
)
from tests.made_up import PRICE_FILES, write_tables

FILES = {
    "coin_Bitcoin.csv": make_price_csv(100, 110, 99),
    "coin_Alpha.csv": make_price_csv(10, "n/a", 15),
    "coin_Empty.csv": make_price_csv(),
}


def test_job_writes_all_outputs_and_is_idempotent(spark, tmp_path, caplog):
    raw = write_files(tmp_path / "raw", FILES)
    paths = JobPaths(
        raw, *(str(tmp_path / name) for name in ("table", "reports", "rejected"))
    )
    result = run_daily_job(spark, paths, [*FILES, "coin_Gone.csv"])

    assert "missing file 'coin_Gone.csv'" in caplog.text
    assert "empty file 'coin_Empty.csv'" in caplog.text
    assert {path.name for path in Path(paths.reports).iterdir()} == set(result.analyses)
    assert rows(result.analyses["benchmark_comovement"]) == [
        ("Alpha", -500.0, 50.0, -10.0)
    ]
    assert rows(result.analyses["latest_volatility_top"], "rolling_volatility_pct") == [
        (14.14,)
    ]
    assert rows(spark.read.parquet(paths.quarantine), "line_no", "reason") == [
        (3, "bad_close")
    ]

    first_run_rows = rows(result.table.read())
    assert len(first_run_rows) == 5
    assert_rows(rows(run_daily_job(spark, paths).table.read()), first_run_rows)


def test_job_accepts_uri_roots(spark, tmp_path, caplog):
    write_files(tmp_path / "source" / "raw", FILES)
    paths = JobPaths.between_roots(
        (tmp_path / "source").as_uri(), (tmp_path / "target").as_uri()
    )
    run_daily_job(spark, paths, ["coin_Alpha.csv", "coin_Gone.csv"])
    assert "missing file 'coin_Gone.csv'" in caplog.text
    processed = spark.read.parquet(str(tmp_path / "target" / "processed"))
    assert_rows(rows(processed, RETURN), [(None,), (50.0,)])
    summary = spark.read.parquet(str(tmp_path / "target" / "reports" / "asset_summary"))
    assert rows(summary) == [("Alpha", 2, 50.0, None, 15.0, 10.0)]
    audit = spark.read.parquet(str(tmp_path / "target" / "load_audit"))
    assert_rows(
        rows(audit, "asset", "status"), [("Alpha", "loaded"), ("Gone", "missing")]
    )


def test_job_logs_names_and_counts_of_skipped_files(spark, tmp_path, caplog):
    empty, missing = (
        [f"coin_{prefix}{n}.csv" for n in range(30)] for prefix in ("Bare", "Gone")
    )
    raw = write_files(tmp_path / "raw", dict.fromkeys(empty, make_price_csv()))
    run_daily_job(spark, JobPaths(raw, str(tmp_path / "table")), empty + missing)
    assert all(f"empty file {name!r}" in caplog.text for name in empty)
    assert all(f"missing file {name!r}" in caplog.text for name in missing)
    assert "30 empty files" in caplog.text and "30 missing files" in caplog.text


def test_storage_report_counts_all_rows_with_duplicate_dates(spark, tmp_path):
    # Alpha's returns are 100, -50 and 100; the last two share a date.
    files = {
        **FILES,
        "coin_Alpha.csv": make_price_csv(10, 20, 10) + "9,,,2021-01-03,,,,20,,",
    }
    write_tables(
        tmp_path,
        price_files=[
            {"file_name": name, "content": text} for name, text in files.items()
        ],
        file_manifest=[
            {"file_name": name} for name in ["coin_Gone.csv", *files, *files]
        ],
    )
    report = storage_report_job(spark, str(tmp_path)).orderBy("position").collect()

    def get_section(name, measure, *columns):
        section_rows = [
            row for row in report if (row.section, row.measure) == (name, measure)
        ]
        assert [row.position for row in section_rows] == list(
            range(1, len(section_rows) + 1)
        )
        return [
            (*(row[column] for column in columns), row.value) for row in section_rows
        ]

    assert get_section(
        "source_load_audit", "n_rows", "file_name", "asset", "status"
    ) == [
        ("coin_Alpha.csv", "Alpha", "loaded", 4),
        ("coin_Bitcoin.csv", "Bitcoin", "loaded", 3),
        ("coin_Empty.csv", "Empty", "empty", 0),
        ("coin_Gone.csv", "Gone", "missing", None),
    ]
    assert get_section(
        "latest_volatility_top", "rolling_volatility_pct", "asset", "status"
    ) == [
        ("Alpha", None, 106.07),
        ("Alpha", None, 86.6),
        ("Bitcoin", None, 14.14),
    ]
    assert get_section("benchmark_comovement", "mean_cross_product") == [(166.6667,)]
    assert get_section("monthly_seasonality", "mean_return_pct", "period") == [(1, 30)]
    assert get_section("panel_coverage", "n_rows") == [(7,)]


def test_job_failure_is_logged_and_raised(spark, tmp_path, caplog):
    paths = JobPaths.between_folders(
        write_files(tmp_path / "raw", FILES), tmp_path / "out"
    )
    with pytest.raises(InvalidPriceFileError):
        run_daily_job(spark, paths, strict=True)
    assert "failed" in caplog.text
    assert not (tmp_path / "out").exists()


def test_splitting_oversized_series_preserves_results(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = {**PRICE_FILES, "coin_Hot.csv": make_price_csv(*range(1, 9)) * 30}
    lines = read_price_files(RawFolder(spark, write_files(tmp_path, files)))
    assert_rows(
        rows(build_line_features(lines, max_series_lines=10)),
        rows(build_line_features(lines)),
    )


@pytest.fixture
def command(spark, capsys):
    def run(*argv) -> str:
        cli.run(spark, cli.parse(list(map(str, argv))))
        return capsys.readouterr().out

    return run


def test_cli_builds_updates_and_queries_table(spark, tmp_path, command):
    raw = write_files(
        tmp_path / "raw", {**FILES, "list.txt": "coin_Alpha.csv\n\ncoin_Gone.csv\n"}
    )
    manifest = tmp_path / "raw" / "list.txt"
    table = tmp_path / "out" / "processed"
    make_deliveries(spark, (1, "Alpha", 1, 12.5)).write.parquet(
        str(tmp_path / "updates")
    )

    assert "missing" in command("audit", raw, "--manifest", manifest)
    assert "false" in command("check", raw)
    assert "Janeiro" in command("daily", raw, tmp_path / "out", "--manifest", manifest)
    assert "Rewrote 1 months" in command("upsert", tmp_path / "updates", table)
    assert "37.5" in command("sql", table, "SELECT sum(close) FROM curated_prices")


def test_cli_lands_compacts_and_streams_deliveries(spark, tmp_path, command):
    feed = tmp_path / "feed"
    make_deliveries(spark, (1, "A", 0, 11), (2, "A", 0, 12.5)).write.parquet(str(feed))
    command("land", feed, tmp_path / "landing")
    command("compact", tmp_path / "landing", "--save", tmp_path / "report")
    report = spark.read.parquet(str(tmp_path / "report"))
    assert rows(report, "rows_before", "rows_after") == [(2, 1)]
    assert "12.5" in command("stream", "bars", feed, tmp_path / "state")


def test_cli_runs_named_query_on_data_dir(command, sample_dir):
    assert "Domingo" in command("query", "weekday_seasonality", sample_dir)
