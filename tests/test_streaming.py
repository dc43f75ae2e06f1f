"""Tests that streaming results are unaffected by restarts and out-of-order deliveries."""

import gzip
import time

import pytest
from pyspark.errors import StreamingQueryException

from pricepanel.queries import streams
from pricepanel.sources.raw_folder import RawFolder
from pricepanel.sources.storage import Location
from pricepanel.sources.tables import read_table
from pricepanel.streaming.alerts import ExtremeMovesJob
from pricepanel.streaming.bars import CurrentBarsJob
from pricepanel.streaming.batch_table import BatchTable
from pricepanel.streaming.benchmark import BenchmarkPricesJob
from pricepanel.streaming.feed import read_feed, replay
from pricepanel.streaming.file_ingest import FileIngestJob
from pricepanel.streaming.seasonality import MonthlySeasonalityJob
from pricepanel.streaming.volatility import LatestVolatilityJob
from pricepanel.streaming.weekly import WeeklyBarsJob
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    corrupted_files,
    day,
    make_deliveries,
    make_price_csv,
    rows,
    write_files,
)
from tests.made_up import EDGE_CASE_FILE_NAMES, UNRELATED_FILES

EXPECTED_SQL_BY_JOB = {
    CurrentBarsJob: streams.STREAM_BAR_UPSERT_SQL,
    MonthlySeasonalityJob: streams.STREAM_MONTHLY_SEASONALITY_SQL,
    LatestVolatilityJob: streams.STREAM_LATEST_VOLATILITY_SQL,
    ExtremeMovesJob: streams.STREAM_EXTREME_MOVES_SQL,
    WeeklyBarsJob: streams.STREAM_WEEKLY_BARS_SQL,
    BenchmarkPricesJob: streams.STREAM_BENCHMARK_JOIN_SQL,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends deliveries to the feed and runs a job from its checkpoint."""

    def run_job(job_type, deliveries_df=None):
        if deliveries_df is not None:
            deliveries_df.write.parquet(str(tmp_path / "feed"), mode="append")
        job = job_type(spark, tmp_path / "job")
        job.catch_up(read_feed(spark, str(tmp_path / "feed")))
        return job

    return run_job


@pytest.mark.parametrize("job_type", EXPECTED_SQL_BY_JOB)
def test_result_is_unchanged_by_out_of_order_rows_duplicates_and_restart(
    spark, faulty_dir, deliver, monkeypatch, job_type
):
    def fail_commit(_):
        raise Stopped

    deliveries_df = read_table(spark, faulty_dir, "price_bars")
    deliver(job_type, deliveries_df.filter("load_seq > 5000"))
    # Simulate a failure after the batch's rows are written but before they are committed.
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Location, "touch", fail_commit)
        deliver(job_type, deliveries_df.filter("load_seq < 7000"))
    assert_matches_sql(
        deliver(job_type).result(), faulty_dir, EXPECTED_SQL_BY_JOB[job_type]
    )


@pytest.mark.parametrize("n_writes", [1, 2, 3, 4])
def test_interrupted_batch_is_applied_exactly_once(
    spark, deliver, monkeypatch, n_writes
):
    deliver(
        MonthlySeasonalityJob,
        make_deliveries(spark, (1, "A", 0, 10), (2, "A", 2, 1e18)),
    )
    original_upsert = BatchTable.upsert
    completed_writes = []

    def upsert_then_fail(table, changes, batch_id):
        completed_writes.append(original_upsert(table, changes, batch_id))
        if len(completed_writes) == n_writes:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(BatchTable, "upsert", upsert_then_fail)
        deliver(MonthlySeasonalityJob, make_deliveries(spark, (3, "A", 2, 12.1)))
    job = deliver(MonthlySeasonalityJob, make_deliveries(spark, (4, "A", 1, 11)))
    assert rows(job.result()) == [(1, 10.0, 0.0, 3)]


def test_batch_writes_only_changed_bars(spark, deliver):
    history = [(n, asset, 2 * n, 10 + n) for n in range(5) for asset in "AB"]
    deliver(CurrentBarsJob, make_deliveries(spark, *history))
    job = deliver(
        CurrentBarsJob, make_deliveries(spark, (9, "A", 5, 24), (0, "B", 8, 1))
    )
    changes = rows(job.bars.changes(1), "asset", "date", "prev_close")
    assert_rows(changes, [("A", day(5), 12.0), ("A", day(6), 24.0)])


@pytest.mark.parametrize(
    ("job_type", "columns", "expected"),
    [
        (CurrentBarsJob, ["prev_close"], [None, 10, 20, 25, 30, None, 2, 4]),
        (MonthlySeasonalityJob, ["mean_return_pct"], [None, 100, 25, 20, 62.5]),
        (BenchmarkPricesJob, ["price_in_benchmark"], [5, 5, 12]),
    ],
)
def test_batch_prunes_unaffected_month_partitions(
    spark, tmp_path, deliver, job_type, columns, expected
):
    # Load bars for January, February and April, then backfill March and add a day in September.
    history = [(1, "A", 30, 10), (2, "A", 40, 20), (3, "A", 100, 30)]
    deliver(
        job_type,
        make_deliveries(spark, *history, (4, "Bitcoin", 30, 2), (5, "Bitcoin", 40, 4)),
    )
    updates_df = make_deliveries(
        spark, (6, "A", 70, 25), (7, "A", 250, 60), (8, "Bitcoin", 250, 5)
    )
    with corrupted_files(tmp_path.glob("job/*/*/part=20210[12]/*.parquet")):
        job = deliver(job_type, updates_df)
    assert_rows(
        rows(job.result(), *columns), [(value and float(value),) for value in expected]
    )


def test_each_price_file_is_ingested_once(spark, tmp_path):
    raw_uri = write_files(
        tmp_path / "raw", {"coin_A 1.csv": make_price_csv(1, "?", 3), "notes.txt": "x"}
    )
    FileIngestJob(spark, tmp_path / "job").catch_up(RawFolder(spark, raw_uri))
    write_files(
        tmp_path / "raw",
        {"coin_B.csv": make_price_csv(4), "coin_[C].csv": make_price_csv(5)},
    )
    write_files(tmp_path / "raw" / "old", {"coin_B.csv": make_price_csv(6)})
    ingested_df = FileIngestJob(spark, tmp_path / "job").catch_up(
        RawFolder(spark, raw_uri)
    )
    expected = [("A 1", 1.0), ("A 1", 3.0), ("B", 4.0), ("[C]", 5.0)]
    assert_rows(rows(ingested_df, "asset", "close"), expected)
    assert (tmp_path / "job" / "lines" / "year=2021" / "month=1").is_dir()


def test_ingest_reads_only_manifest_files_and_recovers_from_failed_batch(
    spark, tmp_path
):
    content = make_price_csv(5).replace("0,Name", "0,Na\rme")
    raw_uri = write_files(
        tmp_path / "raw", dict.fromkeys(EDGE_CASE_FILE_NAMES, content) | UNRELATED_FILES
    )
    folder = RawFolder(
        spark, raw_uri, [*EDGE_CASE_FILE_NAMES, "torn.csv.gz", "coin_Gone.csv"]
    )
    job = FileIngestJob(spark, tmp_path / "job", 2)
    gzip_path = tmp_path / "raw" / "torn.csv.gz"
    gzip_path.write_bytes(gzip.compress(content.encode()))
    with corrupted_files([gzip_path]), pytest.raises(
        StreamingQueryException, match="torn.csv.gz"
    ):
        job.catch_up(folder)
    expected = [(asset, "Na\rme") for asset in ("_x", ".x", "X:Y", "torn.gz")]
    assert_rows(rows(job.catch_up(folder), "asset", "name"), expected)
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == 2


def test_running_ingest_discovers_new_files(spark, tmp_path):
    raw_uri = write_files(tmp_path / "raw", {"draft": make_price_csv(5)})
    job = FileIngestJob(spark, tmp_path / "job")
    ingest_query = job.start(RawFolder(spark, raw_uri), every="1 second")
    try:
        (tmp_path / "raw" / "coin_A.csv").hardlink_to(tmp_path / "raw" / "draft")
        deadline = time.monotonic() + 60
        while len(ingest_query.recentProgress) < 2 and time.monotonic() < deadline:
            ingest_query.awaitTermination(0.2)
    finally:
        for query in [ingest_query, *spark.streams.active]:
            query.stop()
    assert rows(job.result(), "asset", "close") == [("A", 5.0)]


def test_replay_emits_all_rows_across_micro_batches(spark, tmp_path, sample_dir):
    deliveries_df = read_table(spark, sample_dir, "price_bars")
    batch_sizes = []
    writer = replay(deliveries_df, str(tmp_path / "feed"), batches=4).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert len(batch_sizes) == 4
    assert sum(batch_sizes) == deliveries_df.count()


def test_reads_skip_batches_compacted_into_snapshot(spark, tmp_path):
    schema = "key int, value int"
    table = BatchTable(spark, tmp_path, schema, ["key"], snapshot_every=2)
    assert table.current().isEmpty()
    for batch_id, changes in enumerate([[(1, 1), (2, 1)], [(1, 2)], [(3, 3)]]):
        table.upsert(spark.createDataFrame(changes, schema), batch_id)
    assert_rows(rows(table.current()), [(1, 2), (2, 1), (3, 3)])
    assert_rows(rows(table.current(before=1)), [(1, 1), (2, 1)])
    assert table.versions().count() == 3


def test_snapshot_rewrites_only_changed_month_partitions(spark, tmp_path):
    schema = "date date, value int"
    table = BatchTable(
        spark, tmp_path, schema, ["date"], snapshot_every=1, by_month=True
    )
    for batch_id, changes in enumerate([[(day(0), 1), (day(40), 1)], [(day(40), 2)]]):
        table.upsert(spark.createDataFrame(changes, schema), batch_id)
    assert [path.name for path in tmp_path.glob("*1-snapshot/part=*")] == [
        "part=202102"
    ]
    assert_rows(rows(table.versions(), "date", "value"), [(day(0), 1), (day(40), 2)])


def test_run_expires_only_its_own_superseded_directories(spark, tmp_path):
    for batch_ids in ([0], [1, 2, 3]):
        table = BatchTable(spark, tmp_path, "id bigint", ["id"], snapshot_every=2)
        for batch_id in batch_ids:
            table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    remaining_dirs = sorted(path.name[9:] for path in tmp_path.iterdir())
    assert remaining_dirs == [
        "0-changes",
        "1-snapshot",
        "2-changes",
        "3-changes",
        "3-snapshot",
    ]
    assert sorted(rows(table.current())) == [(0,), (1,), (2,), (3,)]
