"""Tests for writing, upserting into and compacting month-partitioned tables."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricepanel.operators.cleaning import current_bars
from pricepanel.operators.features import RETURN, feature_table, with_calendar
from pricepanel.plans.compaction import compact, land_deliveries, landing_table
from pricepanel.plans.upsert import merge_updates
from pricepanel.queries import jobs
from pricepanel.queries.inputs import WITH_RETURNS
from pricepanel.sources.monthly_table import MONTH_COLUMNS, MonthlyTable
from pricepanel.sources.schemas import DELIVERY_SCHEMA
from pricepanel.sources.tables import read_table
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    corrupted_files,
    make_deliveries,
    rows,
    measure_shuffle_bytes,
)

# One bar in each of January, February, April and May.
HISTORY = [(1, "A", 30, 10), (2, "A", 40, 20), (3, "A", 100, 30), (4, "A", 130, 60)]
N_BULKY, NAME_BYTES = 12_000, 512


def make_large_deliveries(spark):
    """Build two months of bars in three partitions, with synthetic names that dominate row size."""
    name_expr = (
        "array_join(transform(sequence(1, 4), n -> sha2(concat(id, '-', n), 512)), '')"
    )
    exprs = {
        "load_seq": "id",
        "asset": "concat('A', id div 40)",
        "name": name_expr,
        "date": "date_add(DATE '2021-01-01', int(id % 40))",
        "close": "id + 1",
        "loaded_at": "'2021-03-01'",
    }
    return spark.range(N_BULKY, numPartitions=3).select(
        [
            F.expr(exprs.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in DELIVERY_SCHEMA
        ]
    )


def data_files(table: MonthlyTable) -> set[Path]:
    return set(Path(table.uri).glob("year=*/month=*/*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    curated = MonthlyTable(spark, tmp_path / "curated")
    curated.overwrite(feature_table(make_deliveries(spark, *HISTORY)))
    return curated


def run_interrupted_job(monkeypatch, table: MonthlyTable, job) -> None:
    """Run a job and interrupt it after it deletes the old files but before it writes all rows."""
    original_write = table._write

    def write_one_row_and_fail(df, mode, **options):
        original_write(df.limit(1).replace("A", "torn"), mode, **options)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(table, "_write", write_one_row_and_fail)
        job()


def test_files_use_snappy_and_respect_row_limit(spark, tmp_path):
    table = MonthlyTable(spark, tmp_path)
    bars = make_deliveries(spark, *((n, f"A{n}", 0, 1) for n in range(5001)))
    table.overwrite(feature_table(bars))
    file_metadata = [pq.read_metadata(path) for path in data_files(table)]
    assert sorted(meta.num_rows for meta in file_metadata) == [1, 5000]
    assert {meta.row_group(0).column(0).compression for meta in file_metadata} == {
        "SNAPPY"
    }
    assert rows(table.file_report()) == [(2021, 1, 5001, 2, 5000)]


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(feature_table(make_deliveries(spark, (9, "B", 40, 1))))
    assert rows(table.read(), "asset", "month") == [("B", 2)]


def test_replace_months_preserves_other_partitions(spark, table):
    table.replace_months(feature_table(make_deliveries(spark, (9, "B", 40, 1))))
    assert_rows(
        rows(table.read(), "asset", "month"), [("A", 1), ("B", 2), ("A", 4), ("A", 5)]
    )


def test_replace_months_shuffles_only_rows_of_partial_files(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": "256k", "parquet.block.size": 100_000}
    )
    table = landing_table(spark, tmp_path, max_file_rows=440)
    bars = with_calendar(make_large_deliveries(spark))
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: table.replace_months(bars))
        < N_BULKY * NAME_BYTES / 10
    )
    assert_rows(
        rows(table.file_report()), [(2021, 1, 9300, 22, 440), (2021, 2, 2700, 7, 440)]
    )
    assert sorted(rows(table.read())) == sorted(rows(bars, *table.schema.names))


def test_sql_month_filter_prunes_partitions(spark, table):
    for path in data_files(table):
        if path.parent.name != "month=2":
            # Corrupt the file so that the query fails if it is read.
            path.write_bytes(b"damaged")
    table.register("prices")
    assert rows(
        spark.sql("SELECT close FROM prices WHERE year = 2021 AND month = 2")
    ) == [(20.0,)]


def test_partition_report_matches_reference_sql(spark, data_dir):
    report = jobs.curated_table_write(spark, data_dir)
    sql = f"""{WITH_RETURNS}
        SELECT year, month, count(*) AS n_rows, count(DISTINCT asset) AS n_assets,
            min(date) AS first_date, max(date) AS last_date
        FROM returns GROUP BY ALL"""
    assert_matches_sql(report.drop("n_files", "max_file_rows"), data_dir, sql)
    assert report.filter(
        "max_file_rows > 5000 OR n_files * max_file_rows < n_rows"
    ).isEmpty()


def test_merge_recomputes_next_bar_and_skips_unaffected_partitions(spark, table):
    files_before = data_files(table)
    updates = make_deliveries(
        spark, (7, "A", 40, 15), (6, "A", 40, 99), (8, "A", 30, 10)
    )
    assert merge_updates(table, updates) == [(2021, 2), (2021, 4)]
    assert rows(table.read().orderBy("date"), RETURN) == [
        (None,),
        (50.0,),
        (100.0,),
        (100.0,),
    ]
    files_after = data_files(table)
    assert {path.parent.name for path in files_before & files_after} == {
        "month=1",
        "month=5",
    }

    assert merge_updates(table, updates) == []
    assert data_files(table) == files_after


def test_merge_reads_only_partitions_of_updated_and_next_bar(spark, table):
    steps = [
        ((5, "A", 70, 25), {"month=4"}),
        ((6, "A", 250, 90), set()),
        ((7, "A", 400, 9), set()),
    ]
    for update, required in steps:
        with corrupted_files(
            path for path in data_files(table) if path.parent.name not in required
        ):
            merge_updates(table, make_deliveries(spark, update))
    rebuilt = feature_table(
        make_deliveries(spark, *HISTORY, *(update for update, _ in steps))
    )
    assert_rows(rows(table.read()), rows(rebuilt, *table.schema.names))


def test_merge_does_not_shuffle_unchanged_bars(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    history = make_large_deliveries(spark)
    updates = make_deliveries(spark, (N_BULKY, "A7", 30, 5), (N_BULKY + 1, "B", 35, 1))
    table = MonthlyTable(spark, tmp_path, max_file_rows=200)
    table.overwrite(feature_table(history))
    assert (
        measure_shuffle_bytes(spark, lambda: merge_updates(table, updates))
        < N_BULKY * NAME_BYTES / 2
    )
    rebuilt = feature_table(current_bars(history.union(updates)))
    assert_rows(rows(table.read()), rows(rebuilt, *table.schema.names))


def test_upsert_shuffles_history_only_to_derive_features(spark, tmp_path):
    make_large_deliveries(spark).write.parquet(str(tmp_path / "price_bars.parquet"))
    make_deliveries(spark, (N_BULKY, "B", 99, 1)).write.parquet(
        str(tmp_path / "bar_updates.parquet")
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: jobs.curated_upsert(spark, str(tmp_path))
    )
    assert shuffle_bytes < 2.7 * N_BULKY * NAME_BYTES


def test_first_merge_builds_missing_index(spark, table):
    table.overwrite(feature_table(make_deliveries(spark, *HISTORY[:2])), index=False)
    merge_updates(table, make_deliveries(spark, (5, "A", 250, 30)))
    assert rows(table.read([(2021, 9)]), RETURN) == [(50.0,)]


def test_rerun_completes_interrupted_merge(spark, table, monkeypatch):
    updates = make_deliveries(spark, (7, "A", 0, 5), (8, "B", 100, 1))
    run_interrupted_job(monkeypatch, table, lambda: merge_updates(table, updates))
    merge_updates(table, updates)
    rebuilt = feature_table(make_deliveries(spark, *HISTORY).union(updates))
    assert_rows(rows(table.read()), rows(rebuilt, *table.schema.names))

    merge_updates(table, make_deliveries(spark, (9, "B", 100, 2)))
    table.finish_interrupted()
    assert rows(table.read().filter("asset = 'B'"), "close") == [(2.0,)]


def test_compaction_deduplicates_and_minimises_file_count(
    spark, tmp_path, faulty_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    deliveries = read_table(spark, faulty_dir, "price_bars").filter(
        "date >= '2024-10-01'"
    )
    table = landing_table(spark, tmp_path, max_file_rows=40)
    land_deliveries(table, deliveries, task_rows=100)
    for path in data_files(table):
        load_times = pq.read_table(path)["loaded_at"].to_pylist()
        assert len({(timestamp.year, timestamp.month) for timestamp in load_times}) == 1

    for month in compact(table).collect():
        assert (
            month.files_after == math.ceil(month.rows_after / 40) < month.files_before
        )
    expected = current_bars(deliveries, finite=True)
    assert_rows(
        rows(table.read(), *DELIVERY_SCHEMA.names),
        rows(expected, *DELIVERY_SCHEMA.names),
    )

    compacted_files = data_files(table)
    assert max(pq.read_metadata(path).num_rows for path in compacted_files) == 40
    compact(table)
    assert data_files(table) == compacted_files


def test_interrupted_compaction_recovers_without_data_loss(
    spark, tmp_path, monkeypatch
):
    table = landing_table(spark, tmp_path)
    land_deliveries(
        table, make_deliveries(spark, *HISTORY, (5, "A", 30, 11), (6, "B", 30, 1))
    )
    run_interrupted_job(monkeypatch, table, lambda: compact(table))
    land_deliveries(table, make_deliveries(spark, (7, "C", 30, 1)))
    compact(table)
    assert sorted(rows(table.read(), "load_seq")) == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_compaction_report_counts_stored_rows(spark, faulty_dir):
    report = jobs.curated_compaction(spark, faulty_dir)
    sql = """
        SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS rows_before,
            count(DISTINCT (asset, date)) AS rows_after,
            ceil(rows_after / 5000)::BIGINT AS files_after
        FROM price_bars WHERE date IS NOT NULL AND isfinite(close) GROUP BY 1, 2"""
    assert_matches_sql(report.drop("files_before"), faulty_dir, sql)
    assert report.filter("files_before < 2").select(MONTH_COLUMNS).isEmpty()
