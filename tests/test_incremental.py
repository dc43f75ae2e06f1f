"""Tests that merges in any order match a full rebuild, even for series with multi-month gaps."""

import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from pricepanel.operators.cleaning import current_bars
from pricepanel.operators.features import RETURN, feature_table, with_returns
from pricepanel.plans.upsert import merge_updates
from pricepanel.sources.monthly_table import MonthlyTable
from pricepanel.streaming.bars import CurrentBarsJob
from tests.helpers import assert_rows, make_deliveries, rows

COLUMNS = ["asset", "date", "close", "prev_close", RETURN]


@pytest.fixture(scope="module")
def batches(spark):
    rng = random.Random(0)
    records = [
        (load_seq, f"A{rng.randrange(60)}", 12 * rng.randrange(-8, 8), rng.randrange(5))
        for load_seq in range(400)
    ]
    return [
        make_deliveries(spark, *records[start : start + 100])
        for start in range(0, 400, 100)
    ]


@pytest.fixture(scope="module")
def rebuilt(batches):
    return rows(with_returns(current_bars(reduce(DataFrame.union, batches))), *COLUMNS)


def test_curated_table_merges_match_full_rebuild(spark, tmp_path, batches, rebuilt):
    table = MonthlyTable(spark, tmp_path)
    table.overwrite(feature_table(current_bars(batches[0])))
    for updates in batches[1:]:
        merge_updates(table, updates)
    assert_rows(rows(table.read(), *COLUMNS), rebuilt)


def test_streaming_merges_match_full_rebuild_across_snapshots(
    spark, tmp_path, batches, rebuilt
):
    job = CurrentBarsJob(spark, tmp_path)
    job.bars.snapshot_every = job.index.snapshot_every = 2
    for batch_id, position in enumerate([2, 0, 3, 1]):
        job.merge(batches[position].select(*job.columns), batch_id)
    assert_rows(rows(job.result(), *COLUMNS), rebuilt)
