"""Tests for the query plan and task distribution properties needed to scale to large inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricepanel.operators import ordering, skew
from pricepanel.queries.catalog import QUERIES
from pricepanel.sources import storage
from tests.helpers import rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_keys(df) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_executed_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@pytest.mark.parametrize(
    "name",
    """
    feature_table rolling_volatility calendar_window_volatility ewma_volatility value_at_risk
    max_drawdown trailing_returns return_streaks return_outliers return_autocorrelation
    asset_best_month weekday_consistency seasonal_walk_forward monthly_return_matrix
    calendar_gaps fill_calendar_gaps garch_volatility clipped_volatility
    """.split(),
)
def test_per_asset_queries_shuffle_once_after_deduplication(spark, sample_dir, name):
    assert shuffle_keys(QUERIES[name](spark, sample_dir)) == ["asset", "asset, date"]


@pytest.mark.parametrize(
    ("name", "reduction"),
    [
        ("monthly_seasonality", r"partial_max_by\(close"),
        ("feature_table", r"WindowGroupLimit \[asset.*Partial"),
        ("daily_top_movers", r"WindowGroupLimit \[date.*Partial"),
    ],
)
def test_hot_keys_are_reduced_before_shuffle(spark, sample_dir, name, reduction):
    assert re.search(reduction, get_executed_plan(QUERIES[name](spark, sample_dir)))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(QUERIES["weekday_seasonality_asset"](spark, sample_dir))
    assert (
        "ReadSchema: struct<load_seq:bigint,asset:string,date:date,close:double>"
        in plan
    )
    assert "EqualTo(asset,Bitcoin)" in plan


@pytest.mark.parametrize(
    "name", ["benchmark_correlation", "rolling_benchmark_beta", "benchmark_lead_lag"]
)
def test_benchmark_join_broadcasts_without_date_shuffle(
    spark, sample_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = QUERIES[name](spark, sample_dir)
    assert "BroadcastHashJoin" in get_executed_plan(result_df)
    assert "date" not in shuffle_keys(result_df)


@pytest.mark.parametrize(
    "name", ["latest_volatility_top", "correlated_pairs", "seasonal_return_forecast"]
)
def test_queries_avoid_cross_joins(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(QUERIES[name](spark, sample_dir))
    )


def test_files_load_in_single_pass_without_shuffling_lines(spark, sample_dir):
    plan = get_executed_plan(QUERIES["load_price_files"](spark, sample_dir))
    post_read_plan, _ = plan.split("MapInArrow read")
    assert "Exchange" not in post_read_plan
    assert post_read_plan.count("from_csv") == 1


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_load_by_header_does_not_broadcast_or_shuffle_lines(
    spark, faulty_dir, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    plan = get_executed_plan(QUERIES["load_files_by_header"](spark, faulty_dir))
    post_read_plan, _ = plan.split("MapInArrow read")
    assert not re.search("Exchange|Join", post_read_plan)
    assert post_read_plan.count("from_csv") == 1


@pytest.mark.parametrize(
    "name",
    ["calendar_window_volatility", "rolling_benchmark_beta", "load_files_by_header"],
)
def test_codegen_method_size_stays_below_jit_limit(
    spark, faulty_dir, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, faulty_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed, unsorted DataFrame with 90% of rows on one key and some null values."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(2000, numPartitions=5).selectExpr(
        "if(id % 10 = 0, id % 7, 99) AS key",
        "xxhash64(id) AS rank",
        "nullif(id % 3, 0) AS value",
    )


def test_range_partitioned_row_number_matches_window_row_number(lopsided):
    expected_col = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("rank"))
    )
    result_df = ordering.with_row_number(lopsided, "place", "key", [F.desc("rank")])
    assert set(rows(result_df)) == set(rows(lopsided.withColumn("place", expected_col)))


def test_range_partitioned_lag_matches_window_lag(lopsided):
    expected_col = F.lag("value").over(Window.partitionBy("key").orderBy("rank"))
    result_df = ordering.with_lag(lopsided, "before", "value", "key", ["rank"])
    assert set(rows(result_df)) == set(
        rows(lopsided.withColumn("before", expected_col))
    )


def test_duplicate_rows_are_distributed_across_range_partitions(lopsided):
    duplicates_df = lopsided.selectExpr("int(rank = 0) AS key", "int(rank = 1) AS rank")
    partition_sizes = (
        ordering._with_sorted_range_partitions(duplicates_df, "key", ["rank"])
        .groupBy("_range")
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) <= 400


def test_exclusive_prefix_sum_matches_window_sum(lopsided):
    weight = F.zeroifnull("value")
    bucket = skew.hash_range_bucket(lopsided, F.col("rank"))
    expected_col = (
        F.sum(weight).over(Window.partitionBy("key").orderBy("rank")) - weight
    )
    result_df = skew.with_exclusive_prefix_sum(
        lopsided, "before", weight, "key", bucket, ["rank"]
    )
    assert set(rows(result_df)) == set(
        rows(lopsided.withColumn("before", expected_col))
    )


def test_salted_join_reduces_skew_and_matches_plain_join(spark, lopsided, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_df = spark.range(3, 100).selectExpr("id AS key", "-id AS label")
    joined_df = skew.salted_join(
        lopsided, lookup_df, ["key"], spread=["rank"], how="left"
    )
    assert sorted(rows(joined_df)) == sorted(
        rows(lopsided.join(lookup_df, "key", "left"))
    )
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 900


def test_hot_key_salted_join_reduces_skew_and_matches_plain_join(lopsided, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    counts_df = lopsided.filter("key > 2").groupBy("key").count()
    joined_df = skew.hot_key_salted_join(lopsided, counts_df, ["key"], spread=["rank"])
    assert sorted(rows(joined_df)) == sorted(rows(lopsided.join(counts_df, "key")))
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 600
    assert skew.hot_key_salted_join(
        lopsided, counts_df.limit(0), ["key"], spread=["rank"]
    ).isEmpty()


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )
