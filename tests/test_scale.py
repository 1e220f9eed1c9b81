"""Test job scalability: physical query plans and the code paths that handle skewed keys."""

import re
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from panelcast.operators import skew
from panelcast.operators.ordering import split_into_overlapping_chunks, with_prefix_sum
from panelcast.operators.recursion import pack_skus, route_to_models
from panelcast.operators.skew import (
    Lookup,
    find_skewed_values,
    join_evenly,
    bloom_filter_rows,
)
from panelcast.plans import exchange, features, forecasting, quality, scoring
from panelcast.plans.features_sql import FEATURE_GRID
from panelcast.plans.forecasting_sql import FORECAST_HISTORY_WINDOW
from panelcast.session import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from panelcast.sources.outputs import Outputs
from panelcast.sources.registry import Registry
from panelcast.sources.sales import read_panel
from panelcast.sources.tables import PANEL
from panelcast.spec import FOUR_WEEKS, PARTIAL_GRID, Horizon
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    job_name,
    count_rows_read,
    settings,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("listed_keys", [1, 1000])
def test_skewed_sku_is_partially_deduplicated_before_shuffle(
    spark, awkward_dir, plan_of, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "LISTED_KEYS", listed_keys)
    result = features.feature_grid(spark, awkward_dir)
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(result))
    assert_matches_sql(result, FEATURE_GRID, awkward_dir)


def test_typical_keys_are_not_flagged_as_skewed(spark, awkward_dir):
    assert find_skewed_values(PANEL.read(spark, awkward_dir), ["item"]) == {"item": []}


@pytest.mark.parametrize(
    "job",
    [
        features.extend_panel_to_horizon,
        features.feature_grid,
        features.gap_filled_features,
        features.lags_in_arrival_order,
        forecasting.forecast_history_window,
        forecasting.forecast_with_callable,
        forecasting.forecast_with_feature_hook,
        quality.series_history_audit,
        scoring.prediction_explanations,
    ],
    ids=job_name,
)
def test_panel_is_scanned_once_and_shuffled_once(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"\bExchange", plan)) == 1


def test_feature_grid_prunes_columns_and_sorts_once(spark, small_dir, plan_of):
    plan = plan_of(features.feature_grid(spark, small_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,sku:string,sale_date:date,qty:double>" in plan
    )
    assert plan.count("Sort [") == 1


def test_history_window_prunes_partitions_of_compacted_panel(
    spark, small_dir, out_dir, plan_of
):
    exchange.compact_panel(spark, small_dir, out_dir)
    forecast = forecasting.forecast_history_window(
        spark, out_dir, registry_dir=small_dir
    )
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2018-08-03", plan_of(forecast))
    assert_matches_sql(forecast, FORECAST_HISTORY_WINDOW, small_dir)


@pytest.mark.usefixtures("tight_limits")
def test_large_lookup_is_salted_instead_of_broadcast(spark, plan_of):
    df = spark.range(40_000, numPartitions=16).withColumn("cluster_id", lit(0))
    joined_df = Lookup.of(spark.range(3).selectExpr("int(id) AS cluster_id")).attach(df)
    assert "Broadcast" not in plan_of(joined_df)
    partition_sizes = to_pandas(
        joined_df.select("id", spark_partition_id().alias("task"))
    )["task"].value_counts()
    assert partition_sizes.sum() == 40_000
    assert partition_sizes.max() <= 10_000


@pytest.mark.usefixtures("tight_limits")
def test_chunks_are_bounded_and_overlap_previous_chunk(spark):
    chunks = to_pandas(
        split_into_overlapping_chunks(
            spark.range(1000).repartition(7), ["id"], overlap=20
        )
    )
    for chunk_id, chunk in chunks.groupby("chunk"):
        start = 150 * chunk_id
        end = min(150 * (chunk_id + 1), 1000)
        assert sorted(chunk["id"]) == list(range(max(start - 20, 0), end))
        assert sorted(chunk[~chunk["is_overlap"]]["id"]) == list(range(start, end))


@pytest.mark.usefixtures("tight_limits")
def test_prefix_sum_matches_window_function_on_skewed_group(spark):
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 10 < 8, NULL, id % 10) AS team", "id % 7 AS size"
    )
    team_window = Window.partitionBy("team")
    expected_df = df.select(
        "*",
        (F.sum("size").over(team_window.orderBy("id")) - col("size")).alias(
            "total_before"
        ),
        F.sum("size").over(team_window).alias("group_total"),
    )
    assert_same_rows(with_prefix_sum(df, ["team"], ["id"], "size"), expected_df)


@pytest.mark.parametrize("dominant", ["0", "NULL"])
def test_only_skewed_key_is_salted(spark, dominant):
    skewed_df = spark.range(0, 60_000, 1, 40).selectExpr(
        f"IF(id % 3 = 0, {dominant}, id) AS key"
    )
    lookup_df = spark.range(60_000).selectExpr(
        f"IF(id = 0, {dominant}, id) AS key", "id AS value"
    )
    conf = {
        GROUP_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "400",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        joined_df = join_evenly(skewed_df, lookup_df, ["key"], nulls_match=True)
        partition_ids_df = joined_df.select("value", spark_partition_id().alias("task"))
        partition_sizes = to_pandas(partition_ids_df)["task"].value_counts()

    def count_shuffle_records(node) -> int:
        is_shuffle = node.nodeName() == "Exchange"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        children = node.children()
        return records_written + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    assert partition_sizes.sum() == 60_000 and partition_sizes.max() <= 2500
    rows_replicated = (
        count_shuffle_records(partition_ids_df._jdf.queryExecution().executedPlan())
        - 120_000
    )
    assert 10 <= rows_replicated <= 30


@pytest.mark.parametrize("bitmap_bytes", ["0", "100000"])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, bitmap_bytes):
    with settings(spark, {BROADCAST_BYTES_SETTING: bitmap_bytes}):
        matched_ids = set(
            to_pandas(bloom_filter_rows(spark.range(10_000), spark.range(500), "id"))[
                "id"
            ]
        )
    assert matched_ids >= set(range(500))
    assert bitmap_bytes == "0" or len(matched_ids) < 600


def test_routing_adds_model_id_without_model_payload(spark, small_dir):
    series_df = pack_skus(read_panel(spark, small_dir), FOUR_WEEKS, PARTIAL_GRID)
    routed_df = route_to_models(series_df, Registry.read(spark, small_dir).usable())
    assert set(routed_df.columns) - set(series_df.columns) == {
        "deployment_id",
        "model_id",
    }


@pytest.mark.parametrize(
    "job",
    [
        forecasting.forecast_7_days_by_item,
        forecasting.segmented_forecast,
        scoring.batch_score_passthrough,
        scoring.score_first_deployment,
    ],
    ids=job_name,
)
def test_multi_file_panel_needs_at_most_one_extra_scan(
    spark, medium_dir, tmp_path, job
):
    panel_df = PANEL.read(spark, medium_dir).repartition(4)
    row_count = Outputs(spark, str(tmp_path)).write(PANEL.name, panel_df).count()
    rows_read = count_rows_read(
        spark, tmp_path, lambda: job(spark, str(tmp_path), registry_dir=medium_dir)
    )
    assert row_count <= rows_read < 2.5 * row_count


def test_day_by_day_forecast_reads_scale_linearly_with_horizon(
    spark, small_dir, tmp_path
):
    def measure_rows_read(days: int) -> int:
        job = partial(forecasting.forecast_with_table_hook, horizon=Horizon(days=days))
        return count_rows_read(spark, tmp_path, lambda: job(spark, small_dir))

    reads_3d = measure_rows_read(3)
    reads_9d = measure_rows_read(9)
    reads_15d = measure_rows_read(15)
    assert reads_15d - reads_9d <= 1.1 * (reads_9d - reads_3d)
