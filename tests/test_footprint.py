"""Test the memory usage and shuffle volume of jobs as input tables grow."""

import pytest
from pyspark.sql.functions import date_add, explode, expr, lit

from panelcast.learning.levels import aggregate_daily_level_sales, add_target_encoding
from panelcast.model import MODEL_TYPE, model_record
from panelcast.operators.blocks import map_blocks, pack_blocks
from panelcast.operators.day_by_day import TableHook, forecast_day_by_day
from panelcast.operators.reconciling import reconcile
from panelcast.operators.recursion import route_to_models
from panelcast.operators.scoring import INLINE_MODEL_BYTES, Models, score_rows
from panelcast.operators.skew import Lookup
from panelcast.plans import (
    cycles,
    exchange,
    features,
    fitting,
    planning,
    scoring,
    updates,
)
from panelcast.session import (
    BROADCAST_BYTES_SETTING,
    GROUP_ROWS_SETTING,
    create_local_table,
)
from panelcast.sources.outputs import Outputs
from panelcast.sources.sales import (
    deduplicate_panel_log,
    open_merged_panel,
    read_panel,
    read_training_rows,
)
from panelcast.sources.tables import ARTIFACTS, DEPLOYMENTS, PANEL, PUBLISHED
from panelcast.spec import FOUR_WEEKS, Horizon
from tests.support import (
    assert_same_rows,
    to_pandas,
    get_max_task_shuffle_rows,
    get_max_python_workers,
    assign_row_ids,
    build_registry_tables,
    count_rows_shuffled,
    settings,
    write_tables,
)

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SMALL_TASK_CONF = {
    GROUP_ROWS_SETTING: "500",
    "spark.panelcast.taskRows": "500",
    "spark.sql.shuffle.partitions": "1",
}
JOBS_BY_SKU = [
    features.build_modelling_table,
    features.lags_in_arrival_order,
    features.gap_filled_features,
    exchange.export_scoring_requests,
    scoring.prediction_explanations,
]


@pytest.fixture(scope="module")
def split_dir(spark, medium_dir, tmp_path_factory) -> str:
    """Create a data directory with the panel split across multiple files."""
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("split")))
    registry = {
        table.name: table.read(spark, medium_dir) for table in (ARTIFACTS, DEPLOYMENTS)
    }
    outputs.write(PANEL.name, PANEL.read(spark, medium_dir).repartition(4), **registry)
    return outputs.folder


@pytest.mark.parametrize("job", JOBS_BY_SKU)
def test_task_size_is_bounded_with_one_configured_shuffle_partition(
    spark, split_dir, tmp_path, job
):
    row_count = PANEL.read(spark, split_dir).count()
    conf = {
        GROUP_ROWS_SETTING: str(row_count // 8),
        "spark.panelcast.taskRows": str(row_count // 8),
        "spark.sql.shuffle.partitions": "1",
    }
    with settings(spark, conf):
        assert (
            get_max_task_shuffle_rows(
                spark, tmp_path, lambda: job(spark, split_dir).toArrow()
            )
            < row_count / 4
        )


@pytest.fixture(scope="module")
def published_dir(tmp_path_factory) -> str:
    """Write one row to forecast and 40 past forecasts for each of 100 SKUs, one with 2000 reruns."""
    day = FOUR_WEEKS.day(-7)
    base_row = {
        "sale_date": day,
        "cutoff_date": day,
        "cluster_id": 0,
        "qty_predicted": 0.0,
    }
    stale_row = base_row | {"sku": "0", "deployment_id": "0", "qty_predicted": 99.0}
    latest_rows = [
        base_row
        | {
            "sku": str(sku),
            "deployment_id": str(deployment),
            "qty_actuals": deployment % 10.0,
        }
        for sku in range(100)
        for deployment in range(40)
    ]
    tables = {
        PANEL.name: assign_row_ids(
            {"sku": "0", "cluster_id": 0, "sale_date": FOUR_WEEKS.cutoff}
        ),
        PUBLISHED.name: assign_row_ids(*[stale_row] * 2000, *latest_rows),
        **build_registry_tables(only={"intercept": 1.0}),
    }
    return write_tables(tmp_path_factory.mktemp("published"), tables, files=4)


def test_forecast_intervals_read_past_errors_with_bounded_task_size(
    spark, published_dir, tmp_path
):
    intervals = []

    def collect_intervals():
        intervals_df = planning.forecast_intervals(spark, published_dir)
        intervals.extend(
            intervals_df.select("error_count", "qty_low", "qty_high").collect()
        )

    with settings(spark, SMALL_TASK_CONF):
        assert get_max_task_shuffle_rows(spark, tmp_path, collect_intervals) < 1000
    assert intervals == [(4000, 1.0, 9.0)]


def test_upsert_seeds_latest_forecasts_with_bounded_task_size(
    spark, published_dir, tmp_path
):
    outcomes = []

    def publish():
        merged_df = updates.publish_forecast_upsert(spark, published_dir)
        outcomes.extend(merged_df.groupBy("outcome", "qty_predicted").count().collect())

    with settings(spark, SMALL_TASK_CONF):
        assert get_max_task_shuffle_rows(spark, tmp_path, publish) < 1000
    assert sorted(outcomes) == [("inserted", 1.0, 1), ("kept", 0.0, 4000)]


def test_level_effects_are_joined_without_shuffling_individual_rows(spark, tmp_path):
    series_df = spark.range(100).selectExpr(
        "string(id) AS sku",
        "0 AS cluster_id",
        """transform(sequence(0, 27), day -> named_struct(
            'day', day, 'item', IF(day % 2 = 0, 'a', NULL), 'store', 's', 'cat', 'c')) AS rows""",
    )
    deployment_schema = "cluster_id int, deployment_id string, model_id string"
    effects_schema = "model_id string, feature string, category string, weight double"
    effects_df = create_local_table(
        spark, [("m", "item", "a", 2.0), ("m", "store", "s", 3.0)], effects_schema
    )
    models = Models.of(
        create_local_table(spark, [(0, "d", "m")], deployment_schema)
    ).with_levels(Lookup.of(effects_df))
    routed = []
    with settings(spark, NO_BROADCAST_CONF):
        rows_shuffled = count_rows_shuffled(
            spark,
            tmp_path,
            lambda: routed.extend(route_to_models(series_df, models).collect()),
        )
    assert rows_shuffled < 100 * 28
    expected = [(day, 0.0 if day % 2 else 2.0, 3.0, 0.0) for day in range(28)]
    assert [[(row.day, *row[-3:]) for row in series.rows] for series in routed] == [
        expected
    ] * 100


def test_reconcile_converges_without_shuffling_rows_every_iteration(spark, tmp_path):
    date_col = explode(expr("sequence(DATE '2018-10-01', DATE '2018-11-25')")).alias(
        "sale_date"
    )
    df = spark.range(200, numPartitions=2).select("id", date_col)
    targets_df = df.where("hash(id, sale_date) % 9 != 0").selectExpr(
        "sale_date",
        "string(id % 5) AS item",
        "string(nullif(id % 7, 0)) AS store",
        "double(id * day(sale_date) % 11) AS qty_base",
        "double(nullif(id % 5, weekday(sale_date))) AS item_target",
        "double(nullif(id % 7, 0)) AS store_target",
    )
    results = []
    with settings(spark, NO_BROADCAST_CONF):
        rows_shuffled = count_rows_shuffled(
            spark, tmp_path, lambda: results.append(to_pandas(reconcile(targets_df)))
        )
    (result,) = results
    assert rows_shuffled < 4 * len(result)
    gradient = result["qty_reconciled"] - result["qty_base"]
    for group_col in ("item", "store"):
        means = result.groupby([group_col, "sale_date"])["qty_reconciled"].transform(
            "mean"
        )
        gradient += (means - result[f"{group_col}_target"]).fillna(0.0)
    assert gradient.to_numpy() == pytest.approx(0.0, abs=1e-9)


def test_skewed_group_is_packed_into_bounded_blocks_without_losing_rows(spark):
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "IF(id % 9 = 0, NULL, 1) AS team", "id"
    )

    def summarize_block(block, _context):
        return [[len(block)], [block["id"].to_numpy().sum()]]

    block_stats_df = map_blocks(
        pack_blocks(df, ["team"]), ["team"], summarize_block, "size bigint, id bigint"
    )
    assert to_pandas(block_stats_df)["size"].max() <= 10_000
    actual, expected = (
        dict(table.groupBy("team").sum("id").collect())
        for table in (block_stats_df, df)
    )
    assert actual == expected


@pytest.mark.parametrize(
    "job", [fitting.fit_segment_elastic_net, fitting.fit_segment_ridge]
)
def test_linear_fits_use_one_python_worker_per_task(spark, awkward_dir, tmp_path, job):
    assert (
        get_max_python_workers(
            spark, tmp_path, lambda: job(spark, awkward_dir).toArrow()
        )
        == 1
    )


def test_forests_score_all_rows_with_one_python_worker_per_task(spark, tmp_path):
    tree = {"splits": [{"feature": "lag_7", "threshold": 4.5}], "leaves": [0.0, 1.0]}
    deployments = [(0, "a", 0.25), (0, "b", 0.5), (1, "c", 0.5)]
    forests = [
        (*ids, model_record(intercept, trees=[tree] * 1000))
        for *ids, intercept in deployments
    ]
    schema = f"cluster_id int, model_id string, model {MODEL_TYPE}"
    models = Models.of(create_local_table(spark, forests, schema))
    assert models.size > INLINE_MODEL_BYTES
    records = [
        (lag, segment) for lag in (None, 4.0, 5.0, 5.0) for segment in (None, 0, 1, 2)
    ]
    df = create_local_table(spark, records, "lag_7 double, cluster_id int")
    scored = []

    def score():
        scored.extend(map(tuple, score_rows(df, models, inputs=["lag_7"]).collect()))

    assert get_max_python_workers(spark, tmp_path, score) == 1
    expected = [
        (lag, segment, model_id, intercept + 1000 * (lag == 5.0))
        for lag, segment in records
        for model_segment, model_id, intercept in deployments
        if model_segment == segment
    ]
    assert sorted(scored, key=str) == sorted(expected, key=str)


def test_pack_blocks_preserves_session_arrow_batch_limit(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {conf_key: "32m"}):
        pack_blocks(spark.range(1), ["id"])
        assert spark.conf.get(conf_key) == "32m"


def test_weekly_run_shuffles_stored_panel_once(spark, small_dir, out_dir, tmp_path):
    def run_forecast(step: int):
        return cycles.run_weekly_forecast(
            spark, small_dir, out_dir, FOUR_WEEKS.day(step)
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_forecast(0)
        rows_shuffled = count_rows_shuffled(spark, tmp_path, lambda: run_forecast(7))
    assert rows_shuffled < 2 * PANEL.read(spark, small_dir).count()


def test_deduplicating_panel_log_returns_current_rows(spark, out_dir):
    def build_sales_df(**sales: float):
        records = [(sku, FOUR_WEEKS.cutoff, qty) for sku, qty in sales.items()]
        return create_local_table(
            spark, records, "sku string, sale_date date, qty double"
        )

    panel = open_merged_panel(spark, out_dir)
    panel.replace(build_sales_df(a=1.0, b=1.0, c=1.0, d=1.0))
    panel.upsert(
        build_sales_df(b=2.0, c=2.0, e=2.0), retract=build_sales_df(c=0.0, d=0.0)
    )
    assert_same_rows(
        deduplicate_panel_log(panel.read_log()),
        build_sales_df(a=1.0, b=2.0, c=2.0, e=2.0),
    )


def test_short_lookback_hook_shuffles_once_and_matches_full_history(
    spark, small_dir, tmp_path
):
    def add_lagged_level(df):
        by_shifted_date = df.groupBy(date_add("sale_date", 2).alias("sale_date"))
        level = expr("avg(qty) + avg(lag_3) + avg(rmean_28_28)").alias("level")
        return df.join(by_shifted_date.agg(level), "sale_date", "left")

    def score(df):
        return df.withColumn("prediction", expr("level / 9 + coalesce(rmean_3_3, 0)"))

    def run_forecast(lookback: int | None):
        routed_df = read_panel(spark, small_dir).withColumn(
            "deployment_id", lit("only")
        )
        hook = TableHook(add_lagged_level, lookback)
        results.append(
            forecast_day_by_day(routed_df, score, Horizon(days=4), hook).toArrow()
        )

    results = []
    rows_shuffled = count_rows_shuffled(spark, tmp_path, lambda: run_forecast(2))
    assert rows_shuffled < 1.3 * PANEL.read(spark, small_dir).count()
    run_forecast(None)
    assert_same_rows(*results)


def test_target_encoding_does_not_shuffle_training_rows_for_category_means(
    spark, small_dir, capsys
):
    training_df = read_training_rows(spark, small_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        add_target_encoding(
            training_df, aggregate_daily_level_sales(training_df)
        ).explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 2
