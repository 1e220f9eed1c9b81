"""Multi-job pipelines in which each job reads the tables written by the previous one."""

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from panelcast.functions.numbers import mae, rmse
from panelcast.learning.search import QUICK_SEARCH, SearchSpace, backtest_search
from panelcast.operators.recursion import select_forecast_columns, forecast_skus
from panelcast.operators.skew import Lookup, bloom_filter_rows, spread
from panelcast.plans.features import build_modelling_table
from panelcast.plans.forecasting import forecast_with_global_model
from panelcast.plans.inputs import read_forecast_inputs
from panelcast.plans.training import train_segment_models
from panelcast.session import checkpoint, run_concurrently, new_scratch_path, stage
from panelcast.sources.feed import get_latest_reports, read_messages
from panelcast.sources.outputs import Outputs
from panelcast.sources.publishing import publish, list_published_cutoffs
from panelcast.sources.registry import ModelStore, Registry, TrainingRun
from panelcast.sources.sales import (
    deduplicate_panel_log,
    open_merged_panel,
    read_panel,
    filter_training_rows,
)
from panelcast.sources.tables import PUBLISHED, TRAINING
from panelcast.spec import CUTOFF, FOUR_WEEKS, PANEL_KEY, TWO_BACKTESTS, Horizon

# A weekly run only processes messages received before this time on its run date.
RUN_START = time(6)


def forecast_from_panel_alone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: Horizon = FOUR_WEEKS,
    space: SearchSpace = QUICK_SEARCH,
) -> DataFrame:
    """Train models, forecast and evaluate accuracy using only the sales panel as input.

    Writes ``modelling_data``, the registry, ``forecast_series`` and ``segment_accuracy`` to
    ``output_dir``. Returns the forecast with each segment's ``train_rows`` and ``segment_rmse``.
    """
    outputs = Outputs(spark, output_dir).apart_from(data_dir)
    build_modelling_table(spark, data_dir, outputs.folder, cutoff=horizon.cutoff)
    models_df = train_segment_models(
        spark, outputs.folder, outputs.folder, cutoff=horizon.cutoff, space=space
    )
    panel, registry = read_forecast_inputs(spark, data_dir, outputs.folder, horizon)
    forecast_df = forecast_skus(panel, registry.usable(), horizon)
    published_df = publish(
        outputs, select_forecast_columns(forecast_df), horizon.cutoff
    )

    error = col("qty_predicted") - col("qty_actuals")
    metrics_df = published_df.groupBy("cluster_id").agg(
        count(error).alias("measured_rows"), rmse(error).alias("segment_rmse")
    )
    train_counts_df = models_df.selectExpr(
        "int(cluster_id) AS cluster_id", "train_rows"
    )
    accuracy_lookup = Lookup.of(
        outputs.write(
            "segment_accuracy", train_counts_df.join(metrics_df, "cluster_id")
        )
    )
    evaluated_df = accuracy_lookup.attach(
        published_df.withColumnRenamed("qty_actuals", "actuals")
    )
    return select_forecast_columns(evaluated_df, "train_rows", "segment_rmse")


def serve_global_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
    space: SearchSpace = QUICK_SEARCH,
) -> DataFrame:
    """Train a global model on all segments as the fallback for those without their own model.

    The model is upserted into a copy of the registry in ``output_dir``, replacing any earlier
    global model. Returns the result of ``forecast_with_global_model`` with that registry.
    """
    store = ModelStore(spark, output_dir or new_scratch_path(spark))
    single_segment_df = TRAINING.read(spark, data_dir).withColumn("cluster_id", lit(0))
    train_df = spread(filter_training_rows(single_segment_df, horizon.cutoff))
    registry, search = run_concurrently(
        spark,
        lambda: store.adopt(registry_dir or data_dir),
        lambda: backtest_search(train_df, space, TWO_BACKTESTS),
    )
    best_model_df = search.winners().withColumn("cluster_id", lit(None).cast("int"))
    model_with_id_df = checkpoint(TrainingRun.start().identify(best_model_df))
    store.save(model_with_id_df, search.models.levels)
    superseded_df = (
        None
        if model_with_id_df.isEmpty()
        else registry.resolved.table.where("is_global")
    )
    store.deployments.upsert(
        store.registry_rows(model_with_id_df), retract=superseded_df
    )
    return forecast_with_global_model(
        spark, data_dir, store.folder, store.folder, horizon=horizon
    )


def run_weekly_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    *,
    registry_dir: str | None = None,
    panel_cutoff: date = CUTOFF,
    days: int = FOUR_WEEKS.days,
) -> DataFrame:
    """Upsert sales reports, publish this week's forecast, and evaluate all forecasts to date.

    Runs incrementally from the tables in ``output_dir``. The stored ``panel`` is initialized with
    null qty from ``panel_cutoff`` onward. Forecasts in ``forecast_series`` are immutable, so reruns
    are safe. Returns the run's partition of ``accuracy_by_run``.
    """
    outputs = Outputs(spark, output_dir).apart_from(data_dir)
    run_start = datetime.combine(run_date, RUN_START)
    sale_date = col("sale_date")
    panel = open_merged_panel(spark, outputs.folder)
    panel.seed(
        lambda: read_panel(spark, data_dir)
        .drop("row_id", "loaded_at")
        .withColumn("qty", when(sale_date < panel_cutoff, col("qty")))
    )
    messages_df = read_messages(spark, data_dir).where(
        f"received_at < TIMESTAMP_NTZ '{run_start}'"
    )
    reports_df = stage(get_latest_reports(messages_df).where(sale_date < run_date))
    candidates_df = bloom_filter_rows(panel.read_log(), reports_df, *PANEL_KEY)
    matched_df = deduplicate_panel_log(candidates_df, crowded_skus=[]).join(
        reports_df, PANEL_KEY
    )
    updates_df = matched_df.where("NOT qty <=> reported_qty").withColumn(
        "qty", col("reported_qty")
    )
    panel.upsert(updates_df.drop("reported_qty"))

    if run_date not in list_published_cutoffs(outputs):
        models = Registry.read(spark, registry_dir or data_dir).usable()
        horizon = Horizon(run_date, days)
        current_df = deduplicate_panel_log(
            panel.read_log().where(sale_date <= horizon.last_day), horizon.covers()
        )
        forecast_df = forecast_skus(current_df, models, horizon)
        publish(outputs, select_forecast_columns(forecast_df), run_date, run_start)

    published_df = PUBLISHED.read(spark, outputs.folder).where(
        col("cutoff_date") <= run_date
    )
    sales_df = (
        panel.read()
        .where(sale_date >= list_published_cutoffs(outputs)[0])
        .select(*PANEL_KEY, "qty")
    )
    # Most forecasts are for dates with no sales yet, so they can skip the join.
    last_sale_date = (
        panel.read_log().where("qty IS NOT NULL").select(F.max(sale_date)).first()[0]
    )
    is_past = sale_date <= (last_sale_date or run_date)
    accuracy_df = (
        published_df.where(is_past)
        .join(sales_df.where(is_past & col("qty").isNotNull()), PANEL_KEY, "left")
        .unionByName(published_df.where(~is_past), allowMissingColumns=True)
        .groupBy("cutoff_date", "deployment_id", "sale_date")
        .agg(
            count("*").alias("forecast_rows"),
            F.sum("qty_predicted").alias("predicted_total"),
            count("qty").alias("scored_rows"),
            mae(col("qty_predicted") - col("qty")).alias("mae"),
        )
    )
    stored_df = outputs.write_partition(
        "accuracy_by_run", accuracy_df, "run_date", run_date
    )
    return stored_df.select("run_date", *accuracy_df.columns)


def weekly_forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    first_run: date = CUTOFF,
    weeks: int = 3,
) -> DataFrame:
    """Call ``run_weekly_forecast`` for consecutive weeks and union their accuracy metrics."""
    output_dir = output_dir or new_scratch_path(spark)
    options = {"registry_dir": registry_dir, "panel_cutoff": first_run}
    accuracy_dfs = [
        run_weekly_forecast(
            spark, data_dir, output_dir, first_run + timedelta(7 * week), **options
        )
        for week in range(weeks)
    ]
    return reduce(DataFrame.union, accuracy_dfs)
