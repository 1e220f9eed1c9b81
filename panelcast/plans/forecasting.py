"""Recursive forecasting jobs: each day's prediction replaces its sales when scoring later days.

Only rows that exist in the panel are forecast. Predictions are neither rounded nor clipped, and a
segment with several deployments gets one forecast per deployment.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit, size

from panelcast.examples import (
    CATEGORY_SMOOTHING,
    LATEST_AND_LIFETIME,
    YESTERDAYS_ITEM_SALES,
    last_weeks_sales,
    load_peer_blend,
    promotion_model,
)
from panelcast.operators.day_by_day import (
    TableHook,
    get_lookback_start,
    forecast_day_by_day,
)
from panelcast.operators.hooks import Hook, forecast_with_hook
from panelcast.operators.opaque import ModelLoader, load_models, score_by_deployment
from panelcast.operators.peers import forecast_with_peers
from panelcast.operators.recursion import (
    select_forecast_columns,
    forecast_items,
    forecast_skus,
    pack_series,
    pack_skus,
    forecast_packed_series,
    forecast_packed_series_sorted,
    route_to_models,
)
from panelcast.operators.scoring import BatchModel
from panelcast.operators.skew import Transform
from panelcast.plans.inputs import read_forecast_inputs, read_panel_and_registry
from panelcast.session import cached, run_concurrently, materialize_cache
from panelcast.sources.outputs import Outputs, create_single_row_table
from panelcast.sources.publishing import publish
from panelcast.sources.registry import Registry, first_per_segment
from panelcast.sources.sales import get_current_item_panel, read_raw_panel, read_panel
from panelcast.sources.settings import parse_horizon_settings, resolve_horizon
from panelcast.sources.tables import SETTINGS
from panelcast.spec import (
    FOUR_WEEKS,
    HISTORY_DAYS,
    ONE_WEEK,
    PANEL_KEY,
    PARTIAL_GRID,
    STRICT_GRID,
    FeatureGrid,
    Horizon,
)

logger = logging.getLogger(__name__)


def segmented_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
    grid: FeatureGrid = PARTIAL_GRID,
    column_names: Mapping[str, str] | None = None,
    published: bool = False,
) -> DataFrame:
    """Forecast each SKU's daily sales over the horizon, using its segment's models.

    Writes ``forecast``, sorted by SKU and date, and ``unrouted_segments``, which lists the segments
    skipped because they have no usable deployment. ``column_names`` maps panel columns to their
    source column names where these differ. If ``published`` is true, the forecast is also added to
    ``forecast_series``, which the monitoring jobs read.
    """
    outputs = Outputs(spark, output_dir)
    bounds = {"last_day": horizon.last_day, "details_from": horizon.cutoff}
    panel = read_panel(spark, data_dir, column_names=column_names, **bounds)
    series_df = pack_skus(panel, horizon, grid).withColumn("days", size("rows"))

    def build_outputs() -> tuple[DataFrame, DataFrame]:
        models = Registry.read(spark, registry_dir or data_dir).usable()
        segment_counts_df = series_df.groupBy("cluster_id").agg(
            F.sum("days").alias("horizon_rows")
        )
        predictions_df = forecast_packed_series_sorted(
            route_to_models(series_df.drop("days"), models), models, grid
        )
        unrouted_df = models.select("cluster_id").attach(
            segment_counts_df, how="left_anti"
        )
        return select_forecast_columns(predictions_df), unrouted_df

    # Packing does not depend on the models, so run it while the registry is read and sized.
    with cached(series_df):
        _, (forecast_df, unrouted_df) = run_concurrently(
            spark, lambda: materialize_cache(series_df), build_outputs
        )
        forecast_df = outputs.write(
            "forecast", forecast_df, unrouted_segments=unrouted_df
        )
    if published:
        publish(outputs.apart_from(data_dir), forecast_df, horizon.cutoff)
    return forecast_df


def forecast_28_days_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Forecast by SKU for models that expect null rolling means for incomplete windows.

    Writes ``forecast`` and ``unusable_deployments``.
    """
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    forecast_df = select_forecast_columns(
        forecast_skus(panel, registry.usable(), horizon, STRICT_GRID)
    )
    reordered_df = forecast_df.select(
        "sale_date", *forecast_df.drop("sale_date").columns
    )
    return Outputs(spark, output_dir).write(
        "forecast", reordered_df, unusable_deployments=registry.unusable()
    )


def forecast_7_days_by_item(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = ONE_WEEK,
) -> DataFrame:
    """Forecast one week for models whose features are computed per item across all stores.

    Writes ``forecast``, sorted by SKU and date, and ``unusable_deployments``.
    """
    date_filter = col("sale_date") <= horizon.last_day
    (panel, split), registry = run_concurrently(
        spark,
        lambda: get_current_item_panel(
            read_raw_panel(spark, data_dir).where(date_filter)
        ),
        lambda: Registry.read(spark, registry_dir or data_dir),
    )
    predictions_df = forecast_items(panel, registry.usable(), horizon, split=split)
    with cached(select_forecast_columns(predictions_df)) as forecast_df:
        return Outputs(spark, output_dir).write(
            "forecast",
            forecast_df.orderBy(PANEL_KEY),
            unusable_deployments=registry.unusable(),
        )


def forecast_from_params(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
) -> DataFrame:
    """Forecast with the cutoff and horizon from the settings table; intended for scheduled runs.

    Missing or malformed settings fall back to their defaults. Writes ``forecast``, the
    ``resolved_settings`` used for the run, and ``malformed_settings``.
    """
    settings_df = parse_horizon_settings(SETTINGS.read(spark, data_dir))
    horizon = resolve_horizon(settings_df)
    logger.info("forecasting %d days from %s", horizon.days, horizon.cutoff)
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    forecast_df = select_forecast_columns(
        forecast_skus(panel, registry.usable(), horizon),
        lit(horizon.cutoff).alias("cutoff_date"),
        horizon.step().alias("step"),
    )
    return Outputs(spark, output_dir).write(
        "forecast",
        forecast_df,
        resolved_settings=create_single_row_table(
            spark, cutoff_date=horizon.cutoff, days=horizon.days
        ),
        malformed_settings=settings_df.where("is_malformed").select(*SETTINGS.columns),
    )


def forecast_history_window(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Forecast using only the last ``history_days`` days, to avoid reading older data.

    Results may differ from a full-history run where ``history_rows`` is below the grid's lookback.
    """
    panel, registry = read_forecast_inputs(
        spark, data_dir, registry_dir, horizon, first_day=horizon.day(-history_days)
    )
    return select_forecast_columns(
        forecast_skus(panel, registry.usable(), horizon), "history_rows"
    )


def forecast_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
    fallback: BatchModel = last_weeks_sales,
) -> DataFrame:
    """Return exactly one forecast per horizon row, for consumers that require full coverage.

    Uses the segment's first deployment, or ``fallback`` if it has none.
    """
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    models = registry.usable().transform(first_per_segment)
    forecast_df = forecast_skus(panel, models, horizon, fallback=fallback)
    return select_forecast_columns(
        forecast_df, col("deployment_id").isNull().alias("used_fallback")
    )


def forecast_new_series_from_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Forecast with the missing features of new or sparse series imputed from category means."""
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    return select_forecast_columns(
        forecast_with_peers(panel, registry.usable(), horizon), "borrowed"
    )


def forecast_with_feature_hook(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
    grid: FeatureGrid = PARTIAL_GRID,
    hook: Hook = LATEST_AND_LIFETIME,
) -> DataFrame:
    """Forecast with a user-defined hook that transforms the features before each day is scored.

    ``hook`` is any row-preserving DataFrame transform; see ``operators.hooks``.
    """
    panel, registry = read_panel_and_registry(
        spark, data_dir, registry_dir, last_day=horizon.last_day
    )
    return select_forecast_columns(
        forecast_with_hook(panel, registry.usable(), horizon, hook, grid)
    )


def forecast_with_table_hook(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = ONE_WEEK,
    hook: Hook = CATEGORY_SMOOTHING,
) -> DataFrame:
    """Forecast one week with a user-defined Spark transform that computes cross-series features.

    The default averages each SKU's weekly mean with that of its category on the same day.
    """
    return forecast_with_feature_hook(
        spark, data_dir, registry_dir=registry_dir, horizon=horizon, hook=hook
    )


def forecast_with_callable(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: Horizon = FOUR_WEEKS,
    grid: FeatureGrid = STRICT_GRID,
    model: BatchModel = promotion_model,
) -> DataFrame:
    """Forecast every SKU, regardless of segment, with a Python callable instead of a stored model.

    The model is called on the executors, on batches of rows with all covariates and features.
    """
    panel = read_panel(spark, data_dir, last_day=horizon.last_day)
    forecast_df = forecast_packed_series(
        pack_series(panel, ["sku"], horizon.covers(), grid), None, grid, model
    )
    return forecast_df.selectExpr(*PANEL_KEY, "qty_predicted", "actuals AS qty_actuals")


def forecast_with_opaque_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
    grid: FeatureGrid = STRICT_GRID,
    loader: ModelLoader = load_peer_blend,
    hook: TableHook | Transform | None = YESTERDAYS_ITEM_SALES,
) -> DataFrame:
    """Forecast with a black-box model per deployment and a user-defined feature hook.

    ``loader`` builds a model from each usable registry row. Models score pandas batches or Spark
    DataFrames; see ``operators.opaque``. For each day they receive the covariates, the features
    and the columns that ``hook`` adds. Writes ``forecast``, which includes the added columns.
    """
    bounds = {
        "last_day": horizon.last_day,
        "details_from": get_lookback_start(hook, horizon),
    }
    panel, registry = read_panel_and_registry(spark, data_dir, registry_dir, **bounds)
    models = load_models(registry.resolved.where("usable"), loader)
    routed_df = registry.usable().select("cluster_id", "deployment_id").attach(panel)
    forecast_df = forecast_day_by_day(
        routed_df,
        lambda day_df: score_by_deployment(day_df, models),
        horizon,
        hook,
        grid,
    )
    added_columns = forecast_df.drop(*routed_df.columns, "qty_predicted").columns
    return Outputs(spark, output_dir).write(
        "forecast", select_forecast_columns(forecast_df, *added_columns)
    )


def forecast_with_global_model(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str,
    output_dir: str | None = None,
    *,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Forecast every SKU with both the registry's global model and its segment's first deployment.

    Each model recurses on its own predictions. ``qty_predicted`` is the segment forecast, falling
    back to the global forecast. Writes ``forecast`` and ``globally_served_segments``.
    """
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    global_model_df = registry.for_all_segments().table.withColumn(
        "audience", lit("all")
    )
    segment_key = col("cluster_id").cast("string")
    models = registry.usable().transform(
        lambda usable_df: first_per_segment(usable_df)
        .withColumn("audience", segment_key)
        .union(global_model_df)
    )
    routing_keys = explode(array(lit("all"), segment_key))
    series_df = pack_skus(panel, horizon, PARTIAL_GRID).withColumn(
        "audience", routing_keys
    )
    predictions_df = forecast_packed_series(
        route_to_models(series_df, models, ["audience"], "left"), models, PARTIAL_GRID
    )
    pivoted_df = predictions_df.groupBy(
        *PANEL_KEY, "cluster_id", col("actuals").alias("qty_actuals")
    ).agg(
        expr("max(qty_predicted) FILTER (WHERE audience = 'all') AS qty_global"),
        expr("max(deployment_id) FILTER (WHERE audience != 'all') AS deployment_id"),
        expr("max(qty_predicted) FILTER (WHERE audience != 'all') AS qty_segment"),
    )
    outputs = Outputs(spark, output_dir)
    combined_df = pivoted_df.withColumn(
        "qty_predicted", coalesce("qty_segment", "qty_global")
    )
    forecast_df = outputs.write("forecast", combined_df)
    fallback_df = forecast_df.where("deployment_id IS NULL AND qty_global IS NOT NULL")
    fallback_counts_df = fallback_df.groupBy("cluster_id").agg(
        count("*").alias("horizon_rows")
    )
    outputs.write_all(globally_served_segments=fallback_counts_df)
    return forecast_df
