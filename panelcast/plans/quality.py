"""Data quality jobs that detect silent issues in the panel, training extract and registry."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_element_at, when

from panelcast.functions.labels import extract_label_segment, model_uri
from panelcast.functions.numbers import nullify_non_finite
from panelcast.learning.folds import build_training_report, unfit_rows
from panelcast.learning.levels import find_frequent_levels
from panelcast.operators.features import add_features
from panelcast.operators.panel import audit_history, validate_loaded_rows
from panelcast.operators.profiling import (
    compute_definition_skew,
    compute_population_stability,
    profile_numeric_columns,
)
from panelcast.operators.skew import spread
from panelcast.plans.inputs import read_panel_and_registry
from panelcast.sources.outputs import Outputs
from panelcast.sources.registry import Registry
from panelcast.sources.sales import (
    get_current_item_panel,
    read_raw_panel,
    read_panel,
    read_training_rows,
)
from panelcast.sources.tables import PANEL, TRAINING
from panelcast.spec import (
    CUTOFF,
    FOUR_WEEKS,
    NUMERIC_INPUTS,
    PANEL_KEY,
    PARTIAL_GRID,
    TWO_BACKTESTS,
    Backtests,
    FeatureGrid,
    Horizon,
)

MODEL_ATTRIBUTES = ("model_type", "target_name", "build")


def load_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw panel rows and quarantine the rejected ones.

    Writes ``panel`` in one pass, with partitions ``status=accepted`` and ``status=quarantine``;
    each can be read as a standalone table. Also writes summary counts to ``verdict_counts``.
    """
    outputs = Outputs(spark, output_dir)
    status = when(col("verdict") == "accepted", "accepted").otherwise("quarantine")
    validated = validate_loaded_rows(PANEL.read(spark, data_dir)).withColumn(
        "status", status
    )
    stored_panel = outputs.write_split("panel", validated, "status")
    counts = stored_panel.groupBy("verdict").agg(
        count("*").alias("distinct_rows"), F.sum("copies").alias("loaded_rows")
    )
    outputs.write_all(verdict_counts=counts)
    return stored_panel.select("row_id", *PANEL_KEY, "cluster_id", "copies", "verdict")


def series_history_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: Horizon = FOUR_WEEKS,
    grid: FeatureGrid = PARTIAL_GRID,
) -> DataFrame:
    """Report each SKU's coverage of the feature lookback window and the forecast horizon."""
    return audit_history(read_panel(spark, data_dir), horizon, grid)


def validate_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    backtests: Backtests = TWO_BACKTESTS,
) -> DataFrame:
    """Count the usable training rows and backtest folds per segment.

    Fails if a training column is missing or has the wrong type. Writes excluded rows, with the
    reason for exclusion, to ``unfit_rows``.
    """
    extract = TRAINING.read(spark, data_dir)
    Outputs(spark, output_dir).write_all(unfit_rows=unfit_rows(extract, cutoff))
    return build_training_report(extract, cutoff, backtests)


def approx_training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the target and every numeric input of the training extract, per segment."""
    columns = ["qty", *NUMERIC_INPUTS]
    extract = TRAINING.read(spark, data_dir).select("cluster_id", *columns)
    return profile_numeric_columns(spread(nullify_non_finite(extract)), columns)


def approx_frequent_levels(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """List the items, stores and categories frequent enough for a model term, per segment.

    ``approx_rows`` is exact, because map-side partial aggregation keeps counting cheap.
    """
    levels = find_frequent_levels(read_training_rows(spark, data_dir, cutoff))
    return levels.selectExpr(
        "cluster_id",
        "column_name",
        "category",
        "segment_rows",
        "level_rows AS approx_rows",
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, recent_days: int = 28
) -> DataFrame:
    """Measure each model input's drift (PSI) between training and recent data, per segment."""
    recent_period = Horizon(cutoff - timedelta(days=recent_days), recent_days)
    history = read_panel(
        spark,
        data_dir,
        last_day=recent_period.last_day,
        details_from=recent_period.cutoff,
    )
    features = add_features(
        history.where("cluster_id IS NOT NULL"), series=["sku", "cluster_id"]
    )
    training = read_training_rows(spark, data_dir, cutoff)
    return compute_population_stability(
        training, features.where(recent_period.covers()), NUMERIC_INPUTS
    )


def feature_definition_skew(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    grid: FeatureGrid = PARTIAL_GRID,
) -> DataFrame:
    """Count mismatches between the default and alternative feature definitions.

    This quantifies training-serving skew from training on one definition and scoring with another.
    """
    history, split_items = get_current_item_panel(
        read_raw_panel(spark, data_dir).where(col("sale_date") < cutoff)
    )
    return compute_definition_skew(
        history.where("cluster_id IS NOT NULL"), grid, split_items=split_items
    )


def registry_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the registry to one typed row per deployment, with a column per model attribute."""

    def extract_attribute(name: str) -> Column:
        entries = F.filter("model_fields", lambda field: field.field_name == name)
        return try_element_at(entries, lit(-1)).field_text.alias(name)

    return Registry.read(spark, data_dir).resolved.table.select(
        "deployment_id",
        "segment",
        "usable",
        extract_label_segment(col("project_name")).alias("label_segment"),
        model_uri("models", col("project_id"), col("id")).alias("model_uri"),
        *map(extract_attribute, MODEL_ATTRIBUTES),
    )


def segment_routing_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Find segments that a forecast would drop or duplicate, and deployments without data."""
    panel, registry = read_panel_and_registry(spark, data_dir, registry_dir)
    sku_counts = panel.groupBy("sku", "cluster_id").agg(
        count("*").alias("panel_rows"), count_if(horizon.covers()).alias("horizon_rows")
    )
    deployments = registry.resolved.table.where("segment IS NOT NULL")
    deployed_segments = deployments.selectExpr("segment AS cluster_id", "usable")
    combined = sku_counts.unionByName(deployed_segments, allowMissingColumns=True)
    combined = combined.fillna(0, ["panel_rows", "horizon_rows"])
    usable_count = count_if("usable")
    routing_status = (
        when(count("sku") == 0, "no_data")
        .when(usable_count == 0, "no_model")
        .when(usable_count > 1, "several")
        .otherwise("ok")
    )
    return combined.groupBy("cluster_id").agg(
        F.sum("panel_rows").alias("panel_rows"),
        count("sku").alias("sku_count"),
        count("usable").alias("listed_deployments"),
        usable_count.alias("usable_deployments"),
        (usable_count * F.sum("horizon_rows")).alias("forecast_rows"),
        routing_status.alias("routing"),
    )
