"""Jobs for single-pass batch scoring of stored sales and for model explainability."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.examples import promotion_model
from panelcast.functions.numbers import nullify_non_finite
from panelcast.operators.explain import (
    compute_ablation_errors,
    compute_partial_dependence,
    rank_feature_contributions,
)
from panelcast.operators.features import add_features, compute_features_for_day
from panelcast.operators.scoring import BatchModel, Models, score_batches, score_rows
from panelcast.operators.skew import spread
from panelcast.plans.inputs import read_forecast_inputs, read_panel_and_registry
from panelcast.session import run_concurrently
from panelcast.sources.formats import read_files, write_files
from panelcast.sources.outputs import Outputs
from panelcast.sources.registry import Registry, first_deployment
from panelcast.sources.sales import (
    ItemPanel,
    get_current_segment_panel,
    read_raw_panel,
    read_training_rows,
)
from panelcast.sources.tables import PANEL, TRAINING
from panelcast.spec import CUTOFF, FEATURES, FORECAST_KEY, STRICT_GRID, Horizon


def score_all_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score every row of the panel with each deployment of its segment, and write ``scores``."""
    panel, registry = read_panel_and_registry(spark, data_dir, registry_dir)
    scored = score_rows(
        add_features(panel, series=["sku", "cluster_id"]), registry.usable()
    )
    scores = scored.select(*FORECAST_KEY, "cluster_id", "qty", "prediction")
    return Outputs(spark, output_dir).write("scores", scores)


def score_first_deployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the first deployment's segment, keeping all columns and features for inspection.

    Writes the result to ``scored_rows``.
    """
    segment_panel, model = _first_segment(spark, data_dir, registry_dir)
    scored = score_rows(add_features(segment_panel.rows), model)
    scored = scored.select(*PANEL.columns, *FEATURES, "prediction")
    return Outputs(spark, output_dir).write("scored_rows", scored)


def batch_score_passthrough(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    passthrough: Sequence[str] = ("sale_date", "item"),
) -> DataFrame:
    """Score the first deployment's segment with strict item-level features and export to CSV.

    The files in ``scores.csv`` contain the ``passthrough`` columns and ``qty_prediction``. They are
    read back into ``batch_scores`` so that the table matches the export exactly.
    """
    (segment_rows, split_items), model = _first_segment(spark, data_dir, registry_dir)
    features = add_features(
        segment_rows,
        STRICT_GRID,
        series=["item"],
        order=["sale_date", "sku"],
        split=split_items,
    )
    scores = score_rows(features, model).withColumnRenamed(
        "prediction", "qty_prediction"
    )
    scores = scores.select(*passthrough, "qty_prediction")
    outputs = Outputs(spark, output_dir)
    write_files(scores, outputs.path("scores.csv"), "csv")
    return outputs.write(
        "batch_scores",
        read_files(spark, outputs.path("scores.csv"), "csv", scores.schema),
    )


def _first_segment(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> tuple[ItemPanel, Models]:
    """Return the first usable deployment's panel and model; both are empty if there is none."""
    raw_panel, registry = run_concurrently(
        spark,
        lambda: read_raw_panel(spark, data_dir),
        lambda: Registry.read(spark, registry_dir or data_dir),
    )
    model = registry.usable().transform(first_deployment)
    first_row = model.table.select("cluster_id").first()
    return (
        get_current_segment_panel(raw_panel, first_row and first_row.cluster_id),
        model,
    )


def score_with_callable(
    spark: SparkSession,
    data_dir: str,
    *,
    model: BatchModel = promotion_model,
    passthrough: Sequence[str] = ("item", "sale_date"),
) -> DataFrame:
    """Score the training extract with a Python model, passing it every column except the target."""
    extract = nullify_non_finite(TRAINING.read(spark, data_dir))
    return score_batches(
        extract, model, ["row_id", *passthrough], "qty_prediction", hidden=["qty"]
    )


def prediction_explanations(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    day: date = CUTOFF,
    places: int = 3,
) -> DataFrame:
    """Return the top ``places`` feature contributions to each SKU's prediction for ``day``."""
    panel, registry = read_forecast_inputs(
        spark, data_dir, registry_dir, Horizon(day, 1)
    )
    return rank_feature_contributions(
        compute_features_for_day(panel, day), registry.usable(), places
    )


def feature_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Measure the increase in each deployment's training error when a feature is ablated."""
    models = Registry.read(spark, registry_dir or data_dir).usable()
    return compute_ablation_errors(
        spread(read_training_rows(spark, data_dir, cutoff)), models
    )


def feature_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compute each deployment's partial dependence on each numeric input over a decile grid.

    Each grid point also reports the count and mean sales of the training rows in its bin.
    """
    models = Registry.read(spark, registry_dir or data_dir).usable()
    return compute_partial_dependence(
        spread(read_training_rows(spark, data_dir, cutoff)), models
    )
