"""Jobs that fit one model type per segment or series, or cluster series into segments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, map_from_arrays

from panelcast.learning.forest import Forest
from panelcast.learning.levels import fit_level_effects
from panelcast.learning.linear import RIDGE_PENALTY, fit_elastic_net, fit_ridge
from panelcast.learning.per_series import fit_ridge_per_group
from panelcast.learning.poisson import (
    POISSON_INPUTS,
    predict_expected_sales,
    fit_poisson,
)
from panelcast.learning.search import training_blocks
from panelcast.learning.segments import (
    K_MEANS_MAX_ITERATIONS,
    cluster_profiles,
    assign_nearest_segments,
    build_weekday_profiles,
)
from panelcast.operators.features import add_features
from panelcast.operators.scoring import score_rows
from panelcast.operators.skew import Lookup, spread
from panelcast.session import checkpoint, stage
from panelcast.sources.outputs import Outputs, create_single_row_table
from panelcast.sources.registry import ModelStore, Registry, TrainingRun
from panelcast.sources.sales import read_panel, read_training_rows
from panelcast.spec import CUTOFF, VALIDATION_START, FeatureGrid

DEFAULT_FOREST = Forest()


def fit_segment_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit and register a ridge regression per segment, and return its coefficients.

    Each ``weight`` applies to the input as standardized by its ``center`` and ``spread``.
    """
    fitted_df = fit_ridge(spread(read_training_rows(spark, data_dir, cutoff)), penalty)
    models_df = checkpoint(TrainingRun.start().identify(fitted_df))
    ModelStore(spark, Outputs(spark, output_dir).folder).publish(models_df)
    return models_df.select("cluster_id", inline("coefficients"), "train_rows")


def fit_segment_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    l1: float = 0.1,
    l2: float = 0.05,
) -> DataFrame:
    """Fit an elastic net per segment to select among correlated features.

    Writes the models as ``elastic_nets``, including a ``converged`` flag.
    """
    models_df = fit_elastic_net(
        spread(read_training_rows(spark, data_dir, cutoff)), l1, l2
    )
    return Outputs(spark, output_dir).write("elastic_nets", models_df).drop("converged")


def fit_segment_poisson(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a Poisson regression per segment, and return expected sales for each training row.

    Promotion effects are multiplicative, and predictions stay positive for slow-moving SKUs. Writes
    ``poisson_models``: each segment's coefficients by input, and a ``converged`` flag.
    """
    train_df = spread(read_training_rows(spark, data_dir, cutoff))
    fitted_models = fit_poisson(train_df, penalty)
    coefficient_map = map_from_arrays(lit(list(POISSON_INPUTS)), "coefficients")
    models_df = fitted_models.table.withColumn("coefficients", coefficient_map)
    Outputs(spark, output_dir).write_all(poisson_models=models_df)
    return predict_expected_sales(train_df, fitted_models)


def fit_segment_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    validation_start: date = VALIDATION_START,
    forest: Forest = DEFAULT_FOREST,
) -> DataFrame:
    """Fit and register a forest per segment, and score the rows from ``validation_start`` onward.

    The trees split on numeric features; item, store and category effects are added separately.
    Scoring uses the models reloaded from the registry.
    """
    registry_dir = Outputs(spark, output_dir).folder
    labelled_df = spread(read_training_rows(spark, data_dir, cutoff))
    is_train = col("sale_date") < validation_start
    keys = ["cluster_id"]
    with training_blocks(labelled_df.where(is_train), keys) as blocks:
        models_df = TrainingRun.start().identify(forest.fit(blocks, keys))
        forests = Lookup.of(
            models_df.selectExpr("*", "'forest' AS model_type", "id AS model_id")
        )
        ModelStore(spark, registry_dir).publish(
            forests.table, fit_level_effects(blocks, forests, keys)
        )
    scored_df = score_rows(
        labelled_df.where(~is_train), Registry.read(spark, registry_dir).usable()
    )
    return scored_df.select("row_id", "cluster_id", "qty", "prediction")


def fit_series_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Fit a ridge regression per SKU on ``lag_7``, ``rmean_3_28`` and an advertising flag.

    Writes the models as ``series_models``.
    """
    history_df = read_panel(spark, data_dir, last_day=cutoff - timedelta(days=1))
    train_df = add_features(history_df, FeatureGrid(lags=(3, 7), windows=(28,)))
    train_df = train_df.withColumn("ad", col("onad").eqNullSafe(1).cast("double"))
    models_df = fit_ridge_per_group(train_df, "sku", ["lag_7", "rmean_3_28", "ad"])
    return Outputs(spark, output_dir).write("series_models", models_df)


def cluster_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    segments: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Cluster SKUs into segments by sales volume and weekday pattern.

    Writes ``sku_segments``, and a ``clustering_report`` that records whether k-means converged.
    """
    assignments_df, iterations = cluster_profiles(
        _stage_weekday_profiles(spark, data_dir, cutoff), segments, seed
    )
    report_df = create_single_row_table(
        spark, steps=iterations, converged=iterations < K_MEANS_MAX_ITERATIONS
    )
    return Outputs(spark, output_dir).write(
        "sku_segments", assignments_df, clustering_report=report_df
    )


def assign_series_to_segments(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Find each SKU's nearest existing segment, to assign new SKUs and detect misassigned ones."""
    return assign_nearest_segments(_stage_weekday_profiles(spark, data_dir, cutoff))


def _stage_weekday_profiles(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    return stage(
        build_weekday_profiles(
            read_panel(spark, data_dir, last_day=cutoff - timedelta(days=1))
        )
    )
