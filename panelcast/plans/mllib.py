"""Training and forecasting with MLlib, for models that the registry format cannot represent."""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error

from panelcast.learning.levels import (
    MEAN_COLUMNS,
    TargetEncoder,
    aggregate_daily_level_sales,
    add_target_encoding,
    level_means,
)
from panelcast.operators.day_by_day import forecast_day_by_day
from panelcast.operators.skew import Transform, spread
from panelcast.session import stage
from panelcast.sources import folders
from panelcast.sources.outputs import Outputs
from panelcast.sources.sales import read_panel, read_training_rows
from panelcast.spec import (
    COVARIATES,
    CUTOFF,
    FEATURES,
    ONE_WEEK,
    PANEL_KEY,
    VALIDATION_START,
    Horizon,
)

MODEL_FOLDER = "mllib_model"
# Model subdirectory holding the target encodings (mean sales) for item, store and category.
_LEVEL_MEANS = "level_means"


def train_mllib_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    validation_start: date = VALIDATION_START,
    regressor: Estimator | None = None,
) -> DataFrame:
    """Fit and save one MLlib model for all segments, and score the rows from ``validation_start``.

    ``regressor`` is any estimator that predicts ``qty`` from the ``features`` vector, or a tuner
    wrapping one; the default is ridge regression. Item, store and category are target-encoded with
    their mean sales on earlier days. Scoring uses the model reloaded from ``mllib_model``.
    """
    labelled_df = read_training_rows(spark, data_dir, cutoff)
    is_train = col("sale_date") < validation_start
    path = Outputs(spark, output_dir).path(MODEL_FOLDER)
    score = _fit_save_and_load(labelled_df.where(is_train), regressor, path)
    return score(labelled_df.where(~is_train)).select(
        "row_id", "cluster_id", "qty", "prediction"
    )


def forecast_with_mllib_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    horizon: Horizon = ONE_WEEK,
) -> DataFrame:
    """Forecast every SKU recursively with a saved MLlib model, and write ``forecast``.

    Without a ``model_path``, the default model of ``train_mllib_model`` is first fitted to all
    training rows before the cutoff.
    """
    outputs = Outputs(spark, output_dir)
    if model_path is None:
        train_df = read_training_rows(spark, data_dir, horizon.cutoff)
        score = _fit_save_and_load(train_df, None, outputs.path(MODEL_FOLDER))
    else:
        score = _load_scorer(spark, model_path)
    panel = read_panel(
        spark, data_dir, last_day=horizon.last_day, details_from=horizon.cutoff
    )
    routed_df = panel.withColumn("deployment_id", lit(MODEL_FOLDER))
    forecast_df = forecast_day_by_day(routed_df, score, horizon)
    columns = (*PANEL_KEY, "qty_predicted", "actuals AS qty_actuals", "cluster_id")
    return outputs.write("forecast", forecast_df.selectExpr(*columns))


def _fit_save_and_load(
    rows: DataFrame, regressor: Estimator | None, path: str
) -> Transform:
    """Fit and save a pipeline, then reload it and return its scoring function.

    If ``rows`` is empty, no model is saved and scoring any row raises an error.
    """
    if rows.isEmpty():
        error_expr = raise_error("there were no rows to train a model on").cast(
            "double"
        )
        return lambda df: df.withColumn("prediction", error_expr)
    # Impute null features and encodings with the four-week rolling mean, and other nulls with 0.
    fill_values = dict.fromkeys(COVARIATES, "0") | dict.fromkeys(
        FEATURES + MEAN_COLUMNS, "rmean_3_28, 0"
    )
    impute_sql = ", ".join(
        f"coalesce({name}, {fill}) AS filled_{name}"
        for name, fill in fill_values.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"filled_{name}" for name in fill_values], outputCol="features"
        ),
        regressor or LinearRegression(labelCol="qty", regParam=0.1, solver="normal"),
    ]
    daily_sales_df = stage(aggregate_daily_level_sales(rows))
    encoded_df = spread(stage(add_target_encoding(rows, daily_sales_df)))
    *feature_stages, model = Pipeline(stages=stages).fit(encoded_df).stages
    with folders.replacing(rows.sparkSession, path) as staging_path:
        PipelineModel([*feature_stages, getattr(model, "bestModel", model)]).save(
            staging_path
        )
        level_means(daily_sales_df).write.parquet(f"{staging_path}/{_LEVEL_MEANS}")
    return _load_scorer(rows.sparkSession, path)


def _load_scorer(spark: SparkSession, path: str) -> Transform:
    """Load a pipeline as a scoring function that first applies any saved target encoding."""
    pipeline = PipelineModel.load(path)
    means_path = f"{path}/{_LEVEL_MEANS}"
    if not folders.exists(spark, means_path):
        return pipeline.transform
    encoder = TargetEncoder(spark.read.parquet(means_path))
    return lambda df: pipeline.transform(encoder(df))
