"""Streaming scoring and incremental training on feature rows."""

from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from panelcast.functions.numbers import nullify_non_finite
from panelcast.learning.linear import (
    RIDGE_COLUMNS,
    RIDGE_PENALTY,
    describe_ridge,
    partial_moments,
)
from panelcast.learning.moments import Moments, merge_moments
from panelcast.operators.blocks import encode_summary, merge_summaries
from panelcast.operators.scoring import score_rows
from panelcast.session import run_concurrently
from panelcast.sources.outputs import Outputs
from panelcast.sources.registry import Registry
from panelcast.sources.sales import filter_training_rows
from panelcast.sources.tables import TRAINING
from panelcast.spec import CUTOFF
from panelcast.streaming.batches import append_available, process_available


def stream_score_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each incoming row with every deployment for its segment and append to ``live_scores``.

    Rows with no matching deployment are appended to ``rows_without_model``.
    """
    outputs = Outputs(spark, output_dir)
    models = Registry.read(spark, registry_dir or data_dir).usable()
    df = TRAINING.read_stream(spark, data_dir, files_per_batch)
    scores_df = score_rows(nullify_non_finite(df), models).select(
        "row_id", "deployment_id", "cluster_id", "item", "sale_date", "prediction"
    )
    stored_scores_df, _ = run_concurrently(
        spark,
        lambda: append_available(scores_df, outputs, "live_scores"),
        lambda: append_available(
            models.attach(df, how="left_anti"), outputs, "rows_without_model"
        ),
    )
    return stored_scores_df


def stream_update_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    cutoff: date = CUTOFF,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Incrementally refit each segment's ridge model in ``live_models``; return the coefficients.

    Each model is stored with the moments of its training data. Each batch merges in its own moments
    and refits, which is equivalent to fitting on all rows so far without rereading any of them.
    """
    outputs = Outputs(spark, output_dir)
    models_table = outputs.versioned("live_models", ["cluster_id"])

    def refit(merged_summary: np.ndarray, _segment: dict) -> Iterable[dict]:
        yield describe_ridge(Moments.from_summary(merged_summary), penalty) | {
            "summary": encode_summary(merged_summary)
        }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        moments_df = partial_moments(filter_training_rows(batch_df, cutoff))
        if (stored_df := models_table.read_before(batch_id)) is not None:
            moments_df = moments_df.union(stored_df.select(moments_df.columns))
        schema = f"{RIDGE_COLUMNS}, summary binary"
        models_table.replace(
            merge_summaries(moments_df, ["cluster_id"], refit, schema, merge_moments),
            batch_id,
        )

    process_available(
        TRAINING.read_stream(spark, data_dir, files_per_batch),
        outputs,
        "models",
        process_batch,
    )
    coefficients_df = models_table.read().select(
        "cluster_id", inline("coefficients"), "train_rows"
    )
    return coefficients_df.drop("center", "spread")
