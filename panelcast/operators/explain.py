"""Feature contributions, ablation errors and partial dependence for stored models."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from panelcast.model import Model, to_numeric_matrix
from panelcast.operators.blocks import join_lookup_to_blocks, map_blocks, pack_blocks
from panelcast.operators.ordering import with_prefix_sum
from panelcast.operators.scoring import Models, serialize_models
from panelcast.operators.skew import Lookup
from panelcast.spec import NUMERIC_INPUTS, TEXT_INPUTS

INPUTS = (*NUMERIC_INPUTS, *TEXT_INPUTS)
# Smaller contributions are ignored, and contributions equal to this many decimals are tied.
MIN_CONTRIBUTION = 1e-6
CONTRIBUTION_DECIMALS = 9


def rank_feature_contributions(df: DataFrame, models: Models, top_n: int) -> DataFrame:
    """Return the ``top_n`` inputs by absolute contribution for each row and deployment.

    An input's ``strength`` is the prediction minus the prediction with only that input missing.
    """

    def explain_block(block: pa.RecordBatch, context: dict) -> list[ArrayLike]:
        predictions, contributions = _predict_with_contributions(
            block, context["model"]
        )
        offsets = np.arange(len(block) + 1) * len(INPUTS)
        return [
            block["sku"],
            predictions,
            pa.ListArray.from_arrays(offsets, contributions.ravel()),
        ]

    output_schema = "sku string, prediction double, strengths array<double>"
    contributions_df = map_blocks(
        _join_models_to_blocks(df, models, "sku"),
        ["deployment_id"],
        explain_block,
        output_schema,
    )
    candidates = zip_with(
        "strengths",
        lit(list(INPUTS)),
        lambda contribution, name: struct(
            -F.round(F.abs(contribution), CONTRIBUTION_DECIMALS),
            name.alias("feature"),
            contribution.alias("strength"),
        ),
    )
    ranked = sort_array(
        F.filter(candidates, lambda x: F.abs(x.strength) >= MIN_CONTRIBUTION)
    )
    top_df = contributions_df.select(
        "*", posexplode(F.slice(ranked, 1, top_n)).alias("index", "input")
    )
    contribution_exprs = ("index + 1 AS place", "input.feature", "input.strength")
    return top_df.selectExpr("deployment_id", "sku", *contribution_exprs, "prediction")


def compute_ablation_errors(df: DataFrame, models: Models) -> DataFrame:
    """Compute each deployment's RMSE against ``qty`` with and without each input."""

    def sum_squared_errors(block: pa.RecordBatch, context: dict) -> list[ArrayLike]:
        predictions, contributions = _predict_with_contributions(
            block, context["model"]
        )
        errors = predictions - block["qty"].to_numpy()
        base_sse = errors @ errors
        ablated_sse = np.square(errors[:, None] - contributions).sum(axis=0)
        sse_without = np.where(contributions.any(axis=0), ablated_sse, base_sse)
        return [
            list(INPUTS),
            [len(block)] * len(INPUTS),
            [base_sse] * len(INPUTS),
            sse_without,
        ]

    output_schema = "feature string, size bigint, base double, without double"
    sse_df = map_blocks(
        _join_models_to_blocks(df, models, "qty"),
        ["deployment_id"],
        sum_squared_errors,
        output_schema,
    )
    return sse_df.groupBy("deployment_id", "feature").agg(
        F.sum("size").alias("scored_rows"),
        sqrt(F.sum("base") / F.sum("size")).alias("base_rmse"),
        sqrt(F.sum("without") / F.sum("size")).alias("rmse_without"),
    )


def compute_partial_dependence(
    df: DataFrame, models: Models, num_quantiles: int = 10
) -> DataFrame:
    """Compute each deployment's mean prediction with each numeric input fixed at each grid value.

    The grid contains the input's minimum in the segment and its ``num_quantiles`` exact quantiles.
    Each point also reports the row count, mean qty and mean prediction of its bin: the rows whose
    observed value is in (previous point, this point].
    """

    def aggregate_block(block: pa.RecordBatch, context: dict) -> list[ArrayLike]:
        model = Model(context["model"], NUMERIC_INPUTS)
        points = context["points"]
        matrix = to_numeric_matrix(block, NUMERIC_INPUTS)
        grids = [
            [p["value"] for p in points if p["input"] == i]
            for i in range(matrix.shape[1])
        ]
        predictions = model.predict(matrix, block)
        sales = block["qty"].to_numpy()
        # Missing values sort after the last point, into an overflow bin that is dropped.
        bins = [np.searchsorted(grid, values) for grid, values in zip(grids, matrix.T)]

        def sum_by_bin(weights: np.ndarray | None) -> np.ndarray:
            bins_with_sizes = zip(bins, map(len, grids))
            return np.concatenate(
                [
                    np.bincount(indices, weights, size)[:size]
                    for indices, size in bins_with_sizes
                ]
            )

        return [
            [NUMERIC_INPUTS[point["input"]] for point in points],
            [position for grid in grids for position in range(1, len(grid) + 1)],
            [point["value"] for point in points],
            [len(block)] * len(points),
            predictions.sum() + model.total_shifts(matrix, grids),
            *map(sum_by_bin, (None, sales, predictions)),
        ]

    output_schema = (
        "feature string, grid_point int, grid_value double, size bigint, total double, "
        "bin_rows bigint, bin_qty double, bin_prediction double"
    )
    blocks_df = join_lookup_to_blocks(
        _build_quantile_grids(df, num_quantiles),
        _join_models_to_blocks(df, models, "qty"),
    )
    return (
        map_blocks(blocks_df, ["deployment_id"], aggregate_block, output_schema)
        .groupBy("deployment_id", "feature", "grid_point", "grid_value")
        .agg(
            (F.sum("total") / F.sum("size")).alias("mean_prediction"),
            F.sum("bin_rows").alias("bin_rows"),
            (F.sum("bin_qty") / F.sum("bin_rows")).alias("bin_qty"),
            (F.sum("bin_prediction") / F.sum("bin_rows")).alias("bin_prediction"),
        )
    )


def _build_quantile_grids(df: DataFrame, num_quantiles: int) -> Lookup:
    """Build each segment's grid ``points``, sorted by ``input`` index and then ``value``."""
    values = array(*(col(name).cast("double") for name in NUMERIC_INPUTS))
    melted_df = df.select("cluster_id", posexplode(values).alias("input", "value"))
    counts_df = melted_df.where("value IS NOT NULL").groupBy(melted_df.columns).count()
    ranked_df = with_prefix_sum(counts_df, ["cluster_id", "input"], ["value"], "count")
    start_quantile, end_quantile = (
        expr(f"({total}) * {num_quantiles} div group_total")
        for total in ("total_before", "total_before + count")
    )
    grid_df = ranked_df.where(
        (col("total_before") == 0) | (start_quantile < end_quantile)
    )
    points = sort_array(collect_list(struct("input", "value"))).alias("points")
    return Lookup.of(grid_df.groupBy("cluster_id").agg(points))


def _join_models_to_blocks(
    df: DataFrame, models: Models, extra_column: str
) -> DataFrame:
    df = df.select("cluster_id", extra_column, *INPUTS)
    join_keys = ["cluster_id"]
    if models.levels is not None:
        df = models.add_effects(
            models.select(*join_keys, "deployment_id", "model_id").attach(df)
        )
        join_keys.append("deployment_id")
    serialized_models = serialize_models(
        models.select("cluster_id", "deployment_id", "model")
    )
    return join_lookup_to_blocks(
        serialized_models, pack_blocks(df, join_keys), join_keys
    )


def _predict_with_contributions(
    block: pa.RecordBatch, serialized_model: str
) -> tuple[np.ndarray, np.ndarray]:
    model = Model(serialized_model, NUMERIC_INPUTS)
    matrix = to_numeric_matrix(block, NUMERIC_INPUTS)
    return model.predict(matrix, block), model.strengths(matrix, block)
