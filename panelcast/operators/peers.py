"""Recursive forecasting with missing features imputed from peer group means.

A peer group is the set of rows with the same deployment, day and category. Imputation makes series
depend on each other, but a category may be too large for one task, so series are still forecast
independently, over multiple passes. Each pass tracks which values are final, meaning that they do
not depend on an unresolved peer mean. Series with a full history are final after the first pass,
and later passes process only the pending series. Features look back at least one day, so every pass
resolves at least one more day.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, first, sort_array, struct

from panelcast.model import to_numeric_matrix
from panelcast.operators.recursion import (
    ROW_COLUMNS,
    ROW_INPUTS,
    map_timelines,
    pack_skus,
    route_to_models,
)
from panelcast.operators.scoring import Models
from panelcast.operators.skew import Lookup
from panelcast.operators.timeline import SeriesModels, Timeline
from panelcast.session import stage
from panelcast.spec import COVARIATES, PARTIAL_GRID, FeatureGrid, Horizon

# A struct makes the join key null-safe, so a null category forms its own peer group.
_PEER_GROUP_EXPR = "struct(deployment_id, sale_date, cat) AS pool"
_DEPLOYMENT_KEY = ["cluster_id", "deployment_id"]
# Sentinel for a value that exists but is not final yet. It propagates through sums and means.
_UNRESOLVED = np.inf


def forecast_with_peers(
    panel: DataFrame, models: Models, horizon: Horizon, grid: FeatureGrid = PARTIAL_GRID
) -> DataFrame:
    """Forecast like ``forecast_skus``, imputing each missing feature with its peer group mean.

    Imputed values are excluded from the means. ``borrowed`` counts a row's imputed features.
    """
    passes = [
        stage(
            _run_forecast_pass(
                route_to_models(pack_skus(panel, horizon, grid), models), models, grid
            )
        )
    ]
    totals = []
    while not (pending := passes[-1].where("NOT is_final")).isEmpty():
        if len(passes) > horizon.days:
            raise OverflowError(
                "peer means do not settle because sales are too large to be summed"
            )
        resolved_totals = _to_peer_totals(passes[-1].where("is_final"), grid)
        # The first pass resolves most rows, so aggregate and materialize its totals only once.
        totals.append(
            resolved_totals if totals else stage(_sum_by_peer_group(resolved_totals))
        )
        group_totals = _sum_by_peer_group(
            reduce(DataFrame.union, totals, _to_peer_totals(pending, grid))
        )
        mean_exprs = (
            f"try_divide({name}, count_{name}) AS {name}" for name in grid.names
        )
        to_impute = pending.drop(*grid.names).selectExpr("*", _PEER_GROUP_EXPR)
        with_means = Lookup.of(group_totals.selectExpr("pool", *mean_exprs)).attach(
            to_impute, ["pool"]
        )
        series = with_means.groupBy("sku", *_DEPLOYMENT_KEY).agg(
            first("series_history", ignorenulls=True).alias("history"),
            sort_array(collect_list(struct(*ROW_COLUMNS, *grid.names))).alias("rows"),
        )
        passes.append(
            stage(
                _run_forecast_pass(
                    route_to_models(series, models, on=_DEPLOYMENT_KEY), models, grid
                )
            )
        )
    final = reduce(DataFrame.unionByName, passes).where("is_final")
    return final.drop("is_final", "series_history", *grid.names)


def _to_peer_totals(forecast: DataFrame, grid: FeatureGrid) -> DataFrame:
    count_exprs = (f"bigint({name} IS NOT NULL) AS count_{name}" for name in grid.names)
    return forecast.selectExpr(_PEER_GROUP_EXPR, *grid.names, *count_exprs)


def _sum_by_peer_group(totals: DataFrame) -> DataFrame:
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in totals.columns if name != "pool"
    )
    return totals.groupBy("pool").agg(*sum_exprs)


def _run_forecast_pass(
    series: DataFrame, models: Models, grid: FeatureGrid
) -> DataFrame:
    """Run one pass. Input rows carry peer means, if known; output rows carry unimputed features."""
    feature_names = list(grid.names)
    has_peer_means = (
        feature_names[0] in series.schema["rows"].dataType.elementType.names
    )

    def forecast_batch(
        batch: pa.RecordBatch, timeline: Timeline, series_models: SeriesModels
    ) -> list[pa.Array]:
        covariates = to_numeric_matrix(timeline.rows, COVARIATES)
        unimputed = np.empty((len(covariates), len(feature_names)))
        means = (
            to_numeric_matrix(timeline.rows, feature_names)
            if has_peer_means
            else np.full_like(unimputed, _UNRESOLVED)
        )
        is_unresolved = np.zeros(len(unimputed), dtype=bool)
        for step_rows in timeline.steps():
            features = timeline.features(step_rows)
            is_missing = np.isnan(features)
            unimputed[step_rows] = np.where(
                timeline.reads_any(step_rows, is_unresolved) & ~is_missing,
                _UNRESOLVED,
                features,
            )
            imputed = np.where(is_missing, means[step_rows], unimputed[step_rows])
            is_unresolved[step_rows] = (imputed == _UNRESOLVED).any(axis=1)
            inputs = np.hstack(
                [
                    covariates[step_rows],
                    np.where(imputed == _UNRESOLVED, np.nan, imputed),
                ]
            )
            timeline.record(step_rows, series_models.predict(step_rows, inputs))

        series_indices = timeline.owners
        is_first_row = np.diff(series_indices, prepend=-1) > 0
        return [
            pa.array(timeline.targets()),
            pa.array((np.isnan(unimputed) & ~np.isnan(means)).sum(axis=1), pa.int32()),
            pa.array(np.bincount(series_indices, is_unresolved)[series_indices] == 0),
            batch["history"].take(pa.array(series_indices, mask=~is_first_row)),
            *(pa.array(column, from_pandas=True) for column in unimputed.T),
        ]

    result_ddl = "qty_predicted double, borrowed int, is_final boolean, series_history array<double>"
    added_ddl = ", ".join(
        [result_ddl, *(f"own_{name} double" for name in feature_names)]
    )
    forecast = map_timelines(
        series, models, grid, forecast_batch, added_ddl, ROW_INPUTS
    )
    renames = {f"own_{name}": name for name in feature_names}
    return forecast.drop("history_rows", *feature_names).withColumnsRenamed(renames)
