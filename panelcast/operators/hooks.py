"""Recursive forecasting with user-defined hooks that modify features before each day is scored.

A hook is a table-to-table function that must not add or drop rows. The table has one row per
deployment and panel row up to the end of the horizon; a series is keyed by ``deployment_id``
and ``sku``. The grid's features are up to date through the day being scored. From the cutoff on,
``qty`` holds the predictions made so far and is otherwise null.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, lit

from panelcast.operators.day_by_day import (
    ROWS_CHANGED_MESSAGE,
    TableHook,
    forecast_day_by_day,
    mask_future_sales,
)
from panelcast.operators.recursion import map_timelines, pack_series, route_to_models
from panelcast.operators.scoring import Models, as_pandas, score_rows
from panelcast.operators.timeline import SeriesModels, Timeline
from panelcast.spec import PARTIAL_GRID, TEXT_INPUTS, FeatureGrid, Horizon


@dataclass(frozen=True)
class SeriesHook:
    """A feature hook on pandas DataFrames, for features that depend on a single series only.

    It is called on batches of complete series, each sorted by date and numbered in the ``series``
    column, and must preserve the index. Pandas' copy-on-write rules apply. The whole forecast runs
    in a single Spark pass.
    """

    function: Callable[[pd.DataFrame], pd.DataFrame]


Hook = TableHook | SeriesHook | Callable[[DataFrame], DataFrame]


def forecast_with_hook(
    panel: DataFrame,
    models: Models,
    horizon: Horizon,
    hook: Hook,
    grid: FeatureGrid = PARTIAL_GRID,
) -> DataFrame:
    """Forecast the horizon for each deployment. A plain function is treated as a ``TableHook``."""
    if isinstance(hook, SeriesHook):
        return _forecast_within_series(panel, models, horizon, hook, grid)
    deployment_models = models.select("deployment_id", "model_id", "model")
    return forecast_day_by_day(
        models.select("cluster_id", "deployment_id").attach(panel),
        lambda df: score_rows(
            df, deployment_models, ["deployment_id"], grid.numeric_inputs
        ),
        horizon,
        hook,
        grid,
    )


def _forecast_within_series(
    panel: DataFrame,
    models: Models,
    horizon: Horizon,
    hook: SeriesHook,
    grid: FeatureGrid,
) -> DataFrame:
    def apply_hook(
        pdf: pd.DataFrame, day_indices: np.ndarray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        result_pdf = hook.function(pdf.copy(deep=False))
        if not result_pdf.index.sort_values().equals(pdf.index):
            raise ValueError(ROWS_CHANGED_MESSAGE)
        result_pdf = result_pdf.loc[day_indices]
        numeric_inputs = result_pdf[list(grid.numeric_inputs)].to_numpy(
            dtype=np.float64, na_value=np.nan
        )
        text_inputs = {
            name: pa.array(result_pdf[name], pa.string()) for name in TEXT_INPUTS
        }
        return np.where(
            np.isinf(numeric_inputs), np.nan, numeric_inputs
        ), pa.record_batch(text_inputs)

    def forecast_batch(
        batch: pa.RecordBatch, timeline: Timeline, series_models: SeriesModels
    ) -> list[pa.Array]:
        keys_pdf = as_pandas(
            batch.select(["cluster_id", "deployment_id"]).take(timeline.owners)
        )
        inputs_pdf = as_pandas(timeline.rows.drop_columns(["qty", "actuals"]))
        days = inputs_pdf["sale_date"].to_numpy()
        features = np.asfortranarray(timeline.features(np.arange(len(days))))
        static_columns = {**keys_pdf, **inputs_pdf, "series": timeline.owners}
        # Copy-on-write lets each day's DataFrame share these columns even if the hook mutates it.
        with pd.option_context("mode.copy_on_write", True):
            for day in np.unique(days[days >= np.datetime64(horizon.cutoff)]):
                day_indices = np.flatnonzero(days == day)
                features[day_indices] = timeline.features(day_indices)
                derived_columns = dict(
                    zip(grid.names, features.T, strict=True), qty=timeline.targets()
                )
                pdf = pd.DataFrame(static_columns | derived_columns, copy=False)
                timeline.record(
                    day_indices,
                    series_models.predict(day_indices, *apply_hook(pdf, day_indices)),
                )
        return [pa.array(timeline.targets(), from_pandas=True)]

    masked_df = mask_future_sales(panel, horizon)
    packed_df = pack_series(masked_df, ["sku", "cluster_id"], lit(True), grid)
    active_df = packed_df.where(array_max("rows.sale_date") >= horizon.cutoff)
    forecast_df = map_timelines(
        route_to_models(active_df, models),
        models,
        grid,
        forecast_batch,
        "qty_predicted double",
    )
    return forecast_df.where(horizon.covers())
