"""Example models and feature functions that show how user code plugs into the jobs.

Jobs that accept user code use these as defaults.
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, date_add, expr

from panelcast.model import Model
from panelcast.operators.day_by_day import TableHook
from panelcast.operators.hooks import SeriesHook
from panelcast.operators.opaque import OpaqueModel, TableModel
from panelcast.operators.scoring import score_batches
from panelcast.operators.skew import join_evenly
from panelcast.spec import NUMERIC_INPUTS, TEXT_INPUTS


def promotion_model(rows: pd.DataFrame) -> np.ndarray:
    """Predict a geometric blend of recent sales, with an uplift for advertised items."""
    recent, last_week = (
        np.log1p(np.fmax(rows[name].to_numpy(), 0)) for name in ("rmean_3_7", "lag_7")
    )
    return np.expm1(
        0.6 * recent + 0.4 * last_week + 0.3 * (rows["onad"].to_numpy() == 1)
    )


def last_weeks_sales(rows: pd.DataFrame) -> pd.Series:
    """Predict last week's sales (seasonal naive), falling back to the rolling mean, then 0."""
    return rows["lag_7"].fillna(rows["rmean_3_28"]).fillna(0.0)


def exponential_smoothing(sales: pd.Series) -> pd.Series:
    """Apply simple exponential smoothing with alpha 0.3 to a series, ignoring missing values."""
    return sales.ewm(alpha=0.3, adjust=False, ignore_na=True).mean()


def latest_and_lifetime_sales(table: pd.DataFrame) -> pd.DataFrame:
    """Per series, set ``lag_3`` to the previous qty and ``rmean_28_28`` to its expanding mean."""
    prev_qty = table.groupby("series", sort=False)["qty"].shift()
    observed = pd.DataFrame(
        {"total": prev_qty.fillna(0.0), "count": prev_qty.notna() * 1.0}
    )
    cumulative = observed.groupby(table["series"], sort=False).cumsum()
    table["lag_3"] = prev_qty
    table["rmean_28_28"] = cumulative["total"] / cumulative["count"]
    return table


def smooth_toward_category(table: DataFrame) -> DataFrame:
    """Average ``rmean_3_7`` with its group mean by deployment, date and category."""
    group_keys = ["deployment_id", "sale_date", "cat"]
    means = table.groupBy(*group_keys).agg(avg("rmean_3_7").alias("pool_mean"))
    smoothed = (col("rmean_3_7") + col("pool_mean")) / 2
    joined = join_evenly(table, means, group_keys, nulls_match=True)
    return joined.withColumn("rmean_3_7", smoothed).drop("pool_mean")


def add_yesterdays_item_sales(table: DataFrame) -> DataFrame:
    """Add ``peer_qty``, the previous day's mean qty for the same deployment and item."""
    group_keys = ["deployment_id", "item", "sale_date"]
    shifted = table.withColumn("sale_date", date_add("sale_date", 1))
    means = shifted.groupBy(*group_keys).agg(avg("qty").alias("peer_qty"))
    return join_evenly(table, means, group_keys, "left", nulls_match=True)


def load_peer_blend(deployment: Row) -> OpaqueModel:
    """Load a model that blends the registered model's predictions with ``peer_qty``.

    Even-numbered segments score pandas batches; odd-numbered segments score Spark DataFrames.
    """
    base_model = Model(
        json.dumps(deployment.model.asDict(recursive=True)), NUMERIC_INPUTS
    )

    def predict_base(rows: pd.DataFrame) -> np.ndarray:
        numeric_features = rows[list(NUMERIC_INPUTS)].to_numpy(
            dtype=np.float64, na_value=np.nan
        )
        categorical_features = {
            name: pa.array(rows[name], pa.string()) for name in TEXT_INPUTS
        }
        return base_model.predict(
            numeric_features, pa.record_batch(categorical_features)
        )

    def blend_batch(rows: pd.DataFrame) -> np.ndarray:
        preds = predict_base(rows)
        return 0.8 * preds + 0.2 * np.where(
            rows["peer_qty"].isna(), preds, rows["peer_qty"]
        )

    def blend_table(rows: DataFrame) -> DataFrame:
        scored = score_batches(rows, predict_base, rows.columns, "own")
        blend_sql = (
            "greatest(0D, 0.6D * own + 0.4D * least(coalesce(peer_qty, own), 2 * own))"
        )
        return scored.withColumn("prediction", expr(blend_sql))

    return TableModel(blend_table) if deployment.segment % 2 else blend_batch


LATEST_AND_LIFETIME = SeriesHook(latest_and_lifetime_sales)
# This hook only reads same-day features, so it needs no lookback and shares their minimum lag.
CATEGORY_SMOOTHING = TableHook(smooth_toward_category, lookback=0, min_lag=3)
YESTERDAYS_ITEM_SALES = TableHook(add_yesterdays_item_sales, lookback=1)
