"""Feature engineering jobs for the sales panel and the training extract."""

from collections.abc import Callable
from datetime import date, timedelta

import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.examples import exponential_smoothing
from panelcast.functions.dates import format_iso_date
from panelcast.functions.numbers import nullify_non_finite
from panelcast.learning.levels import (
    aggregate_daily_level_sales,
    add_target_encoding,
    level_means,
)
from panelcast.operators.features import add_features
from panelcast.operators.panel import (
    extend_to_horizon,
    fill_gaps,
    add_lags_in_arrival_order,
    transform_series,
)
from panelcast.session import stage
from panelcast.sources.outputs import Outputs
from panelcast.sources.sales import (
    get_current_item_panel,
    read_raw_panel,
    read_panel,
    read_training_rows,
)
from panelcast.sources.tables import PANEL, TRAINING, TRAINING_COLUMNS
from panelcast.spec import (
    CUTOFF,
    FOUR_WEEKS,
    HISTORY_DAYS,
    PANEL_KEY,
    PARTIAL_GRID,
    STRICT_GRID,
    TEXT_INPUTS,
    FeatureGrid,
    Horizon,
)


def feature_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    series: str = "sku",
    target: str = "qty",
    grid: FeatureGrid = PARTIAL_GRID,
) -> DataFrame:
    """Add lags and rolling means of ``target`` to the deduplicated panel.

    Windows are partitioned by the ``series`` column and ordered by date, then SKU.
    """
    columns = list(dict.fromkeys([*PANEL_KEY, series, target]))
    if series == "sku":
        return add_features(
            read_panel(spark, data_dir).select(columns), grid, target=target
        )
    panel, split = get_current_item_panel(read_raw_panel(spark, data_dir), series)
    input_df = panel.select(columns)
    return add_features(
        input_df,
        grid,
        series=[series],
        order=["sale_date", "sku"],
        target=target,
        split=split,
    )


def feature_grid_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add features per SKU. A rolling mean is null if its window has any missing value."""
    return feature_grid(spark, data_dir, grid=STRICT_GRID)


def feature_grid_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add features per item across all stores, so a lag may come from a row on the same date."""
    return feature_grid(spark, data_dir, series="item")


def gap_filled_features(
    spark: SparkSession, data_dir: str, *, grid: FeatureGrid = PARTIAL_GRID
) -> DataFrame:
    """Fill each SKU's missing dates, then add features, so lags and windows count calendar days."""
    return add_features(fill_gaps(read_panel(spark, data_dir)), grid)


def lags_in_arrival_order(
    spark: SparkSession, data_dir: str, *, lags: tuple[int, ...] = PARTIAL_GRID.lags
) -> DataFrame:
    """Compute lags in arrival order instead of date order, and flag late-arriving rows."""
    raw_df = PANEL.read(spark, data_dir).select("row_id", *PANEL_KEY, "qty")
    return add_lags_in_arrival_order(
        nullify_non_finite(raw_df.where("sku IS NOT NULL")), lags
    )


def build_modelling_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Build training data from the panel's history, with the same features used for forecasting.

    Writes the training columns as ``modelling_data``, so that ``output_dir`` can be passed to any
    training job, and returns them with each row's SKU.
    """
    history_df = read_panel(spark, data_dir, last_day=cutoff - timedelta(days=1))
    features_df = add_features(
        history_df.where("cluster_id IS NOT NULL"), series=["sku", "cluster_id"]
    )
    labelled_df = stage(
        features_df.where("qty IS NOT NULL").select("sku", *TRAINING_COLUMNS)
    )
    Outputs(spark, output_dir).write(TRAINING.name, labelled_df.drop("sku"))
    return labelled_df


def grouped_series_transform(
    spark: SparkSession,
    data_dir: str,
    *,
    function: Callable[[pd.Series], ArrayLike] = exponential_smoothing,
    output: str = "smoothed",
) -> DataFrame:
    """Apply ``function`` to each SKU's ``qty`` in date order. It must return one value per row."""
    return transform_series(read_panel(spark, data_dir), function, output)


def extend_panel_to_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: Horizon = FOUR_WEEKS,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return one row per active SKU and forecast day, since only existing rows are forecast.

    A SKU is active if it has a row in the last ``history_days`` days before the cutoff.
    """
    recent_df = read_panel(
        spark, data_dir, first_day=horizon.day(-history_days), last_day=horizon.last_day
    )
    return extend_to_horizon(recent_df, horizon).select(
        *PANEL_KEY,
        horizon.step().alias("step"),
        format_iso_date(col("sale_date")).alias("iso_date"),
        "added",
        "item",
        "cluster_id",
        "retailprc",
    )


def encode_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Target-encode item, store and category, using mean sales on earlier days to avoid leakage.

    Writes ``level_means``, the encoding to apply at inference time.
    """
    train_df = read_training_rows(spark, data_dir, cutoff)
    daily_sales_df = stage(aggregate_daily_level_sales(train_df))
    Outputs(spark, output_dir).write_all(level_means=level_means(daily_sales_df))
    encoded_df = add_target_encoding(train_df, daily_sales_df)
    return encoded_df.select(
        "row_id", "cluster_id", *(f"{name}_mean" for name in TEXT_INPUTS)
    )
