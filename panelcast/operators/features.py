"""Lag and rolling mean features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct, when

from panelcast.functions.names import quote_identifiers
from panelcast.operators.ordering import split_into_overlapping_chunks
from panelcast.spec import PARTIAL_GRID, FeatureGrid

# Maximum rows per subwindow, and the SQL term each row contributes to its sum and count.
_SUBWINDOW_ROWS = 7
_SUBWINDOW_TERMS = {
    "sum": "coalesce(_back_{}, 0D)",
    "count": "IF(_back_{} IS NULL, 0D, 1D)",
}


def add_features(
    rows: DataFrame,
    grid: FeatureGrid = PARTIAL_GRID,
    *,
    series: Sequence[str] = ("sku",),
    order: Sequence[str] = ("sale_date",),
    target: str = "qty",
    split: bool = False,
) -> DataFrame:
    """Add the grid's features for ``target``, replacing existing columns with the same names.

    ``order`` must be unique within a series. A series with one row per day fits in a single task.
    Pass ``split`` if a series may be too large for that: the features are then computed in
    overlapping chunks, with the same result.
    """
    if split:
        chunks_df = split_into_overlapping_chunks(
            rows, [*series, *order], grid.lookback
        )
        features_df = add_features(
            chunks_df, grid, series=["chunk", *series], order=order, target=target
        )
        return features_df.where("NOT is_overlap").drop("chunk", "is_overlap")

    # Spark recomputes a sliding frame for every row. It is much cheaper to sum short subwindows once
    # and build each window from lagged subwindows. Both steps share one shuffle and one sort.
    window = f"OVER (PARTITION BY {quote_identifiers(*series)} ORDER BY {quote_identifiers(*order)})"
    subwindows_by_feature = {
        name: _split_window(lag, width) for name, (lag, width) in grid.spans.items()
    }
    subwindows = sorted(
        {part for parts in subwindows_by_feature.values() for part in parts}
    )
    lengths = sorted({length for _, length in subwindows})
    lag_exprs = (
        f"lag(double({quote_identifiers(target)}), {offset}) {window} AS _back_{offset}"
        for offset in range(lengths[-1])
    )
    subtotal_exprs = (
        f"{' + '.join(map(term.format, range(length)))} AS _{agg_name}_{length}"
        for length in lengths
        for agg_name, term in _SUBWINDOW_TERMS.items()
    )
    lagged_subtotal_exprs = (
        f"lag(_{agg_name}_{length}, {offset}, 0) {window} AS _{agg_name}_{length}_{offset}"
        for offset, length in subwindows
        for agg_name in _SUBWINDOW_TERMS
    )
    columns = {name: quote_identifiers(name) for name in rows.columns}
    columns |= {
        name: f"{_rolling_mean_sql(parts, grid.strict)} AS {name}"
        for name, parts in subwindows_by_feature.items()
    }
    subtotals_df = (
        rows.selectExpr("*", *lag_exprs)
        .selectExpr("*", *subtotal_exprs)
        .selectExpr("*", *lagged_subtotal_exprs)
    )
    return subtotals_df.selectExpr(*columns.values())


def _split_window(lag: int, width: int) -> list[tuple[int, int]]:
    """Split a window into subwindows, each given as (lag of its latest row, length)."""
    return [
        (lag + start, min(_SUBWINDOW_ROWS, width - start))
        for start in range(0, width, _SUBWINDOW_ROWS)
    ]


def _rolling_mean_sql(subwindows: Sequence[tuple[int, int]], strict: bool) -> str:
    total, count = (
        " + ".join(f"_{agg_name}_{length}_{offset}" for offset, length in subwindows)
        for agg_name in _SUBWINDOW_TERMS
    )
    min_periods = sum(length for _, length in subwindows) if strict else 1
    return f"IF({count} >= {min_periods}, ({total}) / ({count}), NULL)"


def compute_affected_features(
    panel: DataFrame, changed_column: str, grid: FeatureGrid, nearest: int
) -> DataFrame:
    """Add features per sku and keep rows ``nearest`` to ``lookback`` rows after a changed row.

    ``changed_column`` is a boolean column. No other row's features can depend on a changed row.
    """
    sku_window = Window.partitionBy("sku").orderBy("sale_date")
    preceding_window = sku_window.rowsBetween(Window.unboundedPreceding, -nearest)
    last_changed_position = F.max(when(col(changed_column), col("_place"))).over(
        preceding_window
    )
    return (
        panel.withColumn("_place", row_number().over(sku_window))
        .withColumn("_distance", col("_place") - last_changed_position)
        .transform(add_features, grid)
        .where(col("_distance") <= grid.lookback)
        .drop("_place", "_distance")
    )


def compute_features_for_day(
    panel: DataFrame, day: date, grid: FeatureGrid = PARTIAL_GRID
) -> DataFrame:
    """Return the current panel's rows for ``day``, with features computed per sku and segment.

    Unlike ``add_features``, this computes nothing for other days: each feature is one aggregate.
    """
    series_key = ["sku", "cluster_id"]
    row_offset = (
        row_number().over(Window.partitionBy(*series_key).orderBy(desc("sale_date")))
        - 1
    )
    history_df = panel.where(col("sale_date") <= day).withColumn("_age", row_offset)
    current_row = F.max(when(col("sale_date") == day, struct(*panel.columns)))

    def build_feature_column(lag: int, width: int) -> Column:
        value = f"IF(_age BETWEEN {lag} AND {lag + width - 1}, qty, NULL)"
        return expr(
            f"IF(count({value}) >= {width if grid.strict else 1}, avg({value}), NULL)"
        )

    features = (
        build_feature_column(lag, width).alias(name)
        for name, (lag, width) in grid.spans.items()
    )
    return (
        history_df.where(col("_age") <= grid.lookback)
        .groupBy(*series_key)
        .agg(current_row.alias("own"), *features)
        .where("own IS NOT NULL")
        .select("own.*", *grid.names)
    )
