"""Validation, gap filling and updates for the sales panel."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from panelcast.operators.ordering import (
    split_into_overlapping_chunks,
    with_cross_chunk_aggregates,
)
from panelcast.operators.skew import (
    apply_with_skew_handling,
    partition_by_key,
    estimate_skew,
)
from panelcast.session import limit_python_batches
from panelcast.spec import FLAGS, PANEL_KEY, FeatureGrid, Horizon


def validate_loaded_rows(raw_df: DataFrame) -> DataFrame:
    """Return each distinct loaded row with its number of ``copies`` and a validation ``verdict``.

    The verdict is the first match among ``no_sku``, ``no_date``, ``superseded``, ``no_segment``
    and ``bad_flag``, or ``accepted`` if none applies.
    """

    def deduplicate_with_window(df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*PANEL_KEY).orderBy(desc("row_id"))
        window_columns = {
            "copies": count("*").over(version_window.rangeBetween(0, 0)),
            "newest_row_id": first("row_id").over(version_window),
            "previous_row_id": F.lag("row_id").over(version_window),
        }
        distinct_df = df.withColumns(window_columns).where(
            "NOT previous_row_id <=> row_id"
        )
        return distinct_df.drop("previous_row_id")

    def deduplicate_with_aggregation(df: DataFrame) -> DataFrame:
        # Both aggregations combine map-side, and Spark can split a skewed join.
        distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        latest_df = df.groupBy(*PANEL_KEY).agg(F.max("row_id").alias("newest_row_id"))
        return distinct_df.join(latest_df, PANEL_KEY, "left")

    verdict = (
        when(col("sku").isNull(), "no_sku")
        .when(col("sale_date").isNull(), "no_date")
        .when(col("row_id") < col("newest_row_id"), "superseded")
        .when(col("cluster_id").isNull(), "no_segment")
        .when((least(*FLAGS) < 0) | (greatest(*FLAGS) > 1), "bad_flag")
        .otherwise("accepted")
    )
    deduplicated_df = apply_with_skew_handling(
        raw_df, "sku", deduplicate_with_window, deduplicate_with_aggregation
    )
    return deduplicated_df.select(*raw_df.columns, "copies", verdict.alias("verdict"))


def audit_history(panel: DataFrame, horizon: Horizon, grid: FeatureGrid) -> DataFrame:
    """Summarize each sku's history length, gaps, completeness and horizon coverage."""
    is_history = col("sale_date") < horizon.cutoff
    is_null_target = is_history & col("qty").isNull()
    gap_days = datediff("sale_date", F.lag("sale_date").over(_sku_date_window())) - 1
    gaps_df = panel.withColumns(
        {
            "gap": coalesce(when(is_history, gap_days), lit(0)).cast("bigint"),
            "place": row_number().over(_sku_date_window()),
        }
    )
    history_date = when(is_history, col("sale_date"))
    trailing_non_null_count = count_if(is_history) - F.max(
        when(is_null_target, col("place")).otherwise(0)
    )
    return gaps_df.groupBy("sku").agg(
        count_if(is_history).alias("history_rows"),
        count_if(is_null_target).alias("null_targets"),
        F.min(history_date).alias("first_date"),
        F.max(history_date).alias("last_date"),
        F.sum("gap").alias("absent_days"),
        F.max("gap").alias("longest_gap"),
        (trailing_non_null_count >= grid.lookback).alias("full_lookback"),
        count_if(horizon.covers()).alias("horizon_rows"),
        count_distinct("cluster_id").alias("segment_count"),
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Fill in missing dates between each sku's first and last row. ``added`` rows have null qty."""
    end_date = coalesce(_day_before_next_row(), "sale_date")
    daily_df = _explode_date_range(panel, col("sale_date"), end_date)
    observed_qty = when(~col("added"), col("qty")).alias("qty")
    return daily_df.select("sku", "sale_date", "added", observed_qty)


def extend_to_horizon(recent_df: DataFrame, horizon: Horizon) -> DataFrame:
    """Return one row per forecast day for every sku with a row before the cutoff in ``recent_df``.

    Missing days are flagged ``added`` and forward-filled from the sku's latest preceding row.
    """
    end_date = least(_day_before_next_row(), lit(horizon.last_day))
    first_sale_date = first("sale_date").over(_sku_date_window())
    active_df = recent_df.withColumn("_first", first_sale_date).where(
        col("_first") < horizon.cutoff
    )
    start_date = greatest("sale_date", lit(horizon.cutoff))
    return _explode_date_range(active_df.drop("_first"), start_date, end_date)


def _explode_date_range(
    df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    ranges_df = df.withColumns({"_from": start_date, "_to": end_date}).where(
        "_from <= _to"
    )
    return (
        ranges_df.withColumn(
            "_day", explode(sequence(unix_date("_from"), unix_date("_to")))
        )
        .withColumn("added", col("_day") != unix_date("sale_date"))
        .withColumn("sale_date", date_from_unix_date("_day"))
        .drop("_from", "_to", "_day")
    )


def _day_before_next_row() -> Column:
    return date_sub(lead("sale_date").over(_sku_date_window()), 1)


def _sku_date_window() -> WindowSpec:
    return Window.partitionBy("sku").orderBy("sale_date")


def overwrite_qty(
    panel: DataFrame,
    updates_df: DataFrame,
    join_keys: Sequence[str],
    condition: Column,
    source: str = "prediction",
) -> DataFrame:
    """Overwrite ``qty`` with the ``source`` column of ``updates_df`` where ``condition`` holds.

    Such rows get null if they have no matching update, since the stored value may be a leaked
    actual. ``answered`` flags the rows that meet the condition and have a match.
    """
    source_df = updates_df.select(
        *join_keys, col(source).alias("_answer"), lit(True).alias("answered")
    )
    updated_columns = {
        "qty": when(condition, col("_answer")).otherwise(col("qty")),
        "answered": condition & col("answered").isNotNull(),
    }
    return (
        panel.join(source_df, list(join_keys), "left")
        .withColumns(updated_columns)
        .drop("_answer")
    )


def add_lags_in_arrival_order(raw_df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Lag ``qty`` over each sku's distinct rows in the order they were loaded.

    ``out_of_order`` flags rows that arrived after one with a later date. Superseded rows are
    included, so a sku's row count is unbounded and skewed skus are processed in chunks.
    """
    hot_keys, row_count = estimate_skew(raw_df, ["sku"])

    def add_lags(
        df: DataFrame, partition_by: Sequence[str], prior_max_date: Column
    ) -> DataFrame:
        arrival_window = Window.partitionBy(*partition_by).orderBy("row_id")
        running_window = arrival_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        max_date = greatest(prior_max_date, F.max("sale_date").over(running_window))
        lag_columns = {
            f"lag_{lag}": F.lag("qty", lag).over(arrival_window) for lag in lags
        }
        is_late = coalesce(col("sale_date") < max_date, lit(False))
        return df.withColumns({**lag_columns, "out_of_order": is_late})

    def add_lags_by_sku(df: DataFrame) -> DataFrame:
        return add_lags(
            partition_by_key(df, "sku", row_count).distinct(), ["sku"], lit(None)
        )

    def add_lags_by_chunk(df: DataFrame) -> DataFrame:
        chunks_df = split_into_overlapping_chunks(
            df.distinct(), ["sku", "row_id"], max(lags)
        )
        cross_chunk_df = with_cross_chunk_aggregates(
            chunks_df, ["sku"], F.max, "sale_date"
        )
        lagged_df = add_lags(cross_chunk_df, ["sku", "chunk"], col("carry_in")).where(
            "NOT is_overlap"
        )
        return lagged_df.drop("chunk", "is_overlap", "carry_in", "overall")

    return apply_with_skew_handling(
        raw_df, "sku", add_lags_by_sku, add_lags_by_chunk, hot_keys["sku"]
    )


def transform_series(
    panel: DataFrame, transform_fn: Callable[[pd.Series], ArrayLike], output_column: str
) -> DataFrame:
    """Apply ``transform_fn`` to each sku's date-sorted qty and put the result in ``output_column``.

    Many skus share one Arrow batch, which is far cheaper than one pandas group per sku.
    """

    def transform_values(values: np.ndarray) -> np.ndarray:
        result = np.asarray(
            transform_fn(pd.Series(values, name="qty", copy=True)), dtype=np.float64
        )
        if result.shape != values.shape:
            raise ValueError(
                f"the series function returned shape {result.shape} for {len(values)} values"
            )
        return result

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, quantities = batch["rows"].flatten().flatten()
            end_offsets = np.cumsum(pc.list_value_length(batch["rows"]).to_numpy())
            series = np.split(
                quantities.to_numpy(zero_copy_only=False), end_offsets[:-1]
            )
            results = pa.array(
                np.concatenate(list(map(transform_values, series))), from_pandas=True
            )
            skus = batch["sku"].take(pc.list_parent_indices(batch["rows"]))
            yield pa.record_batch(
                {
                    "sku": skus,
                    "sale_date": days,
                    "qty": quantities,
                    output_column: results,
                }
            )

    limit_python_batches(panel.sparkSession)
    sorted_rows = sort_array(collect_list(struct("sale_date", "qty"))).alias("rows")
    schema = f"sku string, sale_date date, qty double, {output_column} double"
    return panel.groupBy("sku").agg(sorted_rows).mapInArrow(transform_batches, schema)
