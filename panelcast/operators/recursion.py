"""Recursive forecasting: each day's prediction is fed back as that day's sales.

A window function cannot read its own output, and one join per day doubles the query plan each time.
However, series are independent and features have a bounded lookback. Each series is therefore
packed into one row, routed to its models, and forecast in a single pass for any horizon length.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    datediff,
    desc,
    explode,
    flatten,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from panelcast.model import EFFECT_COLUMNS, ModelCache, to_numeric_matrix
from panelcast.operators.blocks import join_lookup_to_blocks, open_blocks, pack_blocks
from panelcast.operators.ordering import split_into_overlapping_chunks
from panelcast.operators.scoring import BatchModel, Models, serialize_models
from panelcast.operators.timeline import SeriesModels, Timeline
from panelcast.session import limit_python_batches, get_shuffle_partitions, stage
from panelcast.spec import (
    COVARIATES,
    PANEL_KEY,
    PARTIAL_GRID,
    TEXT_INPUTS,
    FeatureGrid,
    Horizon,
)

ROW_INPUTS = (*TEXT_INPUTS, *COVARIATES, "qty")
ROW_COLUMNS = ("sale_date", "sku", *ROW_INPUTS, "actuals")
# Approximate rows per timeline: enough to vectorize, few enough to stay in cache.
_MAX_TIMELINE_ROWS = 50_000
# Number of series that share one model copy when the registry is too large to send to every task.
_SERIES_PER_BLOCK = 10_000

# Takes a batch of packed series, their timeline and models, and returns columns to add to the rows.
TimelineForecaster = Callable[
    [pa.RecordBatch, Timeline, SeriesModels], Sequence[pa.Array]
]


def forecast_skus(
    panel: DataFrame,
    models: Models,
    horizon: Horizon,
    grid: FeatureGrid = PARTIAL_GRID,
    *,
    fallback: BatchModel | None = None,
    keep_inputs: Sequence[str] = (),
) -> DataFrame:
    """Forecast each sku's rows in a segment with every deployment of that segment.

    Returns the current ``panel`` rows within the horizon, in the ``forecast_packed_series`` format.
    Segments without a deployment are dropped unless a ``fallback`` model is given.
    """
    series = route_to_models(
        pack_skus(panel, horizon, grid), models, how="left" if fallback else "inner"
    )
    return forecast_packed_series(series, models, grid, fallback, keep_inputs)


def forecast_remaining_days(
    panel: DataFrame,
    models: Models,
    prior_forecast: DataFrame,
    completed: Horizon,
    remaining: Horizon,
    grid: FeatureGrid = PARTIAL_GRID,
) -> DataFrame:
    """Forecast the ``remaining`` days, given the ``prior_forecast`` of the ``completed`` days."""
    series = route_to_models(
        pack_skus(panel.where(~completed.covers()), remaining, grid), models
    )
    newest_first = sort_array(
        collect_list(struct("sale_date", "qty_predicted")), asc=False
    )
    predictions = prior_forecast.groupBy("sku", "deployment_id").agg(
        newest_first.alias("predicted")
    )
    extended_history = F.slice(
        concat("predicted.qty_predicted", "history"), 1, grid.lookback
    )
    resumed = series.join(predictions, ["sku", "deployment_id"], "left")
    resumed = resumed.withColumn("history", coalesce(extended_history, "history"))
    return forecast_packed_series(resumed.drop("predicted"), models, grid)


def forecast_next_rows(
    panel: DataFrame, models: Models, steps: int, grid: FeatureGrid = PARTIAL_GRID
) -> DataFrame:
    """Forecast up to ``steps`` rows after each series' ``origin_date``, its last day with a qty."""
    keys = ["sku", "cluster_id"]
    observed_date = when(col("qty").isNotNull(), col("sale_date"))
    rows = panel.withColumn(
        "origin_date", F.max(observed_date).over(Window.partitionBy(*keys))
    )
    in_horizon = col("sale_date") > col("origin_date")
    series = pack_series(rows, [*keys, "origin_date"], in_horizon, grid)
    next_rows = series.withColumn("rows", F.slice("rows", 1, steps))
    return forecast_packed_series(route_to_models(next_rows, models), models, grid)


def forecast_scenarios(
    panel: DataFrame,
    models: Models,
    horizon: Horizon,
    scenarios: Mapping[str, Mapping[str, object]],
    grid: FeatureGrid = PARTIAL_GRID,
) -> DataFrame:
    """Forecast once per ``scenario``, overriding some inputs with constants on the forecast days.

    The panel is read and packed only once, and each scenario feeds back its own predictions.
    """

    def apply_overrides(overrides: Mapping[str, object]) -> Column:
        def override_fields(row: Column) -> Column:
            for name, value in overrides.items():
                row = row.withField(name, lit(value).cast(panel.schema[name].dataType))
            return row

        return transform("rows", override_fields).alias("rows")

    series = pack_skus(panel, horizon, grid)
    scenario_structs = [
        struct(lit(name).alias("scenario"), apply_overrides(overrides))
        for name, overrides in scenarios.items()
    ]
    exploded = series.select(
        "sku", "cluster_id", "history", inline(array(*scenario_structs))
    )
    overridden_inputs = [name for overrides in scenarios.values() for name in overrides]
    return forecast_packed_series(
        route_to_models(exploded, models), models, grid, keep_inputs=overridden_inputs
    )


def forecast_items(
    panel: DataFrame,
    models: Models,
    horizon: Horizon,
    grid: FeatureGrid = PARTIAL_GRID,
    *,
    split: bool = True,
) -> DataFrame:
    """Forecast like ``forecast_skus``, with one series per item, ordered by date and then by sku.

    Features use predictions for rows of earlier days and stored sales for rows of the same day.
    Items are split into chunks; disable ``split`` only if all items are known to be small. Each
    dependency between predictions goes back at most ``lookback`` rows and at least one day, so an
    overlap of ``lookback * days`` rows gives exact results for a chunk's non-overlap rows.
    """
    keys = ["cluster_id", "item"]
    order = ["sale_date", "sku"]
    in_horizon = horizon.covers()
    rows = panel.where(col("sale_date") <= horizon.last_day).select(
        "cluster_id", *ROW_COLUMNS
    )
    if not split:
        return forecast_packed_series(
            route_to_models(pack_series(rows, keys, in_horizon, grid, order), models),
            models,
            grid,
        )
    rows = trim_history(rows, keys, order, in_horizon, grid.lookback)
    chunks = split_into_overlapping_chunks(
        rows, [*keys, *order], grid.lookback * horizon.days
    )
    series = pack_series(
        chunks, ["chunk", *keys], in_horizon, grid, order, carry=["is_overlap"]
    )
    forecast = forecast_packed_series(route_to_models(series, models), models, grid)
    return forecast.where("NOT is_overlap").drop("chunk", "is_overlap")


def trim_history(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    in_horizon: Column,
    lookback: int,
) -> DataFrame:
    """Keep each series' ``in_horizon`` rows and its latest ``lookback`` history rows.

    Spark also applies the limit before the shuffle, and each horizon row is in its own window
    partition, so this scales to series of any size.
    """
    horizon_row_keys = [when(in_horizon, col(column)) for column in order]
    newest_first = Window.partitionBy(*keys, *horizon_row_keys).orderBy(
        *map(desc, order)
    )
    ranked = rows.withColumn("_age", row_number().over(newest_first))
    return ranked.where(col("_age") <= lookback).drop("_age")


def pack_skus(panel: DataFrame, horizon: Horizon, grid: FeatureGrid) -> DataFrame:
    """Pack each sku's rows within a segment into one series to forecast over ``horizon``."""
    rows = panel.where(col("sale_date") <= horizon.last_day)
    return pack_series(rows, ["sku", "cluster_id"], horizon.covers(), grid)


def pack_series(
    panel: DataFrame,
    keys: Sequence[str],
    in_horizon: Column,
    grid: FeatureGrid,
    order: Sequence[str] = ("sale_date",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series with ``in_horizon`` rows, which must come after its history rows.

    ``rows`` holds the horizon rows in order, with the model inputs and the ``carry`` columns.
    ``history`` holds up to ``grid.lookback`` earlier targets, newest first, and ``history_rows``
    counts all earlier rows.

    Series must be of bounded length: skus of the current panel, which have at most one row per
    day, or chunks from ``split_into_overlapping_chunks``.
    """
    columns = dict.fromkeys([*order, *ROW_COLUMNS, *carry])
    history = sort_array(
        collect_list(when(~in_horizon, struct(*order, "qty"))), asc=False
    )
    packed = panel.groupBy(*keys).agg(
        F.slice(history, 1, grid.lookback)["qty"].alias("history"),
        count_if(~in_horizon).alias("history_rows"),
        collect_list(when(in_horizon, struct(*columns))).alias("rows"),
    )
    return packed.where(size("rows") > 0).withColumn("rows", sort_array("rows"))


def route_to_models(
    series: DataFrame,
    models: Models,
    on: Sequence[str] = ("cluster_id",),
    how: str = "inner",
) -> DataFrame:
    """Join ``deployment_id`` and ``model_id`` to packed series, without the model payload.

    If the models have a table of level effects, the effects are added to the rows of each series.
    """
    model_ids = models.select(*dict.fromkeys([*on, "deployment_id", "model_id"]))
    routed = model_ids.attach(series, on, how)
    return routed if models.levels is None else _with_level_effects(routed, models)


def _with_level_effects(routed: DataFrame, models: Models) -> DataFrame:
    """Join level effects once per distinct set of text inputs in a series (usually just one)."""

    def get_text_inputs(row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in TEXT_INPUTS))

    def with_effects(entry: Column) -> Column:
        for name in EFFECT_COLUMNS:
            entry = entry.withField(f"row.{name}", col(name))
        return entry

    series_cols = routed.drop("rows").columns
    indexed = transform(
        "rows", lambda row, i: struct(i.alias("place"), row.alias("row"))
    )
    matching_rows = F.filter(
        indexed, lambda entry: get_text_inputs(entry["row"]) == col("texts")
    )
    exploded = routed.withColumn(
        "texts", explode(array_distinct(transform("rows", get_text_inputs)))
    )
    subseries = exploded.select(*series_cols, "texts.*", matching_rows.alias("placed"))
    if not (models.levels.is_small or subseries.isStreaming):
        # Materialize first: each join probes its keys, which would otherwise repack the series.
        subseries = stage(subseries)
    joined = models.add_effects(subseries).withColumn(
        "placed", transform("placed", with_effects)
    )
    sorted_rows = sort_array(flatten(collect_list("placed")))["row"].alias("rows")
    return joined.groupBy(*series_cols).agg(sorted_rows)


def forecast_packed_series(
    series: DataFrame,
    models: Models | None,
    grid: FeatureGrid,
    fallback: BatchModel | None = None,
    keep_inputs: Sequence[str] = (),
) -> DataFrame:
    """Forecast packed series, returning rows unpacked by ``map_timelines`` with ``qty_predicted``.

    Series that were not routed to one of the ``models`` are forecast by the Python model
    ``fallback``. It receives keys, covariates and features, but neither the target nor the actuals.
    """

    def forecast_batch(
        _batch: pa.RecordBatch, timeline: Timeline, series_models: SeriesModels
    ) -> list[pa.Array]:
        return [_predict_stepwise(timeline, series_models)]

    return map_timelines(
        series,
        models,
        grid,
        forecast_batch,
        "qty_predicted double",
        keep_inputs,
        fallback,
    )


def forecast_packed_series_sorted(
    series: DataFrame, models: Models, grid: FeatureGrid
) -> DataFrame:
    """Run ``forecast_packed_series`` on skus, with the result globally sorted by sku and day.

    ``series`` is read twice, first to sample the range boundaries. Series are range-partitioned
    before forecasting, unless the models are so large that the series must be shuffled by model
    first.
    """
    if not models.is_small:
        return stage(forecast_packed_series(series, models, grid)).orderBy(*PANEL_KEY)
    # Packed series are small but expensive to process, so partitions must not be coalesced by size.
    partitioned = series.repartitionByRange(
        get_shuffle_partitions(series.sparkSession), "sku"
    )
    return forecast_packed_series(partitioned, models, grid).sortWithinPartitions(
        *PANEL_KEY
    )


def backtest_from_cutoffs(
    panel: DataFrame,
    models: Models,
    cutoffs: Sequence[date],
    days: int,
    grid: FeatureGrid = PARTIAL_GRID,
) -> DataFrame:
    """Forecast ``days`` days from each past cutoff, all in one pass over the panel.

    Adds ``cutoff_date``, ``qty_predicted`` and ``qty_one_pass``. The last is the same model's
    prediction with features computed from stored sales instead of earlier predictions.
    """

    def forecast_batch(
        _batch: pa.RecordBatch, timeline: Timeline, series_models: SeriesModels
    ) -> list[pa.Array]:
        one_pass = _predict_stepwise(timeline, series_models, feed_back=False)
        return [one_pass, _predict_stepwise(timeline, series_models)]

    exploded = panel.withColumn("cutoff_date", explode(lit(sorted(set(cutoffs)))))
    step = datediff("sale_date", "cutoff_date")
    keys = ["sku", "cluster_id", "cutoff_date"]
    series = pack_series(exploded.where(step < days), keys, step >= 0, grid)
    added_ddl = "qty_one_pass double, qty_predicted double"
    return map_timelines(
        route_to_models(series, models), models, grid, forecast_batch, added_ddl
    )


def _predict_stepwise(
    timeline: Timeline, models: SeriesModels, feed_back: bool = True
) -> pa.Array:
    covariates = to_numeric_matrix(timeline.rows, COVARIATES)
    predictions = np.empty(len(covariates))
    for step_rows in timeline.steps():
        inputs = np.hstack([covariates[step_rows], timeline.features(step_rows)])
        predictions[step_rows] = models.predict(step_rows, inputs)
        if feed_back:
            timeline.record(step_rows, predictions[step_rows])
    return pa.array(predictions, from_pandas=True)


def map_timelines(
    series: DataFrame,
    models: Models | None,
    grid: FeatureGrid,
    forecaster: TimelineForecaster,
    added_ddl: str,
    keep_inputs: Sequence[str] = (),
    fallback: BatchModel | None = None,
) -> DataFrame:
    """Unpack series into rows, adding the ``forecaster`` output columns declared in ``added_ddl``.

    Rows also get the series-level columns. Of the ``ROW_INPUTS``, only ``keep_inputs`` are
    retained, because Catalyst cannot prune the columns that a Python function returns.

    If their measured size is small, ``models`` are shipped once in the task closure and parsed on
    demand. Otherwise they are joined to blocks of series that share a model.
    """
    limit_python_batches(series.sparkSession)
    if models is None:
        series = series.withColumn("model_id", lit(None).cast("string"))
    row_type = series.schema["rows"].dataType.elementType
    excluded_cols = {"rows", "history", "model_id", *row_type.names}
    pruned_inputs = {*ROW_INPUTS, *EFFECT_COLUMNS} - set(keep_inputs)
    series_fields = [
        field for field in series.schema if field.name not in excluded_cols
    ]
    row_fields = [field for field in row_type if field.name not in pruned_inputs]
    schema = StructType(
        [*series_fields, *row_fields, *StructType.fromDDL(added_ddl)]
    ).toNullable()

    def unpack(
        input_batch: pa.RecordBatch, cache: ModelCache
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batch_by_models(input_batch):
            timeline = Timeline(batch, grid)
            series_arrays = [
                batch[field.name].take(timeline.owners) for field in series_fields
            ]
            row_arrays = [timeline.rows[field.name] for field in row_fields]
            row_arrays += forecaster(
                batch, timeline, SeriesModels(batch, timeline, grid, cache, fallback)
            )
            yield pa.RecordBatch.from_arrays(
                [*series_arrays, *row_arrays], names=schema.names
            )

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, context in open_blocks(batches):
            model_ids = pa.repeat(
                pa.scalar(context["model_id"], pa.string()), len(block)
            )
            cache = ModelCache(
                {context["model_id"]: context["model"]}, grid.numeric_inputs
            )
            yield from unpack(block.append_column("model_id", model_ids), cache)

    serialized = models and serialize_models(models.select("model_id", "model"))
    if serialized and not serialized.is_small:
        blocks = pack_blocks(series, ["model_id"], _SERIES_PER_BLOCK)
        distinct_models = serialized.transform(lambda table: table.distinct())
        routed = join_lookup_to_blocks(distinct_models, blocks, ["model_id"], "left")
        return routed.mapInArrow(unpack_blocks, schema)

    models_by_id = dict(serialized.table.collect()) if serialized else {}

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ModelCache(models_by_id, grid.numeric_inputs)
        for batch in batches:
            yield from unpack(batch, cache)

    return series.mapInArrow(unpack_batches, schema)


def _split_batch_by_models(series: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Sort a batch by model and slice it, so that each slice uses few models."""
    series = series.sort_by("model_id")
    row_count = pc.sum(pc.list_value_length(series["rows"])).as_py()
    slice_size = max(1, len(series) * _MAX_TIMELINE_ROWS // row_count)
    return (
        series.slice(start, slice_size) for start in range(0, len(series), slice_size)
    )


def select_forecast_columns(forecast: DataFrame, *extra: str | Column) -> DataFrame:
    """Select the standard forecast output columns, followed by any ``extra`` columns."""
    actuals = col("actuals").alias("qty_actuals")
    return forecast.select(
        "sku",
        "sale_date",
        "qty_predicted",
        actuals,
        "cluster_id",
        "deployment_id",
        *extra,
    )
