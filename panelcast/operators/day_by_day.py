"""General recursive forecasting for hooks and models that operate on whole Spark DataFrames.

Each pass covers one or a few days. It computes features and predictions only for those days and
carries forward only the history that later features need, so every pass costs about the same. The
history is updated only as often as the shortest lag requires, even if a hook needs daily passes.
"""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    reverse,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelcast.functions.numbers import finite_or_null, nullify_non_finite
from panelcast.operators.features import add_features
from panelcast.operators.recursion import ROW_COLUMNS, pack_series
from panelcast.operators.skew import Transform
from panelcast.session import run_concurrently, stage
from panelcast.spec import FORECAST_KEY, PARTIAL_GRID, FeatureGrid, Horizon

ROWS_CHANGED_MESSAGE = "a feature hook must keep the table's rows"
PREDICTION_MISMATCH_MESSAGE = "a model must return exactly one prediction for each row"
_SERIES_KEY = ["sku", "deployment_id"]
_ROW_COLUMNS = (*ROW_COLUMNS, "cluster_id")


@dataclass(frozen=True)
class TableHook:
    """A feature hook on Spark DataFrames; see ``hooks``. It may join and aggregate across series.

    By default it receives the whole table every day. It is far cheaper if it needs only the rows
    from ``lookback`` days before the day being scored, and no qty more recent than ``min_lag`` days.
    """

    function: Transform
    lookback: int | None = None
    min_lag: int = 1


def forecast_day_by_day(
    routed_df: DataFrame,
    score_fn: Transform,
    horizon: Horizon,
    hook: TableHook | Transform | None = None,
    grid: FeatureGrid = PARTIAL_GRID,
) -> DataFrame:
    """Recursively forecast panel rows that have a ``deployment_id``.

    ``score_fn`` adds ``prediction`` to rows containing the inputs, the features and any columns
    added by the hook, e.g. an MLlib model's ``transform``. Hook columns are kept in the result.
    Every pass is materialized, so losing an executor costs at most the current pass.
    """
    if hook is None:
        hook = TableHook(lambda table: table, lookback=0, min_lag=horizon.days)
    elif not isinstance(hook, TableHook):
        hook = TableHook(hook)
    days_per_pass = min(hook.min_lag, *grid.lags)
    days_per_refresh = min(grid.lags) // days_per_pass * days_per_pass
    masked_df = mask_future_sales(routed_df, horizon).select(
        "deployment_id", *_ROW_COLUMNS
    )
    packed_df, past_by_end_step = _pack_with_lookback(
        masked_df, hook.lookback, horizon, grid
    )
    first_step = horizon.step() - horizon.step() % days_per_pass
    horizon_df = stage(
        _explode_series(packed_df, "rows").withColumn("first_step", first_step),
        "first_step",
    )
    # Collects only one row per pass.
    pass_checksums = sorted(
        horizon_df.groupBy("first_step").agg(*_key_checksum()).collect()
    )

    series_df = packed_df.select(*_SERIES_KEY, "history")
    pass_results = []
    # Compute features for several passes at once, then append their predictions to the history.
    next_refresh_step = 0
    passes_in_history = 0
    current_df = None
    for step, *expected_checksum in pass_checksums or [(0, 0, None)]:
        pass_horizon = Horizon(horizon.day(step), days_per_pass)
        if pass_results and hook.lookback != 0:
            completed_df = current_df.drop("qty").join(
                _predictions_to_sales(pass_results[-1]), FORECAST_KEY
            )
            is_reused = hook.lookback is None or hook.lookback > days_per_pass
            past_by_end_step[step] = stage(completed_df) if is_reused else completed_df
        if step >= next_refresh_step:
            if pass_results:
                series_df = _append_predictions_to_history(
                    series_df, _union_by_name(pass_results[passes_in_history:]), grid
                )
            next_refresh_step = step + days_per_refresh
            passes_in_history = len(pass_results)
            refresh_df = horizon_df.where(
                col("first_step").between(step, next_refresh_step - 1)
            )
            series_df = stage(_with_due_rows(series_df, refresh_df, grid))

        current_df = _explode_series(series_df, "rows").where(pass_horizon.covers())
        hook_input_dfs = [current_df]
        if hook.lookback is None:
            future_df = horizon_df.where(col("first_step") > step).drop("first_step")
            hook_input_dfs += [*past_by_end_step.values(), future_df]
        else:
            in_lookback = col("sale_date") >= pass_horizon.day(-hook.lookback)
            lookback_dfs = (
                df
                for end_step, df in past_by_end_step.items()
                if end_step > step - hook.lookback
            )
            hook_input_dfs += [df.where(in_lookback) for df in lookback_dfs]
        table = _union_by_name(hook_input_dfs).drop("actuals")
        inputs_df = nullify_non_finite(
            hook.function(table).where(pass_horizon.covers())
        )
        hook_columns = [
            column for column in inputs_df.columns if column not in table.columns
        ]
        predictions_df = stage(
            score_fn(inputs_df).select(*FORECAST_KEY, "prediction", *hook_columns)
        )
        if not _matches_key_checksum(predictions_df, expected_checksum):
            raise ValueError(
                PREDICTION_MISMATCH_MESSAGE
                if _matches_key_checksum(inputs_df, expected_checksum)
                else ROWS_CHANGED_MESSAGE
            )
        pass_results.append(predictions_df)

    forecast_df = _union_by_name(pass_results).withColumnRenamed(
        "prediction", "qty_predicted"
    )
    return horizon_df.drop("qty", "first_step").join(forecast_df, FORECAST_KEY)


def mask_future_sales(panel: DataFrame, horizon: Horizon) -> DataFrame:
    known_qty = when(col("sale_date") < horizon.cutoff, col("qty"))
    return panel.where(col("sale_date") <= horizon.last_day).withColumn(
        "qty", known_qty
    )


def get_lookback_start(
    hook: TableHook | Transform | None, horizon: Horizon
) -> date | None:
    """Return the earliest date passed to the hook or a model, or None if there is no lower bound.

    Earlier rows are used only as series history.
    """
    if hook is None:
        return horizon.cutoff
    lookback = hook.lookback if isinstance(hook, TableHook) else None
    return None if lookback is None else horizon.day(-lookback)


def _pack_with_lookback(
    df: DataFrame, lookback: int | None, horizon: Horizon, grid: FeatureGrid
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Return the packed series and the feature rows before step 0 that the hook needs."""

    def pack(row_filter: Column) -> DataFrame:
        return stage(
            pack_series(df, _SERIES_KEY, row_filter, grid, carry=["cluster_id"])
        )

    if lookback == 0:
        return pack(horizon.covers()), {}
    if lookback is None:
        packed_df, past_df = run_concurrently(
            df.sparkSession,
            lambda: pack(horizon.covers()),
            lambda: stage(
                add_features(df.where(~horizon.covers()), grid, series=_SERIES_KEY)
            ),
        )
        return packed_df, {0: past_df}

    # Pack the lookback days together with the horizon so that the panel is shuffled only once.
    series_df = (
        pack(col("sale_date") >= horizon.day(-lookback))
        .withColumn(
            "past", F.filter("rows", lambda row: row.sale_date < horizon.cutoff)
        )
        .withColumn(
            "rows", F.filter("rows", lambda row: row.sale_date >= horizon.cutoff)
        )
        .withColumn("history", concat(reverse("past.qty"), "history"))
    )
    features_df = series_df.withColumn(
        "past", _add_history_features("past", grid, in_history="size(past)")
    )
    packed_df = series_df.withColumn("history", F.slice("history", 1, grid.lookback))
    return packed_df.where(size("rows") > 0), {
        0: stage(_explode_series(features_df, "past"))
    }


def _add_history_features(
    array_column: str, grid: FeatureGrid, in_history: str = "0"
) -> Column:
    """Add ``history`` features to an array of rows, ``in_history`` of which are already in it."""

    def build_feature_sql(lag: int, width: int) -> str:
        return f"""aggregate(
            slice(history, {in_history} + {lag} - place, {width}),
            named_struct('total', 0D, 'size', 0),
            (sums, qty) -> IF(qty IS NULL, sums,
                named_struct('total', sums.total + qty, 'size', sums.size + 1)),
            sums -> IF(sums.size >= {width if grid.strict else 1}, sums.total / sums.size, NULL))"""

    fields = [f"row.{name} AS {name}" for name in _ROW_COLUMNS]
    fields += [
        f"{build_feature_sql(lag, width)} AS {name}"
        for name, (lag, width) in grid.spans.items()
    ]
    return expr(
        f"transform({array_column}, (row, place) -> struct({', '.join(fields)}))"
    )


def _with_due_rows(
    series_df: DataFrame, pending_df: DataFrame, grid: FeatureGrid
) -> DataFrame:
    """Attach each series' ``rows`` to score, with features. These cannot depend on each other."""
    sorted_rows = sort_array(collect_list(struct(*_ROW_COLUMNS))).alias("rows")
    joined_df = series_df.join(
        pending_df.groupBy(*_SERIES_KEY).agg(sorted_rows), _SERIES_KEY, "left"
    )
    return joined_df.withColumn("rows", _add_history_features("rows", grid))


def _append_predictions_to_history(
    series_df: DataFrame, predictions_df: DataFrame, grid: FeatureGrid
) -> DataFrame:
    """Add the new predictions to each series' history, truncated to the grid's lookback."""
    sorted_qty = sort_array(collect_list(struct("sale_date", "qty")))["qty"]
    updates_df = (
        _predictions_to_sales(predictions_df)
        .groupBy(*_SERIES_KEY)
        .agg(sorted_qty.alias("new"))
    )
    history = F.slice(concat(reverse("new"), "history"), 1, grid.lookback)
    joined_df = series_df.join(updates_df, _SERIES_KEY, "left")
    return joined_df.select(*_SERIES_KEY, coalesce(history, "history").alias("history"))


def _predictions_to_sales(predictions_df: DataFrame) -> DataFrame:
    qty = finite_or_null(col("prediction").cast("double"))
    return predictions_df.select(*FORECAST_KEY, qty.alias("qty"))


def _explode_series(series_df: DataFrame, column: str) -> DataFrame:
    return series_df.select("deployment_id", inline(column))


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, table: acc.unionByName(table, True), dfs)


def _key_checksum() -> list[Column]:
    """Return row count and key hash aggregates for checking that two tables have the same keys."""
    return [count("*"), F.sum(xxhash64(*FORECAST_KEY).cast("decimal(38)"))]


def _matches_key_checksum(table: DataFrame, expected: list) -> bool:
    return list(table.select(*_key_checksum()).first()) == expected
