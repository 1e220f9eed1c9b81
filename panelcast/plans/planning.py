"""Planning jobs: rollups, promotion uplift, prediction intervals, backtests and reconciliation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from panelcast.functions.dates import week_start
from panelcast.functions.numbers import mae, rmse
from panelcast.operators.accuracy import compute_residual_intervals
from panelcast.operators.reconciling import (
    GROUPINGS,
    group_totals,
    reconcile,
    with_weekday_targets,
)
from panelcast.operators.recursion import (
    forecast_scenarios,
    forecast_skus,
    backtest_from_cutoffs,
)
from panelcast.operators.skew import Lookup
from panelcast.plans.inputs import read_forecast_inputs
from panelcast.session import cached, run_concurrently
from panelcast.sources.outputs import Outputs
from panelcast.sources.registry import first_per_segment
from panelcast.sources.sales import read_published
from panelcast.spec import (
    FLAGS,
    FORECAST_KEY,
    FOUR_WEEKS,
    PANEL_KEY,
    TEXT_INPUTS,
    Horizon,
)

PAST_CUTOFFS = (FOUR_WEEKS.day(-56), FOUR_WEEKS.day(-28))


def forecast_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Sum the forecast by week for every item, store and category, and overall.

    Uses only the first deployment of each segment to avoid double counting.
    """
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    models = registry.usable().transform(first_per_segment)
    forecast = forecast_skus(panel, models, horizon, keep_inputs=TEXT_INPUTS)
    weekly = forecast.withColumns(
        {"week_start": week_start(col("sale_date")), "total": lit("all")}
    )
    id_columns = ["week_start", "qty_predicted", "actuals"]
    return (
        weekly.unpivot(id_columns, [*TEXT_INPUTS, "total"], "group_name", "group_value")
        .groupBy("week_start", "group_name", "group_value")
        .agg(
            count("*").alias("forecast_rows"),
            F.sum("qty_predicted").alias("qty_predicted"),
            F.sum("actuals").alias("qty_actuals"),
        )
    )


def forecast_promotion_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Sum each SKU's forecast with and without its planned promotions.

    The difference includes carryover effects on later days through the lag features.
    """
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    scenarios = {"planned": {}, "unpromoted": dict.fromkeys(FLAGS, 0)}
    is_planned = col("scenario") == "planned"
    return (
        forecast_scenarios(panel, registry.usable(), horizon, scenarios)
        .groupBy("deployment_id", "sku")
        .agg(
            count_if(is_planned).alias("forecast_days"),
            count_if(array_contains(array(*FLAGS), 1)).alias("promoted_days"),
            F.sum(when(is_planned, col("qty_predicted"))).alias("planned_qty"),
            F.sum(when(~is_planned, col("qty_predicted"))).alias("unpromoted_qty"),
        )
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
    coverage_percent: int = 80,
) -> DataFrame:
    """Forecast with prediction intervals from past residuals for the same segment and step.

    ``error_count`` is the number of residuals used; the bounds are null if there are none.
    """
    (panel, registry), intervals = run_concurrently(
        spark,
        lambda: read_forecast_inputs(spark, data_dir, registry_dir, horizon),
        lambda: Lookup.of(
            compute_residual_intervals(
                read_published(spark, data_dir), horizon.cutoff, coverage_percent
            )
        ),
    )
    forecast = forecast_skus(panel, registry.usable(), horizon).withColumn(
        "step", horizon.step()
    )
    return intervals.attach(forecast, ["cluster_id", "step"], "left").selectExpr(
        *FORECAST_KEY,
        "qty_predicted",
        "coalesce(error_count, 0) AS error_count",
        "qty_predicted + low AS qty_low",
        "qty_predicted + high AS qty_high",
    )


def recursive_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    cutoffs: Sequence[date] = PAST_CUTOFFS,
    days: int = FOUR_WEEKS.days,
) -> DataFrame:
    """Backtest the recursive forecast from past cutoffs and compute error metrics per step.

    ``one_pass_rmse`` uses features built from actual sales, as in training validation. Its gap to
    ``rmse`` is the error added by feeding predictions back in as inputs.
    """
    backtest_horizon = Horizon.spanning(
        min(cutoffs), Horizon(max(cutoffs), days).last_day
    )
    panel, registry = read_forecast_inputs(
        spark, data_dir, registry_dir, backtest_horizon
    )
    error = col("qty_predicted") - col("actuals")
    return (
        backtest_from_cutoffs(panel, registry.usable(), cutoffs, days)
        .where("actuals IS NOT NULL")
        .groupBy(
            "deployment_id",
            "cutoff_date",
            datediff("sale_date", "cutoff_date").alias("step"),
        )
        .agg(
            count("*").alias("scored_rows"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            rmse(col("qty_one_pass") - col("actuals")).alias("one_pass_rmse"),
        )
    )


def reconcile_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
    history_days: int = 28,
) -> DataFrame:
    """Reconcile SKU forecasts with item and store targets so that all levels are coherent.

    An item or store target is based on its SKUs' same-weekday sales in the last ``history_days``
    days. Writes ``reconciled_forecast``, and ``group_totals`` before and after reconciliation.
    """
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    models = registry.usable().transform(first_per_segment)
    with cached(panel, on_disk=True):
        forecast = forecast_skus(panel, models, horizon, keep_inputs=GROUPINGS)
        base_forecast = forecast.selectExpr(
            *PANEL_KEY, *GROUPINGS, "qty_predicted AS qty_base"
        )
        recent_sales = panel.where(
            Horizon(horizon.day(-history_days), history_days).covers()
        )
        with_targets = with_weekday_targets(base_forecast, recent_sales)
    reconciled = reconcile(with_targets)
    return Outputs(spark, output_dir).write(
        "reconciled_forecast",
        reconciled.select(*base_forecast.columns, "qty_reconciled"),
        group_totals=group_totals(reconciled),
    )
