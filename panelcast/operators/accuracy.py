"""Accuracy metrics comparing published forecasts with actual sales.

``published`` always holds one row per sku, day, deployment and cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    first,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from panelcast.functions.numbers import mae, rmse
from panelcast.operators.ordering import with_prefix_sum

# Errors within this tolerance are tied, as are totals that agree to this many decimals.
TIE_TOLERANCE = 1e-6
RANK_DECIMALS = 6


def _error() -> Column:
    return col("qty_predicted") - col("qty_actuals")


def _forecast_step() -> Column:
    return datediff("sale_date", "cutoff_date").alias("step")


def _with_absolute_error(published: DataFrame) -> DataFrame:
    """Add the absolute ``error``, dropping rows with a null prediction or actual."""
    return published.withColumn("error", F.abs(_error())).where("error IS NOT NULL")


def find_mismatches(published: DataFrame) -> DataFrame:
    """Return rows where prediction and actual are non-null and differ, with the ``difference``."""
    return published.where("qty_predicted != qty_actuals").withColumn(
        "difference", _error()
    )


def compute_accuracy_by_step(published: DataFrame) -> DataFrame:
    """Compute error metrics per segment, deployment and forecast step (days ahead)."""
    is_scored = _error().isNotNull()
    actual = when(is_scored, col("qty_actuals"))
    return published.groupBy("cluster_id", "deployment_id", _forecast_step()).agg(
        count("*").alias("forecast_rows"),
        count(_error()).alias("scored_rows"),
        rmse(_error()).alias("rmse"),
        mae(_error()).alias("mae"),
        try_divide(F.sum(F.abs(_error())), F.sum(F.abs(actual))).alias("wape"),
        F.sum(when(is_scored, col("qty_predicted"))).alias("predicted_total"),
        F.sum(actual).alias("actual_total"),
    )


def find_worst_series(published: DataFrame, top_n: int) -> DataFrame:
    """Return each deployment's ``top_n`` skus by total absolute error, with their error share."""
    totals = (
        _with_absolute_error(published)
        .groupingSets(
            [["deployment_id", "sku"], ["deployment_id"]], "deployment_id", "sku"
        )
        .agg(count("*").alias("scored_rows"), F.sum("error").alias("total_error"))
    )
    # The deployment subtotal (null sku) sorts first and gets place 0. Spark applies the rank limit
    # within each task before the shuffle.
    rank_window = Window.partitionBy("deployment_id").orderBy(
        col("sku").isNotNull(), F.round("total_error", RANK_DECIMALS).desc(), "sku"
    )
    top_ranked = totals.withColumn("rank", row_number().over(rank_window)).where(
        f"rank <= {top_n + 1}"
    )
    error_share = try_divide("total_error", first("total_error").over(rank_window))
    return top_ranked.select(
        "deployment_id",
        (col("rank") - 1).alias("place"),
        "sku",
        "scored_rows",
        "total_error",
        error_share.alias("error_share"),
    ).where("place > 0")


def compare_deployments_pairwise(published: DataFrame) -> DataFrame:
    """Compare each pair of deployments on the rows that both forecast from the same cutoff.

    The self-join only matches forecasts for the same sku and day, so the fan-out per row depends on
    the number of deployments in a segment, not on the size of the table.
    """
    join_keys = ["sku", "sale_date", "cutoff_date"]
    side_a, side_b = (
        _with_absolute_error(published).selectExpr(
            *join_keys, f"deployment_id AS deployment_{side}", f"error AS error_{side}"
        )
        for side in "ab"
    )
    error_diff = col("error_b") - col("error_a")
    return (
        side_a.join(side_b, join_keys)
        .where("deployment_a < deployment_b")
        .groupBy("deployment_a", "deployment_b", "cutoff_date")
        .agg(
            count("*").alias("pair_count"),
            avg("error_a").alias("mae_a"),
            avg("error_b").alias("mae_b"),
            count_if(error_diff > TIE_TOLERANCE).alias("wins_a"),
            count_if(error_diff < -TIE_TOLERANCE).alias("wins_b"),
            count_if(F.abs(error_diff) <= TIE_TOLERANCE).alias("draws"),
        )
    )


def compare_to_seasonal_naive(published: DataFrame, panel: DataFrame) -> DataFrame:
    """Compare each run's MAE with a baseline repeating the last known sales for the same weekday.

    This is an as-of join. Each sku and weekday has one panel row per week, so the rows are
    collected into a small array from which each forecast row selects the latest before its cutoff.
    """
    weekday = F.weekday("sale_date").alias("weekday")
    sales = collect_list(struct("sale_date", "qty")).alias("sales")
    sales_history = panel.where("qty IS NOT NULL").groupBy("sku", weekday).agg(sales)
    before_cutoff = F.filter("sales", lambda sale: sale.sale_date < col("cutoff_date"))
    naive_error = array_max(before_cutoff).qty - col("qty_actuals")
    has_baseline = col("naive_error").isNotNull()
    run_metrics = (
        _with_absolute_error(published)
        .select("*", weekday)
        .join(sales_history, ["sku", "weekday"])
        .withColumn("naive_error", naive_error)
        .groupBy("deployment_id", "cutoff_date")
        .agg(
            count_if(has_baseline).alias("compared_rows"),
            avg(when(has_baseline, col("error"))).alias("mae"),
            mae(col("naive_error")).alias("naive_mae"),
        )
    )
    comparable_runs = run_metrics.where("compared_rows > 0")
    return comparable_runs.withColumn("relative_mae", try_divide("mae", "naive_mae"))


def compute_error_quantiles(published: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate each run's median and tail errors, with a rank error of 1 / ``accuracy``."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    run_metrics = (
        _with_absolute_error(published)
        .groupBy("deployment_id", "cutoff_date")
        .agg(
            count("*").alias("scored_rows"),
            F.max("error").alias("max_error"),
            percentile_approx("error", list(percentiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    columns = {name: col("quantiles")[index] for index, name in enumerate(percentiles)}
    return run_metrics.withColumns(columns).drop("quantiles")


def compute_residual_intervals(
    published: DataFrame, before: date, coverage_percent: int = 80
) -> DataFrame:
    """Compute the exact central interval of past residuals per segment and step.

    A residual (``shortfall``) is actual minus predicted, so ``low`` and ``high`` are offsets to add
    to a new prediction.
    """
    residual_counts = (
        published.where((col("sale_date") < before) & _error().isNotNull())
        .groupBy("cluster_id", _forecast_step(), (-_error()).alias("shortfall"))
        .count()
    )
    cumulative_counts = with_prefix_sum(
        residual_counts, ["cluster_id", "step"], ["shortfall"], "count"
    )

    def quantile(half_percent_units: int) -> Column:
        last_rank = col("total_before") + col("count")
        reaches_quantile = 200 * last_rank >= half_percent_units * col("group_total")
        return F.min(when(reaches_quantile, col("shortfall")))

    return cumulative_counts.groupBy("cluster_id", "step").agg(
        F.sum("count").alias("error_count"),
        quantile(100 - coverage_percent).alias("low"),
        quantile(100 + coverage_percent).alias("high"),
    )
