"""Accuracy reports for published forecasts. Rows from a rerun supersede their earlier versions."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import accuracy
from panelcast.sources.sales import read_panel, read_published


def forecast_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts that differ from actual sales, with the difference."""
    return accuracy.find_mismatches(
        read_published(spark, data_dir).drop("row_id", "published_at")
    )


def forecast_accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per deployment and forecast step (days ahead), across all runs."""
    return accuracy.compute_accuracy_by_step(read_published(spark, data_dir))


def worst_forecast_series(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top ``places`` SKUs by total absolute error for each deployment."""
    return accuracy.find_worst_series(read_published(spark, data_dir), places)


def compare_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deployments pairwise on only the rows that both forecast, to avoid selection bias."""
    return accuracy.compare_deployments_pairwise(read_published(spark, data_dir))


def forecast_skill_over_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run to a seasonal naive baseline: the last known sales on the same weekday.

    A ``relative_mae`` below 1 means the run outperformed the baseline.
    """
    return accuracy.compare_to_seasonal_naive(
        read_published(spark, data_dir), read_panel(spark, data_dir)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of each run's absolute error."""
    return accuracy.compute_error_quantiles(read_published(spark, data_dir))
