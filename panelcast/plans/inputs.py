"""Shared readers for common job inputs."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import run_concurrently
from panelcast.sources.registry import Registry
from panelcast.sources.sales import read_panel
from panelcast.spec import Horizon


def read_panel_and_registry(
    spark: SparkSession, data_dir: str, registry_dir: str | None, **panel_options: Any
) -> tuple[DataFrame, Registry]:
    """Read the panel (see ``read_panel``) and the registry, which defaults to ``data_dir``."""
    panel, registry = run_concurrently(
        spark,
        lambda: read_panel(spark, data_dir, **panel_options),
        lambda: Registry.read(spark, registry_dir or data_dir),
    )
    return panel, registry


def read_forecast_inputs(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None,
    horizon: Horizon,
    **options: Any
) -> tuple[DataFrame, Registry]:
    """Read the registry and the subset of the panel needed to forecast ``horizon`` by SKU."""
    bounds = {"last_day": horizon.last_day, "details_from": horizon.cutoff}
    return read_panel_and_registry(spark, data_dir, registry_dir, **bounds, **options)
