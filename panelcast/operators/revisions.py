"""Upserts and corrections to stored tables from late reports, recounts and new forecasts.

``reports`` always hold one ``reported_qty`` per sku and day.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from panelcast.spec import FORECAST_KEY, PANEL_KEY, TEXT_INPUTS


def build_panel_upserts(
    panel: DataFrame, reports: DataFrame, cutoff: date
) -> DataFrame:
    """Build the panel row to upsert for each report, with its ``outcome``.

    A report always sets ``actuals``, but sets ``qty`` only before the cutoff, to prevent target
    leakage. An existing row is ``updated``, and a new row is ``inserted`` with the attributes of
    the sku's latest row. If the sku is not in the panel, the outcome is ``unknown_sku``.
    """
    attributes = [*TEXT_INPUTS, "cluster_id"]
    reported_skus = panel.join(reports.select("sku"), "sku", "left_semi")
    latest_attributes = reported_skus.groupBy("sku").agg(
        max_by(struct(*attributes), "sale_date").alias("latest")
    )
    is_stored = col("is_stored").isNotNull()
    updates = {
        name: when(is_stored, col(name)).otherwise(col("latest")[name])
        for name in attributes
    }
    updates["actuals"] = col("reported_qty")
    updates["qty"] = coalesce(
        when(col("sale_date") < cutoff, col("reported_qty")), "qty"
    )
    updates["outcome"] = (
        when(is_stored, "updated")
        .when(col("latest").isNotNull(), "inserted")
        .otherwise("unknown_sku")
    )
    existing_rows = panel.join(reports, PANEL_KEY, "left_semi").withColumn(
        "is_stored", lit(True)
    )
    return (
        reports.join(existing_rows, PANEL_KEY, "left")
        .join(latest_attributes, "sku", "left")
        .withColumns(updates)
        .select(*panel.columns, "outcome")
    )


def find_corrections(panel: DataFrame, reports: DataFrame, cutoff: date) -> DataFrame:
    """Return the reports that change the qty of an existing row before the cutoff."""
    past_reports = reports.where(col("sale_date") < cutoff)
    qty_changed = ~col("qty").eqNullSafe(col("reported_qty"))
    return (
        panel.join(past_reports, PANEL_KEY)
        .where(qty_changed)
        .select(*PANEL_KEY, "reported_qty")
    )


def get_corrected_series(panel: DataFrame, recounts: DataFrame) -> DataFrame:
    """Apply ``recounts`` and return all rows of the affected skus, with an ``is_recounted`` flag.

    A null ``reported_qty`` means the recount was withdrawn: its row is flagged but keeps its qty.
    """
    corrections = {
        "qty": coalesce("reported_qty", "qty"),
        "is_recounted": col("is_recounted").isNotNull(),
    }
    flagged = recounts.withColumn("is_recounted", lit(True))
    affected = panel.join(recounts.select("sku"), "sku", "left_semi")
    return (
        affected.join(flagged, PANEL_KEY, "left")
        .withColumns(corrections)
        .drop("reported_qty")
    )


def build_forecast_upserts(existing: DataFrame, forecast: DataFrame) -> DataFrame:
    """Label forecast rows ``inserted`` or ``updated``, skipping keys stored with a later cutoff."""
    cutoffs = existing.select(*FORECAST_KEY, col("cutoff_date").alias("stored_cutoff"))
    is_new = col("stored_cutoff").isNull()
    return (
        forecast.join(cutoffs, FORECAST_KEY, "left")
        .where(is_new | (col("stored_cutoff") <= col("cutoff_date")))
        .select(
            *forecast.columns,
            when(is_new, "inserted").otherwise("updated").alias("outcome")
        )
    )
