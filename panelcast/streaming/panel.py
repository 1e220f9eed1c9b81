"""Incrementally update tables derived from the sales panel with new, late and restated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from panelcast.operators.features import compute_affected_features
from panelcast.operators.latest import deduplicate_skewed_series
from panelcast.operators.recursion import forecast_next_rows
from panelcast.session import run_concurrently
from panelcast.sources.outputs import Outputs
from panelcast.sources.registry import Registry
from panelcast.sources.sales import HAS_PANEL_KEY, deduplicate_panel
from panelcast.sources.tables import PANEL
from panelcast.spec import FORECAST_KEY, PANEL_KEY, PARTIAL_GRID, FeatureGrid
from panelcast.streaming.batches import open_live_table, process_available
from panelcast.streaming.tables import (
    SKU_BUCKETS,
    Batch,
    LiveTable,
    sku_bucket_expr,
    week_partition_expr,
)


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest row per SKU and date into ``current_panel``, regardless of arrival order.

    ``version_count`` is the number of distinct rows seen for a SKU and date. It is computed from
    the ``seen_rows`` log and stored in the narrow table ``restated_days``. Rows missing a SKU or
    date are quarantined in ``keyless_rows``. The tables are partitioned by week, and each batch
    reads only the affected partitions.
    """
    outputs = Outputs(spark, output_dir)
    panel_table = open_live_table(outputs, "current_panel", PANEL_KEY)
    restated_table = open_live_table(outputs, "restated_days", PANEL_KEY)
    seen_table = open_live_table(outputs, "seen_rows")
    quarantine_table = open_live_table(outputs, "keyless_rows", ["row_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.where(HAS_PANEL_KEY)
        invalid_df = batch_df.where(f"NOT ({HAS_PANEL_KEY})")
        batch = Batch.of(valid_df, batch_id, week_partition_expr())
        latest_df = _merge_with_stored_rows(valid_df, panel_table, batch, PANEL_KEY)
        ids_df = valid_df.select(*PANEL_KEY, "row_id")
        counts_df = (
            seen_table.with_stored(ids_df, batch, PANEL_KEY)
            .groupBy(*PANEL_KEY)
            .agg(count_distinct("row_id").alias("version_count"))
        )
        run_concurrently(
            spark,
            lambda: panel_table.upsert(latest_df.where("is_new").drop("is_new"), batch),
            lambda: restated_table.upsert(counts_df.where("version_count > 1"), batch),
            lambda: seen_table.upsert(ids_df, batch),
            lambda: quarantine_table.upsert(
                invalid_df.distinct(),
                Batch.of(invalid_df, batch_id, week_partition_expr("loaded_at")),
            ),
        )

    process_available(
        PANEL.read_stream(spark, data_dir, files_per_batch),
        outputs,
        "panel",
        process_batch,
    )
    sales_df = panel_table.read().select(
        *PANEL_KEY, "row_id", "cluster_id", "qty", "actuals", "loaded_at"
    )
    return sales_df.join(restated_table.read(), PANEL_KEY, "left").fillna(
        1, ["version_count"]
    )


def stream_feature_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    grid: FeatureGrid = PARTIAL_GRID,
    buckets: int = SKU_BUCKETS,
) -> DataFrame:
    """Incrementally update each row's features in ``live_features``.

    Each batch rewrites its incoming rows and any later rows whose lookback includes one of them.
    The table is hashed by SKU into ``buckets`` partitions, and only the affected ones are read.
    """
    outputs = Outputs(spark, output_dir)
    features_table = open_live_table(outputs, "live_features", PANEL_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.where(HAS_PANEL_KEY).select("row_id", *PANEL_KEY, "qty")
        batch = Batch.of(valid_df, batch_id, sku_bucket_expr(buckets))
        series_df = _merge_with_stored_rows(valid_df, features_table, batch, ["sku"])
        updated_df = compute_affected_features(series_df, "is_new", grid, nearest=0)
        features_table.upsert(updated_df.select(*valid_df.columns, *grid.names), batch)

    process_available(
        PANEL.read_stream(spark, data_dir, files_per_batch),
        outputs,
        "features",
        process_batch,
    )
    return features_table.read().drop("row_id")


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    files_per_batch: int | None = None,
    steps: int = 7,
    buckets: int = SKU_BUCKETS,
) -> DataFrame:
    """Refresh ``live_forecast`` with up to ``steps`` rows after each series' last known sales.

    Each batch recomputes the full forecast for every affected SKU from ``forecast_inputs``.
    The tables are hashed by SKU into ``buckets`` partitions, and only the affected ones are read.
    """
    outputs = Outputs(spark, output_dir)
    panel_table = open_live_table(outputs, "forecast_inputs", PANEL_KEY)
    forecast_table = open_live_table(outputs, "live_forecast", ["sku"])
    models = Registry.read(spark, registry_dir or data_dir).usable()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.where(HAS_PANEL_KEY).drop("loaded_at")
        batch = Batch.of(valid_df, batch_id, sku_bucket_expr(buckets))
        series_df = _merge_with_stored_rows(valid_df, panel_table, batch, ["sku"])
        forecast_df = forecast_next_rows(series_df, models, steps)
        run_concurrently(
            spark,
            lambda: panel_table.upsert(series_df.where("is_new").drop("is_new"), batch),
            lambda: forecast_table.upsert(
                forecast_df.select(*FORECAST_KEY, "origin_date", "qty_predicted"),
                batch,
                retract=valid_df.select("sku").distinct(),
            ),
        )

    process_available(
        PANEL.read_stream(spark, data_dir, files_per_batch),
        outputs,
        "forecast",
        process_batch,
    )
    return forecast_table.read()


def _merge_with_stored_rows(
    incoming_df: DataFrame, table: LiveTable, batch: Batch, join_keys: list[str]
) -> DataFrame:
    """Merge incoming rows with stored rows matching on ``join_keys``, keeping the latest versions.

    Stored rows are already unique per SKU and date, so only incoming rows need skew detection.
    """
    pre_deduplicated_df = deduplicate_skewed_series(incoming_df, *PANEL_KEY, "row_id")
    return deduplicate_panel(
        table.with_stored(pre_deduplicated_df, batch, join_keys), crowded_skus=[]
    )
