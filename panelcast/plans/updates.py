"""Jobs that update stored tables in place.

Each job seeds its table from the data directory if it does not exist in ``output_dir``. All jobs
can be interrupted at any point and rerun without losing or duplicating rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelcast.functions.numbers import nullify_non_finite
from panelcast.operators.features import add_features, compute_affected_features
from panelcast.operators.latest import deduplicate_scan
from panelcast.operators.panel import overwrite_qty
from panelcast.operators.recursion import (
    select_forecast_columns,
    forecast_remaining_days,
    forecast_skus,
)
from panelcast.operators.revisions import (
    find_corrections,
    build_forecast_upserts,
    get_corrected_series,
    build_panel_upserts,
)
from panelcast.plans.inputs import read_forecast_inputs
from panelcast.session import cached, run_concurrently, new_scratch_path, stage
from panelcast.sources.feed import invalid_messages, get_latest_reports, read_messages
from panelcast.sources.formats import write_files
from panelcast.sources.outputs import Outputs, create_single_row_table
from panelcast.sources.sales import open_merged_panel, read_panel
from panelcast.sources.tables import PUBLISHED
from panelcast.sources.versioned import VersionedTable
from panelcast.spec import (
    CUTOFF,
    FORECAST_KEY,
    FOUR_WEEKS,
    ONE_WEEK,
    PANEL_KEY,
    PARTIAL_GRID,
    FeatureGrid,
    Horizon,
)

_PROGRESS_COLUMNS = ("run_number", "first_day", "last_day")


def continue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
    days_per_save: int = 14,
    stop_after: date | None = None,
) -> DataFrame:
    """Resume the forecast from the last checkpoint in ``output_dir`` and return all saved rows.

    Output is written in chunks of ``days_per_save`` days. A chunk is committed once it is recorded
    in the ``progress`` table, so partial writes from an interrupted run are ignored. ``run_number``
    identifies the run that wrote each row.
    """
    if days_per_save < 1 or (stop_after is not None and stop_after < horizon.cutoff):
        raise ValueError("a run has to save at least one day")
    outputs = Outputs(spark, output_dir)
    progress = outputs.versioned("progress")
    # Safe to collect: at most one record per day of the horizon.
    records = (
        progress.read().select(*_PROGRESS_COLUMNS).collect()
        if progress.exists()
        else []
    )
    chunks = [
        Horizon.spanning(first_day, last_day)
        for _, first_day, last_day in sorted(records)
    ]
    if chunks and chunks[0].cutoff != horizon.cutoff:
        raise ValueError(
            f"{output_dir} holds a forecast from {chunks[0].cutoff}, not {horizon.cutoff}"
        )
    run_number = 1 + max((record.run_number for record in records), default=0)

    def get_chunk_path(chunk: Horizon) -> str:
        return outputs.path(f"forecast/{chunk.cutoff}_{chunk.last_day}")

    def read_committed_chunks() -> DataFrame:
        return spark.read.parquet(*map(get_chunk_path, chunks))

    last_day = min(horizon.last_day, stop_after or horizon.last_day)
    next_day = chunks[-1].day(chunks[-1].days) if chunks else horizon.cutoff
    if next_day > last_day:
        return read_committed_chunks()
    remaining = Horizon.spanning(next_day, last_day)
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, remaining)
    while next_day <= last_day:
        chunk = Horizon.spanning(
            next_day, min(last_day, next_day + timedelta(days_per_save - 1))
        )
        if chunks:
            completed = Horizon.spanning(horizon.cutoff, chunks[-1].last_day)
            predictions = forecast_remaining_days(
                panel, registry.usable(), read_committed_chunks(), completed, chunk
            )
        else:
            predictions = forecast_skus(panel, registry.usable(), chunk)
        forecast = select_forecast_columns(
            predictions, lit(run_number).alias("run_number")
        )
        write_files(forecast, get_chunk_path(chunk), "parquet")
        progress.upsert(
            create_single_row_table(
                spark,
                run_number=run_number,
                first_day=chunk.cutoff,
                last_day=chunk.last_day,
            )
        )
        chunks.append(chunk)
        next_day = chunk.day(chunk.days)
    return read_committed_chunks()


def resume_forecast_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Stop a forecast halfway and resume it in a second run; see ``continue_forecast``.

    The runs share only the inputs and ``output_dir``. The predictions match an uninterrupted run.
    """
    output_dir = output_dir or new_scratch_path(spark)
    options = {"registry_dir": registry_dir, "horizon": horizon}
    midpoint = horizon.day((horizon.days - 1) // 2)
    continue_forecast(spark, data_dir, output_dir, stop_after=midpoint, **options)
    return continue_forecast(spark, data_dir, output_dir, **options)


def publish_forecast_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Upsert a new forecast into ``latest_forecasts``, keyed by SKU, date and deployment.

    Returns that table, with ``outcome`` indicating whether this run ``inserted``, ``updated`` or
    ``kept`` the row. Rows with a later cutoff than the new forecast are never overwritten.
    """
    target = Outputs(spark, output_dir).versioned("latest_forecasts", FORECAST_KEY)

    def read_seed_forecasts() -> DataFrame:
        published = nullify_non_finite(
            PUBLISHED.read(spark, data_dir).where("sku IS NOT NULL")
        )
        latest = deduplicate_scan(published, FORECAST_KEY, ["cutoff_date", "row_id"])
        return latest.drop("row_id", "published_at").withColumn("outcome", lit("kept"))

    (panel, registry), _ = run_concurrently(
        spark,
        lambda: read_forecast_inputs(spark, data_dir, registry_dir, horizon),
        lambda: target.seed(read_seed_forecasts),
    )
    predictions = forecast_skus(panel, registry.usable(), horizon)
    forecast = select_forecast_columns(
        predictions, lit(horizon.cutoff).alias("cutoff_date")
    )
    version = target.upsert(
        build_forecast_upserts(target.read(), nullify_non_finite(forecast))
    )
    return _with_outcome(target, version)


def merge_late_actuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Merge the feed's sales reports and corrections into the stored ``panel``.

    Reports for dates on or after the cutoff set only ``actuals``, to prevent target leakage.
    Returns the panel with each row's ``outcome``, and also writes ``invalid_messages`` and
    ``unknown_skus``. To use the merged panel in forecast and feature jobs, pass ``output_dir`` as
    their ``data_dir``.
    """
    outputs = Outputs(spark, output_dir)
    panel_table = open_merged_panel(spark, outputs.folder)

    def read_seed_panel() -> DataFrame:
        panel = read_panel(spark, data_dir).drop("row_id", "loaded_at")
        return panel.withColumn("outcome", lit("kept"))

    messages, _ = run_concurrently(
        spark,
        lambda: stage(read_messages(spark, data_dir)),
        lambda: panel_table.seed(read_seed_panel),
    )
    changes = build_panel_upserts(
        panel_table.read().drop("outcome"), get_latest_reports(messages), cutoff
    )
    with cached(changes, fill_first=True):
        is_unknown_sku = col("outcome") == "unknown_sku"
        version, _ = run_concurrently(
            spark,
            lambda: panel_table.upsert(changes.where(~is_unknown_sku)),
            lambda: outputs.write_all(
                invalid_messages=invalid_messages(messages),
                unknown_skus=changes.where(is_unknown_sku).select(
                    *PANEL_KEY, "actuals"
                ),
            ),
        )
    merged = _with_outcome(panel_table, version)
    return merged.select(*PANEL_KEY, "cluster_id", "qty", "actuals", "outcome")


def _with_outcome(table: VersionedTable, version: int) -> DataFrame:
    """Read the table, setting ``outcome`` to ``kept`` for rows not written by ``version``."""
    outcome = when(col("written_by") == version, col("outcome")).otherwise("kept")
    return table.read("written_by").withColumn("outcome", outcome).drop("written_by")


def refresh_changed_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    grid: FeatureGrid = PARTIAL_GRID,
) -> DataFrame:
    """Incrementally refresh ``features``, upserting only the rows affected by sales corrections.

    Returns the upserted rows, including those affected by retracted corrections. The resulting
    table matches a full rebuild from the corrected panel.
    """
    outputs = Outputs(spark, output_dir)
    feature_table = outputs.versioned("features", PANEL_KEY)
    reports = get_latest_reports(read_messages(spark, data_dir))
    with cached(read_panel(spark, data_dir).select(*PANEL_KEY, "qty")) as panel:
        corrections, _ = run_concurrently(
            spark,
            lambda: stage(find_corrections(panel, reports, cutoff)),
            lambda: feature_table.seed(lambda: add_features(panel, grid).drop("qty")),
        )
        with _track_applied_corrections(
            corrections, outputs.versioned("recounts_in_features", PANEL_KEY)
        ) as changes:
            corrected_series = get_corrected_series(panel, changes)
            affected_rows = compute_affected_features(
                corrected_series, "is_recounted", grid, min(grid.lags)
            )
            version = feature_table.upsert(
                affected_rows.select(*PANEL_KEY, *grid.names)
            )
    return feature_table.written_by(version)


def reforecast_changed_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Reforecast only the SKUs with corrected history and replace their rows in ``forecast``.

    Includes SKUs whose corrections were retracted since the last run. Returns the replaced rows,
    with the forecast from the uncorrected panel as ``qty_before``.
    """
    outputs = Outputs(spark, output_dir)
    forecast_table = outputs.versioned("forecast", ["sku"])
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    reports = get_latest_reports(read_messages(spark, data_dir))

    def compute_forecast(df: DataFrame) -> DataFrame:
        return select_forecast_columns(forecast_skus(df, registry.usable(), horizon))

    corrections, _ = run_concurrently(
        spark,
        lambda: stage(find_corrections(panel, reports, horizon.cutoff)),
        lambda: forecast_table.seed(lambda: compute_forecast(panel)),
    )
    with _track_applied_corrections(
        corrections, outputs.versioned("recounts_in_forecast", PANEL_KEY)
    ) as changes:
        uncorrected = stage(panel.join(changes.select("sku"), "sku", "left_semi"))
        version = forecast_table.upsert(
            compute_forecast(get_corrected_series(uncorrected, changes))
        )
    baseline = compute_forecast(uncorrected).selectExpr(
        *FORECAST_KEY, "qty_predicted AS qty_before"
    )
    comparison = forecast_table.written_by(version).join(baseline, FORECAST_KEY, "left")
    return comparison.select(*FORECAST_KEY, "qty_before", "qty_predicted")


@contextmanager
def _track_applied_corrections(
    recounts: DataFrame, applied: VersionedTable
) -> Iterator[DataFrame]:
    """Yield the corrections in ``recounts``, plus retracted ones to revert, marked by a null qty.

    ``applied`` tracks the keys of corrections that may be in the target table. Keys are added
    before the ``with`` block writes to that table and removed only afterwards, so an interrupted
    run cannot lose a retraction.
    """
    correction_keys = recounts.select(*PANEL_KEY)
    is_first_run = not applied.exists()
    applied.upsert(correction_keys)
    if is_first_run:
        yield recounts
        return
    yield applied.read().join(recounts, PANEL_KEY, "left")
    applied.replace(correction_keys)


def advance_forecast_origin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    panel_cutoff: date = CUTOFF,
    previous_cutoff: date = CUTOFF,
    elapsed_days: int = ONE_WEEK.days,
    days: int = FOUR_WEEKS.days,
) -> DataFrame:
    """Run the weekly update: ingest reported sales, advance the cutoff and reforecast.

    The panel's sales history ends before ``panel_cutoff``. From then until the new cutoff, qty
    comes from the sales reports and is null for unreported days. Each run writes one partition of
    ``forecasts_by_cutoff``; a rerun overwrites only that partition.
    """
    horizon = Horizon(previous_cutoff + timedelta(elapsed_days), days)
    elapsed = Horizon.spanning(min(panel_cutoff, previous_cutoff), horizon.day(-1))
    panel, registry = read_forecast_inputs(spark, data_dir, registry_dir, horizon)
    reports = get_latest_reports(read_messages(spark, data_dir)).where(elapsed.covers())
    updated_panel = overwrite_qty(
        panel, reports, PANEL_KEY, elapsed.covers(), source="reported_qty"
    )
    forecast = select_forecast_columns(
        forecast_skus(updated_panel, registry.usable(), horizon)
    )
    return Outputs(spark, output_dir).write_partition(
        "forecasts_by_cutoff", forecast, "cutoff_date", horizon.cutoff
    )
