"""Tests for failure recovery and idempotency of jobs that update stored tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelcast.plans import forecasting, updates
from panelcast.plans.common_sql import (
    FORECAST_COLUMNS,
    MESSAGES,
    PANEL,
    REGISTRY,
    features,
    query,
    recursive_forecast_sql,
)
from panelcast.plans.forecasting_sql import SEGMENTED_FORECAST
from panelcast.plans.updates_sql import CORRECTED_PANEL, PUBLISH_FORECAST_UPSERT
from panelcast.sources import folders
from panelcast.sources.outputs import Outputs
from panelcast.sources.tables import FEED, read_table_by_name
from panelcast.spec import FORECAST_KEY, PANEL_KEY, Horizon
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    assign_row_ids,
    build_registry_tables,
    make_sales_message,
    build_series_rows,
    read_output_table,
    write_tables,
)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def inject_failure_before_commit(monkeypatch, version_dir: str) -> None:
    """Make the job fail just before it commits the version in ``version_dir``."""
    original_touch = folders.touch

    def failing_touch(spark, path):
        if version_dir in path:
            raise InterruptedError
        original_touch(spark, path)

    monkeypatch.setattr(folders, "touch", failing_touch)


def test_forecast_resumes_after_failure_and_ignores_uncommitted_output(
    spark, awkward_dir, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, "progress/v0000000001")
        updates.continue_forecast(spark, awkward_dir, out_dir, days_per_save=5)
    committed_mtimes = get_file_mtimes(f"{out_dir}/forecast/2018-10-01_2018-10-05")
    assert get_file_mtimes(f"{out_dir}/forecast/2018-10-06_2018-10-10")

    forecast_df = updates.continue_forecast(spark, awkward_dir, out_dir)
    assert_matches_sql(forecast_df.drop("run_number"), SEGMENTED_FORECAST, awkward_dir)
    last_date_by_run = to_pandas(forecast_df).groupby("run_number")["sale_date"].max()
    assert dict(last_date_by_run) == {1: date(2018, 10, 5), 2: date(2018, 10, 28)}
    assert committed_mtimes.items() <= get_file_mtimes(out_dir).items()

    final_mtimes = get_file_mtimes(out_dir)
    assert_same_rows(
        updates.continue_forecast(spark, awkward_dir, out_dir), forecast_df
    )
    assert get_file_mtimes(out_dir) == final_mtimes
    with pytest.raises(ValueError, match="holds a forecast from 2018-10-01"):
        updates.continue_forecast(
            spark, awkward_dir, out_dir, horizon=Horizon(date(2018, 10, 2))
        )


def test_forecast_upsert_is_atomic_and_idempotent(
    spark, awkward_dir, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, "-upsert")
        updates.publish_forecast_upsert(spark, awkward_dir, out_dir)
    target_table = Outputs(spark, out_dir).versioned("latest_forecasts", FORECAST_KEY)
    assert target_table.read().where("cutoff_date = '2018-10-01'").isEmpty()

    first_run_df = updates.publish_forecast_upsert(spark, awkward_dir, out_dir)
    assert_matches_sql(first_run_df, PUBLISH_FORECAST_UPSERT, awkward_dir)
    second_run_df = updates.publish_forecast_upsert(spark, awkward_dir, out_dir)
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))
    assert second_run_df.where("outcome = 'inserted'").isEmpty()


def test_merge_late_actuals_is_idempotent(spark, awkward_dir, out_dir):
    first_run_df = updates.merge_late_actuals(spark, awkward_dir, out_dir)
    second_run_df = updates.merge_late_actuals(spark, awkward_dir, out_dir)
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))
    assert "unknown" in set(read_output_table(out_dir, "unknown_skus")["sku"])
    quarantine_pdf = read_output_table(out_dir, "invalid_messages")
    assert "ping" in set(quarantine_pdf["payload"])
    assert quarantine_pdf["message_id"].is_unique


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_dir, out_dir):
    rebuild_sql = f"SELECT sku, sale_date, {features('sku')} FROM corrected"
    table = Outputs(spark, out_dir).versioned("features", PANEL_KEY)
    for _ in range(2):
        updates.refresh_changed_features(spark, awkward_dir, out_dir)
        assert_matches_sql(
            table.read(),
            query(PANEL, MESSAGES, CORRECTED_PANEL, rebuild_sql),
            awkward_dir,
        )


def test_reforecast_matches_full_forecast_of_corrected_panel(
    spark, awkward_dir, out_dir
):
    updates.reforecast_changed_series(spark, awkward_dir, out_dir)
    sql = query(
        PANEL,
        REGISTRY,
        MESSAGES,
        CORRECTED_PANEL,
        recursive_forecast_sql(rows="corrected JOIN routes USING (cluster_id)"),
        f"SELECT {FORECAST_COLUMNS} FROM forecast",
    )
    table = Outputs(spark, out_dir).versioned("forecast", ["sku"])
    assert_matches_sql(table.read(), sql, awkward_dir)


def test_rerunning_a_cutoff_overwrites_only_its_rows(spark, small_dir, out_dir):
    updates.advance_forecast_origin(spark, small_dir, out_dir)
    later_df = updates.advance_forecast_origin(
        spark, small_dir, out_dir, elapsed_days=14
    )
    rerun_df = updates.advance_forecast_origin(spark, small_dir, out_dir, days=2)
    assert rerun_df.agg(F.max("sale_date")).first()[0] == date(2018, 10, 9)
    assert_same_rows(
        read_table_by_name(spark, out_dir, "forecasts_by_cutoff"),
        later_df.union(rerun_df),
    )


def write_constant_sales_tables(data_dir: Path, *messages: dict, **model: float) -> str:
    """Write input tables for one SKU with 60 days of qty 1, followed by 31 days to forecast."""
    panel_rows = assign_row_ids(*build_series_rows("a", -60, [1.0] * 60 + [None] * 31))
    tables = {"predict_data": panel_rows, FEED.name: [*messages]}
    return write_tables(data_dir, tables | build_registry_tables(d=model))


def test_reverted_correction_is_removed_from_features_after_failure(
    spark, tmp_path, monkeypatch
):
    data_dir = write_constant_sales_tables(
        tmp_path / "data", make_sales_message(1, "a", -3, 50)
    )

    def refresh_features(dir_name: str):
        updates.refresh_changed_features(spark, data_dir, str(tmp_path / dir_name))
        return (
            Outputs(spark, str(tmp_path / dir_name))
            .versioned("features", PANEL_KEY)
            .read()
        )

    corrected_df = refresh_features("kept")
    assert corrected_df.agg(F.max("lag_3")).first()[0] == 50
    assert_same_rows(refresh_features("kept"), corrected_df)
    append_parquet_file(data_dir, FEED, [make_sales_message(2, "a", -3, 1)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, "/features/")
        refresh_features("kept")
    assert_same_rows(refresh_features("kept"), refresh_features("rebuilt"))


def test_reforecast_handles_reruns_and_reverted_corrections(spark, tmp_path, out_dir):
    data_dir = write_constant_sales_tables(
        tmp_path / "data", make_sales_message(1, "a", -3, 50), lag_3=1.0
    )

    def reforecast_first_day() -> tuple:
        result_df = updates.reforecast_changed_series(spark, data_dir, out_dir)
        return (
            result_df.orderBy("sale_date").select("qty_before", "qty_predicted").first()
        )

    assert reforecast_first_day() == reforecast_first_day() == (1, 50)
    append_parquet_file(data_dir, FEED, [make_sales_message(2, "a", -3, 1)])
    assert reforecast_first_day() == (1, 1)
    assert reforecast_first_day() is None
    table = Outputs(spark, out_dir).versioned("forecast", ["sku"])
    assert_same_rows(table.read(), forecasting.segmented_forecast(spark, data_dir))


def test_second_weekly_run_includes_first_week_actuals(spark, tmp_path, out_dir):
    data_dir = write_constant_sales_tables(
        tmp_path / "data", make_sales_message(1, "a", 0, 9), lag_14=1.0
    )
    updates.advance_forecast_origin(spark, data_dir, out_dir)
    second_run_df = updates.advance_forecast_origin(
        spark, data_dir, out_dir, previous_cutoff=date(2018, 10, 8)
    )
    assert second_run_df.orderBy("sale_date").first().qty_predicted == 9
    assert_same_rows(
        second_run_df, updates.advance_forecast_origin(spark, data_dir, elapsed_days=14)
    )


def test_merged_panel_is_valid_forecast_input(spark, tmp_path, out_dir):
    data_dir = write_constant_sales_tables(
        tmp_path / "data", make_sales_message(1, "a", -3, 50), lag_3=1.0
    )
    updates.merge_late_actuals(spark, data_dir, out_dir)
    forecast_df = forecasting.segmented_forecast(spark, out_dir, registry_dir=data_dir)
    assert list(to_pandas(forecast_df.orderBy("sale_date"))["qty_predicted"][:4]) == [
        50,
        1,
        1,
        50,
    ]
