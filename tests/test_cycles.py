"""Integration tests for jobs that consume each other's output tables."""

from datetime import date

import numpy as np
import pytest

from panelcast.plans import cycles, forecasting, monitoring, planning
from panelcast.plans.common_sql import IN_HORIZON, PANEL, query
from panelcast.plans.forecasting_sql import FORECAST_WITH_FALLBACK
from panelcast.sources.tables import PUBLISHED, TRAINING_COLUMNS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_pandas,
    assign_row_ids,
    build_registry_tables,
    make_sales_message,
    rmse,
    run_sql,
    build_series_rows,
    read_output_table,
    write_tables,
)


def load_current_panel(data_dir: str, condition: str):
    return run_sql(query(PANEL, f"FROM panel WHERE {condition}"), data_dir).to_pandas()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_trains_forecasts_and_evaluates_from_panel_only(
    spark, request, folder, out_dir
):
    data_dir = request.getfixturevalue(folder)
    forecast = to_pandas(cycles.forecast_from_panel_alone(spark, data_dir, out_dir))
    history = load_current_panel(
        data_dir, "sale_date < '2018-10-01' AND qty IS NOT NULL"
    )
    segment_sales = history.groupby("cluster_id")["qty"]
    horizon_rows = load_current_panel(data_dir, IN_HORIZON)
    assert len(forecast) == horizon_rows["cluster_id"].isin(segment_sales.groups).sum()
    assert np.isfinite(forecast["qty_predicted"]).all()
    assert list(forecast["train_rows"]) == list(
        forecast["cluster_id"].map(segment_sales.size())
    )
    eval_rows = forecast.dropna(subset="qty_actuals")
    for _, segment_rows in eval_rows.groupby("cluster_id"):
        expected_rmse = rmse(segment_rows["qty_predicted"], segment_rows["qty_actuals"])
        assert list(segment_rows["segment_rmse"]) == pytest.approx(
            [expected_rmse] * len(segment_rows)
        )
    if folder == "medium_dir":
        baseline_rmse = rmse(
            eval_rows["cluster_id"].map(segment_sales.mean()), eval_rows["qty_actuals"]
        )
        assert (
            rmse(eval_rows["qty_predicted"], eval_rows["qty_actuals"])
            <= 0.9 * baseline_rmse
        )

    assert (
        tuple(read_output_table(out_dir, "modelling_data").columns) == TRAINING_COLUMNS
    )
    accuracy_by_step = to_pandas(monitoring.forecast_accuracy_by_step(spark, out_dir))
    assert accuracy_by_step["scored_rows"].sum() == len(eval_rows)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_segments_without_a_model_fall_back_to_global_model(
    spark, request, folder, out_dir
):
    data_dir = request.getfixturevalue(folder)
    forecast = to_pandas(cycles.serve_global_model(spark, data_dir, out_dir))
    expected = run_sql(FORECAST_WITH_FALLBACK, data_dir).to_pandas()
    joined = forecast.merge(expected, on=["sku", "sale_date"], suffixes=("", "_wanted"))
    segment_rows = joined[~joined["used_fallback"]]
    fallback_rows = joined[joined["used_fallback"]]
    assert len(forecast) == len(joined) == len(expected) and len(fallback_rows) > 0
    assert np.isfinite(forecast["qty_global"]).all()
    assert segment_rows["deployment_id"].equals(segment_rows["deployment_id_wanted"])
    assert list(segment_rows["qty_predicted"]) == pytest.approx(
        list(segment_rows["qty_predicted_wanted"])
    )
    assert (
        fallback_rows["qty_predicted"].equals(fallback_rows["qty_global"])
        and fallback_rows["qty_segment"].isna().all()
    )
    assert read_output_table(out_dir, "globally_served_segments")[
        "horizon_rows"
    ].sum() == len(fallback_rows)
    if folder == "medium_dir":
        eval_rows = forecast.dropna(subset="qty_actuals")
        baseline_rmse = rmse(
            brute_force.load_training_rows(data_dir)["qty"].mean(),
            eval_rows["qty_actuals"],
        )
        assert (
            rmse(eval_rows["qty_global"], eval_rows["qty_actuals"])
            <= 0.75 * baseline_rmse
        )


def test_weekly_runs_are_incremental_and_idempotent(spark, tmp_path, out_dir):
    feed = [
        make_sales_message(1, "a", 0, 5, received_step=1),
        make_sales_message(2, "a", 0, 3, received_step=8),
    ]
    panel = assign_row_ids(*build_series_rows("a", -7, [1.0] * 7 + [99.0] * 8))
    tables = {"predict_data": panel, "actuals_feed": feed} | build_registry_tables(
        d={"lag_7": 1.0}
    )
    data_dir = write_tables(tmp_path / "data", tables)
    accuracy_df = cycles.weekly_forecast_cycle(spark, data_dir, out_dir)
    mondays_df = accuracy_df.where("weekday(sale_date) = 0").selectExpr(
        "day(run_date)", "day(cutoff_date)", "day(sale_date)", "predicted_total", "mae"
    )
    assert sorted(mondays_df.collect()) == [
        *[(1, 1, 1, 1, None), (1, 1, 8, 1, None)],
        *[(8, 1, 1, 1, 4), (8, 1, 8, 1, None), (8, 8, 8, 5, None)],
        *[(15, 1, 1, 1, 2), (15, 1, 8, 1, None), (15, 8, 8, 5, None)],
    ]
    latest_run = accuracy_df.where("day(run_date) = 15").toArrow()
    published = read_output_table(out_dir, PUBLISHED.name)
    rerun_df = cycles.run_weekly_forecast(spark, data_dir, out_dir, date(2018, 10, 15))
    assert_same_rows(rerun_df, latest_run)
    assert (
        read_output_table(out_dir, PUBLISHED.name).equals(published)
        and published["row_id"].is_unique
    )


def test_published_segmented_forecast_can_be_monitored(spark, small_dir, out_dir):
    forecast_df = forecasting.segmented_forecast(
        spark, small_dir, out_dir, published=True
    )
    accuracy_by_step = to_pandas(monitoring.forecast_accuracy_by_step(spark, out_dir))
    assert accuracy_by_step["forecast_rows"].sum() == forecast_df.count()


def test_reconciled_forecast_matches_least_squares_solution(spark, data_dir, out_dir):
    result = to_pandas(planning.reconcile_forecasts(spark, data_dir, out_dir))
    base_forecast = (
        run_sql(FORECAST_WITH_FALLBACK, data_dir).to_pandas().query("not used_fallback")
    )
    joined = result.merge(base_forecast, on=["sku", "sale_date"])
    assert len(result) == len(joined) == len(base_forecast)
    assert list(joined["qty_base"]) == pytest.approx(list(joined["qty_predicted"]))

    history = load_current_panel(
        data_dir, "sale_date BETWEEN '2018-09-03' AND '2018-09-30'"
    )
    for day, rows in result.groupby("sale_date"):
        same_weekday = history[history["sale_date"].map(date.weekday) == day.weekday()]
        matrix = np.eye(len(rows))
        rhs = rows["qty_base"].to_numpy().copy()
        for level in ("item", "store"):
            for indices in rows.groupby(level).indices.values():
                sales = same_weekday[
                    same_weekday["sku"].isin(rows["sku"].iloc[indices])
                ]["qty"]
                if sales.notna().any():
                    matrix[np.ix_(indices, indices)] += 1 / len(indices)
                    rhs[indices] += sales.mean()
        solution = np.linalg.solve(matrix, rhs)
        assert rows["qty_reconciled"].to_numpy() == pytest.approx(
            solution, rel=1e-9, abs=1e-9
        )

    totals = read_output_table(out_dir, "group_totals").query("level == 'item'")
    rows_with_item = result.dropna(subset="item")
    assert totals["total_before"].sum() == pytest.approx(
        rows_with_item["qty_base"].sum()
    )
    assert totals["total_after"].sum() == pytest.approx(
        rows_with_item["qty_reconciled"].sum()
    )
