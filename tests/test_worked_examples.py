"""Tests that check reports on a small synthetic dataset against hand-calculated values."""

from datetime import date
from math import log, sqrt

import pytest
from pytest import approx

from panelcast.plans import forecasting, monitoring, planning, quality, scoring
from panelcast.spec import FOUR_WEEKS
from tests.support import (
    assign_row_ids,
    build_registry_tables,
    build_series_rows,
    write_tables,
)

LAST_CUTOFF = date(2018, 9, 24)


def make_published_row(
    deployment_id: str, sku: str, step: int, predicted: float, actual: float | None
) -> dict:
    return {
        "deployment_id": deployment_id,
        "sku": sku,
        "cluster_id": 0,
        "cutoff_date": LAST_CUTOFF,
        "sale_date": FOUR_WEEKS.day(step - 7),
        "qty_predicted": predicted,
        "qty_actuals": actual,
    }


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a function that runs a job on the example data and collects its sorted rows.

    One segment has a model: 1 + lag_3 + 2 * onad. SKU a sold 1, 2, ... 14 and is promoted on its
    first forecast day, SKU b has no sales history, and SKU c has no model.
    """
    panel_rows = assign_row_ids(
        *build_series_rows("a", -14, [float(qty) for qty in range(1, 15)], item="x"),
        *build_series_rows("a", 0, [None], item="x", onad=1, actuals=16.0),
        *build_series_rows("a", 1, [None] * 3, item="x", onad=0),
        *build_series_rows("b", 0, [None], item="y"),
        *build_series_rows("c", -4, [2.0, 4.0, 9.0, 9.0, None], cluster_id=7),
    )
    forecast_rows = assign_row_ids(
        make_published_row("d", "a", 0, 50.0, 8.0),
        make_published_row("d", "a", 0, 5.0, 8.0),
        make_published_row("d", "b", 0, 6.0, 2.0),
        make_published_row("d", "a", 1, 9.0, 9.0),
        make_published_row("d", "b", 1, 3.0, None),
        make_published_row("e", "a", 0, 7.0, 8.0),
        make_published_row("e", "a", 1, 9.0, 9.0),
    )
    base_row = {"cluster_id": 0, "sale_date": date(2018, 8, 1)}
    train_rows = assign_row_ids(
        base_row | dict(qty=5, lag_3=2, onad=1), base_row | dict(qty=6, lag_3=4, onad=0)
    )
    tables = {
        "predict_data": panel_rows,
        "forecast_series": forecast_rows,
        "modelling_data": train_rows,
    }
    registry = build_registry_tables(d={"intercept": 1.0, "lag_3": 1.0, "onad": 2.0})
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables | registry)

    def run_job(job, *columns: str, where: str = "true") -> list[tuple]:
        return sorted(
            map(tuple, job(spark, data_dir).where(where).select(*columns).collect())
        )

    return run_job


def test_forecast_mismatches(rows_of):
    rows = rows_of(monitoring.forecast_mismatches, "deployment_id", "sku", "difference")
    assert rows == [("d", "a", -3), ("d", "b", 4), ("e", "a", -1)]


def test_accuracy_by_step(rows_of):
    columns = (
        "step",
        "forecast_rows",
        "scored_rows",
        "rmse",
        "mae",
        "wape",
        "predicted_total",
    )
    rows = rows_of(
        monitoring.forecast_accuracy_by_step, *columns, where="deployment_id = 'd'"
    )
    assert rows == [approx((0, 2, 2, sqrt(12.5), 3.5, 0.7, 11)), (1, 2, 1, 0, 0, 0, 9)]


def test_worst_series(rows_of):
    columns = ("place", "sku", "scored_rows", "total_error", "error_share")
    rows = rows_of(
        monitoring.worst_forecast_series, *columns, where="deployment_id = 'd'"
    )
    assert rows == [(1, "b", 1, 4, approx(4 / 7)), (2, "a", 2, 3, approx(3 / 7))]


def test_compare_deployments(rows_of):
    rows = rows_of(monitoring.compare_deployments, "*")
    assert rows == [("d", "e", LAST_CUTOFF, 2, 1.5, 0.5, 0, 1, 1)]


def test_skill_over_seasonal_naive_baseline(rows_of):
    columns = ("deployment_id", "compared_rows", "mae", "naive_mae", "relative_mae")
    rows = rows_of(monitoring.forecast_skill_over_naive, *columns)
    assert rows == [
        ("d", 2, 1.5, 7, approx(1.5 / 7)),
        ("e", 2, 0.5, 7, approx(0.5 / 7)),
    ]


def test_rollup(rows_of):
    columns = ("group_value", "forecast_rows", "qty_predicted", "qty_actuals")
    rows = rows_of(
        planning.forecast_rollup, *columns, where="group_name IN ('item', 'total')"
    )
    assert rows == [
        ("all", 5, 61, 16),
        ("x", 4, 15 + 14 + 15 + 16, 16),
        ("y", 1, 1, None),
    ]


def test_promotion_uplift_includes_direct_and_lagged_effects(rows_of):
    rows = rows_of(planning.forecast_promotion_uplift, "*")
    assert rows == [("d", "a", 4, 1, 60, 56), ("d", "b", 1, 0, 1, 1)]


def test_prediction_intervals(rows_of):
    columns = ("sale_date", "qty_predicted", "error_count", "qty_low", "qty_high")
    rows = [
        row[1:]
        for row in rows_of(planning.forecast_intervals, *columns, where="sku = 'a'")
    ]
    assert rows == [
        (15, 3, 11, 18),
        (14, 2, 14, 14),
        (15, 0, None, None),
        (16, 0, None, None),
    ]


def test_new_series_imputes_all_available_features_from_peer(rows_of):
    job = forecasting.forecast_new_series_from_peers
    assert rows_of(job, "qty_predicted", "borrowed", where="sku = 'b'") == [
        (1 + 12, 15)
    ]


def test_fallback_uses_recent_mean_when_last_week_is_missing(rows_of):
    job = forecasting.forecast_with_fallback
    assert rows_of(job, "sku", "qty_predicted", where="used_fallback") == [("c", 3)]


def test_feature_drift(rows_of):
    # Bin counts for the 14 recent values: 2 are <= 2, 2 are in (2, 4], 7 are > 4 and 3 are null.
    bin_shares = [(0.5, 2 / 14), (0.5, 2 / 14), (0.0001, 7 / 14), (0.0001, 3 / 14)]
    psi = sum(
        (baseline - recent) * log(baseline / recent) for baseline, recent in bin_shares
    )
    rows = rows_of(quality.feature_drift, "*", where="feature = 'lag_3'")
    assert rows == [(0, "lag_3", 2, 14, approx(psi))]


def test_feature_impact(rows_of):
    feature_filter = "feature IN ('lag_3', 'onad', 'store')"
    rows = rows_of(
        scoring.feature_impact, "feature", "rmse_without", where=feature_filter
    )
    assert dict(rows) == approx(
        {"lag_3": sqrt(14.5), "onad": sqrt(2.5), "store": sqrt(0.5)}
    )


def test_feature_effects(rows_of):
    assert [row[1:] for row in rows_of(scoring.feature_effects, "*")] == [
        ("lag_3", 1, 2, 4, 1, 5, 5),
        ("lag_3", 2, 4, 6, 1, 6, 5),
        ("onad", 1, 0, 4, 1, 6, 5),
        ("onad", 2, 1, 6, 1, 5, 5),
    ]


def test_prediction_explanations(rows_of):
    rows = rows_of(scoring.prediction_explanations, "*")
    assert rows == [("d", "a", 1, "lag_3", 12, 15), ("d", "a", 2, "onad", 2, 15)]
