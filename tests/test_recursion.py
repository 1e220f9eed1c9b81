"""Test recursive forecasting: worked examples, invariants, and user-defined hooks and models."""

from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, desc, lag, lit, row_number, when

from panelcast.examples import LATEST_AND_LIFETIME
from panelcast.operators.day_by_day import TableHook
from panelcast.operators.hooks import SeriesHook
from panelcast.operators.opaque import TableModel
from panelcast.operators.recursion import select_forecast_columns, forecast_skus
from panelcast.plans import forecasting, planning
from panelcast.sources.registry import Registry
from panelcast.sources.sales import read_panel
from panelcast.sources.tables import PANEL, table_path
from panelcast.spec import (
    FOUR_WEEKS,
    NUMERIC_INPUTS,
    ONE_WEEK,
    TEXT_INPUTS,
    FeatureGrid,
    Horizon,
)
from tests.support import (
    assert_same_rows,
    to_pandas,
    assign_row_ids,
    build_registry_tables,
    build_series_rows,
    read_output_table,
    write_tables,
)

WORKED_EXAMPLE_FORECAST = [3.5, 4.5, 5.5, 25 / 6, 55 / 12, 5, 40 / 9]


def write_worked_example(
    data_dir: Path, future_qty: float | None = None, settings: tuple = ()
) -> str:
    """Write one SKU with daily sales of 1 to 6 and the model 0.5 * lag_3 + 0.5 * rmean_3_3."""
    sales = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0] + [future_qty] * 7
    terms = [
        {"feature": name, "weight": 0.5, "fill": 0.0} for name in ("lag_3", "rmean_3_3")
    ]
    tables = {
        "predict_data": [
            {
                "row_id": i,
                "sku": "a",
                "cluster_id": 0,
                "sale_date": ONE_WEEK.day(i - 6),
                "qty": qty,
            }
            for i, qty in enumerate(sales)
        ],
        "deployments": [
            {"deployment_id": "d", "id": "m", "project_id": "p", "cluster_id": "0"}
        ],
        "model_artifacts": [
            {"id": "m", "intercept": 0.0, "terms": terms, "effects": [], "trees": []}
        ],
        "project_params": [
            {"row_id": i, "param_key": key, "param_value": value}
            for i, (key, value) in enumerate(settings)
        ],
    }
    return write_tables(data_dir, tables)


@pytest.mark.parametrize("future_qty", [None, 999.0])
def test_predictions_are_used_as_inputs_for_later_days(spark, tmp_path, future_qty):
    forecast = to_pandas(
        forecasting.segmented_forecast(
            spark, write_worked_example(tmp_path, future_qty)
        )
    )
    predictions = forecast.sort_values("sale_date")["qty_predicted"]
    assert list(predictions) == pytest.approx(WORKED_EXAMPLE_FORECAST)


def test_no_leakage_from_actuals_or_future_sales(spark, awkward_dir):
    panel_df = read_panel(spark, awkward_dir)
    models = Registry.read(spark, awkward_dir).usable()
    perturbed_qty = when(FOUR_WEEKS.covers(), 1e6).otherwise(col("qty"))
    perturbed_df = panel_df.withColumns(
        {"qty": perturbed_qty, "actuals": lit(-1e6)}
    ).repartition(5)
    baseline_forecast, perturbed_forecast = (
        select_forecast_columns(forecast_skus(df, models, FOUR_WEEKS)).drop(
            "qty_actuals"
        )
        for df in (panel_df, perturbed_df)
    )
    assert_same_rows(perturbed_forecast, baseline_forecast)


def test_shorter_horizon_matches_start_of_longer_horizon(spark, awkward_dir):
    week_forecast = forecasting.segmented_forecast(spark, awkward_dir, horizon=ONE_WEEK)
    assert_same_rows(
        week_forecast,
        forecasting.segmented_forecast(spark, awkward_dir).where(ONE_WEEK.covers()),
    )


def test_forecast_supports_column_name_mapping(spark, small_dir, tmp_path):
    column_mapping = {
        "sku": "Article",
        "sale_date": "Day of sale",
        "qty": "Units",
        "cluster_id": "Group",
    }
    renamed_df = PANEL.read(spark, small_dir).withColumnsRenamed(column_mapping)
    renamed_df.write.parquet(table_path(str(tmp_path), PANEL.name))
    forecast = forecasting.segmented_forecast(
        spark, str(tmp_path), registry_dir=small_dir, column_names=column_mapping
    )
    assert_same_rows(forecast, forecasting.segmented_forecast(spark, small_dir))


@pytest.mark.parametrize("large_registry", [False, True])
def test_forecast_output_is_sorted_and_overwrites_previous_run(
    spark, awkward_dir, out_dir, large_registry, request
):
    if large_registry:
        request.getfixturevalue("tight_limits")
    forecasting.segmented_forecast(
        spark, awkward_dir, out_dir, horizon=Horizon(days=30)
    )
    forecasting.segmented_forecast(spark, awkward_dir, out_dir)
    files = sorted(Path(table_path(out_dir, "forecast")).glob("part-*"))
    rows = pd.concat(pq.read_table(file).to_pandas() for file in files)
    keys = list(zip(rows["sku"], rows["sale_date"], strict=True))
    assert len(files) > 1
    assert keys == sorted(keys)
    assert rows["sale_date"].max() == FOUR_WEEKS.last_day
    assert set(
        read_output_table(out_dir, "unrouted_segments")["cluster_id"].fillna(-1)
    ) == {-1, 3, 5}


def test_unusable_deployments_are_reported(spark, awkward_dir, out_dir):
    forecasting.forecast_28_days_strict(spark, awkward_dir, out_dir)
    reasons = read_output_table(out_dir, "unusable_deployments").set_index(
        "deployment_id"
    )["reason"]
    assert dict(reasons) == {"d3": "no_model"} | dict.fromkeys(
        ["d4", "d5", "d6", "d7"], "no_segment"
    )


@pytest.mark.parametrize(
    ("cutoff", "days", "resolved", "malformed"),
    [
        ("2018-10-03", "002", (date(2018, 10, 3), 2), 0),
        ("2018-02-30", "366", (date(2018, 10, 1), 366), 1),
        ("2018-10-3", "367", (date(2018, 10, 1), 28), 2),
        (None, "7\n", (date(2018, 10, 1), 28), 2),
    ],
)
def test_malformed_settings_fall_back_to_defaults(
    spark, tmp_path, out_dir, cutoff, days, resolved, malformed
):
    keys = ("MAX_TRAINING_DATE", "NUMBER_PREDICTION_STEPS")
    entries = (
        *zip(keys, ("2018-09-29", "1"), strict=True),
        *zip(keys, (cutoff, days), strict=True),
    )
    forecasting.forecast_from_params(
        spark, write_worked_example(tmp_path, settings=entries), out_dir
    )
    assert tuple(read_output_table(out_dir, "resolved_settings").iloc[0]) == resolved
    assert len(read_output_table(out_dir, "malformed_settings")) == malformed


def test_recursive_and_one_pass_rmse_match_until_lags_use_predictions(spark, small_dir):
    errors = to_pandas(planning.recursive_backtest(spark, small_dir))
    rmse_diffs = (
        (errors["rmse"] - errors["one_pass_rmse"]).abs().groupby(errors["step"]).max()
    )
    assert rmse_diffs[:3].max() < 1e-12 < rmse_diffs[3:].min()


def test_all_strategies_match_on_custom_feature_grid(spark, awkward_dir):
    grid = FeatureGrid(lags=(3, 2), windows=(7, 1), strict=True)
    options = {"grid": grid, "horizon": Horizon(date(2018, 9, 28), 5)}
    baseline_forecast = forecasting.segmented_forecast(spark, awkward_dir, **options)
    for hook in (
        SeriesHook(lambda pdf: pdf[::-1]),
        TableHook(lambda df: df, 0, min_lag=9),
    ):
        hook_forecast = forecasting.forecast_with_feature_hook(
            spark, awkward_dir, hook=hook, **options
        )
        assert_same_rows(hook_forecast, baseline_forecast)


def test_spark_hook_matches_equivalent_pandas_hook(spark, awkward_dir):
    def add_latest_and_lifetime_sales(df):
        series_window = Window.partitionBy("sku", "deployment_id").orderBy("sale_date")
        history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                "lag_3": lag("qty").over(series_window),
                "rmean_28_28": avg("qty").over(history_window),
            }
        )

    spark_hook_forecast, pandas_hook_forecast = (
        forecasting.forecast_with_feature_hook(
            spark, awkward_dir, horizon=Horizon(days=3), hook=hook
        )
        for hook in (add_latest_and_lifetime_sales, LATEST_AND_LIFETIME)
    )
    assert_same_rows(spark_hook_forecast, pandas_hook_forecast)


@pytest.mark.parametrize(
    "hook",
    [
        SeriesHook(lambda pdf: pdf.iloc[1:]),
        TableHook(lambda df: df.where("lag_3 > 4")),
        TableHook(lambda df: df.union(df)),
    ],
)
def test_hook_that_drops_or_duplicates_rows_raises(spark, tmp_path, hook):
    with pytest.raises(
        (ValueError, PythonException), match="must keep the table's rows"
    ):
        forecasting.forecast_with_feature_hook(
            spark, write_worked_example(tmp_path), hook=hook
        ).collect()


def test_python_model_receives_all_features_and_no_labels(spark, small_dir):
    def validating_model(pdf):
        assert {*NUMERIC_INPUTS, *TEXT_INPUTS} <= set(pdf.columns)
        assert not {"qty", "actuals"} & set(pdf.columns)
        return [1.0] * len(pdf)

    forecast = to_pandas(
        forecasting.forecast_with_callable(spark, small_dir, model=validating_model)
    )
    assert set(forecast["qty_predicted"]) == {1.0}


@pytest.mark.parametrize(
    ("model", "message"),
    [
        (lambda pdf: [0.0] * (len(pdf) + 1), "the model returned predictions of shape"),
        (lambda pdf: 1 / 0, "ZeroDivisionError"),
    ],
)
def test_python_model_error_fails_job(spark, small_dir, model, message):
    with pytest.raises(PythonException, match=message):
        forecasting.forecast_with_callable(spark, small_dir, model=model).collect()


def test_forecast_is_correct_after_task_retry(spark, tmp_path):
    def flaky_model(pdf):
        if (
            TaskContext.get().attemptNumber() == 0
            and pdf["sale_date"].dt.day.max() == 5
        ):
            raise OSError("executor lost")
        return (pdf["lag_3"] + pdf["rmean_3_3"]) / 2

    forecast = forecasting.forecast_with_callable(
        spark, write_worked_example(tmp_path), model=flaky_model
    )
    predictions = to_pandas(forecast).sort_values("sale_date")["qty_predicted"]
    assert list(predictions) == pytest.approx(WORKED_EXAMPLE_FORECAST)


def test_failed_rerun_preserves_previous_forecast(spark, tmp_path, out_dir):
    data_dir = write_worked_example(tmp_path / "data")
    previous_forecast = to_pandas(
        forecasting.forecast_28_days_strict(spark, data_dir, out_dir)
    )
    # Use a model with no intercept to force the rerun to fail.
    invalid_registry_dir = write_tables(
        tmp_path / "damaged", build_registry_tables(d={"intercept": None})
    )
    with pytest.raises(Exception, match="KeyError: 'intercept'"):
        forecasting.forecast_28_days_strict(
            spark, data_dir, out_dir, registry_dir=invalid_registry_dir
        )
    assert read_output_table(out_dir, "forecast").equals(previous_forecast)


def write_two_segment_tables(data_dir: Path) -> str:
    """Write one item's SKUs: a and b in segment 0 (predicts 10), c in segment 1 (predicts 2)."""
    panel_rows = assign_row_ids(
        *build_series_rows("a", -1, [2.0, 99.0, None], item="x"),
        *build_series_rows("b", -1, [8.0, None, None], item="x"),
        *build_series_rows("c", -1, [9.0, None, None], item="x", cluster_id=1),
    )
    registry = build_registry_tables(
        even={"intercept": 10.0}, odd={"segment": 1, "intercept": 2.0}
    )
    return write_tables(data_dir, {PANEL.name: panel_rows} | registry)


def test_per_segment_opaque_models_use_column_added_by_hook(spark, tmp_path):
    forecast = to_pandas(
        forecasting.forecast_with_opaque_models(
            spark, write_two_segment_tables(tmp_path)
        )
    )
    forecast = forecast.sort_values(["sku", "sale_date"])
    assert list(forecast["peer_qty"]) == pytest.approx([5, 9, 5, 9, 9, 2.8])
    assert list(forecast["qty_predicted"]) == pytest.approx([9, 9.8, 9, 9.8, 2.8, 2.32])


def test_opaque_models_receive_all_features_and_no_labels(spark, tmp_path):
    def assert_input_columns(columns):
        assert {*NUMERIC_INPUTS, *TEXT_INPUTS, "days_left"} <= set(columns)
        assert not {"qty", "actuals"} & set(columns)

    def batch_model(pdf):
        assert_input_columns(pdf.columns)
        return pdf["days_left"]

    def table_model(df):
        assert_input_columns(df.columns)
        return df.withColumn("prediction", -col("days_left"))

    def add_days_left(df):
        date_desc_window = Window.partitionBy("sku").orderBy(desc("sale_date"))
        return df.withColumn("days_left", row_number().over(date_desc_window))

    forecast = forecasting.forecast_with_opaque_models(
        spark,
        write_two_segment_tables(tmp_path),
        loader=lambda row: TableModel(table_model) if row.segment else batch_model,
        hook=add_days_left,
    )
    predictions = to_pandas(forecast.orderBy("sku", "sale_date"))["qty_predicted"]
    assert list(predictions) == [2, 1, 2, 1, -2, -1]


@pytest.mark.parametrize(
    ("model", "message"),
    [
        (lambda pdf: [0.0] * 9, "predictions of shape"),
        (
            TableModel(lambda df: df.limit(1).withColumn("prediction", lit(0))),
            "exactly one",
        ),
    ],
)
def test_opaque_model_with_wrong_prediction_count_raises(
    spark, tmp_path, model, message
):
    data_dir = write_two_segment_tables(tmp_path)
    with pytest.raises(Exception, match=message):
        forecasting.forecast_with_opaque_models(
            spark, data_dir, loader=lambda _row: model
        )
