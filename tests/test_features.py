"""Tests for lags, rolling means and per-series functions on data small enough to check by hand."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, desc

from panelcast.operators.features import add_features, compute_features_for_day
from panelcast.plans import features
from panelcast.sources.sales import read_panel, read_training_rows
from panelcast.sources.tables import TRAINING_COLUMNS
from panelcast.spec import CUTOFF, PARTIAL_GRID, STRICT_GRID, FeatureGrid
from tests.support import assert_same_rows, to_pandas, read_output_table

FIRST_DAY = date(2018, 1, 1)


def make_series_df(spark, quantities, days=None, sku="A"):
    days = days or range(len(quantities))
    rows = [
        (sku, "item", FIRST_DAY + timedelta(day), None if qty is None else float(qty))
        for day, qty in zip(days, quantities, strict=True)
    ]
    return spark.createDataFrame(
        rows[::-1], "sku string, item string, sale_date date, qty double"
    )


def collect_column(table, column):
    return [row[column] for row in table.orderBy("sale_date", "sku").collect()]


def test_lags_and_rolling_means_of_linear_series(spark):
    last_row = (
        add_features(make_series_df(spark, range(1, 61)))
        .orderBy(desc("sale_date"))
        .first()
    )
    assert (
        last_row.lag_28,
        last_row.rmean_28_28,
        last_row.rmean_3_7,
        last_row.rmean_7_3,
    ) == (32, 18.5, 54, 52)


@pytest.mark.parametrize(
    ("grid", "blank_rows"), [(PARTIAL_GRID, 28), (STRICT_GRID, 55)]
)
def test_longest_rolling_mean_is_null_until_enough_history(spark, grid, blank_rows):
    means = collect_column(
        add_features(make_series_df(spark, range(60)), grid), "rmean_28_28"
    )
    assert [mean is None for mean in means] == [True] * blank_rows + [False] * (
        60 - blank_rows
    )


def test_partial_means_skip_nulls_and_strict_means_propagate_them(spark):
    df = make_series_df(spark, [1, 2, None, 4, 5, 6, 7, 8, 9])
    assert collect_column(add_features(df), "lag_3") == [
        None,
        None,
        None,
        1,
        2,
        None,
        4,
        5,
        6,
    ]
    assert collect_column(add_features(df), "rmean_3_3") == [
        None,
        None,
        None,
        1,
        1.5,
        1.5,
        3,
        4.5,
        5,
    ]
    assert collect_column(add_features(df, STRICT_GRID), "rmean_3_3") == [None] * 8 + [
        5
    ]


def test_lags_offset_by_rows_not_days(spark):
    df = make_series_df(spark, [10, 20, 30, 40], days=[1, 2, 3, 10])
    assert collect_column(add_features(df), "lag_3") == [None, None, None, 10]


def test_partitioning_by_item_interleaves_skus(spark):
    df = make_series_df(spark, [1, 2, 3, 4]).union(
        make_series_df(spark, [10, 20, 30, 40], sku="B")
    )
    by_item_df = add_features(df, series=["item"], order=["sale_date", "sku"])
    assert collect_column(add_features(df), "lag_3")[-2:] == [1, 10]
    assert collect_column(by_item_df, "lag_3")[-2:] == [20, 3]


def test_existing_features_are_replaced_in_place(spark):
    df = make_series_df(spark, [1, 2, 3]).selectExpr(
        "-1 AS lag_1", "sku", "sale_date", "int(qty) AS sold"
    )
    features_df = add_features(
        df, FeatureGrid(lags=(1,), windows=(1, 2)), target="sold"
    )
    assert features_df.columns == [*df.columns, "rmean_1_1", "rmean_1_2"]
    assert (
        collect_column(features_df, "lag_1")
        == collect_column(features_df, "rmean_1_1")
        == [None, 1, 2]
    )
    assert collect_column(features_df, "rmean_1_2") == [None, 1, 1.5]


@pytest.mark.parametrize(
    "options", [{"lags": ()}, {"lags": (0, 3)}, {"windows": (3, 3)}]
)
def test_invalid_grids_are_rejected(options):
    with pytest.raises(ValueError, match="lag"):
        FeatureGrid(**options)


@pytest.mark.parametrize("strict", [False, True])
def test_single_day_features_match_full_computation(spark, awkward_dir, strict):
    grid = FeatureGrid(lags=(1, 5), windows=(2, 9), strict=strict)
    panel_df = read_panel(spark, awkward_dir)
    full_df = add_features(panel_df, grid, series=["sku", "cluster_id"])
    assert_same_rows(
        compute_features_for_day(panel_df, CUTOFF, grid),
        full_df.where(col("sale_date") == CUTOFF),
    )


def test_series_function_receives_one_sku_in_date_order(spark, awkward_dir):
    result_df = features.grouped_series_transform(
        spark, awkward_dir, function=lambda sales: list(sales.shift(3)), output="lag_3"
    )
    assert_same_rows(
        result_df, features.feature_grid(spark, awkward_dir).select(result_df.columns)
    )


def test_series_function_must_preserve_length(spark, small_dir):
    result_df = features.grouped_series_transform(
        spark, small_dir, function=lambda sales: sales[1:]
    )
    with pytest.raises(PythonException, match="the series function returned shape"):
        result_df.collect()


def test_modelling_table_is_written_with_training_columns(spark, small_dir, out_dir):
    result_df = features.build_modelling_table(spark, small_dir, out_dir)
    table = read_output_table(out_dir, "modelling_data")
    assert tuple(table.columns) == TRAINING_COLUMNS
    assert len(table) == result_df.count()


def test_level_means_cover_all_training_rows(spark, awkward_dir, out_dir):
    features.encode_categories(spark, awkward_dir, out_dir)
    means = read_output_table(out_dir, "level_means").query("column_name == 'cat'")
    training_rows = to_pandas(read_training_rows(spark, awkward_dir))
    expected = training_rows.groupby(["cluster_id", "cat"], dropna=False)["qty"].mean()
    sorted_means = means.sort_values(["cluster_id", "category"])
    assert list(sorted_means["mean_qty"]) == pytest.approx(list(expected))
