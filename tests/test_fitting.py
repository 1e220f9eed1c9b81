"""Test each model type against a reference fit, optimality conditions, or holdout accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import TrainValidationSplit

from panelcast.learning import segments
from panelcast.learning.forest import Forest
from panelcast.learning.poisson import fit_poisson
from panelcast.plans import fitting, mllib
from panelcast.plans.common_sql import PANEL, features, query
from panelcast.plans.fitting_sql import ASSIGN_SERIES_TO_SEGMENTS
from panelcast.sources.outputs import Outputs
from panelcast.sources.sales import read_training_rows
from panelcast.sources.tables import TRAINING
from panelcast.spec import FEATURES, FLAGS, FOUR_WEEKS, VALIDATION_START
from panelcast.streaming.models import stream_score_rows
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    rmse,
    run_sql,
    read_output_table,
    write_tables,
)


def close_to(expected):
    return pytest.approx(
        np.asarray(expected, dtype=float), rel=1e-7, abs=1e-8, nan_ok=True
    )


def test_ridge_matches_reference_fit_and_loads_for_scoring(spark, data_dir, out_dir):
    result = to_pandas(fitting.fit_segment_ridge(spark, data_dir, out_dir))
    scores = to_pandas(
        stream_score_rows(spark, data_dir, registry_dir=out_dir)
    ).set_index("row_id")
    training = brute_force.load_training_rows(data_dir)
    assert len(result) == 31 * training["cluster_id"].nunique()
    for segment, rows in training.groupby("cluster_id"):
        model = result[result["cluster_id"] == segment].set_index("feature")
        model = model.loc[[*brute_force.INPUTS, "intercept"]]
        center, scale = brute_force.compute_scaling_stats(rows)
        weights = [*brute_force.solve_ridge_weights(rows, 0.1), rows["qty"].mean()]
        assert model["weight"].to_numpy() == close_to(weights)
        assert model["center"].to_numpy() == close_to([*center, np.nan])
        assert model["spread"].to_numpy() == close_to([*scale, np.nan])
        assert set(model["train_rows"]) == {len(rows)}
        predictions = scores.loc[rows["row_id"], "prediction"].to_numpy()
        assert predictions == close_to(brute_force.fit_ridge(rows, 0.1)(rows))


def test_elastic_net_satisfies_optimality_conditions(spark, data_dir, out_dir):
    models = to_pandas(
        fitting.fit_segment_elastic_net(spark, data_dir, out_dir)
    ).set_index("cluster_id")
    assert read_output_table(out_dir, "elastic_nets")["converged"].all()
    for segment, rows in brute_force.load_training_rows(data_dir).groupby("cluster_id"):
        model = models.loc[segment]
        inputs = brute_force.standardize(rows, rows)
        weights = model["weights"]
        selected = model["weights"] != 0
        errors = model["intercept"] + inputs @ weights - rows["qty"].to_numpy()
        gradient = 2 * inputs.T @ errors / len(rows) + 0.1 * weights
        assert gradient[selected] == close_to(-0.1 * np.sign(weights[selected]))
        assert np.all(np.abs(gradient[~selected]) <= 0.1 + 1e-8)
        penalty = 0.1 * np.abs(weights).sum() + 0.05 * weights @ weights
        assert model["objective"] == close_to(np.mean(errors**2) + penalty)
        assert (model["selected_count"], model["train_rows"]) == (
            selected.sum(),
            len(rows),
        )


def assert_poisson_optimum(spark, data_dir, out_dir):
    predictions = to_pandas(
        fitting.fit_segment_poisson(spark, data_dir, out_dir)
    ).set_index("row_id")
    models = read_output_table(out_dir, "poisson_models").set_index("cluster_id")
    training = brute_force.load_training_rows(data_dir)
    assert models["converged"].all()
    assert len(predictions) == len(training)
    for segment, rows in training.groupby("cluster_id"):
        coefficients = pd.Series(dict(models.loc[segment, "coefficients"]))
        log_features = np.log1p(
            rows[list(FEATURES)].astype(float).fillna(0).clip(lower=0)
        )
        inputs = log_features.join((rows[list(FLAGS)] == 1) * 1.0).assign(intercept=1.0)
        rates = np.exp(inputs @ coefficients)
        gradient = (
            inputs.T @ (rates - rows["qty"].clip(lower=0)) / len(rows)
            + 0.01 * coefficients
        )
        assert gradient.abs().max() < 1e-7 * (1 + rates.mean())
        assert predictions.loc[rows["row_id"], "expected_qty"].to_numpy() == close_to(
            rates
        )


def test_poisson_fit_converges_to_zero_gradient(spark, data_dir, out_dir):
    assert_poisson_optimum(spark, data_dir, out_dir)


def test_poisson_fit_handles_zero_sales_and_extreme_outlier(spark, tmp_path, out_dir):
    day = FOUR_WEEKS.day(-1)
    zero_sales_rows = [
        {"cluster_id": 0, "qty": 0.0, "lag_3": float(i)} for i in range(20)
    ]
    extreme_lag_rows = [
        {"cluster_id": 1, "qty": float(i % 2), "lag_3": 10.0**i} for i in range(8)
    ]
    rows = [
        *zero_sales_rows,
        *extreme_lag_rows,
        {"cluster_id": 1, "qty": 1e5, "lag_3": 3.0},
        {"cluster_id": 1, "qty": 1e3},
    ]
    training_rows = [
        row | {"row_id": i, "sale_date": day} for i, row in enumerate(rows)
    ]
    assert_poisson_optimum(
        spark, write_tables(tmp_path, {"modelling_data": training_rows}), out_dir
    )


def test_poisson_fit_reports_non_convergence_at_max_passes(spark, small_dir):
    fitted = fit_poisson(read_training_rows(spark, small_dir), 0.005, max_passes=2)
    assert not to_pandas(fitted.table)["converged"].any()


def test_series_models_match_reference_fits(spark, data_dir):
    models = to_pandas(fitting.fit_series_models(spark, data_dir)).set_index("sku")
    sql = f"""SELECT sku, qty, if(onad = 1, 1, 0) AS ad, {features("sku")}
        FROM panel WHERE sale_date < '2018-10-01'"""
    feature_cols = ["lag_7", "rmean_3_28", "ad"]
    training = (
        run_sql(query(PANEL, sql), data_dir)
        .to_pandas()
        .dropna(subset=["qty", *feature_cols])
    )
    assert set(models.index) == set(training["sku"])
    for sku, rows in training.groupby("sku"):
        design = np.column_stack([np.ones(len(rows)), rows[feature_cols]])
        coefficients = np.linalg.solve(
            design.T @ design + np.diag([0, 1, 1, 1]), design.T @ rows["qty"]
        )
        train_rmse = rmse(design @ coefficients, rows["qty"])
        assert models.loc[sku].to_numpy() == close_to(
            [len(rows), *coefficients, train_rmse]
        )


def assert_beats_segment_means(result, data_dir):
    training = brute_force.load_training_rows(data_dir)
    is_train = training["sale_date"] < pd.Timestamp(VALIDATION_START)
    means = training[is_train].groupby("cluster_id")["qty"].mean()
    scored = result[result["cluster_id"].isin(means.index)]
    validation = training[~is_train & training["cluster_id"].isin(means.index)]
    assert sorted(scored["row_id"]) == sorted(validation["row_id"])
    baseline_rmse = rmse(scored["cluster_id"].map(means), scored["qty"])
    assert rmse(scored["prediction"], scored["qty"]) <= 0.9 * baseline_rmse


def test_forest_beats_segment_mean_on_holdout(spark, medium_dir):
    assert_beats_segment_means(
        to_pandas(fitting.fit_segment_trees(spark, medium_dir)), medium_dir
    )


def test_forest_learns_interaction_and_ignores_holdout_and_other_segments(
    spark, tmp_path
):
    def build_rows(segment, step, interaction_qty):
        return [
            {
                "cluster_id": segment,
                "sale_date": FOUR_WEEKS.day(step),
                "onad": ad,
                "lag_7": lag,
            }
            | {"qty": interaction_qty if ad and lag == 9.0 else 1.0}
            for ad in (0, 1, None)
            for lag in (2.0, 9.0, None)
        ]

    rows = [
        *build_rows(0, -40, 20.0) * 50,
        *build_rows(1, -40, -70.0) * 50,
        *build_rows(0, -1, 1e6),
    ]
    rows_with_ids = [row | {"row_id": i} for i, row in enumerate(rows)]
    data_dir = write_tables(tmp_path, {"modelling_data": rows_with_ids})
    params = Forest(trees=2, depth=2, inputs_per_split=30, prior_rows=0.01)
    result = to_pandas(
        fitting.fit_segment_trees(spark, data_dir, forest=params)
    ).sort_values("row_id")
    expected = [row["qty"] for row in build_rows(0, -1, 20.0)]
    assert list(result["prediction"]) == pytest.approx(expected, abs=0.01)


def test_forest_predictions_are_finite_for_edge_case_rows(spark, awkward_dir):
    result = to_pandas(fitting.fit_segment_trees(spark, awkward_dir))
    assert set(result["cluster_id"]) == {0, 1, 2, 5}
    assert np.isfinite(result["prediction"]).all()


def test_forest_is_independent_of_partitioning_and_other_segments(
    spark, awkward_dir, out_dir
):
    segment_df = (
        TRAINING.read(spark, awkward_dir).where("cluster_id = 0").repartition(20)
    )
    Outputs(spark, out_dir).write(TRAINING.name, segment_df)
    expected_df = fitting.fit_segment_trees(spark, awkward_dir).where("cluster_id = 0")
    assert_same_rows(fitting.fit_segment_trees(spark, out_dir), expected_df)


def test_mllib_model_beats_segment_mean_on_holdout(spark, medium_dir):
    assert_beats_segment_means(
        to_pandas(mllib.train_mllib_model(spark, medium_dir)), medium_dir
    )


def test_saved_mllib_forest_forecasts_all_edge_case_rows(spark, awkward_dir, out_dir):
    forest = RandomForestRegressor(labelCol="qty", numTrees=3, seed=0)
    tuner = TrainValidationSplit(
        estimator=forest,
        estimatorParamMaps=[{forest.maxDepth: 1}, {forest.maxDepth: 3}],
        evaluator=RegressionEvaluator(labelCol="qty"),
        seed=0,
    )
    mllib.train_mllib_model(spark, awkward_dir, out_dir, regressor=tuner)
    path = f"{out_dir}/{mllib.MODEL_FOLDER}"
    forecast = mllib.forecast_with_mllib_model(spark, awkward_dir, model_path=path)
    week_sql = "SELECT sku, sale_date FROM panel WHERE sale_date BETWEEN '2018-10-01' AND '2018-10-07'"
    assert_matches_sql(
        forecast.select("sku", "sale_date"), query(PANEL, week_sql), awkward_dir
    )
    assert np.isfinite(to_pandas(forecast)["qty_predicted"]).all()


def test_mllib_forecast_beats_mean_baseline(spark, medium_dir):
    rows = to_pandas(mllib.forecast_with_mllib_model(spark, medium_dir)).dropna(
        subset="qty_actuals"
    )
    assert (
        rmse(rows["qty_predicted"], rows["qty_actuals"])
        <= 0.8 * rows["qty_actuals"].std()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_learned_segments_have_low_within_cluster_variance(spark, request, folder):
    result = to_pandas(fitting.cluster_series(spark, request.getfixturevalue(folder)))
    profiles = pd.DataFrame(list(result["profile"]))
    centroids = profiles.groupby(result["new_cluster_id"]).mean()
    distances = np.square(profiles.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assigned_distances = distances[
        np.arange(len(result)), centroids.index.get_indexer(result["new_cluster_id"])
    ]
    assert set(centroids.index) <= set(range(12))
    assert result["distance"].to_numpy() == close_to(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.15 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )


def test_skus_with_identical_sales_form_one_segment(spark, tmp_path):
    sale = {"sale_date": FOUR_WEEKS.day(-1), "qty": 2.0}
    rows = [sale | {"row_id": i, "sku": sku} for i, sku in enumerate("abc")]
    result = to_pandas(
        fitting.cluster_series(spark, write_tables(tmp_path, {"predict_data": rows}))
    )
    assert list(result["new_cluster_id"]) == [0, 0, 0]


def test_segment_assignment_is_independent_of_page_size(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(segments, "PAGE_BYTES", 200)
    result = fitting.assign_series_to_segments(spark, awkward_dir)
    assert_matches_sql(result, ASSIGN_SERIES_TO_SEGMENTS, awkward_dir)
