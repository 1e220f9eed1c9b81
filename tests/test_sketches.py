"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from panelcast.plans import monitoring, quality
from panelcast.plans.common_sql import EXTRACT, PUBLISHED, query
from panelcast.spec import NUMERIC_INPUTS
from tests.support import to_pandas, run_sql, write_tables


def assert_rank_within_tolerance(
    values: np.ndarray, estimate: float, quantile: float, tolerance: float
) -> None:
    min_rank = np.sum(values < estimate) + 1
    max_rank = np.sum(values <= estimate)
    rank_tolerance = tolerance * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


@pytest.fixture
def varied_dir(tmp_path) -> str:
    """Write one segment whose cardinality exceeds the capacity of every sketch."""
    prices = np.random.default_rng(0).lognormal(size=60_000)
    rows = [
        {"row_id": i, "cluster_id": 0, "retailprc": price}
        for i, price in enumerate(prices)
    ]
    return write_tables(tmp_path, {"modelling_data": rows})


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir", "varied_dir"])
def test_approx_training_profile_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profile = to_pandas(quality.approx_training_profile(spark, data_dir)).fillna(
        {"cluster_id": -1}
    )
    rows = run_sql(query(EXTRACT, "FROM extracted"), data_dir).to_pandas()
    segments = dict(list(rows.fillna({"cluster_id": -1}).groupby("cluster_id")))
    assert len(profile) == len(segments) * (1 + len(NUMERIC_INPUTS))
    for stats in profile.itertuples():
        column = segments[stats.cluster_id][stats.column_name]
        values = column.dropna().to_numpy()
        assert (stats.value_count, stats.missing_count) == (
            len(values),
            column.isna().sum(),
        )
        assert abs(stats.distinct_count - column.nunique()) <= max(
            2, 0.1 * column.nunique()
        )
        if len(values) == 0:
            assert np.isnan([stats.lowest, stats.highest, stats.p25, stats.p75]).all()
            continue
        assert (stats.lowest, stats.highest) == (values.min(), values.max())
        for quantile, estimate in (
            (0.25, stats.p25),
            (0.5, stats.p50),
            (0.75, stats.p75),
        ):
            assert_rank_within_tolerance(values, estimate, quantile, 0.01)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_error_quantiles_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecast_errors = run_sql(query(PUBLISHED, "FROM measured"), data_dir).to_pandas()
    errors_by_run = dict(
        list(forecast_errors.groupby(["deployment_id", "cutoff_date"])["miss"])
    )
    result = to_pandas(monitoring.approx_error_quantiles(spark, data_dir))
    assert len(result) == len(errors_by_run)
    for run in result.itertuples():
        errors = errors_by_run[run.deployment_id, run.cutoff_date].to_numpy()
        assert (run.scored_rows, run.max_error) == (len(errors), errors.max())
        for quantile, estimate in ((0.5, run.p50), (0.9, run.p90), (0.99, run.p99)):
            assert_rank_within_tolerance(errors, estimate, quantile, 0.002)
