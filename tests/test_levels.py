"""Test that models learn from every item and store, and from small numeric feature differences."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.learning import histogram
from panelcast.learning.forest import Forest
from panelcast.plans import fitting, mllib
from panelcast.spec import FOUR_WEEKS
from tests.support import (
    to_pandas,
    assign_row_ids,
    rmse,
    build_series_rows,
    write_tables,
)

NUM_STORES = 1000


def get_synthetic_sales(store: int) -> float:
    """Return sales that depend only on the store, with a standard deviation of about 29."""
    return float(store * 37 % 100)


@pytest.fixture(scope="module")
def stores_dir(tmp_path_factory) -> str:
    training_rows, panel_rows = [], []
    for store in range(NUM_STORES):
        categoricals = {"item": "only", "cat": "only", "store": f"s{store}"}
        panel_rows += build_series_rows(
            str(store), 0, [None], actuals=get_synthetic_sales(store), **categoricals
        )
        for step in (*range(-140, -100), -40, -10):
            sale = {
                "sale_date": FOUR_WEEKS.day(step),
                "qty": get_synthetic_sales(store),
            }
            training_rows.append({"cluster_id": 0} | categoricals | sale)
    tables = {
        "modelling_data": assign_row_ids(*training_rows),
        "predict_data": assign_row_ids(*panel_rows),
    }
    return write_tables(tmp_path_factory.mktemp("stores"), tables)


@pytest.mark.parametrize("job", [fitting.fit_segment_trees, mllib.train_mllib_model])
def test_forest_and_mllib_models_learn_high_cardinality_store_effects(
    spark, stores_dir, job
):
    scored = to_pandas(job(spark, stores_dir))
    assert rmse(scored["prediction"], scored["qty"]) < 8


@pytest.mark.parametrize("price", [100.0, 1e15, -1e-6])
def test_forest_splits_on_small_price_differences(spark, tmp_path, price):
    def build_rows(step: int) -> list[dict]:
        base_row = {"cluster_id": 0, "sale_date": FOUR_WEEKS.day(step)}
        return [
            base_row | dict(retailprc=price, qty=50.0),
            base_row | dict(retailprc=price * 1.01, qty=0.0),
        ]

    data_dir = write_tables(
        tmp_path,
        {"modelling_data": assign_row_ids(*build_rows(-40) * 200, *build_rows(-1))},
    )
    params = Forest(trees=2, depth=1, inputs_per_split=30)
    scored = to_pandas(fitting.fit_segment_trees(spark, data_dir, forest=params))
    assert list(scored["prediction"]) == pytest.approx(list(scored["qty"]), abs=1)


@given(
    st.integers(0, 2**32), st.sampled_from([0, 3, 511, 513, 3000]), st.integers(1, 6)
)
def test_histogram_is_independent_of_partitioning(seed, size, num_partitions):
    values = np.random.default_rng(seed).normal(size=size).repeat(2)
    full_histogram = histogram.histogram_of(values)
    partial_histograms = [
        histogram.histogram_of(partition)
        for partition in np.array_split(values, num_partitions)
    ]
    assert np.array_equal(
        reduce(histogram.merge_histograms, partial_histograms), full_histogram
    )
    counts = full_histogram[histogram.BUCKETS : -1]
    assert counts.sum() == len(values)
    assert np.count_nonzero(counts) >= min(size, histogram.BUCKETS // 2)
