"""In-memory NumPy reference models for validating the distributed fits."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from panelcast.plans.common_sql import EXTRACT, query
from panelcast.spec import NUMERIC_INPUTS
from tests.support import run_sql

INPUTS = list(NUMERIC_INPUTS)


def load_training_rows(data_dir: str) -> pd.DataFrame:
    return run_sql(query(EXTRACT, "FROM training"), data_dir).to_pandas(
        date_as_object=False
    )


def compute_scaling_stats(train_df: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    """Return the mean and population standard deviation of each input feature."""
    inputs = train_df[INPUTS].astype(float)
    return inputs.mean(), inputs.std(ddof=0).mask(inputs.nunique() == 1, 0.0)


def standardize(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    mean, std = compute_scaling_stats(train_df)
    return (
        ((df[INPUTS].astype(float) - mean) / std.replace(0, np.nan))
        .fillna(0)
        .to_numpy()
    )


def solve_ridge_weights(train_df: pd.DataFrame, penalty: float) -> np.ndarray:
    """Solve ridge regression as ordinary least squares, augmented with L2 penalty rows."""
    design_matrix = np.vstack(
        [
            standardize(train_df, train_df),
            np.sqrt(penalty * len(train_df)) * np.eye(len(INPUTS)),
        ]
    )
    target = np.concatenate(
        [train_df["qty"] - train_df["qty"].mean(), np.zeros(len(INPUTS))]
    )
    return np.linalg.lstsq(design_matrix, target)[0]


def fit_ridge(
    train_df: pd.DataFrame, penalty: float
) -> Callable[[pd.DataFrame], np.ndarray]:
    weights = solve_ridge_weights(train_df, penalty)
    return lambda df: train_df["qty"].mean() + standardize(df, train_df) @ weights
