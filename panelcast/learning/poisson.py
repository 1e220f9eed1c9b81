"""Per-segment Poisson regression using Newton's method, with one pass over the data per step."""

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, greatest, lit

from panelcast.functions.numbers import log1p_positive
from panelcast.learning.iteration import iterate_until_converged
from panelcast.model import to_numeric_matrix
from panelcast.operators.blocks import cached_blocks
from panelcast.operators.skew import Lookup
from panelcast.spec import FEATURES, FLAGS

POISSON_INPUTS = ("intercept", *FEATURES, *FLAGS)

# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-5
# Keeps exp() finite after a step that overshoots; such a step is then halved.
_MAX_LOG_RATE = 200.0

# The solver state holds the next candidate coefficients, and the best so far with their objective.
_ZEROS = [0.0] * len(POISSON_INPUTS)
_INITIAL_STATE = {"passes": 0, "coefficients": _ZEROS, "best": _ZEROS, "objective": 1.0}


def fit_poisson(rows: DataFrame, penalty: float, max_passes: int = 100) -> Lookup:
    """Fit ``coefficients`` for ``POISSON_INPUTS`` per segment, with a ``converged`` flag.

    Minimizes the mean of exp(z) - y * z plus ``penalty`` times the sum of squared coefficients,
    where z is the linear predictor and y is qty with negative values (returns) clipped to 0.
    """
    design = _with_poisson_inputs(rows).select(
        "cluster_id", greatest("qty", lit(0.0)).alias("qty"), *POISSON_INPUTS
    )
    with cached_blocks(design, ["cluster_id"]) as blocks:
        states = blocks.select(
            "cluster_id", lit(json.dumps(_INITIAL_STATE)).alias("state")
        ).distinct()
        step = partial(_newton_step, penalty=penalty)
        fitted = iterate_until_converged(
            blocks, states, ["cluster_id"], _compute_irls_stats, step, max_passes
        )
    state = from_json("state", "coefficients array<double>, passes int")
    return fitted.select(
        "cluster_id",
        state.coefficients.alias("coefficients"),
        state.passes.alias("passes"),
        col("done").alias("converged"),
    )


def predict_expected_sales(rows: DataFrame, fitted: Lookup) -> DataFrame:
    """Return each row's ``row_id``, segment and ``expected_qty`` from its segment's model."""
    log_rate = " + ".join(
        f"{name} * coefficients[{i}]" for i, name in enumerate(POISSON_INPUTS)
    )
    joined = fitted.select("cluster_id", "coefficients").attach(
        _with_poisson_inputs(rows)
    )
    return joined.selectExpr("row_id", "cluster_id", f"exp({log_rate}) AS expected_qty")


def _with_poisson_inputs(rows: DataFrame) -> DataFrame:
    """Add an intercept, and log-transform past sales and binarize flags so both scale the rate."""
    features = {name: log1p_positive(col(name)) for name in FEATURES}
    flags = {name: expr(f"tinyint({name} <=> 1)") for name in FLAGS}
    return rows.withColumns({"intercept": lit(1).cast("tinyint"), **features, **flags})


def _compute_irls_stats(rows: pa.RecordBatch, state: dict) -> np.ndarray:
    """Compute a block's partial IRLS statistics: row count, loss, right-hand side and Hessian."""
    features = to_numeric_matrix(rows, POISSON_INPUTS)
    sales = rows["qty"].to_numpy()
    if state["passes"] == 0:
        # Initializing from the observed sales saves several passes.
        log_rates = np.log(sales + 0.5)
    else:
        log_rates = np.minimum(features @ state["coefficients"], _MAX_LOG_RATE)
    rates = np.exp(log_rates)
    loss = (rates - sales * log_rates).sum()
    rhs = features.T @ (rates * log_rates + sales - rates)
    return np.concatenate(
        [[len(sales), loss], rhs, ((features.T * rates) @ features).ravel()]
    )


def _newton_step(state: dict, total: np.ndarray, penalty: float) -> tuple[dict, bool]:
    """Take a Newton step, or halve the previous step if it increased the objective."""
    size = len(POISSON_INPUTS)
    (_, loss), rhs, hessian = np.split(total / total[0], [2, 2 + size])
    coefs = np.array(state["coefficients"])
    was_evaluated = state["passes"] > 0
    state = state | {"passes": state["passes"] + 1}
    if was_evaluated:
        objective = loss + penalty * coefs @ coefs
        if objective > state["objective"] + 1e-10 * (1 + abs(state["objective"])):
            return (
                state | {"coefficients": ((coefs + state["best"]) / 2).tolist()},
                False,
            )
        state |= {"best": state["coefficients"], "objective": objective}
    next_coefs = np.linalg.solve(
        hessian.reshape(size, size) + 2 * penalty * np.eye(size), rhs
    )
    converged = was_evaluated and bool(
        np.abs(next_coefs - coefs).max() < _STEP_TOLERANCE
    )
    return state | {"coefficients": next_coefs.tolist()}, converged
