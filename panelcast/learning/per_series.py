"""Per-series ridge regression using only built-in aggregates and column arithmetic."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit, sqrt, when

# Results below this magnitude are rounding noise and are reported as 0.
ZERO_TOLERANCE = 1e-9


def fit_ridge_per_group(
    df: DataFrame, key: str, inputs: Sequence[str], penalty: float = 1.0
) -> DataFrame:
    """Per ``key``, minimize the sum of squared errors of qty plus ``penalty`` * sum(weight^2).

    Rows with a missing qty or feature are dropped, and features are not scaled. There may be as
    many groups as rows, so the normal equations are solved as column expressions. This is only
    suitable for a small number of features.
    """
    columns = [*inputs, "qty"]
    target_idx = len(inputs)
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    scatter = [
        expr(f"count(*) * covar_pop({columns[i]}, {columns[j]}) AS s_{i}_{j}")
        for i, j in pairs
    ]
    means = [avg(name).alias(f"mean_{name}") for name in columns]
    complete_rows = df.dropna(subset=columns)
    fits = complete_rows.groupBy(key).agg(
        count("*").alias("train_rows"), *means, *scatter
    )

    def entry(i: int, j: int) -> Column:
        return col(f"s_{i}_{j}")

    # Gaussian elimination on the upper triangle leaves the penalized error in the last entry.
    fits = fits.withColumns(
        {f"s_{i}_{i}": entry(i, i) + penalty for i in range(target_idx)}
    )
    for pivot in range(target_idx):
        reduced = {
            f"s_{i}_{j}": entry(i, j)
            - entry(pivot, i) * entry(pivot, j) / entry(pivot, pivot)
            for i, j in pairs
            if i > pivot
        }
        fits = fits.withColumns(reduced)
    weights = [col(f"weight_{name}") for name in inputs]
    for i in reversed(range(target_idx)):
        solved_sum = sum(
            (entry(i, j) * weights[j] for j in range(i + 1, target_idx)), lit(0.0)
        )
        fits = fits.withColumn(
            f"weight_{inputs[i]}", (entry(i, target_idx) - solved_sum) / entry(i, i)
        )

    mean_offset = sum(
        weight * col(f"mean_{name}")
        for weight, name in zip(weights, inputs, strict=True)
    )
    sse = entry(target_idx, target_idx) - penalty * sum(
        weight * weight for weight in weights
    )
    results = {
        "intercept": col("mean_qty") - mean_offset,
        **{
            f"weight_{name}": weight
            for name, weight in zip(inputs, weights, strict=True)
        },
        "train_rmse": sqrt(greatest(sse, lit(0.0)) / col("train_rows")),
    }
    output_columns = (
        when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value).alias(name)
        for name, value in results.items()
    )
    return fits.select(key, "train_rows", *output_columns)
