"""Profiling of model inputs: summary statistics, drift, and skew between feature definitions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    ln,
    map_from_arrays,
    posexplode,
    try_divide,
    when,
    zip_with,
)

from panelcast.operators.features import add_features
from panelcast.operators.ordering import with_prefix_sum
from panelcast.spec import FeatureGrid

# Sketch sizes: about 0.1% rank error for quartiles, and about 1% error for distinct counts.
QUANTILE_SKETCH_SIZE = 2000
DISTINCT_SKETCH_BITS = 13

# Drift settings: the decimal places that values are rounded to, and the floor on a bin's share.
DRIFT_DECIMALS = 6
MIN_BIN_SHARE = 1e-4

# Two definitions of a feature match if their values are within this absolute tolerance.
MATCH_TOLERANCE = 1e-6
_AGREES, _NULL_MISMATCH, _VALUE_MISMATCH = 0, 1, 2


def profile_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, range, and approximate quartiles and distinct count per segment and column.

    All statistics are mergeable aggregates over the wide rows; only the small result is unpivoted.
    """
    summaries_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            count({name}) AS value_count,
            count(*) - count({name}) AS missing_count,
            double(min({name})) AS lowest,
            double(max({name})) AS highest,
            IF(count({name}) = 0, NULL, kll_sketch_get_quantile_double(
                kll_sketch_agg_double(double({name}), {QUANTILE_SKETCH_SIZE}),
                array(0.25D, 0.5D, 0.75D)
            )) AS quartiles,
            hll_sketch_estimate(hll_sketch_agg(
                IF({name} IS NULL, NULL, xxhash64({name})), {DISTINCT_SKETCH_BITS}
            )) AS distinct_count)""" for name in columns)
    wide = rows.groupBy("cluster_id").agg(
        expr(f"array({summaries_sql})").alias("summaries")
    )
    return wide.select("cluster_id", inline("summaries")).selectExpr(
        "* EXCEPT (quartiles, distinct_count)",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
        "distinct_count",
    )


def compute_population_stability(
    training: DataFrame, recent: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of ``recent`` against ``training``.

    Results are per segment and column. The bins are the exact training quantiles, plus one for
    nulls. A value's bin is derived from the number of training values below it, so the bin edges
    are never computed.
    """

    def count_values(rows: DataFrame, count_col: str) -> DataFrame:
        values = rows.select(
            "cluster_id", posexplode(array(*columns)).alias("input", "value")
        )
        return values.groupBy("cluster_id", "input", "value").agg(
            count("*").alias(count_col)
        )

    def sum_counts() -> list[Column]:
        return [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]

    keys = ["cluster_id", "input"]
    count_cols = ["train_rows", "recent_rows"]
    counts = (
        count_values(training, "train_rows")
        .unionByName(count_values(recent, "recent_rows"), allowMissingColumns=True)
        .groupBy(*keys, F.round("value", DRIFT_DECIMALS).alias("value"))
        .agg(*sum_counts())
        .withColumn(
            "weight", when(col("value").isNotNull(), col("train_rows")).otherwise(0)
        )
    )
    bin_index = expr(
        f"least({bins - 1}, {bins} * total_before div greatest(group_total, 1))"
    )
    binned = (
        with_prefix_sum(counts, keys, ["value"], "weight")
        .groupBy(*keys, when(col("value").isNotNull(), bin_index).alias("bin"))
        .agg(*sum_counts())
    )
    p, q = (
        greatest(
            try_divide(name, F.sum(name).over(Window.partitionBy(*keys))),
            lit(MIN_BIN_SHARE),
        )
        for name in count_cols
    )
    return (
        binned.withColumn("psi", (p - q) * ln(p / q))
        .groupBy(*keys)
        .agg(*sum_counts(), F.sum("psi").alias("psi"))
        .where("train_rows > 0 AND recent_rows > 0")
        .select(
            "cluster_id",
            lit(list(columns))[col("input")].alias("feature"),
            *count_cols,
            "psi",
        )
    )


def compute_definition_skew(
    panel: DataFrame, grid: FeatureGrid, *, split_items: bool = True
) -> DataFrame:
    """Count mismatches between the baseline features and two variants, per segment and feature.

    The baseline is computed by sku and allows partial windows. The ``strict`` variant requires full
    windows, and ``by_item`` treats all skus of an item as one series.
    """
    partial_grid = replace(grid, strict=False)
    strict_grid = replace(grid, strict=True)
    sku_keys = ["sku", "cluster_id"]

    def prefix_features(features: DataFrame, prefix: str) -> DataFrame:
        return features.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in grid.names}
        )

    def compare_to_baseline(prefix: str) -> Column:
        variant = array(*(f"{prefix}_{name}" for name in grid.names))
        return zip_with(array(*grid.names), variant, _classify_mismatch)

    # Compute item features first, so that the rows are still narrow if they have to be chunked.
    rows = add_features(
        panel.select("cluster_id", "item", "sale_date", "sku", "qty"),
        partial_grid,
        series=["cluster_id", "item"],
        order=["sale_date", "sku"],
        split=split_items,
    )
    rows = add_features(prefix_features(rows, "by_item"), strict_grid, series=sku_keys)
    rows = add_features(prefix_features(rows, "strict"), partial_grid, series=sku_keys)
    rows = rows.withColumns(
        {variant: compare_to_baseline(variant) for variant in ("strict", "by_item")}
    )

    # There are few distinct mismatch patterns, so aggregate them before exploding by feature.
    patterns = rows.unpivot(
        "cluster_id", ["strict", "by_item"], "variant_name", "verdicts"
    )
    pattern_counts = patterns.groupBy("cluster_id", "variant_name", "verdicts").count()

    def count_mismatches(mismatch_type: int) -> Column:
        return F.sum(when(col("verdict") == mismatch_type, col("count")).otherwise(0))

    by_feature = explode(map_from_arrays(lit(list(grid.names)), "verdicts"))
    return (
        pattern_counts.select("*", by_feature.alias("feature", "verdict"))
        .groupBy("cluster_id", "variant_name", "feature")
        .agg(
            F.sum("count").alias("compared_rows"),
            count_mismatches(_NULL_MISMATCH).alias("null_mismatches"),
            count_mismatches(_VALUE_MISMATCH).alias("value_mismatches"),
        )
    )


def _classify_mismatch(base: Column, variant: Column) -> Column:
    return (
        when(base.isNull() != variant.isNull(), _NULL_MISMATCH)
        .when(F.abs(base - variant) > MATCH_TOLERANCE, _VALUE_MISMATCH)
        .otherwise(_AGREES)
    )
