"""Level effects and target encoding for categorical features too high-cardinality to one-hot."""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, inline, lit, struct

from panelcast.model import Model, to_numeric_matrix
from panelcast.operators.blocks import join_lookup_to_blocks, map_blocks
from panelcast.operators.scoring import serialize_models
from panelcast.operators.skew import Lookup, join_evenly
from panelcast.session import cached
from panelcast.spec import NUMERIC_INPUTS, TEXT_INPUTS

# Pseudo-count of zero-residual rows that shrinks each effect toward 0.
_PRIOR_ROWS = 10
# Fit coarse features first, so that a rare item falls back to its category's effect.
_FITTING_ORDER = ("cat", "item", "store")
MEAN_COLUMNS = tuple(f"{name}_mean" for name in TEXT_INPUTS)


def _levels() -> Column:
    """Unpivot the categorical features into (``column_name``, ``category``) rows."""
    pairs = (
        struct(lit(name).alias("column_name"), col(name).alias("category"))
        for name in TEXT_INPUTS
    )
    return inline(array(*pairs))


def find_frequent_levels(rows: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Return exact counts of non-null levels with segment frequency >= 1 / ``inverse_support``."""
    sizes = Lookup.of(rows.groupBy("cluster_id").agg(count("*").alias("segment_rows")))
    counts = (
        rows.select("cluster_id", _levels())
        .where("category IS NOT NULL")
        .groupBy("cluster_id", "column_name", "category")
        .agg(count("*").alias("level_rows"))
    )
    return sizes.attach(counts).where(
        col("level_rows") * inverse_support >= col("segment_rows")
    )


def fit_level_effects(blocks: DataFrame, models: Lookup, keys: Sequence[str]) -> Lookup:
    """Fit a weight per level to the models' residuals and return a ``LEVEL_EFFECTS`` table.

    ``models`` has ``keys``, ``model_id`` and ``model``. One pass over the ``blocks`` sums residuals
    by combination of levels. Features are then fitted in turn to the shrunken mean of the remaining
    residuals.
    """

    def sum_residuals(rows: pa.RecordBatch, context: dict) -> list[pa.Array]:
        model = Model(context["model"], NUMERIC_INPUTS)
        predictions = model.predict(to_numeric_matrix(rows, NUMERIC_INPUTS), rows)
        residuals = pa.array(rows["qty"].to_numpy() - predictions)
        table = pa.table(rows.select(TEXT_INPUTS).append_column("residual", residuals))
        by_levels = table.group_by(list(TEXT_INPUTS), use_threads=False)
        sums = by_levels.aggregate([("residual", "sum"), ("residual", "count")])
        return [column.combine_chunks() for column in sums]

    schema = ", ".join(
        [*(f"{name} string" for name in TEXT_INPUTS), "residual double, size bigint"]
    )
    model_blocks = join_lookup_to_blocks(
        serialize_models(models.select(*keys, "model_id", "model")), blocks, keys
    )
    weight = (F.sum("residual") / (F.sum("size") + _PRIOR_ROWS)).alias("weight")
    remaining_residual = col("residual") - col("size") * coalesce("weight", lit(0.0))
    fitted: dict[str, Lookup] = {}
    with cached(
        map_blocks(model_blocks, ["model_id"], sum_residuals, schema), on_disk=True
    ) as sums:
        for name in _FITTING_ORDER:
            stats = sums.where(col(name).isNotNull())
            for fitted_feature, effects in fitted.items():
                stats = effects.attach(
                    stats, ["model_id", fitted_feature], "left", keys_from=sums
                )
                stats = stats.withColumn("residual", remaining_residual).drop("weight")
            fitted[name] = Lookup.of(stats.groupBy("model_id", name).agg(weight))
    tables = (
        lookup.table.selectExpr(
            "model_id", f"'{name}' AS feature", f"{name} AS category", "weight"
        )
        for name, lookup in fitted.items()
    )
    return Lookup(
        reduce(DataFrame.union, tables), sum(lookup.size for lookup in fitted.values())
    )


def aggregate_daily_level_sales(rows: DataFrame) -> DataFrame:
    """Count rows (``size``) and sum qty (``total``) by segment, feature, level and date."""
    return (
        rows.select("cluster_id", "sale_date", "qty", _levels())
        .groupBy("cluster_id", "column_name", "category", "sale_date")
        .agg(count("*").alias("size"), F.sum("qty").alias("total"))
    )


def level_means(daily_sales: DataFrame) -> DataFrame:
    """Compute each level's mean qty over all dates, for target encoding at inference time."""
    return daily_sales.groupBy("cluster_id", "column_name", "category").agg(
        F.sum("size").alias("train_rows"),
        (F.sum("total") / F.sum("size")).alias("mean_qty"),
    )


def add_target_encoding(rows: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Add ``MEAN_COLUMNS``: each level's mean qty within its segment over strictly earlier dates.

    A level's first day falls back to the segment's prior mean. The windows run over
    ``daily_sales``, so they hold one row per day regardless of how many rows a level has.
    """

    def compute_prior_means(
        sales: DataFrame, keys: Sequence[str], name: str
    ) -> DataFrame:
        date_window = Window.partitionBy(*keys).orderBy("sale_date")
        prior_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
        mean = F.sum("total").over(prior_window) / F.sum("size").over(prior_window)
        return sales.select(*keys, "sale_date", mean.alias(name))

    segment_sales = (
        daily_sales.where(col("column_name") == TEXT_INPUTS[-1])
        .groupBy("cluster_id", "sale_date")
        .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
    )
    encoded = rows
    for name in TEXT_INPUTS:
        sales = daily_sales.where(col("column_name") == name).withColumnRenamed(
            "category", name
        )
        means = compute_prior_means(sales, ["cluster_id", name], f"{name}_mean")
        join_keys = ["cluster_id", name, "sale_date"]
        # Item and store means have nearly as many rows as the input. Category means are usually
        # small enough to broadcast, which avoids shuffling the wide rows.
        join = (
            Lookup.of(means).attach
            if name == "cat"
            else partial(join_evenly, table=means)
        )
        encoded = join(
            encoded, on=join_keys, how="left", nulls_match=True, keys_from=rows
        )
    segment_means = Lookup.of(
        compute_prior_means(segment_sales, ["cluster_id"], "segment_mean")
    )
    filled = {column: coalesce(column, "segment_mean") for column in MEAN_COLUMNS}
    encoded = segment_means.attach(encoded, ["cluster_id", "sale_date"], keys_from=rows)
    return encoded.withColumns(filled).drop("segment_mean")


class TargetEncoder:
    """Add ``MEAN_COLUMNS`` at inference time from the stored output of ``level_means``.

    A level unseen in its segment falls back to the segment mean, and an unseen segment falls back
    to the global mean.
    """

    def __init__(self, means: DataFrame) -> None:
        weighted_mean = F.sum(col("mean_qty") * col("train_rows")) / F.sum("train_rows")
        # A struct join key is null-safe, so null matches like any other level.
        level_key = struct("cluster_id", "column_name", "category").alias("_level")
        self._levels = Lookup.of(means.select(level_key, "mean_qty"))
        self._segments = Lookup.of(
            means.groupBy("cluster_id").agg(weighted_mean.alias("_segment_mean"))
        )
        self._overall = means.select(weighted_mean).first()[0]

    def __call__(self, rows: DataFrame) -> DataFrame:
        encoded = self._segments.attach(rows, how="left")
        mean = coalesce("mean_qty", "_segment_mean", lit(self._overall))
        for name, column in zip(TEXT_INPUTS, MEAN_COLUMNS, strict=True):
            level_key = expr(
                f"struct(cluster_id, '{name}' AS column_name, {name} AS category)"
            )
            keyed, key_source = (
                df.withColumn("_level", level_key) for df in (encoded, rows)
            )
            encoded = self._levels.attach(
                keyed, ["_level"], "left", keys_from=key_source
            )
            encoded = encoded.withColumn(column, mean).drop("_level", "mean_qty")
        return encoded.drop("_segment_mean")
