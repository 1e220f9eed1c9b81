"""Deterministic hash-based sampling that is independent of row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from panelcast.operators.ordering import with_prefix_sum

SERIES_KEY = ["cluster_id", "item", "store"]


def is_held_out(fraction: float, seed: int = 0) -> Column:
    """Flag about ``fraction`` of rows by hashing ``row_id``, or series and date if it is null."""
    fallback_key = when(col("row_id").isNull(), struct("item", "store", "sale_date"))
    return (
        pmod(xxhash64("row_id", fallback_key, lit(seed)), lit(1_000_000))
        < fraction * 1_000_000
    )


def sample_series(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return each series with its ``train_rows`` count and a ``chosen`` flag marking the sample.

    Sampling is stratified by segment. Series are ranked by a seeded hash and the lowest
    ``fraction`` are selected, rounded to a whole number and at least one per segment.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, got {fraction}")
    sample_hash = xxhash64(lit(seed), to_json(struct(*SERIES_KEY)))
    series_df = df.groupBy(*SERIES_KEY).agg(count("*").alias("train_rows"))
    hashed_df = series_df.withColumns({"lot": sample_hash, "one": lit(1)})
    ranked_df = with_prefix_sum(
        hashed_df, ["cluster_id"], ["lot", "item", "store"], "one"
    )
    sample_size = greatest(F.round(col("group_total") * fraction), lit(1))
    return ranked_df.select(
        *SERIES_KEY, "train_rows", (col("total_before") < sample_size).alias("chosen")
    )
