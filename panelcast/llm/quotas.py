"""Per-source word quotas for a data mixture, for any number of sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, least, lit, when

from panelcast.operators.ordering import join_null_safe, with_position
from panelcast.session import create_local_table, stage

Weights = Mapping[str | None, float] | Sequence[float]


def with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` for each distinct ``source``. The result is materialized for cheap reuse.

    With a mapping, missing sources get weight 0. With a sequence, weights are assigned round-robin
    to the sources in code point order, nulls last.
    """
    if isinstance(weights, Mapping):
        weights_df = create_local_table(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return stage(
            join_null_safe(sources, weights_df, ["source"], "left").fillna(
                0.0, ["weight"]
            )
        )
    flagged_df = sources.withColumn("nameless", col("source").isNull())
    weight_index = (col("position") % len(weights)).cast("int")
    weight = get(lit([float(value) for value in weights]), weight_index).alias("weight")
    return with_position(flagged_df, ["nameless", "source"]).select(
        *sources.columns, weight
    )


def allocate_quotas(sources: DataFrame, total: float, limit: Column) -> DataFrame:
    """Add a ``target`` column that splits ``total`` by ``weight``, capped at each row's ``limit``.

    Excess from capped sources is redistributed by weight (water-filling). Each iteration is a
    Newton step: it sums the limits of the capped sources and splits the remainder among the rest.
    Iteration stops when no more sources reach their cap.
    """
    weight = col("weight")
    share = lit(0.0)
    is_capped = lit(False)
    prev_num_capped = -1
    while True:
        aggs = (
            count_if(is_capped),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_total, uncapped_weight = (
            sources.where(weight > 0).select(*aggs).first()
        )
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = when(weight > 0, least(limit, share)).otherwise(0.0)
            return sources.withColumn("target", target)
        share = weight * (total - (capped_total or 0)) / uncapped_weight
        is_capped = limit <= share
        prev_num_capped = num_capped
