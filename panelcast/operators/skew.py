"""Skew detection and mitigation: repartitioning, salted joins and broadcast lookups."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from panelcast.operators.ordering import join_null_safe
from panelcast.session import (
    checkpoint,
    get_max_broadcast_bytes,
    get_max_group_rows,
    get_shuffle_partitions,
    get_task_rows,
)

# Expected sample count for a key at the size limit, so a key twice as large is reliably detected.
_TARGET_SAMPLE_HITS = 200
# With this many skewed keys, it is simpler to treat every key as skewed.
LISTED_KEYS = 1000
# Memory used by one 64-bit bitmap word in a broadcast table.
_BYTES_PER_WORD = 32

Transform = Callable[[DataFrame], DataFrame]


class SkewStats(NamedTuple):
    """Skew statistics for a table.

    ``crowded`` maps each column to its skewed values. ``row_count`` is an estimate, or 0 if the
    table fits in one task.
    """

    crowded: dict[str, list]
    row_count: int


def is_single_split(df: DataFrame) -> bool:
    """Return whether the scan has at most one partition.

    Such a scan needs no skew check, since no key can be larger than the task that reads it.
    """
    return df.rdd.getNumPartitions() <= 1


def find_skewed_values(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return, per column of a plain scan, the values (as strings) too frequent for one task."""
    return estimate_skew(df, columns).crowded


def estimate_skew(df: DataFrame, columns: Sequence[str]) -> SkewStats:
    """Sample a plain scan to estimate its row count and find the skewed values of ``columns``.

    One column-pruned pass covers all columns. The estimate only selects between equivalent plans,
    so it never affects results.
    """
    if is_single_split(df):
        return SkewStats({column: [] for column in columns}, 0)
    fraction = min(1.0, _TARGET_SAMPLE_HITS / get_max_group_rows(df.sparkSession))
    return estimate_skew_from_counts(
        df.select(*columns).sample(fraction, seed=0), columns, lit(1 / fraction)
    )


def estimate_skew_from_counts(
    counts_df: DataFrame, columns: Sequence[str], size: Column
) -> SkewStats:
    """Like ``estimate_skew``, for a table in which each row represents ``size`` rows."""
    pairs = [
        expr(f"struct('{name}' AS name, string({name}) AS value)") for name in columns
    ]
    # Every row also counts toward a grand total, whose empty name sorts first.
    total = expr("struct('' AS name, string(NULL) AS value)")
    row_number = F.row_number().over(Window.partitionBy("name").orderBy("value"))
    skewed_df = (
        counts_df.select(inline(array(total, *pairs)), size.alias("size"))
        .groupBy("name", "value")
        .agg(F.sum("size").alias("size"))
        .where(col("size") > get_max_group_rows(counts_df.sparkSession))
    )
    collected = skewed_df.orderBy("name").take(LISTED_KEYS + 1)
    if len(collected) > LISTED_KEYS and len(columns) > 1:
        collected = (
            skewed_df.withColumn("place", row_number)
            .where(col("place") <= LISTED_KEYS)
            .collect()
        )
    skewed_values = {
        column: [row.value for row in collected if row.name == column]
        for column in columns
    }
    return SkewStats(
        skewed_values, round(sum(row.size for row in collected if not row.name))
    )


def partition_by_key(rows: DataFrame, column: str, row_count: int) -> DataFrame:
    """Repartition by ``column``, scaling the partition count with the estimated ``row_count``.

    Spark coalesces partitions by compressed size and never adds any to an unskewed shuffle. Rows
    take many times that size in a sort, so Spark only chooses the count for small tables.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tasks = math.ceil(row_count / get_task_rows(spark))
    if tasks <= min(cores, get_shuffle_partitions(spark)):
        return rows.repartition(column)
    return rows.repartition(math.ceil(tasks / cores) * cores, column)


def apply_with_skew_handling(
    rows: DataFrame,
    column: str,
    default_fn: Transform,
    skewed_fn: Transform,
    skewed_values: list | None = None,
) -> DataFrame:
    """Apply ``skewed_fn`` to skewed keys and the cheaper ``default_fn`` to all other keys.

    Both must give the same result for any key. ``rows`` is read twice if it has both kinds of key.
    Pass ``skewed_values`` to reuse the result of an earlier skew estimate.
    """
    if skewed_values is None:
        skewed_values = find_skewed_values(rows, [column])[column]
    if not skewed_values:
        return default_fn(rows)
    if len(skewed_values) == LISTED_KEYS:
        return skewed_fn(rows)
    in_skewed_values = col(column).isin(
        [value for value in skewed_values if value is not None]
    )
    is_skewed = when(col(column).isNull(), None in skewed_values).otherwise(
        in_skewed_values
    )
    return default_fn(rows.where(~is_skewed)).unionByName(
        skewed_fn(rows.where(is_skewed))
    )


def join_evenly(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
    rows_per_share: int | None = None,
) -> DataFrame:
    """Shuffle-join ``rows`` to a table with a few rows per key, salting skewed join keys.

    Each skewed key is split into salt buckets of about ``rows_per_share`` rows (default: the
    session's limit), and ``table`` is replicated only for those keys. ``how`` must be an inner or
    left join type. Skew is detected by sampling ``rows``, or ``keys_from`` if that has the same
    keys and is cheaper to read. Streams cannot be sampled and are joined without salting.
    """

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        if nulls_match:
            return join_null_safe(left, right, keys, how)
        return left.join(right, keys, how)

    key_hash = xxhash64(
        *[col(column).try_cast(rows.schema[column].dataType) for column in on]
    )
    max_rows = rows_per_share or get_max_group_rows(rows.sparkSession)
    skewed_keys = (
        {}
        if rows.isStreaming
        else _find_skewed_keys(keys_from or rows, key_hash, max_rows)
    )
    if not skewed_keys:
        return join(rows, table, list(on))
    num_buckets = coalesce(
        *(when(key_hash.isin(hashes), count) for count, hashes in skewed_keys.items()),
        lit(1),
    )
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_buckets)
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return join(salted_df, replicated_df, [*on, "_salt"]).drop("_salt")


def _find_skewed_keys(
    rows: DataFrame, key: Column, max_rows: int
) -> dict[int, list[int]]:
    """Return the skewed values of ``key``, grouped by the number of salt buckets they need.

    The number of keys is capped at the shuffle partition count, since any omitted key has fewer
    rows than an average partition.
    """
    fraction = min(1.0, _TARGET_SAMPLE_HITS / max_rows)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    counts_df = (
        rows.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    skewed_df = counts_df.where(col("count") > max_rows * fraction).orderBy(
        desc("count"), "key"
    )
    keys_by_bucket_count = defaultdict(list)
    for value, count in skewed_df.take(num_partitions):
        keys_by_bucket_count[
            min(math.ceil(count / (max_rows * fraction)), num_partitions)
        ].append(value)
    return keys_by_bucket_count


def bloom_filter_rows(rows: DataFrame, keys_df: DataFrame, *columns: str) -> DataFrame:
    """Prefilter ``rows`` to those whose ``columns`` may be in ``keys_df``, without shuffling them.

    The keys are hashed into a Bloom filter that is always small enough to broadcast. The false
    positive rate grows with the number of keys.
    """
    num_words = max(1, get_max_broadcast_bytes(rows.sparkSession) // _BYTES_PER_WORD)
    word_index = pmod(shiftright(xxhash64(*columns), 6), lit(num_words)).alias("_word")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({', '.join(columns)}) & 63))")
    bitmap_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined_df = rows.withColumn("_word", word_index).join(broadcast(bitmap_df), "_word")
    return joined_df.where(col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small, unbalanced scan across all cores before expensive per-row work.

    Rows are counted per partition because Parquet row groups are never split, which can leave
    some partitions empty.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if num_partitions > 2 * cores:
        return rows
    if 2 * num_partitions > cores:
        counts_df = (
            rows.select(spark_partition_id().alias("split")).groupBy("split").count()
        )
        if counts_df.select(F.max("count") * cores <= 2 * F.sum("count")).first()[0]:
            return rows
    return rows.repartition(cores)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a few rows per segment, such as models or totals, to join to many rows.

    A plain shuffle join would send all rows of a segment to one task. The lookup is broadcast
    instead if its measured ``size`` in bytes allows it. Otherwise, skewed keys are salted.
    """

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Checkpoint ``table`` and measure its size in bytes."""
        table = checkpoint(table)
        size = table.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        return cls(table, size)

    @property
    def is_small(self) -> bool:
        return self.size < get_max_broadcast_bytes(self.table.sparkSession)

    def transform(self, transform_fn: Transform) -> Self:
        """Transform the table. ``size`` is not recomputed, so the table must not grow much."""
        return replace(self, table=transform_fn(self.table))

    def select(self, *columns: str | Column) -> Self:
        return replace(self, table=self.table.select(*columns))

    def where(self, condition: str | Column) -> Self:
        return replace(self, table=self.table.where(condition))

    def attach(
        self,
        rows: DataFrame,
        on: Sequence[str] = ("cluster_id",),
        how: str = "inner",
        nulls_match: bool = False,
        **salt_options: Any,
    ) -> DataFrame:
        """Join the lookup table to ``rows``. ``salt_options`` are passed to ``join_evenly``."""
        if not self.is_small:
            return join_evenly(
                rows, self.table, on, how, nulls_match=nulls_match, **salt_options
            )
        if nulls_match:
            return join_null_safe(rows, broadcast(self.table), on, how)
        return rows.join(broadcast(self.table), list(on), how)
