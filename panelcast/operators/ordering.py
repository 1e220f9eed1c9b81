"""Order-dependent operations that scale to groups of any size.

A window sorts each of its partitions in a single task. These operators range-partition the data
first, so that even a heavily skewed group is distributed across all tasks.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from panelcast.session import checkpoint, get_max_group_rows, stage

# ``monotonically_increasing_id`` stores the partition ID above this many bits of row number.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[str], keep_order: bool = False
) -> DataFrame:
    """Add ``position``, a zero-based global row index ordered by ``order_by``, which must be unique.

    Range boundaries come from a random sample, so the sorted rows are materialized before they are
    counted; a recomputed partition could otherwise disagree with the counts. With ``keep_order``
    they are checkpointed, which is slower to read but preserves partition order.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialize = checkpoint if keep_order else stage
    indexed_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    # Collects one count per shuffle partition, regardless of table size.
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return indexed_df.withColumn(
        "position", partition_offset + col("_id") % 2**_ROW_BITS
    ).drop("_id")


def split_into_overlapping_chunks(
    df: DataFrame, order_by: Sequence[str], overlap: int
) -> DataFrame:
    """Split ordered rows into numbered chunks of bounded size that can be processed independently.

    Adds ``chunk`` and ``is_overlap``. Each chunk also includes copies of the preceding ``overlap``
    rows, flagged ``is_overlap``, so that windows within the chunk can look back that far.
    """
    chunk_size = max(get_max_group_rows(df.sparkSession), overlap)
    primary_chunk = expr(f"position div {chunk_size}")
    last_chunk = expr(f"(position + {overlap}) div {chunk_size}")
    return (
        with_position(df, order_by)
        .withColumn("chunk", explode(sequence(primary_chunk, last_chunk)))
        .withColumn("is_overlap", col("chunk") != primary_chunk)
        .drop("position")
    )


def with_cross_chunk_aggregates(
    df: DataFrame, group_by: Sequence[str], agg_fn: Callable[[str], Column], column: str
) -> DataFrame:
    """Add the sum, minimum or maximum of ``column`` across the chunks of each row's group.

    ``carry_in`` covers the preceding chunks and ``overall`` covers all chunks.
    """
    join_keys = [*group_by, "chunk"]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_chunk_df = df.groupBy(*join_keys).agg(agg_fn(column).alias("own"))
    cross_chunk_df = per_chunk_df.select(
        *join_keys,
        agg_fn("own").over(preceding_window).alias("carry_in"),
        agg_fn("own").over(group_window).alias("overall"),
    )
    return join_null_safe(df, cross_chunk_df, join_keys)


def with_prefix_sum(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight_column: str
) -> DataFrame:
    """Add the exclusive prefix sum and the total of ``weight_column`` within each group.

    The new columns are ``total_before`` and ``group_total``. ``order_by`` must be unique within a
    group. Using the count of each distinct value as its weight gives exact ranks and quantiles.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    chunks_df = stage(partitioned_df.withColumn("chunk", spark_partition_id()))
    running_window = (
        Window.partitionBy(*group_by, "chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = (
        coalesce("carry_in", lit(0))
        + F.sum(weight_column).over(running_window)
        - col(weight_column)
    )
    return (
        with_cross_chunk_aggregates(chunks_df, group_by, F.sum, weight_column)
        .withColumns({"total_before": prefix_sum, "group_total": col("overall")})
        .drop("chunk", "carry_in", "overall")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null join keys match each other."""
    renames = {column: f"_right_{column}" for column in on}
    predicates = [
        col(column).eqNullSafe(col(renamed)) for column, renamed in renames.items()
    ]
    condition = reduce(lambda acc, predicate: acc & predicate, predicates)
    return left.join(right.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )
