"""Per-group matrix computations that never collect a whole group into one task.

Rows are packed within each partition into single-group blocks. Group-level context, such as the
group's model, is joined to the blocks rather than to every row. Each task pre-aggregates its blocks
into one small summary per group, and only the summaries are shuffled. This makes the computation
insensitive to skew in group sizes.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.operators.skew import Lookup
from panelcast.session import (
    cached,
    limit_python_batches,
    get_shuffle_partitions,
    stage,
)

# A task buffers about this many rows before packing them into blocks. Processing a block allocates
# several rows-by-inputs or rows-by-trees matrices, so large groups are split further.
_PACK_BUFFER_ROWS = 40_000
_BLOCK_ROWS = 10_000
_BLOCKS_PER_TASK = 8
# A task flushes its summaries once they exceed this much memory.
_SUMMARY_BYTES = 128 * 2**20
# A group's summaries are first merged in parallel salt buckets, one per this many shuffle partitions.
_PARTITIONS_PER_LANE = 32

MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
SummarizeFn = Callable[[pa.RecordBatch, dict], np.ndarray]
ComputeFn = Callable[[pa.RecordBatch, dict], Sequence[ArrayLike]]
# Converts a task's batches into blocks, yielding each block's rows and a dict of context columns.
_BlockReader = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, dict]]
]


def pack_blocks(
    df: DataFrame,
    keys: Sequence[str],
    buffer_rows: int = _PACK_BUFFER_ROWS,
    codec: str | None = None,
) -> DataFrame:
    """Pack rows with the same ``keys`` into a binary ``block`` holding the non-key columns."""
    limit_python_batches(df.sparkSession)
    keys = list(keys)
    schema = _build_output_schema(df, keys, "block binary")
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, key in _split_into_blocks(batches, keys, buffer_rows):
            yield from pa.table(
                [*key, [_serialize_block(block, codec)]], schema=arrow_schema
            ).to_batches()

    return df.mapInArrow(pack_partition, schema)


def cached_blocks(
    df: DataFrame, keys: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Pack rows into compressed blocks and cache them on executor disks for reuse across passes."""
    return cached(pack_blocks(df, keys, codec="zstd"), on_disk=True)


def join_lookup_to_blocks(
    lookup: Lookup,
    blocks: DataFrame,
    on: Sequence[str] = ("cluster_id",),
    how: str = "inner",
) -> DataFrame:
    """Join like ``Lookup.attach``, but with a skew threshold of only a few blocks per key.

    Uncached blocks are staged before probing for skew, so that they are packed only once.
    """
    if not (lookup.is_small or blocks.is_cached or blocks.isStreaming):
        blocks = stage(blocks)
    return lookup.attach(blocks, on, how, rows_per_share=_BLOCKS_PER_TASK)


def map_blocks(
    blocks: DataFrame,
    passthrough_cols: Sequence[str],
    compute: ComputeFn,
    added_schema: str | StructType,
) -> DataFrame:
    """Map each block to any number of rows, prefixed with the block's ``passthrough_cols``.

    ``compute`` takes the block's rows and context columns and returns the ``added_schema`` columns.
    """
    return _map(blocks, open_blocks, passthrough_cols, compute, added_schema)


def map_rows(
    df: DataFrame,
    keys: Sequence[str],
    compute: ComputeFn,
    added_schema: str | StructType,
) -> DataFrame:
    """Like ``map_blocks``, but groups unpacked rows into blocks by ``keys`` in the same step."""
    limit_python_batches(df.sparkSession)
    return _map(df, _make_block_reader(keys), [], compute, added_schema)


def _map(
    table: DataFrame,
    read_blocks: _BlockReader,
    passthrough_cols: Sequence[str],
    compute: ComputeFn,
    added_schema: str | StructType,
) -> DataFrame:
    schema = _build_output_schema(table, passthrough_cols, added_schema)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, context in read_blocks(batches):
            columns = compute(rows, context)
            scalars = [
                pa.scalar(context[name], arrow_schema.field(name).type)
                for name in passthrough_cols
            ]
            repeated = [pa.repeat(scalar, len(columns[0])) for scalar in scalars]
            yield pa.record_batch([*repeated, *columns], schema=arrow_schema)

    return table.mapInArrow(map_partition, schema)


def summarize_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    summarize: SummarizeFn,
    merge: MergeFn = np.add,
) -> DataFrame:
    """Reduce each task's blocks to a partial ``summary`` per group; see ``merge_summaries``."""
    return _summarize(blocks, open_blocks, keys, summarize, merge)


def summarize_rows(
    df: DataFrame, keys: Sequence[str], summarize: SummarizeFn, merge: MergeFn = np.add
) -> DataFrame:
    """Like ``summarize_blocks``, but for unpacked rows that are only needed for a single pass.

    Each Python step in a task runs in its own process, so one step builds and aggregates the blocks.
    """
    limit_python_batches(df.sparkSession)
    return _summarize(df, _make_block_reader(keys), keys, summarize, merge)


def _summarize(
    table: DataFrame,
    read_blocks: _BlockReader,
    keys: Sequence[str],
    summarize: SummarizeFn,
    merge: MergeFn,
) -> DataFrame:
    schema = _build_output_schema(table, keys, "summary binary")
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = {}
        for rows, context in read_blocks(batches):
            key = tuple(context[name] for name in keys)
            summary = summarize(rows, context)
            summaries[key] = (
                merge(summaries[key], summary) if key in summaries else summary
            )
            if len(summaries) * summary.nbytes > _SUMMARY_BYTES:
                yield _summaries_to_batch(summaries, arrow_schema)
                summaries = {}
        if summaries:
            yield _summaries_to_batch(summaries, arrow_schema)

    return table.mapInArrow(summarize_partition, schema)


def merge_summaries(
    partials: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[np.ndarray, dict], Iterable[dict]],
    added_schema: str,
    merge: MergeFn = np.add,
) -> DataFrame:
    """Incrementally merge each group's partial summaries and convert the total into result rows.

    ``finalize`` takes the total and the group keys, and yields values for ``added_schema``.
    """
    num_buckets = get_shuffle_partitions(partials.sparkSession) // _PARTITIONS_PER_LANE
    if num_buckets > 1:
        salted = partials.withColumn("_lane", spark_partition_id() % num_buckets)
        partials = _merge_groups(
            salted,
            [*keys, "_lane"],
            lambda total, _: [{"summary": encode_summary(total)}],
            "summary binary",
            merge,
        )
    return _merge_groups(partials, keys, finalize, added_schema, merge)


def encode_summary(summary: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, summary, allow_pickle=False)
    return buffer.getvalue()


def _merge_groups(
    partials: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[np.ndarray, dict], Iterable[dict]],
    added_schema: str,
    merge: MergeFn,
) -> DataFrame:
    schema = _build_output_schema(partials, keys, added_schema)
    arrow_schema = to_arrow_schema(schema)

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoded = (summary.as_py() for batch in batches for summary in batch["summary"])
        total = reduce(merge, (np.load(io.BytesIO(summary)) for summary in encoded))
        group_keys = {
            name: value.as_py() for name, value in zip(keys, key, strict=True)
        }
        yield pa.RecordBatch.from_pylist(
            [group_keys | row for row in finalize(total, group_keys)], arrow_schema
        )

    return (
        partials.select(*keys, "summary")
        .groupBy(*keys)
        .applyInArrow(merge_group, schema)
    )


def _build_output_schema(
    table: DataFrame, passthrough_cols: Sequence[str], added_schema: str | StructType
) -> StructType:
    fields = (
        StructType.fromDDL(added_schema)
        if isinstance(added_schema, str)
        else added_schema
    )
    return StructType(
        [*(table.schema[name] for name in passthrough_cols), *fields]
    ).toNullable()


def _make_block_reader(keys: Sequence[str]) -> _BlockReader:
    def read_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, dict]]:
        for block, key in _split_into_blocks(batches, list(keys), _PACK_BUFFER_ROWS):
            yield block, key.to_pylist()[0]

    return read_blocks


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], keys: list[str], buffer_rows: int
) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Group rows into blocks, yielding each block's non-key columns and one row of its ``keys``."""
    for batch in _coalesce_batches(batches, buffer_rows):
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", [np.arange(len(batch))]
        )
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "list")]
        )
        payload = batch.drop_columns(keys)
        for group_idx, row_indices in enumerate(groups["_row_list"]):
            key = groups.select(keys).slice(group_idx, 1)
            for start in range(0, len(row_indices), _BLOCK_ROWS):
                yield payload.take(row_indices.values.slice(start, _BLOCK_ROWS)), key


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate Spark's Arrow batches into batches of about ``target_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_block(block: pa.RecordBatch, codec: str | None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def open_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, dict]]:
    """Deserialize each block, yielding its rows and a dict of its context columns."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        contexts = batch.drop_columns("block").to_pylist()
        for block, context in zip(batch["block"], contexts, strict=True):
            yield pa.ipc.open_stream(
                block.as_buffer(), options=options
            ).read_next_batch(), context


def _summaries_to_batch(
    summaries: dict[tuple, np.ndarray], schema: pa.Schema
) -> pa.RecordBatch:
    key_columns = map(list, zip(*summaries, strict=True))
    return pa.record_batch(
        [*key_columns, list(map(encode_summary, summaries.values()))], schema=schema
    )
