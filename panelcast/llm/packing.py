"""Pack documents into fixed-length training sequences, splitting only those that exceed the length.

Uses best-fit decreasing bin packing over the whole corpus (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Spark sorts and numbers the pieces (document chunks) by length, and each
task looks up their placement in a plan built from the length histogram.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    flatten,
    inline,
    monotonically_increasing_id,
    struct,
)

from panelcast.llm.arrays import list_array, sizes_to_offsets, concat_ranges
from panelcast.llm.best_fit import PackingPlan
from panelcast.llm.encoding import TextEncoder
from panelcast.llm.texts import compact_partitions, map_texts
from panelcast.operators.ordering import with_position
from panelcast.session import stage


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, the ``start`` and ``length`` in tokens,
    and ``ids_crc32``, a checksum of the token ids as little-endian 32-bit integers. If ``with_ids``
    is set, the token ``ids`` are also included. Null and empty texts produce only ``end_id``,
    duplicate rows are preserved, and other columns are ignored.
    """

    def chunk_texts(texts: pa.Array) -> list[pa.Array]:
        encoded = encoder.encode(texts)
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
        ).astype("<u4")
        piece_counts = token_counts // capacity + 1
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            np.repeat(token_counts + 1, piece_counts) - piece_idx * capacity, capacity
        )
        offsets = sizes_to_offsets(piece_lengths).tolist()
        columns = {
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids_crc32": [
                zlib.crc32(token_ids[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
        }
        if with_ids:
            columns["ids"] = list_array(piece_lengths, token_ids.astype(np.int32))
        return [list_array(piece_counts, pa.record_batch(columns).to_struct_array())]

    fields = "piece: int, start: long, length: long, ids_crc32: long"
    fields += ", ids: array<int>" if with_ids else ""
    pieces = map_texts(docs, chunk_texts, f"pieces array<struct<{fields}>>")
    return pieces.select("doc_id", inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_chunk``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are placed in
    doc_id order, so the result does not depend on how the input is partitioned. Duplicate pieces
    are packed separately, and empty input produces no sequences.
    """
    pieces = stage(pieces if "ids" in pieces.columns else compact_partitions(pieces))
    length_counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not length_counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plan = PackingPlan.of(length_counts, capacity)
    columns = pieces.columns

    def assign_to_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placements = plan.place(batch["position"].to_numpy())
            input_arrays = batch.select(columns).columns
            yield pa.record_batch(
                [*input_arrays, *placements], [*columns, "sequence_id", "offset"]
            )

    with_sort_keys = pieces.withColumns(
        {"slack": capacity - col("length"), "repeat": monotonically_increasing_id()}
    )
    numbered = with_position(
        with_sort_keys, ["slack", "doc_id", "piece", "ids_crc32", "repeat"]
    )
    return numbered.mapInArrow(
        assign_to_sequences, f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, the token ``ids``, and the ``doc_ids`` and ``offsets`` of the pieces.
    ``packed`` must have been chunked with ``with_ids=True``. The size of each aggregation group is
    bounded by the sequence capacity.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
