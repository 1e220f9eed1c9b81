"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within Hamming distance ``r`` differ by at most ``r // 2`` bits in one of their
halves. Each fingerprint is indexed in one hash table per half, probes a small Hamming ball around
each half, and is compared in full with the entries found. A *cell* is one bucket of one table.
Oversized cells are split recursively on their free (unkeyed) bits, so every cell fits in a task.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from panelcast.llm.arrays import concat_ranges, slice_by_size
from panelcast.llm.components import connected_components, build_spanning_stars
from panelcast.llm.texts import (
    compact_partitions,
    map_texts,
    shingle_hashes,
    text_hash,
    to_utf8_bytes,
)
from panelcast.operators.skew import Lookup, join_evenly
from panelcast.session import stage

# The last width leaves eight bits free, so its cells hold at most 256 fingerprints.
_SEGMENT_WIDTHS = (32, 16, 8)
_COMPARISONS_PER_BATCH = 2**20
_HASHES_PER_BATCH = 2**16 - 1
_MAX_PENDING_EDGES = 2**20


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the bitwise strict majority of the text's shingle hashes as a signed 64-bit integer."""
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_entries: int = 2048,
) -> DataFrame:
    """Group near-duplicate documents and mark a canonical document in each group.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` for every row.
    Rows are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest doc_id in the connected component, or null if all are null.
    ``kept`` marks that document and any exact duplicates of its row, with ties between texts
    broken by ``text_hash``.

    Null and empty texts have fingerprint zero and are matched like any other. Texts are not
    truncated, and other columns are ignored. ``max_cell_entries`` only affects how the search is
    partitioned, not the result.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in to_utf8_bytes(texts)]]

    doc_fingerprints = stage(
        compact_partitions(
            map_texts(
                docs, compute_fingerprints, "fingerprint long", ["doc_id", text_hash()]
            )
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = build_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, max_cell_entries
    )
    nodes = distinct_fingerprints.withColumn("node", xxhash64("fingerprint"))
    with_components = stage(
        nodes.join(connected_components(edges), "node").drop("node")
    )
    canonical_docs = stage(
        with_components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    with_canonical = join_evenly(
        with_components.drop("first"), canonical_docs, ["component"]
    )
    canonical_key = coalesce("leader", "first").alias("first")
    canonical_by_fingerprint = stage(
        distinct_fingerprints.join(with_canonical, "fingerprint", "left").select(
            "fingerprint", canonical_key
        )
    )
    return join_evenly(
        doc_fingerprints, canonical_by_fingerprint, ["fingerprint"]
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("kept"),
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, max_cell_entries: int
) -> DataFrame:
    """Build an edge list with the same connected components as the full near-duplicate graph.

    ``left`` and ``right`` are XXH64 hashes of fingerprints; XXH64 is one-to-one on 64-bit inputs.
    Each task emits a spanning forest of the pairs it verifies instead of every pair.
    """
    zero = lit(0).cast("long")
    probes = distinct_fingerprints.select(
        "fingerprint", zero.alias("flips"), lit(0).alias("free_from")
    )
    small_cell_probes = []
    for width in _SEGMENT_WIDTHS:
        probes = _expand_probes(probes, width, max_distance)
        if width == _SEGMENT_WIDTHS[-1]:
            break
        entry_counts = probes.where("flips = 0").groupBy("cell").count()
        oversized_cells = Lookup.of(
            entry_counts.where(col("count") > max_cell_entries).select("cell")
        )
        if not oversized_cells.size:
            break
        small_cell_probes.append(oversized_cells.attach(probes, ["cell"], "left_anti"))
        probes = stage(oversized_cells.attach(probes, ["cell"], "left_semi"))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_edges, num_pending = [], 0
        for pairs in _find_close_pairs(batches, max_distance):
            pending_edges.append(pairs)
            num_pending += pairs.shape[1]
            if num_pending > _MAX_PENDING_EDGES:
                yield pa.record_batch(
                    build_spanning_stars(*np.hstack(pending_edges)), ["left", "right"]
                )
                pending_edges, num_pending = [], 0
        if num_pending:
            yield pa.record_batch(
                build_spanning_stars(*np.hstack(pending_edges)), ["left", "right"]
            )

    return (
        reduce(DataFrame.unionByName, [*small_cell_probes, probes])
        .select("cell", "fingerprint", (col("flips") == 0).alias("is_entry"))
        .repartition("cell")
        .sortWithinPartitions("cell", desc("is_entry"))
        .withColumn("node", xxhash64("fingerprint"))
        .mapInArrow(verify_candidates, "left long, right long")
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Split the free bits in half and expand each probe over the Hamming ball around each half.

    The free bits are the ``2 * width`` bits starting at ``free_from``, and ``flips`` is the mask of
    bits where the probed key differs from the fingerprint. A pair only needs to be found in one
    direction, so only the fingerprint with a 1 in the first flipped bit probes for the other.
    """
    flip_masks = [
        f"named_struct('mask', {sum(1 << bit for bit in bits)}L, 'lead', {max(bits, default=0)})"
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    expanded = (
        probes.select("fingerprint", "flips", "free_from")
        .withColumn("half", explode(array(lit(0), lit(width))))
        .select("*", inline(expr(f"array({', '.join(flip_masks)})")))
        .where(f"2 * bit_count(mask) + bit_count(flips) <= {max_distance}")
        .where(
            "mask = 0 OR flips != 0 OR bit_get(fingerprint, free_from + half + lead) = 1"
        )
        .selectExpr(
            "fingerprint",
            "flips | shiftleft(mask, free_from + half) AS flips",
            f"free_from + {width} - half AS free_from",
        )
    )
    free_mask = f"shiftleft({2**width - 1}L, free_from)"
    return expanded.withColumn(
        "cell", expr(f"xxhash64({free_mask}, (fingerprint ^ flips) | {free_mask})")
    )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each probe with its cell's entries and yield the node pairs within ``max_distance``.

    The input must be sorted by cell, with each cell's entries first.
    """
    entries = np.empty((3, 0), np.int64)
    for batch in batches:
        probes = np.stack(
            [batch[name].to_numpy() for name in ("cell", "fingerprint", "node")]
        )
        is_entry = batch["is_entry"].to_numpy(zero_copy_only=False)
        entries = np.hstack(
            [entries[:, entries[0] == probes[0, 0]], probes[:, is_entry]]
        )
        starts = np.searchsorted(entries[0], probes[0])
        ends = np.searchsorted(entries[0], probes[0], "right")
        # Compare each entry only with the entries before it.
        ends[is_entry] = np.arange(entries.shape[1] - is_entry.sum(), entries.shape[1])
        candidate_counts = ends - starts
        for chunk in slice_by_size(candidate_counts, _COMPARISONS_PER_BATCH):
            entry_idx = concat_ranges(starts[chunk], candidate_counts[chunk])
            probe_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), candidate_counts[chunk]
            )
            differing_bits = (probes[1, probe_idx] ^ entries[1, entry_idx]).view(
                np.uint64
            )
            is_close = np.bitwise_count(differing_bits) <= max_distance
            yield np.stack(
                [probes[2, probe_idx[is_close]], entries[2, entry_idx[is_close]]]
            )
