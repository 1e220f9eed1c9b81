"""Mix potentially overlapping data sources according to target weights.

Documents that belong to the same set of sources share a membership *pattern*. A min-cost flow over
the per-pattern word counts allocates each pattern's words to its sources. A pattern's documents are
then put in a seeded random order, repeated for each pass, and each source gets a contiguous range.

Sources compete only through shared documents, so the flow network splits into connected components
(the ``family`` column), each of which is solved independently within a task.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.components import connected_components
from panelcast.llm.flow import solve_min_cost_flow
from panelcast.llm.quotas import Weights, allocate_quotas, with_weights
from panelcast.llm.texts import compact_partitions, map_texts, text_hash, word_counts
from panelcast.operators.ordering import join_null_safe, with_prefix_sum
from panelcast.operators.skew import Lookup, join_evenly
from panelcast.session import stage

# Words allocated from a pattern to each of its sources, and the end offset of each source's range.
_FLOW_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "sources": pa.list_(pa.string()),
        "amounts": pa.list_(pa.int64()),
        "ends": pa.list_(pa.int64()),
    }
)
_PATTERNS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Mixture:
    """The sampled documents and per-source quotas of a data mixture.

    ``quotas`` has one row per ``source``, with its ``source_size``, ``target`` and ``routed`` word
    counts. ``documents`` has one row per input row: ``doc_id``, ``text_hash``, ``sources``,
    ``size``, the number of sampled ``copies``, and the source that each copy is ``charged_to``.
    """

    documents: DataFrame
    quotas: DataFrame


def mix_sources(
    docs: DataFrame,
    sources: Column,
    weights: Weights,
    total_share: float = 1.0,
    max_passes: float = 2,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> Mixture:
    """Sample whole documents, splitting ``total_share`` of all words across sources by weight.

    ``sources`` is an array column of each row's source names. Null is a valid source and is the
    default for rows that list none. ``weights`` is either a mapping from name to weight (0 if
    missing) or a sequence that is cycled over the names, in code point order with null last.

    Each document is sampled at most ``ceil(max_passes)`` times. Targets that would need more are
    capped, and the excess is redistributed by weight. If overlapping sources still compete for the
    same words, ``routed`` falls below the target. The words sampled from a pattern for a source are
    within one document of the routed amount. Null and empty texts have size 0 and are never
    sampled, duplicate rows count as separate documents, and other columns are ignored. The result
    is deterministic for a given seed.

    The total number of sources and patterns is unbounded. However, each connected component is
    solved in a single task, so the job fails if one has more than ``max_patterns`` patterns.
    """
    source_names = array_sort(array_distinct(sources.cast("array<string>")))
    pattern = (
        when(F.size(source_names) > 0, to_json(source_names))
        .otherwise("[null]")
        .alias("pattern")
    )
    passthrough_cols = ["doc_id", text_hash(), pattern]
    doc_sizes = stage(
        compact_partitions(
            map_texts(
                docs, lambda texts: [word_counts(texts)], "size long", passthrough_cols
            )
        )
    )

    pattern_sizes = stage(doc_sizes.groupBy("pattern").agg(F.sum("size").alias("size")))
    pattern_sources = from_json("pattern", "array<string>")
    edges = pattern_sizes.select(
        "*", pattern_sources[0].alias("first"), explode(pattern_sources).alias("source")
    )
    source_sizes = edges.groupBy("source").agg(F.sum("size").alias("source_size"))
    word_budget = total_share * (pattern_sizes.select(F.sum("size")).first()[0] or 0)
    targets = allocate_quotas(
        with_weights(source_sizes, weights),
        word_budget,
        max_passes * col("source_size"),
    )

    flows = Lookup.of(_compute_flows(edges, targets, max_passes, max_patterns))
    allocations = flows.table.select(inline(arrays_zip("sources", "amounts"))).toDF(
        "source", "words"
    )
    routed = allocations.groupBy("source").agg(F.sum("words").alias("routed"))
    quotas = join_null_safe(targets.drop("weight"), routed, ["source"])
    return Mixture(
        _assign_documents_to_sources(doc_sizes, flows, ceil(max_passes), seed), quotas
    )


def _compute_flows(
    edges: DataFrame, targets: DataFrame, max_passes: float, max_patterns: int
) -> DataFrame:
    """Solve the min-cost flow over the pattern-to-source ``edges`` of each connected component."""

    def solve_component(component_edges: Iterable[dict]) -> Iterator[tuple]:
        pattern_sizes, quotas = {}, {}
        for edge in component_edges:
            pattern_sizes[edge["pattern"]], quotas[edge["source"]] = edge[
                "size"
            ], round(edge["target"])
            if len(pattern_sizes) > max_patterns:
                raise ValueError(
                    f"sources overlap in more than {max_patterns} combinations"
                )
        sizes_by_sources = {
            tuple(json.loads(pattern)): size for pattern, size in pattern_sizes.items()
        }
        for pattern, flow in zip(
            pattern_sizes,
            solve_min_cost_flow(sizes_by_sources, quotas, max_passes).values(),
        ):
            yield pattern, list(flow), list(flow.values()), list(
                accumulate(flow.values())
            )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_edges = (edge for batch in batches for edge in batch.to_pylist())
        edges_by_component = groupby(sorted_edges, itemgetter("family"))
        flow_rows = (
            row
            for _, component_edges in edges_by_component
            for row in solve_component(component_edges)
        )
        for batch_rows in batched(flow_rows, _PATTERNS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=_FLOW_SCHEMA
            )

    # Hash collisions are harmless: the colliding sources are just solved in the same task.
    node = xxhash64("source")
    source_edges = edges.select(xxhash64("first").alias("left"), node.alias("right"))
    source_components = (
        targets.withColumn("node", node)
        .join(connected_components(source_edges), "node", "left")
        .select("source", "target", coalesce("component", "node").alias("family"))
    )
    return (
        join_evenly(
            edges.drop("first"), source_components, ["source"], nulls_match=True
        )
        .repartition("family")
        .sortWithinPartitions("family", "pattern")
        .mapInArrow(solve_partition, from_arrow_schema(_FLOW_SCHEMA))
    )


def _assign_documents_to_sources(
    doc_sizes: DataFrame, flows: Lookup, num_passes: int, seed: int
) -> DataFrame:
    """On each pass, assign a document to the source whose range contains its midpoint."""
    with_sort_keys = doc_sizes.withColumns(
        {
            "draw": xxhash64(lit(seed), "doc_id", "text_hash"),
            "repeat": monotonically_increasing_id(),
        }
    )
    with_offsets = with_prefix_sum(
        with_sort_keys, ["pattern"], ["draw", "repeat"], "size"
    )
    midpoints = transform(
        sequence(lit(0), lit(num_passes - 1)),
        lambda pass_idx: pass_idx * col("group_total")
        + col("total_before")
        + expr("size div 2"),
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < array_max("ends")) & (col("size") > 0)
    )
    charged_to = transform(
        sampled_midpoints,
        lambda midpoint: get(
            "sources", F.size(F.filter("ends", lambda end: end <= midpoint))
        ),
    )
    return flows.attach(with_offsets, ["pattern"], keys_from=doc_sizes).select(
        "doc_id",
        "text_hash",
        "sources",
        "size",
        F.size(sampled_midpoints).alias("copies"),
        charged_to.alias("charged_to"),
    )
