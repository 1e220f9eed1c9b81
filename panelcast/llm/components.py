"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, least, struct

from panelcast.operators.skew import join_evenly
from panelcast.session import get_max_group_rows, stage


def label_local_components(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return the nodes of an edge list and, for each, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return [nodes, nodes[parent]]


def build_spanning_stars(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to its root."""
    nodes, roots = label_local_components(left, right)
    return [nodes[nodes != roots], roots[nodes != roots]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` with a (``left``, ``right``) edge to another node.

    A component is labelled with one of its node ids. Each iteration contracts the graph by
    relabelling every node with the minimum of itself and its neighbours, until the edge count is
    small enough for a single task. The label mappings are then composed in reverse, from smallest
    to largest. Node ids should be hashes: random order makes the iteration count about logarithmic.
    """
    mappings = []
    edges_df = _materialize_canonical_edges(edges_df)
    while edges_df.count() > get_max_group_rows(edges_df.sparkSession):
        candidates = array(
            struct(col("left").alias("node"), col("right").alias("component")),
            struct(col("right").alias("node"), col("right").alias("component")),
        )
        min_label = F.min("component").alias("component")
        mapping_df = stage(
            edges_df.select(inline(candidates)).groupBy("node").agg(min_label)
        )
        mappings.append(mapping_df)
        edges_df = _materialize_canonical_edges(
            _renamed(edges_df, ["left", "right"], mapping_df)
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            endpoints = (
                column.to_numpy() for column in pa.concat_batches(edge_batches).columns
            )
            yield pa.record_batch(
                label_local_components(*endpoints), ["node", "component"]
            )

    components_df = edges_df.coalesce(1).mapInArrow(
        label_partition, "node long, component long"
    )
    for mapping_df in reversed(mappings):
        components_df = _renamed(mapping_df, ["component"], components_df)
    return stage(components_df)


def _materialize_canonical_edges(edges_df: DataFrame) -> DataFrame:
    """Materialize distinct edges, oriented from larger to smaller node, without self-loops."""
    endpoints = greatest("left", "right").alias("left"), least("left", "right").alias(
        "right"
    )
    return stage(
        edges_df.where(col("left") != col("right")).select(*endpoints).distinct()
    )


def _renamed(df: DataFrame, columns: list[str], mapping_df: DataFrame) -> DataFrame:
    """Replace node ids in ``columns`` with their component labels, keeping unmapped ids."""
    relabelled_df = df
    for column in columns:
        lookup_df = mapping_df.select(
            col("node").alias(column), col("component").alias("name")
        )
        joined_df = join_evenly(
            relabelled_df, lookup_df, [column], "left", keys_from=df
        )
        relabelled_df = joined_df.withColumn(column, coalesce("name", column)).select(
            df.columns
        )
    return relabelled_df
