"""Approximate maximum inner product search (MIPS) using multi-index hashing of binary codes.

The index is split into shards of bounded size. Codes capture only direction, so each shard holds
vectors of similar norm. Each pair of query block and shard is processed in one task, which
retrieves the codes within a Hamming radius and reranks them using the original vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from panelcast.llm.arrays import matrix_to_lists, lists_to_matrix
from panelcast.llm.binary_codes import Coder, MultiIndexHashTables
from panelcast.llm.labelled import sample_by_lowest_hash
from panelcast.session import get_shuffle_partitions, stage

# Doubles span about 2,100 powers of two, which bounds the number of norm bands.
_BANDS_PER_DOUBLING = 4
_MIN_BLOCK_SIZE = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index for approximate maximum inner product search.

    ``rows`` has the ``shard``, ``vec_id``, ``embedding`` and ``code`` of every indexed vector.
    A row is excluded, as a candidate or as a query, if its ``vec_id`` is null, or if its embedding
    is null, is all zeros, contains a null or non-finite value, or does not have the most common
    dimension. Duplicate rows are separate candidates. Other columns are ignored.
    """

    rows: DataFrame
    coder: Coder
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        substrings: int = 16,
        substring_bits: int = 12,
        shard_rows: int = 16_384,
        max_training_rows: int = 4096,
        seed: int = 0,
    ) -> "VectorIndex":
        """Fit the coder on at most ``max_training_rows`` vectors, then index all valid vectors."""
        valid_vectors = _filter_valid_vectors(vectors)
        dimensions = (
            valid_vectors.select(mode(F.size("embedding"), True)).first()[0] or 1
        )
        valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)
        sample_hash = xxhash64(lit(seed), "vec_id", "embedding")
        sampled = sample_by_lowest_hash(
            valid_vectors, sample_hash, max_training_rows
        ).orderBy(sample_hash)
        training_vectors = sampled.limit(max_training_rows).toArrow()["embedding"]
        coder = Coder.fit(
            lists_to_matrix(training_vectors, dimensions),
            substrings,
            substring_bits,
            seed,
        )

        encoded = stage(_encode(valid_vectors, coder))
        shard_offsets = {}
        shard_counts = {}
        num_shards = 0
        for band, size in sorted(encoded.groupBy("band").count().collect()):
            shard_offsets[band], shard_counts[band] = num_shards, ceil(
                size / shard_rows
            )
            num_shards += shard_counts[band]
        shard = _lookup_by_band(shard_offsets) + pmod(
            xxhash64("row"), _lookup_by_band(shard_counts)
        )
        return cls(
            encoded.select(shard.alias("shard"), "vec_id", "embedding", "code"),
            coder,
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        margin_bits: int = 14,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the
        double-precision inner product, with ties broken by ascending vec_id. A query never matches
        its own vec_id, and queries are deduplicated by id, keeping the smallest embedding in array
        order. In each shard, the search radius extends ``margin_bits`` beyond the ``k`` nearest
        codes, and every code within it is reranked. A wider margin improves recall but is slower.
        """
        coder = self.coder
        distinct_queries = (
            _filter_valid_vectors(queries)
            .where(F.size("embedding") == coder.dimensions)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        encoded = stage(
            _encode(distinct_queries, coder).select("vec_id", "embedding", "code")
        )
        # The index is replicated for every block, so only shrink blocks to keep all tasks busy.
        num_queries = encoded.count()
        tasks_per_shard = get_shuffle_partitions(encoded.sparkSession) // max(
            self.shards, 1
        )
        num_blocks = max(
            1,
            ceil(num_queries / block_rows),
            min(tasks_per_shard, num_queries // _MIN_BLOCK_SIZE),
        )

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(query_block) or not len(shard):
                return _RESULT_SCHEMA.empty_table()
            return pa.table(
                pa.concat_batches(
                    _search_shard(query_block, shard, coder, k, margin_bits)
                )
            )

        query_rows = encoded.withColumn("block", pmod(xxhash64("vec_id"), num_blocks))
        query_rows = query_rows.withColumn("shard", _explode_range(self.shards))
        index_rows = self.rows.withColumn("block", _explode_range(num_blocks))
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            query_rows.groupBy("shard", "block")
            .cogroup(index_rows.groupBy("shard", "block"))
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


def _lookup_by_band(values: dict[int, int]) -> Column:
    entries = ", ".join(
        f"{band}, {value}L" for band, value in (values or {0: 1}).items()
    )
    return expr(f"map({entries})[band]")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(max(count - 1, 0))))


def _encode(vectors: DataFrame, coder: Coder) -> DataFrame:
    """Add each vector's binary ``code``, its norm ``band``, and a unique ``row`` id."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = lists_to_matrix(batch["embedding"], coder.dimensions).astype(
                np.float64
            )
            max_abs = np.abs(matrix).max(axis=1)
            log2_norms = np.log2(max_abs) + np.log2(
                np.linalg.norm(matrix.T / max_abs, axis=0)
            )
            band = np.rint(_BANDS_PER_DOUBLING * log2_norms).astype(np.int32)
            encoded = batch.append_column("code", matrix_to_lists(coder.encode(matrix)))
            yield encoded.append_column("band", pa.array(band))

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {embedding_type}, code array<short>, band int"
    return vectors.mapInArrow(encode_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, coder: Coder, k: int, margin_bits: int
) -> Iterator[pa.RecordBatch]:
    vec_ids = shard["vec_id"].to_numpy()
    vectors = lists_to_matrix(shard["embedding"], coder.dimensions)
    hash_tables = MultiIndexHashTables(
        lists_to_matrix(shard["code"], coder.substrings), coder.substring_bits
    )
    for query_id, query_vector, query_code in zip(
        query_block["vec_id"].to_numpy(),
        lists_to_matrix(query_block["embedding"], coder.dimensions).astype(np.float64),
        lists_to_matrix(query_block["code"], coder.substrings),
    ):
        candidates = hash_tables.around(
            query_code, k + np.count_nonzero(vec_ids == query_id), margin_bits
        )
        candidates = candidates[vec_ids[candidates] != query_id]
        # Unlike a matrix product, this gives equal vectors equal scores regardless of row position.
        scores = (vectors[candidates] * query_vector).sum(axis=1)
        top_k = np.lexsort((vec_ids[candidates], -scores))[:k]
        columns = [
            np.full(len(top_k), query_id),
            vec_ids[candidates[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(columns, schema=_RESULT_SCHEMA)
