"""Exact deduplication using a text index that supports inserts and deletes.

A text's *content* is its UTF-8 bytes with whitespace removed, and its *digest* is the SHA-256 of
the content. Entries are partitioned by digest into buckets of bounded size, each with a cuckoo
filter. A filter miss proves that a text is new. A hit is verified against the stored content.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.cuckoo import CuckooFilter
from panelcast.llm.texts import (
    WHITE_SPACE,
    compact_partitions,
    map_texts,
    text_hash,
    prepare_text_rows,
    slice_text_batches,
    to_utf8_bytes,
)
from panelcast.operators.skew import Lookup, join_evenly
from panelcast.session import create_local_table, get_shuffle_partitions, stage

BUCKET_BYTES = 8 * 2**20
# Approximate overhead per entry, excluding its content.
_ENTRY_BYTES = 300

# Row roles, in the order they are applied within a bucket.
_FILTER, _STORED, _DELETE, _INSERT = range(4)
_ROW_SCHEMA = pa.schema(
    {
        "role": pa.int32(),
        "bucket": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "keep_length": pa.int64(),
        "group_size": pa.int64(),
    }
)


class Entry(NamedTuple):
    """A duplicate group: its size, and the id and code point length of the document to keep."""

    digest: bytes
    content: bytes
    keep_id: int | None
    keep_length: int
    group_size: int

    def merge(self, other: "Entry") -> "Entry":
        best = min(
            self, other, key=lambda e: (-e.keep_length, e.keep_id is None, e.keep_id)
        )
        return best._replace(group_size=self.group_size + other.group_size)


class DedupBucket:
    def __init__(self):
        self.filter = CuckooFilter.holding([])
        self.entries: dict[bytes, Entry] = {}
        self.inserted_bytes = 0

    def insert(self, entry: Entry) -> None:
        if existing := self._verified(entry):
            self.entries[entry.digest] = existing.merge(entry)
            return
        self.entries[entry.digest] = entry
        self.inserted_bytes += len(entry.content) + _ENTRY_BYTES
        if not self.filter.add(entry.digest):
            self.filter = CuckooFilter.holding(self.entries, 2 * self.filter.nests)

    def delete(self, entry: Entry) -> None:
        if self._verified(entry):
            self.filter.remove(entry.digest)
            del self.entries[entry.digest]

    def _verified(self, entry: Entry) -> Entry | None:
        existing = (
            self.entries.get(entry.digest) if entry.digest in self.filter else None
        )
        if existing and existing.content != entry.content:
            raise ValueError(f"different texts share the digest {entry.digest.hex()}")
        return existing


@dataclass(frozen=True)
class TextIndex:
    """A deduplication index whose ``rows`` hold a filter per bucket and an entry per content.

    Updates are lazy and return a new index; ``save`` materializes them. ``buckets`` is fixed, so
    size it for the largest expected corpus, at about ``BUCKET_BYTES`` per bucket. Filters resize
    automatically.
    """

    rows: DataFrame
    buckets: int

    @classmethod
    def empty(cls, spark: SparkSession, num_buckets: int) -> "TextIndex":
        return cls(spark.createDataFrame(_ROW_SCHEMA.empty_table()), num_buckets)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextIndex":
        index_df = spark.read.schema(from_arrow_schema(_ROW_SCHEMA)).parquet(
            f"{path}/rows"
        )
        return cls(index_df, spark.read.parquet(f"{path}/layout").first().buckets)

    def save(self, path: str) -> "TextIndex":
        """Write the index to a new directory and return the reloaded index."""
        spark = self.rows.sparkSession
        self.rows.write.partitionBy("role").parquet(f"{path}/rows")
        create_local_table(spark, [(self.buckets,)], "buckets long").write.parquet(
            f"{path}/layout"
        )
        return self.load(spark, path)

    @property
    def entries(self) -> DataFrame:
        return self.rows.where(col("role") == _STORED).select(*Entry._fields)

    def insert(self, docs_df: DataFrame) -> "TextIndex":
        """Upsert each row of ``docs_df``, incrementing the group size for its content."""
        return self._changed(docs_df, _INSERT)

    def delete(self, docs_df: DataFrame) -> "TextIndex":
        """Delete the entire duplicate groups matching ``docs_df``, ignoring unmatched contents."""
        return self._changed(docs_df, _DELETE)

    def look_up(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``is_known`` and the matching entry's ``keep_id`` for every row.

        Only rows that hit a cuckoo filter are compared with stored contents.
        """
        num_buckets = self.buckets

        def compute_lookup_keys(texts: pa.Array) -> list[list]:
            contents, digests = _normalize_and_hash(texts)
            return [
                [_get_bucket_id(digest, num_buckets) for digest in digests],
                digests,
                contents,
            ]

        def probe_filter(queries: pa.Table, filters: pa.Table) -> pa.Table:
            cuckoo_filter = (
                CuckooFilter.from_bytes(filters["content"][0].as_py())
                if len(filters)
                else ()
            )
            hits = [digest in cuckoo_filter for digest in queries["digest"].to_pylist()]
            return queries.filter(pa.array(hits, pa.bool_())).select(["digest"])

        queries_df = stage(
            map_texts(
                docs_df, compute_lookup_keys, "bucket long, digest binary, asked binary"
            )
        )
        filters_df = self.rows.where(col("role") == _FILTER).select("bucket", "content")
        grouped_digests = (
            queries_df.select("bucket", "digest").distinct().groupBy("bucket")
        )
        hits_df = grouped_digests.cogroup(filters_df.groupBy("bucket")).applyInArrow(
            probe_filter, "digest binary"
        )
        hits = Lookup.of(hits_df)
        candidates_df, stored_df = (
            hits.attach(df, ["digest"], "left_semi")
            for df in (queries_df, self.entries)
        )
        compared_df = join_evenly(
            candidates_df, stored_df, ["digest"], "left"
        ).selectExpr(
            "doc_id",
            "asked <=> content AS is_known",
            "IF(asked = content, keep_id, NULL) keep_id",
        )
        misses_df = hits.attach(
            queries_df.select("doc_id", "digest"), ["digest"], "left_anti"
        )
        return compared_df.union(misses_df.selectExpr("doc_id", "false", "NULL"))

    def _changed(self, docs_df: DataFrame, role: int) -> "TextIndex":
        num_buckets = self.buckets
        schema = from_arrow_schema(_ROW_SCHEMA)

        def merge_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in filter(None, _deduplicate_locally(batches)):
                yield _to_record_batch(
                    [
                        (role, _get_bucket_id(entry.digest, num_buckets), *entry)
                        for entry in entries
                    ]
                )

        changes_df = prepare_text_rows(docs_df, "doc_id").mapInArrow(
            merge_duplicates, schema
        )
        combined_df = changes_df.unionByName(self.rows).repartition("bucket")
        updated_df = combined_df.sortWithinPartitions("bucket", "role").mapInArrow(
            _apply_bucket_changes, schema
        )
        return TextIndex(updated_df, num_buckets)


def find_exact_duplicate_groups(docs_df: DataFrame) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns ``doc_id``, ``text_hash``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` per row.

    Texts are compared with whitespace removed, so null, empty and blank texts form one group.
    Exactly one row per group is kept, even if rows are repeated: the one with the most code points,
    breaking ties by smallest doc_id (nulls last). Texts are read in full, and other columns are
    ignored. Duplicates are merged map-side, so a large group shuffles its content once per task.
    """
    spark = docs_df.sparkSession

    def compute_metadata(texts: pa.Array) -> list:
        return [
            _normalize_and_hash(texts)[1],
            pc.utf8_length(texts),
            pc.binary_length(texts),
        ]

    metadata_schema = "digest binary, length long, bytes long"
    metadata_df = compact_partitions(
        map_texts(
            docs_df, compute_metadata, metadata_schema, carry=["doc_id", text_hash()]
        )
    )
    metadata_df = stage(metadata_df.withColumn("row", monotonically_increasing_id()))
    num_rows, total_bytes = metadata_df.select(count("*"), F.sum("bytes")).first()
    min_buckets = ceil(((total_bytes or 0) + num_rows * _ENTRY_BYTES) / BUCKET_BYTES)
    index = TextIndex.empty(
        spark, max(min_buckets, 16 * get_shuffle_partitions(spark))
    ).insert(docs_df)

    # Break ties between rows with the same content, id and length by text hash, then row id.
    tiebreaker = struct("text_hash", "row")
    first_rows_df = metadata_df.groupBy(_build_keep_candidate("doc_id", "length")).agg(
        F.min(tiebreaker).alias("keep_place")
    )
    candidates_df = index.entries.withColumn(
        "claim", _build_keep_candidate("keep_id", "keep_length")
    )
    groups_df = candidates_df.join(first_rows_df, "claim").select(
        "digest", "keep_id", "group_size", "keep_place"
    )
    is_kept = (tiebreaker == col("keep_place")).alias("kept")
    return join_evenly(metadata_df, groups_df, ["digest"]).select(
        "doc_id", "text_hash", "digest", "keep_id", "group_size", is_kept
    )


def _build_keep_candidate(id_col: str, length_col: str) -> Column:
    fields = col(id_col).cast("long").alias("id"), col(length_col).cast("long").alias(
        "length"
    )
    return struct("digest", *fields).alias("claim")


def _normalize_and_hash(texts: pa.Array) -> tuple[list[bytes], list[bytes]]:
    contents = [text.translate(None, WHITE_SPACE) for text in to_utf8_bytes(texts)]
    return contents, [hashlib.sha256(content).digest() for content in contents]


def _get_bucket_id(digest: bytes, num_buckets: int) -> int:
    return int.from_bytes(digest[-8:]) % num_buckets


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=_ROW_SCHEMA)


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Entry]]:
    """Merge duplicates in a bounded buffer, flushing entries that have duplicates last."""
    buffer = DedupBucket()
    for batch in slice_text_batches(batches):
        contents, digests = _normalize_and_hash(batch["text"])
        lengths = pc.utf8_length(batch["text"]).to_pylist()
        for fields in zip(digests, contents, batch["doc_id"].to_pylist(), lengths):
            buffer.insert(Entry(*fields, group_size=1))
        if buffer.inserted_bytes > BUCKET_BYTES:
            to_flush = sorted(buffer.entries.values(), key=lambda e: e.group_size)
            buffer = DedupBucket()
            while (
                to_flush
                and to_flush[-1].group_size > 1
                and buffer.inserted_bytes < BUCKET_BYTES / 4
            ):
                buffer.insert(to_flush.pop())
            yield to_flush
    yield list(buffer.entries.values())


def _apply_bucket_changes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load one bucket at a time, apply its changes, and emit its filter and entries."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for bucket_id, bucket_rows in groupby(rows, key=lambda row: row[1]):
        bucket = DedupBucket()
        for role, _, *fields in bucket_rows:
            entry = Entry(*fields)
            if role == _FILTER:
                bucket.filter = CuckooFilter.from_bytes(entry.content)
            elif role == _STORED:
                bucket.entries[entry.digest] = entry
            elif role == _DELETE:
                bucket.delete(entry)
            else:
                bucket.insert(entry)
        stored_rows = [
            (_STORED, bucket_id, *entry) for entry in bucket.entries.values()
        ]
        yield _to_record_batch(
            [
                (_FILTER, bucket_id, None, bucket.filter.to_bytes(), None, None, None),
                *stored_rows,
            ]
        )
