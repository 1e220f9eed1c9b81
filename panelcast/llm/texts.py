"""Utilities for processing texts in size-bounded batches and splitting them into words."""

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.arrays import sizes_to_offsets, slice_by_size

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_WHITE_SPACE_MASK = bytes(byte in WHITE_SPACE for byte in range(256))
HASH_SEED = 42
# Bytes of text a task processes at a time. A single text over this limit is processed whole.
SLICE_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text so decisions can be joined back to rows with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def get_vocabulary_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"pass the path of a vocabulary, or set TOKENIZER_DIR to find {name}"
        )
    return os.path.join(tokenizer_dir, name)


def prepare_text_rows(docs: DataFrame, *carry: str | Column) -> DataFrame:
    """Select the ``carry`` passthrough columns and ``text`` as input for a Python UDF.

    Spark's default Arrow batch size suits numeric data. With text, a batch holds tens of megabytes
    and is copied several times off-heap, so this lowers the session's limit unless already set.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(SLICE_BYTES))
    return docs.select(*carry, text_or_empty())


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slice_by_size(sizes, SLICE_BYTES):
            yield batch[row_slice]


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    result_ddl: str,
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Apply ``batch_fn`` to batches of texts and append its output to the ``carry`` columns.

    ``result_ddl`` is the schema of the appended columns. Each task has its own copy of
    ``batch_fn``, so it can keep state across batches.
    """
    input_df = prepare_text_rows(docs, *carry)
    schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(result_ddl).fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            columns = [*batch.columns[:-1], *batch_fn(batch["text"])]
            yield pa.record_batch(columns, schema=arrow_schema)

    return input_df.mapInArrow(process_batches, schema)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance small partitions to avoid writing many small files."""
    return df.hint("rebalance")


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return a histogram of the 256 byte values, with one row per text."""
    counts = np.zeros((len(texts), 256), np.int32)
    for row, text in zip(counts, to_utf8_bytes(texts)):
        row[:] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return counts


def word_counts(texts: pa.Array) -> np.ndarray:
    """Count the words in each text from its whitespace to non-whitespace transitions."""
    padded = [b" " + text for text in to_utf8_bytes(texts)]
    is_whitespace = np.frombuffer(b"".join(padded).translate(_WHITE_SPACE_MASK), bool)
    word_starts = np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:])
    return np.diff(
        np.searchsorted(
            word_starts, sizes_to_offsets(np.fromiter(map(len, padded), int))
        )
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index into ``distinct``, ``offsets`` delimit the texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Drop the empty tokens produced by leading or trailing whitespace.
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, codes[is_word], offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per distinct word, over the words of each text."""
        return np.diff(sizes_to_offsets(values[self.codes])[self.offsets])


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each word n-gram, ASCII-lowercased and joined by single spaces.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8")
