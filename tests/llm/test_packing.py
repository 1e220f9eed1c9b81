"""Test that sequence packing matches best-fit decreasing and preserves all tokens."""

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import queries
from panelcast.llm.best_fit import PackingPlan
from panelcast.llm.encoding import TextEncoder
from panelcast.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from panelcast.llm.texts import get_vocabulary_path
from tests.llm.corpora import documents, generate_text, read_rows


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    bin_fills = []
    for length in sorted(lengths, reverse=True):
        candidate_fills = [fill for fill in bin_fills if fill + length <= capacity]
        if candidate_fills:
            bin_fills[bin_fills.index(max(candidate_fills))] += length
        else:
            bin_fills.append(length)
    return sorted(bin_fills)


def get_validated_bin_fills(placements) -> list[int]:
    bin_fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_fills[sequence_id]
        bin_fills[sequence_id] += length
    assert list(bin_fills) == list(range(len(bin_fills)))
    return sorted(bin_fills.values())


@given(st.lists(st.integers(1, 16), max_size=80), st.sampled_from([16, 23, 31, 64]))
def test_plan_matches_sequential_best_fit_decreasing(lengths, capacity):
    bins, offsets = PackingPlan.of(Counter(lengths), capacity).place(
        np.arange(len(lengths))
    )
    placements = zip(bins, offsets, sorted(lengths, reverse=True))
    assert get_validated_bin_fills(placements) == pack_sequentially(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**12 // length for length in range(1, 4097)}
    assert len(PackingPlan.of(counts, 4096).lengths) < 10 * 4096


@pytest.fixture(scope="module")
def word_encoder(spark) -> TextEncoder:
    return TextEncoder(
        spark, get_vocabulary_path(queries.PACKING_TOKENIZER), by_word=True
    )


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("aB 's\n\x01\x1c\x85.Σé\u0301"), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(word_encoder, texts):
    expected = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_packed_chunks_match_reference_tokenizer(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected[doc_id, chunk_index, start, len(chunk), checksum] += 1

    packed_rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert Counter(row[:5] for row in packed_rows) == expected
    bin_fills = get_validated_bin_fills(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert bin_fills == pack_sequentially([row.length for row in packed_rows], 4096)


def test_texts_round_trip_through_packed_sequences(spark):
    texts = [generate_text(seed, seed * 3) for seed in range(20)] + [
        "a" + " a" * 30,
        "a" + " a" * 31,
    ]
    encoder = TextEncoder(spark, get_vocabulary_path("byte_bpe_50k.json"))
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), encoder, 32, end_id=50256, with_ids=True
    )
    packed_df = pack_pieces(chunks_df, 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert max(map(len, sequences.values())) == 32
    assert {token_ids[-1] for token_ids in restored_ids.values()} == {50256}
    assert [
        encoder.tokenizer.decode(token_ids[:-1]) for token_ids in restored_ids.values()
    ] == texts
