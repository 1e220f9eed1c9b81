"""Batch tokenization, cached so each distinct word is tokenized about once per worker process."""

from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelcast.llm.arrays import list_array
from panelcast.llm.texts import Words

_MAX_CACHE_BYTES = 48 * 2**20
# Words per tokenizer call. Each word is followed by a separator that delimits its token ids.
_WORDS_PER_CALL = 64
_WORD_SEPARATOR = " \x01 "


class TextEncoder:
    """Encodes text using a ``tokenizers`` file that is read on the driver and broadcast.

    ``by_word`` requires a tokenizer that drops whitespace and never uses context across it. A
    text's token ids are then concatenated from those of its words, which is several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        self.by_word = by_word
        # Workers reuse their copy of a broadcast across tasks, so the word cache persists too.
        self._state = spark.sparkContext.broadcast(
            {
                "definition": Path(path).read_text("utf-8"),
                "known": (
                    pa.array([], pa.string()),
                    pa.array([], pa.list_(pa.uint32())),
                ),
            }
        )

    @property
    def tokenizer(self) -> Tokenizer:
        state = self._state.value
        if "tokenizer" not in state:
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["tokenizer"].no_truncation()
            state["tokenizer"].no_padding()
        return state["tokenizer"]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self.by_word:
            return self._tokenize(texts.to_pylist())
        words = Words.of(texts)
        ids = self._word_ids(words.distinct.cast(pa.string()))
        sizes = words.totals(ids.value_lengths().to_numpy())
        return list_array(sizes, ids.take(words.codes).flatten())

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self._state.value["known"]
        # Build the hash table from the requested words, which are far fewer than the cached ones.
        request_indices = pc.index_in(cached_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        )
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [cached_ids, self._tokenize_words(new_words.to_pylist())]
        )
        if cached_words.nbytes + cached_ids.nbytes < _MAX_CACHE_BYTES:
            self._state.value["known"] = (
                pa.concat_arrays([cached_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _tokenize_words(self, words: list[str]) -> pa.ListArray:
        lines = [
            _WORD_SEPARATOR.join([*batch, ""])
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids, separator_ids = (
            self._tokenize(texts).flatten().to_numpy()
            for texts in (lines, [_WORD_SEPARATOR])
        )
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        # Fall back to one call per word if the separator is not a single token or occurs in a word.
        if len(separator_ids) != 1 or len(word_ends) != len(words):
            return self._tokenize(words)
        return list_array(np.diff(word_ends, prepend=-1) - 1, np.delete(ids, word_ends))

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        # Encode one text per call so the tokenizer uses only the task's own core.
        encode = self.tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        sizes = np.fromiter(map(len, ids), np.int64)
        return list_array(sizes, np.fromiter(chain.from_iterable(ids), np.uint32))
