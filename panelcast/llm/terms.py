"""Term extraction: lowercased words with punctuation removed, plus their stems.

A *stem* is a word prefix followed by ``*``. Stems pool the counts of a word's inflected forms,
which may be individually rare, without language-specific rules.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.texts import Words, to_utf8_bytes

STEM_LENGTHS = (3, 4, 5, 6, 7)
_ASCII_PUNCTUATION_AS_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class TermCounts(NamedTuple):
    """A sparse document-term matrix in COO format, sorted by text index and ``vocabulary`` index."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the terms in each text, restricted to ``vocabulary`` if given."""
    cleaned_texts = [
        text.translate(_ASCII_PUNCTUATION_AS_SPACE) for text in to_utf8_bytes(texts)
    ]
    words = Words.of(pa.array(cleaned_texts, pa.binary()).view(pa.string()))
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words.distinct, r"[^\pL\pM\pN]+", "")
    )
    lengths = pc.utf8_length(normalized).to_numpy()
    forms = [pc.if_else(lengths > 0, normalized, None)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "*", ""
        )
        forms.append(pc.if_else(lengths >= length, stems, None))
    forms = pa.concat_arrays(forms)
    if vocabulary is None:
        encoded = forms.dictionary_encode()
        vocab_indices = encoded.indices
        vocabulary = encoded.dictionary
    else:
        vocab_indices = pc.index_in(forms, vocabulary)

    vocab_indices = vocab_indices.fill_null(-1).to_numpy().reshape(-1, len(normalized))
    in_vocab = (vocab_indices >= 0).any(axis=0)[words.codes]
    term_ids = vocab_indices[:, words.codes[in_vocab]]
    vocab_size = max(len(vocabulary), 1)
    pair_keys = (words.text_numbers[in_vocab] * vocab_size + term_ids)[term_ids >= 0]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return TermCounts(*np.divmod(pair_keys, vocab_size), counts, vocabulary)
