"""WordPiece token counting in a single pass over each word.

Greedy longest-match tokenization normally backtracks after every piece. A trie with failure links
avoids backtracking (Song et al., "Fast WordPiece Tokenization", 2021). Since only counts are
needed, each link stores the number of pieces it pops instead of the pieces themselves.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from panelcast.llm.texts import Words, map_texts

CONTINUATION_PREFIX = "##"
# SentencePiece's prefix for word-initial pieces.
_WORD_START_MARKER = "▁"
_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 32


def read_wordpiece_vocabulary(path: str) -> list[str]:
    """Load a vocabulary in WordPiece notation, where ``##`` marks continuation pieces.

    Accepts a SentencePiece ``.model``, a WordPiece ``.json`` from the tokenizers library, or a text
    file with one piece per line. For SentencePiece models, single characters may also start a word.
    """
    if path.endswith(".json"):
        model = json.loads(Path(path).read_text("utf-8"))["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(f"{path} is not a word-piece vocabulary")
        return list(model["vocab"])
    if not path.endswith(".model"):
        return Path(path).read_text("utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    continuations = [piece for piece in pieces if _WORD_START_MARKER not in piece]
    word_starts = [
        piece[1:]
        for piece in pieces
        if piece.rfind(_WORD_START_MARKER) == 0 and len(piece) > 1
    ]
    chars = [piece for piece in continuations if len(piece) == 1]
    return list(
        dict.fromkeys(
            [
                *word_starts,
                *chars,
                *(CONTINUATION_PREFIX + piece for piece in continuations),
            ]
        )
    )


class WordPieceAutomaton:
    """A vocabulary trie with separate roots for word-initial and continuation pieces.

    When no edge matches the next character, greedy matching emits ``pops[node]`` pieces and resumes
    at ``fail[node]``, the node for the remaining suffix.
    """

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._add(piece) for piece in pieces if piece}
        self.fail = [_NOWHERE] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                queue.append(node)
                link = (
                    (_WORD_REST, 1)
                    if node in terminal_nodes
                    else self._inherit(parent, char)
                )
                self.fail[node], self.pops[node] = link

    def _add(self, piece: str) -> int:
        node = _WORD_START
        if piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX:
            node = _WORD_REST
            piece = piece.removeprefix(CONTINUATION_PREFIX)
        for char in piece:
            node = self.edges[node].setdefault(char, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _inherit(self, parent: int, char: str) -> tuple[int, int]:
        """Follow the parent's failure links until ``char`` matches, accumulating pop counts."""
        node = self.fail[parent]
        num_pops = self.pops[parent]
        while node != _NOWHERE:
            if char in self.edges[node]:
                return self.edges[node][char], num_pops
            node, num_pops = self.fail[node], num_pops + self.pops[node]
        return _NOWHERE, 0

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        edges = self.edges
        fail = self.fail
        pops = self.pops
        node, num_pieces = _WORD_START, 0
        for char in word:
            while (next_node := edges[node].get(char)) is None:
                node, num_pieces = fail[node], num_pieces + pops[node]
                if node == _NOWHERE:
                    return 0
            node = next_node
        while node != _WORD_REST:
            node, num_pieces = fail[node], num_pieces + pops[node]
            if node == _NOWHERE:
                return 0
        return num_pieces


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    A word that cannot be tokenized counts as one unknown token. Words and texts have no length
    limit. Null and empty texts get zero counts, duplicate rows are each counted, and other columns
    are ignored. No shuffle is required.
    """
    automaton = WordPieceAutomaton(pieces)
    cache: dict[str, int] = {}

    def count_and_cache(word: str) -> int:
        num_pieces = automaton.count(word)
        if len(cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            cache[word] = num_pieces
        return num_pieces

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        piece_counts = np.array(
            [
                cache.get(word) or count_and_cache(word)
                for word in words.distinct.to_pylist()
            ]
        )
        return [
            words.counts,
            words.totals(np.maximum(piece_counts, 1)),
            words.totals(piece_counts == 0),
        ]

    return map_texts(docs, count_batch, "n_words long, n_tokens long, n_unknown long")
