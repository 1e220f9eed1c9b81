"""Tests that WordPiece automaton token counts match greedy longest-match tokenization."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from panelcast.llm import queries
from panelcast.llm.texts import get_vocabulary_path
from panelcast.llm.token_counts import WordPieceAutomaton, read_wordpiece_vocabulary
from tests.llm.corpora import generate_text, count_rows, read_rows


def count_tokens_greedily(word: str, vocabulary: set[str]) -> int:
    count, start = 0, 0
    while start < len(word):
        ends = range(min(len(word), start + 20), start, -1)
        match_ends = [
            end for end in ends if "##" * bool(start) + word[start:end] in vocabulary
        ]
        if not match_ends:
            return 0
        count, start = count + 1, match_ends[0]
    return count


@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True)), st.text("ab", min_size=1)
)
def test_automaton_count_matches_greedy_tokenization(vocabulary, word):
    assert WordPieceAutomaton(vocabulary).count(word) == count_tokens_greedily(
        word, vocabulary
    )


def test_failure_link_can_emit_multiple_tokens():
    automaton = WordPieceAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [automaton.count(word) for word in ("abcdz", "abcdx", "abcd", "b")] == [
        4,
        1,
        0,
        0,
    ]


def test_counts_match_wordpiece_tokenizer(tmp_path):
    vocabulary = [
        "[UNK]",
        *read_wordpiece_vocabulary(get_vocabulary_path(queries.COUNTING_VOCABULARY)),
    ]
    model = WordPiece(
        {token: token_id for token_id, token in enumerate(vocabulary)},
        unk_token="[UNK]",
    )
    Tokenizer(model).save(path := str(tmp_path / "pieces.json"))
    automaton = WordPieceAutomaton(read_wordpiece_vocabulary(path))
    for word in generate_text(0, 500).split():
        assert automaton.count(word) == len(model.tokenize(word))


def test_token_counts_cover_full_text_of_every_document(spark, corpus_dir):
    vocabulary = set(
        read_wordpiece_vocabulary(get_vocabulary_path(queries.COUNTING_VOCABULARY))
    )
    expected = Counter()
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        counts = [
            count_tokens_greedily(word.decode(), vocabulary)
            for word in (text or "").encode().split()
        ]
        expected[
            doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)
        ] += 1
    assert count_rows(queries.token_counts(spark, corpus_dir)) == expected
