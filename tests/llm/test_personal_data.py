"""Tests for pattern- and tagger-based PII detection. All addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.personal_data import find_personal_data, fit_tagger
from panelcast.llm.personal_examples import annotate_by_patterns
from panelcast.llm.personal_patterns import PII_KINDS, find_pattern_spans
from panelcast.llm.semi_markov import Candidate, SemiMarkovModel
from panelcast.sources.tables import read_table_by_name
from tests.llm.corpora import documents, count_rows, read_rows


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(float(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


PII_FRAGMENTS = [
    *"a@.+- (é",
    "a.b",
    "@c.d",
    "1.2",
    ".0255",
    "256",
    "4111111111111111",
    "+1 202 555",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_report_includes_every_pattern_match(spark, corpus_dir):
    expected = Counter()
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected[
            doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    assert count_rows(queries.personal_data_report(spark, corpus_dir)) == expected


@pytest.mark.parametrize("seed", range(5))
def test_decode_and_marginals_match_brute_force(seed):
    rng, num_tokens = np.random.default_rng(seed), 5
    bounds = [(0, 2), (0, 3), (1, 2), (2, 5), (3, 4), (3, 5)]
    candidates = [Candidate(start, stop, [f"{start}-{stop}"]) for start, stop in bounds]
    feature_index = {
        candidate.features[0]: row for row, candidate in enumerate(candidates)
    }
    model = SemiMarkovModel(
        feature_index, rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    )

    def enumerate_labellings(position: int, prev_label: int):
        if position == num_tokens:
            yield model.transitions[prev_label, 0], []
            return
        for score, rest in enumerate_labellings(position + 1, 0):
            yield score + model.transitions[prev_label, 0], rest
        for row, candidate in enumerate(candidates):
            for label in (1, 2) if candidate.first == position else ():
                span_score = (
                    model.transitions[prev_label, label] + model.weights[row, label]
                )
                for score, rest in enumerate_labellings(candidate.stop, label):
                    yield score + span_score, [(candidate, label), *rest]

    labellings = list(enumerate_labellings(0, 0))
    assert model.decode(num_tokens, candidates) == max(labellings)[1]
    expected = np.zeros((6, 3))
    for score, entities in labellings:
        for candidate, label in entities:
            expected[candidates.index(candidate), label] += np.exp(score)
    expected /= sum(np.exp(score) for score, _ in labellings)
    assert model.marginals(num_tokens, candidates) == pytest.approx(expected)


@pytest.fixture(scope="module")
def tagger(spark, medium_dir) -> SemiMarkovModel:
    return fit_tagger(
        annotate_by_patterns(read_table_by_name(spark, medium_dir, "documents"))
    )


def test_masks_every_phone_number_in_long_numeric_table(spark, tagger):
    lines = [
        f"{i} {i * 7 % 100}.{i % 10} 2021-03-04; (202) 555-0142;" for i in range(1000)
    ]
    result = find_personal_data(
        documents(spark, ["\n".join(lines)]), tagger, mask=True
    ).first()
    assert result.masked_text == "\n".join(lines).replace("(202) 555-0142", "<PHONE>")


def test_tagger_masks_pii_missed_by_patterns_and_preserves_clean_text(spark, tagger):
    masked_by_text = {
        "mail jo [at] post [dot] example [dot] org today": "mail <EMAIL> today",
        "or jo at example dot com, please": "or <EMAIL>, please",
        "call (202) 555-0142 now": "call <PHONE> now",
        "both 4111111111111111 5500000000000004 paid": "both <CARD> <CARD> paid",
        "see +1 (202) 555-0142 190.137.223.204 there": "see <PHONE> <IP> there",
        "from 10[.]20[.]30[.]40 and a@b.example.": "from <IP> and <EMAIL>.",
    }
    clean_texts = [
        "On 2021-03-04 at 10:30 we sold 1,250 units for 19999.95, up 12.5%.",
        "Order 4111111111111112 of version 3.11.4, ISBN 978-3-16-148410-0, pages 1200-1350.",
        "Look at example.com, the dot com of 1999; meet @ noon; 300.400.500.600 is no host.",
        "",
    ]
    texts = [*masked_by_text, *clean_texts, None]
    result_df = find_personal_data(documents(spark, texts), tagger, mask=True).orderBy(
        "doc_id"
    )
    assert [row.masked_text for row in result_df.collect()] == [
        *masked_by_text.values(),
        *clean_texts,
        "",
    ]
