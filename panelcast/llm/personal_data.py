"""Detect and mask PII: emails, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A semi-Markov tagger adds what they miss: emails with the
"@" spelled out, phone numbers without a leading plus, and numbers adjacent to other numbers.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.personal_candidates import (
    find_candidate_regions,
    prefilter_by_anchor,
)
from panelcast.llm.personal_examples import AnnotatedText
from panelcast.llm.personal_patterns import PII_KINDS, find_pattern_spans
from panelcast.llm.semi_markov import OUTSIDE, Example, SemiMarkovModel
from panelcast.llm.texts import map_texts

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
MIN_PROBABILITY = 0.75


def fit_tagger(annotated: Sequence[AnnotatedText]) -> SemiMarkovModel:
    """Fit the tagger on texts annotated with PII spans. With no training data it detects nothing."""
    examples = []
    for text, spans in annotated:
        labels_by_span = {
            (span.start, span.end): PII_KINDS.index(span.kind) + 1 for span in spans
        }
        for region in find_candidate_regions(text):
            labels = [
                labels_by_span.get(region.bounds(candidate), OUTSIDE)
                for candidate in region.candidates
            ]
            examples.append(Example(len(region.tokens), region.candidates, labels))
    return SemiMarkovModel.fit(examples, labels=len(PII_KINDS) + 1)


def find_personal_data(
    docs: DataFrame, tagger: SemiMarkovModel, mask: bool = False
) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` of each row, plus ``masked_text`` if ``mask`` is set.

    Each span has a kind, start and end offsets in code points, and a ``by_pattern`` flag. Spans are
    sorted by kind in ``PII_KINDS`` order, then by start. Pattern matches are always kept. Tagger
    predictions are added if they overlap no match and their probability is at least
    ``MIN_PROBABILITY``.

    Texts are never truncated. Null and empty texts have no spans, duplicate rows are preserved, and
    other columns are ignored. Does not trigger a shuffle.
    """

    def detect_pii(texts: pa.Array) -> list[list]:
        spans_per_text = [
            _detect_spans(text, tagger) if text else []
            for text in prefilter_by_anchor(texts)
        ]
        return (
            [spans_per_text, list(map(_mask_spans, texts.to_pylist(), spans_per_text))]
            if mask
            else [spans_per_text]
        )

    return map_texts(
        docs,
        detect_pii,
        f"spans {SPANS_TYPE}" + (", masked_text string" if mask else ""),
    )


def _detect_spans(
    text: str, tagger: SemiMarkovModel
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    is_matched = bytearray(len(text))
    for _, start, end, _ in spans:
        is_matched[start:end] = b"\1" * (end - start)
    for region in find_candidate_regions(text):
        tagger_input = (len(region.tokens), region.candidates)
        marginals = None
        for candidate, label in tagger.decode(*tagger_input):
            start, end = region.bounds(candidate)
            if start in region.own_starts and not any(is_matched[start:end]):
                marginals = (
                    tagger.marginals(*tagger_input) if marginals is None else marginals
                )
                if (
                    marginals[region.candidates.index(candidate), label]
                    >= MIN_PROBABILITY
                ):
                    spans.append((PII_KINDS[label - 1], start, end, False))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Replace each span, or run of overlapping spans, with a placeholder such as ``<EMAIL>``."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
