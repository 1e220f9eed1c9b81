"""Candidate span generation and feature extraction for the PII tagger."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.personal_patterns import is_card_number, is_octet
from panelcast.llm.semi_markov import Candidate

MAX_ENTITY_TOKENS = 20
# Only IP addresses, which have four groups, can have fewer than MIN_DIGITS digits.
MIN_DIGITS, MAX_DIGITS = 7, 19
MAX_DIGIT_GROUPS = 7

# Every entity contains an anchor: a digit, or an "@" or "." that may be spelled out.
ANCHOR_PATTERN = r"[0-9@]|[\[({](?:at|AT)[\])}]| (?:dot|DOT) |[\[({](?:dot|DOT)[\])}]"
_ANCHOR_RE = re.compile(ANCHOR_PATTERN)
# Characters of context on each side of an anchor; an email local part has at most 64.
_WINDOW_MARGIN = 72
# Longer windows, such as tables of numbers, are labelled in overlapping sections.
_SECTION, _OVERLAP = 4000, 400
_TOKEN_RE = re.compile(
    r"(?P<AT>[\[({](?:at|AT)[\])}])|(?P<DOT>[\[({](?:dot|DOT|\.)[\])}]|\b(?:dot|DOT)\b)"
    r"|(?P<at>\b(?:at|AT)\b)|(?P<number>[0-9]++(?!\w))|(?P<word>\w+)|\S"
)
_NUMBER_SHAPES = {"number", "+", "(", ")", "-", ".", "/", "DOT"}
_NAME_SHAPES = {"word", "number"}
_AT_SHAPES = {"@", "AT", "at"}
_DOT_SHAPES = {".", "DOT"}
_UNSPACED_SEPARATORS = {".", "-", "+", "%"}


class Token(NamedTuple):
    """A token whose ``shape`` is the matched ``_TOKEN_RE`` group name or the punctuation itself."""

    shape: str
    text: str
    start: int
    end: int
    after_gap: bool


class CandidateRegion(NamedTuple):
    tokens: list[Token]
    candidates: list[Candidate]
    # Entities starting outside this range are left to the adjacent section, which has more context.
    own_starts: range

    def bounds(self, candidate: Candidate) -> tuple[int, int]:
        return self.tokens[candidate.first].start, self.tokens[candidate.stop - 1].end


def prefilter_by_anchor(texts: pa.Array) -> list[str | None]:
    """Replace texts that have no anchor, and therefore cannot contain PII, with None."""
    return pc.if_else(
        pc.match_substring_regex(texts, ANCHOR_PATTERN), texts, None
    ).to_pylist()


def find_anchor_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each anchor's context window, merging any that touch or overlap."""
    start = end = None
    for anchor in _ANCHOR_RE.finditer(text):
        if end is None or anchor.start() - _WINDOW_MARGIN > end:
            if end is not None:
                yield start, end
            start = max(0, anchor.start() - _WINDOW_MARGIN)
        end = min(len(text), anchor.end() + _WINDOW_MARGIN)
    if end is not None:
        yield start, end


def find_candidate_regions(text: str) -> Iterator[CandidateRegion]:
    """Yield each maximal run of tokens covered by candidate spans.

    Tokens between runs can only be labelled ``OUTSIDE``, so each run is labelled independently.
    """
    for start, end, own_starts in _iter_sections(text):
        tokens = [
            Token(
                match.lastgroup or match[0],
                match[0],
                *match.span(),
                _follows_whitespace(text, match.start()),
            )
            for match in _TOKEN_RE.finditer(text, start, end)
        ]
        region_candidates, region_end = [], 0
        for first in range(len(tokens) + 2):
            if region_candidates and first > region_end:
                region_start = region_candidates[0].first
                rebased = [
                    Candidate(a - region_start, b - region_start, features)
                    for a, b, features in region_candidates
                ]
                yield CandidateRegion(
                    tokens[region_start:region_end], rebased, own_starts
                )
                region_candidates = []
            for candidate in (
                *_find_number_candidates(tokens, first),
                *_find_email_candidates(tokens, first),
            ):
                region_candidates.append(candidate)
                region_end = max(region_end, candidate.stop)


def _iter_sections(text: str) -> Iterator[tuple[int, int, range]]:
    for start, end in find_anchor_windows(text):
        for section_start in range(start, end, _SECTION):
            own_starts = range(section_start, section_start + _SECTION)
            yield max(start, own_starts.start - _OVERLAP), min(
                end, own_starts.stop + _OVERLAP
            ), own_starts


def _follows_whitespace(text: str, start: int) -> bool:
    return start == 0 or text[start - 1].isspace()


def _find_number_candidates(tokens: list[Token], first: int) -> Iterator[Candidate]:
    """Yield spans of digits and separators that start at token ``first`` and end in a digit."""
    digit_groups: list[str] = []
    for stop, token in enumerate(tokens[first : first + MAX_ENTITY_TOKENS], first + 1):
        if token.shape not in _NUMBER_SHAPES or tokens[first].shape not in (
            "number",
            "+",
            "(",
        ):
            return
        if token.shape != "number":
            continue
        digit_groups.append(token.text)
        digits = "".join(digit_groups)
        if len(digits) > MAX_DIGITS or len(digit_groups) > MAX_DIGIT_GROUPS:
            return
        if len(digits) >= MIN_DIGITS or len(digit_groups) == 4:
            category, features = _number_features(tokens[first:stop], digit_groups)
            yield Candidate(
                first,
                stop,
                [*features, *_context_features(tokens, first, stop, category)],
            )


def _number_features(
    span: list[Token], digit_groups: list[str]
) -> tuple[str, list[str]]:
    """Return the category of a numeric span and its span-level features."""
    digits = "".join(digit_groups)
    group_sizes = list(map(len, digit_groups))
    signature = _shape_signature(span)
    has_card_grouping = set(group_sizes[:-1]) <= {4} and (
        len(group_sizes) == 1 or group_sizes[-1] <= 4
    )
    if has_card_grouping and span[0].shape == "number" and is_card_number(digits):
        category = "checksummed"
    elif [token.shape in _DOT_SHAPES for token in span[1::2]] == [True] * 3 and all(
        map(is_octet, digit_groups)
    ):
        category = "octets"
    else:
        prefix = "00" if digits.startswith("00") else span[0].shape
        is_dialable = 9 <= len(digits) <= 15 and signature.count(
            "("
        ) == signature.count(")")
        category = f"dialable {prefix}" if is_dialable else "other number"
    # An adjacent number tends to continue a span of space-separated groups, but rarely any other.
    category += " spaced" * (1 < len(digit_groups) == len(span))
    feature_values = (len(digits), signature, group_sizes, (signature, group_sizes))
    return category, [f"{category}: {value}" for value in feature_values]


def _find_email_candidates(tokens: list[Token], first: int) -> Iterator[Candidate]:
    """Yield spans of names and separators from token ``first`` with one "at" and a later "dot"."""
    at_signature = dot_shape = None
    for stop in range(first + 3, min(first + MAX_ENTITY_TOKENS, len(tokens)) + 1, 2):
        prev_name, separator, name = tokens[stop - 3 : stop]
        if prev_name.shape not in _NAME_SHAPES or name.shape not in _NAME_SHAPES:
            return
        if separator.shape in _AT_SHAPES and not at_signature:
            at_signature = _shape_signature([prev_name, separator, name]).replace(
                "number", "word"
            )
        elif separator.shape != "DOT" and (
            separator.shape not in _UNSPACED_SEPARATORS
            or separator.after_gap
            or name.after_gap
        ):
            return
        if at_signature and separator.shape in _DOT_SHAPES:
            dot_shape = separator.shape
        if dot_shape:
            suffix = f"{separator.shape in _DOT_SHAPES}|{name.text.isalpha()}|{2 <= len(name.text) <= 4}"
            features = [
                f"joints={at_signature}|{dot_shape}",
                f"ending={suffix}",
                f"form={at_signature}|{dot_shape}|{suffix}",
            ]
            yield Candidate(
                first,
                stop,
                [*features, *_context_features(tokens, first, stop, "address")],
            )


def _shape_signature(span: list[Token]) -> str:
    return span[0].shape + "".join(
        " " * token.after_gap + token.shape for token in span[1:]
    )


def _context_features(
    tokens: list[Token], first: int, stop: int, category: str
) -> list[str]:
    """Return features indicating whether the span is part of a longer value on either side."""
    left_tokens = tokens[max(0, first - 2) : first][::-1]
    right_tokens = tokens[stop : stop + 2]
    left_gaps = [token.after_gap for token in (tokens[first], *left_tokens)]
    left = _continuation_feature(left_tokens, left_gaps)
    right = _continuation_feature(
        right_tokens, [token.after_gap for token in right_tokens]
    )
    features = (f"left={left}", f"right={right}", f"between={left},{right}")
    return [category, *(f"{category} {feature}" for feature in features)]


def _continuation_feature(neighbours: list[Token], gaps: list[bool]) -> str:
    """Classify how the two neighbouring tokens, ordered nearest first, would extend a span."""
    shapes = [token.shape for token in neighbours]
    if shapes[:1] in (["number"], ["DOT"]):
        return shapes[0]
    if not shapes or gaps[0]:
        return "none"
    if shapes[0] in ("+", "("):
        return shapes[0]
    is_joined = (
        len(shapes) == 2
        and shapes[0] in _UNSPACED_SEPARATORS
        and shapes[1] in _NAME_SHAPES
    )
    return "joined" if is_joined and not gaps[1] else "none"
