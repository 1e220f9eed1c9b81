"""Generate weakly supervised training data for the PII tagger from regex matches in a corpus."""

import random
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from panelcast.llm.labelled import sample_by_lowest_hash
from panelcast.llm.personal_candidates import find_anchor_windows, prefilter_by_anchor
from panelcast.llm.personal_patterns import (
    PII_KINDS,
    Span,
    extract_digits,
    find_pattern_spans,
)
from panelcast.llm.texts import map_texts

_SNIPPET_LENGTH = 400
# Values reserved for documentation, so the tagger also learns PII kinds missing from the sample.
_SAMPLE_PII_VALUES = {
    "email": "first.last@mail.example.org",
    "ip": "192.0.2.17",
    "card": "4242424242424242",
    "phone": "+1 (212) 555-0175",
}
# Hard negatives that resemble PII: dates, amounts, versions and codes. "#" stands for any digit.
_NON_PII_NUMBER_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/2#/19##",
    "19##-20##",
    "(19##)",
    "####.##",
    "# ### ###",
    "#.##.####",
    "#.#.###",
    "3##.9##.#.##",
    "#.#.##.7##",
    "#####",
    "#####-####",
    "######",
    "##########",
    "############",
    "################",
    "#### #### #### ####",
    "978-#-###-#####-#",
    "## ## ## ##",
    "+##.##",
    "+# ### ##",
    "#.##.#.###.#.##",
    "#### " * 12 + "####",
)
_NON_PII_PHRASE_TEMPLATES = (
    "# found at example.org",
    "arrives at 1#.##",
    "## live at www.example.com",
)

AnnotatedText = tuple[str, Sequence[Span]]


def annotate_by_patterns(
    docs: DataFrame, max_snippets: int = 400, sample_size: int = 10_000
) -> list[AnnotatedText]:
    """Build annotated training texts from an unlabelled corpus.

    Samples at most ``max_snippets`` short snippets around digits and "@" signs, by hash, from about
    ``sample_size`` documents and labels them with the regex patterns. The snippets are augmented
    with reformatted matches, so the tagger generalizes beyond the patterns, and with non-PII
    numbers in place of the matches, so it learns to avoid false positives.
    """

    def extract_batch_snippets(texts: pa.Array) -> list[list[list[str]]]:
        return [
            [
                _extract_snippets(text) if text else []
                for text in prefilter_by_anchor(texts)
            ]
        ]

    sampled_docs = sample_by_lowest_hash(docs, xxhash64("doc_id"), sample_size)
    snippet_rows = (
        map_texts(
            sampled_docs, extract_batch_snippets, "snippets array<string>", carry=()
        )
        .select(explode("snippets").alias("snippet"))
        .distinct()
        .orderBy(xxhash64("snippet"), "snippet")
        .take(max_snippets)
    )
    annotated = [(row.snippet, _annotate_spans(row.snippet)) for row in snippet_rows]
    return [*annotated, *_augment_examples(annotated, max_snippets // len(PII_KINDS))]


def _extract_snippets(text: str) -> list[str]:
    windows = find_anchor_windows(text)
    return [text[start:end] for start, end in windows if end - start <= _SNIPPET_LENGTH]


def _annotate_spans(text: str) -> list[Span]:
    """Return the pattern matches, plus single-word matches that an adjacent number would hide."""
    spans = find_pattern_spans(text)
    for word in re.finditer(r"\S*[0-9]\S*", text):
        offset = word.start()
        if all(span.end <= offset or span.start >= word.end() for span in spans):
            spans += [
                Span(s.kind, offset + s.start, offset + s.end)
                for s in find_pattern_spans(word[0])
            ]
    return spans


def _augment_examples(
    annotated: Sequence[AnnotatedText], rounds_per_kind: int
) -> Iterator[AnnotatedText]:
    """Yield synthetic examples by replacing matches with hard negatives or reformatted PII values.

    Each PII value appears either alone or next to another number or PII value.
    """
    contexts = [("", "")]
    values_by_kind = {kind: [value] for kind, value in _SAMPLE_PII_VALUES.items()}
    for text, spans in annotated:
        for kind, start, end in spans:
            values_by_kind[kind].append(text[start:end])
            if len(spans) == 1:
                contexts.append((text[:start], text[end:]))
    rng = random.Random(0)

    def fill_template(template: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    for kind in PII_KINDS * rounds_per_kind:
        prefix, suffix = rng.choice(contexts)
        common_template = rng.choice(
            _NON_PII_PHRASE_TEMPLATES if kind == "email" else _NON_PII_NUMBER_TEMPLATES
        )
        for template in (
            common_template,
            _random_number_template(rng),
            _random_number_template(rng),
        ):
            hard_negative = prefix + fill_template(template) + suffix
            yield hard_negative, _annotate_spans(hard_negative)

        slot_kinds = [
            kind,
            *rng.choice([[], [], [], [None], [kind], [rng.choice(PII_KINDS)]]),
        ]
        text, spans = prefix, []
        for slot_kind in rng.sample(slot_kinds, len(slot_kinds)):
            start = len(text)
            if slot_kind is None:
                text += fill_template("##")
            else:
                text += rng.choice(
                    _format_variants(slot_kind, rng.choice(values_by_kind[slot_kind]))
                )
                spans.append(Span(slot_kind, start, len(text)))
            text += " "
        yield text[:-1] + suffix, spans


def _random_number_template(rng: random.Random) -> str:
    group_sizes = rng.choices(range(1, rng.choice([5, 9, 20])), k=rng.randint(1, 6))
    groups = (rng.choice(" -./") + "#" * size for size in group_sizes)
    return rng.choice(["", "", "(", "+"]) + "".join(groups)[1:]


def _format_variants(kind: str, value: str) -> list[str]:
    """Return common formats and obfuscations of a PII value."""
    if kind == "email":
        local_part, domain = value.split("@")
        separators = [(" at ", " dot "), (" [at] ", " [dot] "), ("[at]", "[dot]")]
        separators += [(" [at] ", "."), ("(at)", "."), (" @ ", "."), ("@", "[.]")]
        names = (local_part, local_part.split(".")[0] or local_part)
        return [
            (name + at + domain).replace(".", dot)
            for name in names
            for at, dot in separators
        ]
    if kind == "ip":
        return [value, value.replace(".", "[.]"), value.replace(".", " dot ")]
    digits = extract_digits(value)
    if kind == "card":
        return [
            separator.join(re.findall(".{1,4}", digits))
            for separator in ("", " ", "-", ".")
        ]
    area = digits[-10:-7]
    exchange = digits[-7:-4]
    line = digits[-4:]
    national_formats = [separator.join([area, exchange, line]) for separator in "-."]
    return [value, f"00{value[1:]}", f"({area}) {exchange}-{line}", *national_formats]
