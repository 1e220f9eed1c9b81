"""Selection of terms that discriminate toxic examples, using sequential covering.

Toxic terms from a low-resource language are too rare to be significant across all toxic examples.
Each pass therefore removes the toxic examples covered by the selected terms and retests the rest.
"""

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, when

from panelcast.llm.terms import count_terms
from panelcast.llm.texts import slice_text_batches
from panelcast.session import stage

# Minimum number of toxic examples containing a term, and its minimum lift over harmless examples.
_MIN_EXAMPLES = 2
_MIN_LIFT = 10
# Real terms are never empty, so the empty term's row can hold the total example counts.
_ALL_TEXTS_SENTINEL = ""


def select_discriminative_terms(
    examples: DataFrame, max_terms: int, max_passes: int = 3
) -> pa.Array:
    """Select up to ``max_terms`` terms of ``text`` that predict ``label`` 1, strongest first.

    Each term must pass a likelihood-ratio test calibrated to about one false positive across all
    tested terms, so the threshold rises with the number of examples. Returns no terms unless both
    labels are present.
    """
    selected = pa.array([], pa.string())
    counts = stage(_count_examples_by_term(examples, selected))
    harmless_counts = counts.select("term", "harmless")
    threshold = NormalDist().inv_cdf(1 / (counts.count() + 2)) ** 2
    for pass_index in range(max_passes):
        if pass_index:
            uncovered_counts = _count_examples_by_term(
                examples.where("label = 1"), selected
            ).drop("harmless")
            counts = stage(uncovered_counts.join(harmless_counts, "term"))
        new_terms = _select_significant_terms(
            counts, threshold, max_terms - len(selected)
        )
        if not new_terms:
            break
        selected = pa.concat_arrays([selected, pa.array(new_terms)])
    return selected


def _count_examples_by_term(examples: DataFrame, excluded_terms: pa.Array) -> DataFrame:
    """Count the ``toxic`` and ``harmless`` examples containing each ``term``.

    Examples that contain any of ``excluded_terms`` are skipped.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            counts = count_terms(batch["text"])
            labels = batch["label"].to_numpy()
            is_excluded = pc.is_in(counts.vocabulary, excluded_terms).to_numpy(
                zero_copy_only=False
            )
            is_uncovered = (
                np.bincount(
                    counts.texts[is_excluded[counts.terms]], minlength=len(batch)
                )
                == 0
            )
            terms = pa.concat_arrays(
                [counts.vocabulary, pa.array([_ALL_TEXTS_SENTINEL])]
            )
            columns = {"term": terms}
            for name, label in (("toxic", 1), ("harmless", 0)):
                mask = is_uncovered & (labels == label)
                columns[name] = np.bincount(
                    counts.terms[mask[counts.texts]], minlength=len(terms)
                )
                columns[name][-1] = mask.sum()
            yield pa.record_batch(columns)

    return (
        examples.select("label", "text")
        .mapInArrow(count_batches, "term string, toxic long, harmless long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
        .where(col("toxic") >= _MIN_EXAMPLES)
    )


def _select_significant_terms(
    counts: DataFrame, threshold: float, max_terms: int
) -> list[str]:
    """Return the top terms associated with toxicity whose G statistic is at least ``threshold``."""

    def log_likelihood(*cells: Column) -> Column:
        """Return the log-likelihood of the cell counts under their empirical proportions."""
        return sum(when(n > 0, n * log(n / sum(cells))).otherwise(0) for n in cells)

    totals = counts.where(col("term") == _ALL_TEXTS_SENTINEL).first()
    if totals is None:
        return []
    total_toxic = lit(totals.toxic)
    total_harmless = lit(totals.harmless)
    toxic = col("toxic")
    harmless = col("harmless")
    alt_loglik = log_likelihood(toxic, harmless) + log_likelihood(
        total_toxic - toxic, total_harmless - harmless
    )
    exceeds_min_lift = toxic * total_harmless > _MIN_LIFT * harmless * total_toxic
    ranked_terms = (
        counts.withColumn(
            "statistic", 2 * (alt_loglik - log_likelihood(total_toxic, total_harmless))
        )
        .where(exceeds_min_lift & (col("statistic") >= threshold))
        .orderBy(desc("statistic"), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]
