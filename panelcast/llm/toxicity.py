"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

A few insults can make a long text toxic, so similarity over the full vocabulary would only match
on topic. Texts are therefore compared on terms selected to discriminate between the labels, using
the exact cosine similarity of their TF-IDF vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from panelcast.llm.arrays import list_array, sigmoid
from panelcast.llm.block_max import BlockMaxIndex
from panelcast.llm.labelled import sample_labelled_texts
from panelcast.llm.term_selection import select_discriminative_terms
from panelcast.llm.terms import count_terms
from panelcast.llm.texts import (
    compact_partitions,
    map_texts,
    shingle_hashes,
    text_hash,
    to_utf8_bytes,
)
from panelcast.session import checkpoint, stage

EVIDENCE_TYPE = "array<struct<doc_id: long, label: int, similarity: double>>"
_BLOCK_ROWS = 256
_SEARCHES_PER_TASK = 200_000
_SHINGLE_WORDS = 5
# A neighbour's weight is 1 / (cosine distance + _NEARNESS), minus that value at zero similarity.
_NEARNESS = 0.25
# Weight of a non-toxic pseudo-neighbour, so that a few weak matches cannot dominate the vote.
_DOUBT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration curve mapping votes to scores."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def vote(
        self, terms: np.ndarray, counts: np.ndarray, without: int | None = None
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the neighbours' weighted toxic fraction, row indices and similarities."""
        k = self.neighbours + (without is not None)
        rows, similarities = self.index.nearest(
            terms, tf_idf(terms, counts, self.idf), k
        )
        selected = np.flatnonzero(rows != without)[: self.neighbours]
        rows = rows[selected]
        similarities = similarities[selected]
        weights = 1 / (1 - similarities + _NEARNESS) - 1 / (1 + _NEARNESS)
        return (
            weights @ self.labels[rows] / (weights.sum() + _DOUBT),
            rows,
            similarities,
        )

    def score(self, vectors: DataFrame, max_evidence: int = 3) -> DataFrame:
        """Score the output of ``build_term_vectors``.

        Returns ``doc_id``, ``score`` and the nearest examples as ``evidence``.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                votes = np.zeros(len(batch))
                sizes = np.zeros(len(batch), np.int64)
                evidence_rows = [np.empty(0, np.int64)]
                evidence_similarities = [np.empty(0)]
                for row_idx, terms, counts in _iter_sparse_rows(batch):
                    votes[row_idx], rows, similarities = self.vote(terms, counts)
                    sizes[row_idx] = min(len(rows), max_evidence)
                    evidence_rows.append(rows[:max_evidence])
                    evidence_similarities.append(similarities[:max_evidence])
                rows = np.concatenate(evidence_rows)
                evidence = pa.StructArray.from_arrays(
                    [
                        self.doc_ids[rows],
                        self.labels[rows],
                        np.concatenate(evidence_similarities),
                    ],
                    ["doc_id", "label", "similarity"],
                )
                scores = sigmoid(self.curve[0] + self.curve[1] * votes)
                columns = [batch["doc_id"], scores, list_array(sizes, evidence)]
                yield pa.record_batch(columns, ["doc_id", "score", "evidence"])

        input_df = vectors.select(col("doc_id").cast("long"), "terms", "counts")
        return input_df.mapInArrow(
            score_batches, f"doc_id long, score double, evidence {EVIDENCE_TYPE}"
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 40_000,
    max_terms: int = 20_000,
    max_postings: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the three nearest examples as ``evidence``.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). The parameters limit the model size: it
    is fitted on a hash-based sample of at most ``max_examples`` labelled documents, keeps
    ``max_terms`` terms, and indexes the examples in hash order up to ``max_postings``
    (example, term) pairs. Document frequencies are computed over all of ``docs``.

    A score depends only on the text, which is never truncated. Texts with no vocabulary terms,
    including null and empty ones, get the toxic rate of examples with a zero vote, or a score near
    zero if there are no labels. Duplicate rows are preserved, and other columns are ignored.
    """
    examples = _deduplicate_examples(
        sample_labelled_texts(docs, labels, max_examples), max_examples
    )
    vocabulary = select_discriminative_terms(examples, max_terms)
    vectors = stage(compact_partitions(build_term_vectors(docs, vocabulary)))
    doc_frequencies = np.zeros(len(vocabulary))
    for term, count in (
        vectors.select(explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = count
    num_docs = vectors.count()
    idf = np.log((1 + num_docs) / (1 + doc_frequencies)) + 1
    model = _fit(examples, vocabulary, idf, neighbours, max_postings)
    # The staged vectors are small but expensive to score, so their input splits give too few tasks.
    num_partitions = max(
        2 * docs.sparkSession.sparkContext.defaultParallelism,
        num_docs // _SEARCHES_PER_TASK,
    )
    return model.score(vectors.repartition(num_partitions))


def build_term_vectors(
    docs: DataFrame, vocabulary: pa.Array, passthrough_cols=("doc_id",)
) -> DataFrame:
    """Return each text's ``terms``, as ascending ``vocabulary`` indices, and their ``counts``."""

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        matches = count_terms(texts, vocabulary)
        sizes = np.bincount(matches.texts, minlength=len(texts))
        return [
            list_array(sizes, values.astype(np.int32))
            for values in (matches.terms, matches.counts)
        ]

    return map_texts(
        docs, vectorize, "terms array<int>, counts array<int>", passthrough_cols
    )


def tf_idf(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalized TF-IDF weights with sublinear (logarithmic) term frequency."""
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(weights @ weights)


def _iter_sparse_rows(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the row index, terms and counts of each non-empty row."""
    terms = batch["terms"].flatten().to_numpy()
    counts = batch["counts"].flatten().to_numpy()
    sizes = batch["terms"].value_lengths().to_numpy()
    end_offsets = np.cumsum(sizes)
    for row_idx in np.flatnonzero(sizes):
        row_slice = slice(end_offsets[row_idx] - sizes[row_idx], end_offsets[row_idx])
        yield row_idx, terms[row_slice], counts[row_slice]


def _deduplicate_examples(examples: DataFrame, max_examples: int) -> DataFrame:
    """Drop exact and near duplicates, which would make every word of a text look discriminative.

    Keeps one example per label and minimum shingle hash, then deduplicates the same way on the
    maximum hash.
    """

    def compute_hash_bounds(texts: pa.Array) -> list[np.ndarray]:
        hashes = [
            shingle_hashes(text, _SHINGLE_WORDS).view(np.int64)
            for text in to_utf8_bytes(texts)
        ]
        bounds = [
            (values.min(), values.max()) if len(values) else (0, 0) for values in hashes
        ]
        return list(np.array(bounds, np.int64).T)

    examples = stage(
        compact_partitions(examples).withColumn("row", monotonically_increasing_id())
    )
    sample_hash = xxhash64("doc_id", text_hash()).alias("draw")
    selected = map_texts(
        examples,
        compute_hash_bounds,
        "smallest long, largest long",
        ["row", "label", sample_hash],
    )
    for key in ("smallest", "largest"):
        first = F.min(struct("draw", "row", "largest")).alias("first")
        selected = selected.groupBy("label", key).agg(first).select("label", "first.*")
    selected = checkpoint(
        selected.orderBy("draw").limit(max_examples).select("row", "draw")
    )
    return examples.join(broadcast(selected), "row")


def _fit(
    examples: DataFrame,
    vocabulary: pa.Array,
    idf: np.ndarray,
    neighbours: int,
    max_postings: int,
) -> ToxicityModel:
    """Index the examples and calibrate the model on their leave-one-out votes."""
    vectors = stage(
        compact_partitions(
            build_term_vectors(examples, vocabulary, ["doc_id", "label", "draw"])
        )
    )
    sizes = (
        vectors.select("draw", size("terms").alias("size")).toArrow().sort_by("draw")
    )
    hashes_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_postings
    ]
    table = vectors.where(
        col("draw") <= (int(hashes_in_budget[-1]) if len(hashes_in_budget) else None)
    ).toArrow()
    batch = pa.record_batch(table.sort_by("draw").to_struct_array().combine_chunks())

    # Cluster examples by their first term to keep the per-block upper bounds selective.
    sparse_rows = sorted(_iter_sparse_rows(batch), key=lambda row: row[1][0])
    row_indices = np.array([row_idx for row_idx, _, _ in sparse_rows], np.int64)
    index = BlockMaxIndex(
        np.repeat(
            np.arange(len(sparse_rows)), [len(terms) for _, terms, _ in sparse_rows]
        ),
        np.concatenate(
            [np.empty(0, np.int32), *(terms for _, terms, _ in sparse_rows)]
        ),
        np.concatenate(
            [[], *(tf_idf(terms, counts, idf) for _, terms, counts in sparse_rows)]
        ),
        _BLOCK_ROWS,
    )
    doc_ids = batch["doc_id"].to_numpy().astype(np.int64)
    labels = batch["label"].to_numpy()
    model = ToxicityModel(
        vocabulary, idf, index, doc_ids[row_indices], labels[row_indices], neighbours
    )
    votes = np.zeros(len(batch))
    for position, (row_idx, terms, counts) in enumerate(sparse_rows):
        votes[row_idx] = model.vote(terms, counts, without=position)[0]
    return replace(model, curve=_calibrate(votes, labels))


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to the votes, regularized toward a prior that maps a tied vote to 0.5.

    Updates use an upper bound on the Hessian of the loss, so they cannot overshoot.
    """
    prior, l2_penalty = np.array([-4.0, 8.0]), 0.05
    features = np.column_stack([np.ones(len(votes)), votes])
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + l2_penalty * np.eye(2)
    )
    coefs = prior.copy()
    for _ in range(500):
        coefs += inv_hessian_bound @ (
            features.T @ (labels - sigmoid(features @ coefs))
            - l2_penalty * (coefs - prior)
        )
    return float(coefs[0]), float(coefs[1])
