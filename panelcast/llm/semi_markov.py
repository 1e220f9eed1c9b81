"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Each segment is either a single non-entity token
with label 0, or a candidate span with an entity label, scored from span-level features. Each pair
of adjacent segments adds a transition score for its labels.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
_LEARNING_RATE = 0.4


class Candidate(NamedTuple):
    """A candidate entity span over the half-open token range ``[first, stop)``."""

    first: int
    stop: int
    features: Sequence[str]


class Example(NamedTuple):
    """A training sequence: its token count, candidate spans and their gold labels (mostly 0)."""

    tokens: int
    candidates: Sequence[Candidate]
    labels: Sequence[int]


class _Lattice:
    """All segments of a token sequence: the candidate spans, then one outside segment per token."""

    def __init__(
        self, num_tokens: int, candidates: Sequence[Candidate], rows: dict[str, int]
    ):
        self.tokens = num_tokens
        self.features = [
            [rows[name] for name in span.features if name in rows]
            for span in candidates
        ]
        self.first = np.array(
            [*(span.first for span in candidates), *range(num_tokens)]
        )
        self.stop = np.array(
            [*(span.stop for span in candidates), *range(1, num_tokens + 1)]
        )
        self.starting = defaultdict(list)
        self.ending = defaultdict(list)
        for segment, (start, stop) in enumerate(
            zip(self.first.tolist(), self.stop.tolist())
        ):
            self.starting[start].append(segment)
            self.ending[stop].append(segment)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        scores = np.full((len(self.first), weights.shape[1]), -np.inf)
        for segment, features in enumerate(self.features):
            scores[segment, 1:] = weights[features, 1:].sum(axis=0)
        scores[len(self.features) :, OUTSIDE] = 0.0
        return scores


@dataclass(frozen=True)
class SemiMarkovModel:
    """A semi-Markov CRF with parameters ``weights[feature, label]`` and ``transitions[from, to]``."""

    rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], labels: int, epochs: int = 4, seed: int = 0
    ) -> "SemiMarkovModel":
        """Maximise the conditional likelihood with AdaGrad.

        ``labels`` is the number of labels, including ``OUTSIDE``.
        """
        names = {
            name
            for example in examples
            for span in example.candidates
            for name in span.features
        }
        feature_index = {name: index for index, name in enumerate(sorted(names))}
        model = cls(
            feature_index,
            np.zeros((len(feature_index), labels)),
            np.zeros((labels, labels)),
        )
        lattices = [
            _Lattice(example.tokens, example.candidates, feature_index)
            for example in examples
        ]
        parameters = (model.weights, model.transitions)
        accumulators = [np.full_like(param, 0.1) for param in parameters]
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for index in rng.permutation(len(examples)):
                gradients = model._gradients(lattices[index], examples[index].labels)
                for param, accumulator, gradient in zip(
                    parameters, accumulators, gradients
                ):
                    accumulator += gradient**2
                    param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def decode(
        self, num_tokens: int, candidates: Sequence[Candidate]
    ) -> list[tuple[Candidate, int]]:
        """Return the entity spans and labels on the Viterbi path. Ties resolve to ``OUTSIDE``."""
        lattice = _Lattice(num_tokens, candidates, self.rows)
        scores = lattice.scores(self.weights)
        viterbi = self._at_start(num_tokens)
        incoming = np.empty_like(viterbi)
        for pos in range(num_tokens):
            incoming[pos] = (viterbi[pos, :, None] + self.transitions).max(axis=0)
            ending = lattice.ending[pos + 1]
            viterbi[pos + 1] = (incoming[lattice.first[ending]] + scores[ending]).max(
                axis=0
            )

        entities, pos, label = [], num_tokens, OUTSIDE
        while pos:
            label = int((viterbi[pos] + self.transitions[:, label]).argmax())
            ending = lattice.ending[pos]
            path_scores = incoming[lattice.first[ending], label] + scores[ending, label]
            segment = ending[path_scores.argmax()]
            if label != OUTSIDE:
                entities.append((candidates[segment], label))
            pos = int(lattice.first[segment])
        return entities[::-1]

    def marginals(self, num_tokens: int, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the marginal probability of each entity label for each candidate."""
        return self._expectations(_Lattice(num_tokens, candidates, self.rows))[0][
            : len(candidates)
        ]

    def _at_start(self, num_tokens: int) -> np.ndarray:
        """Initialize scores by position and last label. Sequence boundaries count as ``OUTSIDE``."""
        scores = np.full((num_tokens + 1, len(self.transitions)), -np.inf)
        scores[0, OUTSIDE] = 0.0
        return scores

    def _expectations(self, lattice: _Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected counts of labelled segments and transitions with forward-backward."""
        logsumexp = np.logaddexp.reduce
        num_tokens = lattice.tokens
        scores = lattice.scores(self.weights)
        forward = self._at_start(num_tokens)
        incoming = np.empty_like(forward)
        for pos in range(num_tokens):
            incoming[pos] = logsumexp(forward[pos, :, None] + self.transitions)
            ending = lattice.ending[pos + 1]
            forward[pos + 1] = logsumexp(
                incoming[lattice.first[ending]] + scores[ending]
            )

        outgoing = self._at_start(num_tokens)[::-1]
        backward = np.empty_like(outgoing)
        for pos in range(num_tokens, -1, -1):
            if starting := lattice.starting[pos]:
                outgoing[pos] = logsumexp(
                    scores[starting] + backward[lattice.stop[starting]]
                )
            backward[pos] = logsumexp(self.transitions + outgoing[pos], axis=1)

        log_z = backward[0, OUTSIDE]
        segment_scores = incoming[lattice.first] + scores + backward[lattice.stop]
        transition_scores = (
            forward[:, :, None] + self.transitions + outgoing[:, None, :]
        )
        return np.exp(segment_scores - log_z), np.exp(transition_scores - log_z).sum(
            axis=0
        )

    def _gradients(
        self, lattice: _Lattice, labels: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients: observed counts minus expected counts."""
        segment_grads, transition_grads = (
            -counts for counts in self._expectations(lattice)
        )
        entity_by_start = {
            lattice.first[index]: index for index in np.flatnonzero(labels)
        }
        pos, prev_label = 0, OUTSIDE
        while pos <= lattice.tokens:
            label, next_pos = OUTSIDE, pos + 1
            if (segment := entity_by_start.get(pos)) is not None:
                label = labels[segment]
                next_pos = lattice.stop[segment]
                segment_grads[segment, label] += 1
            transition_grads[prev_label, label] += 1
            pos, prev_label = next_pos, label
        weight_grads = np.zeros_like(self.weights)
        for features, segment_grad in zip(lattice.features, segment_grads):
            weight_grads[features] += segment_grad
        return weight_grads, transition_grads
