"""The model storage format, and vectorized inference on batches of rows within a task.

A prediction is the ``intercept`` plus three kinds of contribution:

* each of the ``terms`` adds its weight times a numeric input, or times ``fill`` if that is missing;
* each of the ``effects`` adds its weight if a text input equals its category;
* each of the ``trees`` adds one leaf value. Trees are oblivious: all nodes on a level share a
  split, and split i sets bit i of the leaf index if its input exceeds the threshold. A missing
  input never exceeds it.

A trained model may also store effects in a separate table. Those are joined to the rows as the
``EFFECT_COLUMNS`` and added unchanged.

Unknown feature names are treated as missing inputs. Because models are plain rows, they are matched
to data by joins, and a weighted sum of models is itself a model.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.spec import TEXT_INPUTS

MODEL_COLUMNS = {
    "intercept": "double",
    "terms": "array<struct<feature:string,weight:double,fill:double>>",
    "effects": "array<struct<feature:string,category:string,weight:double>>",
    "trees": (
        "array<struct<splits:array<struct<feature:string,threshold:double>>,leaves:array<double>>>"
    ),
}
MODEL_TYPE = (
    f"struct<{','.join(f'{name}:{kind}' for name, kind in MODEL_COLUMNS.items())}>"
)
EFFECT_COLUMNS = tuple(f"{name}_effect" for name in TEXT_INPUTS)


def model_record(
    intercept: float, terms: Sequence[dict] = (), trees: Sequence[dict] = ()
) -> dict:
    """Build a record matching the ``MODEL_TYPE`` schema."""
    return {
        "intercept": float(intercept),
        "terms": list(terms),
        "effects": [],
        "trees": list(trees),
    }


def to_numeric_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns into a matrix, converting nulls to NaN."""
    matrix = np.empty((len(batch), len(columns)), order="F")
    for index, column in enumerate(columns):
        matrix[:, index] = batch[column].to_numpy(zero_copy_only=False)
    return matrix


class Model:
    """A model parsed from JSON that scores a matrix with one column per name in ``inputs``."""

    def __init__(self, model_json: str, inputs: Sequence[str]) -> None:
        record = json.loads(model_json)
        column_indices = {name: column for column, name in enumerate(inputs)}
        self.intercept = record["intercept"]
        self.weights = np.zeros(len(inputs))
        self.if_missing = np.zeros(len(inputs))
        for term in record["terms"]:
            if term["feature"] in column_indices:
                self.weights[column_indices[term["feature"]]] += term["weight"]
                self.if_missing[column_indices[term["feature"]]] += (
                    term["weight"] * term["fill"]
                )
            else:
                self.intercept += term["weight"] * term["fill"]

        effects_by_feature = defaultdict(Counter)
        for effect in record["effects"]:
            effects_by_feature[effect["feature"]][effect["category"]] += effect[
                "weight"
            ]
        self.effects = {
            name: (
                pa.array(list(category_weights)),
                np.array([*category_weights.values(), 0.0]),
            )
            for name, category_weights in effects_by_feature.items()
        }

        # Infinite thresholds, which are never exceeded, pad shallow trees and cover unknown inputs.
        trees = record["trees"]
        depth = max((len(tree["splits"]) for tree in trees), default=0)
        self.split_columns = np.zeros((depth, len(trees)), dtype=np.intp)
        self.thresholds = np.full((depth, len(trees)), np.inf)
        for tree_idx, tree in enumerate(trees):
            for level, split in enumerate(tree["splits"]):
                if split["feature"] in column_indices:
                    self.split_columns[level, tree_idx] = column_indices[
                        split["feature"]
                    ]
                    self.thresholds[level, tree_idx] = split["threshold"]
        self.leaves = np.array([leaf for tree in trees for leaf in tree["leaves"]])
        self.first_leaves = np.cumsum([0, *(len(tree["leaves"]) for tree in trees)])[
            :-1
        ]

    def predict(
        self, numeric_inputs: np.ndarray, text_inputs: pa.RecordBatch
    ) -> np.ndarray:
        """Return the prediction for each row from its numeric and text inputs."""
        leaf_values = self.leaves[
            self.first_leaves + self._leaf_numbers(numeric_inputs)
        ]
        components = (
            self._from_terms(numeric_inputs),
            self._from_effects(text_inputs),
            leaf_values,
        )
        return self.intercept + sum(component.sum(axis=1) for component in components)

    def strengths(
        self, numeric_inputs: np.ndarray, text_inputs: pa.RecordBatch
    ) -> np.ndarray:
        """Return each input's contribution per row, with numeric inputs first.

        A contribution is the prediction minus the prediction with that input missing.
        """
        contributions = self._from_terms(numeric_inputs) - self.if_missing
        leaf_indices = self._leaf_numbers(numeric_inputs)
        level_bits = 1 << np.arange(len(self.split_columns))
        for column in np.unique(self.split_columns):
            masks = level_bits @ (self.split_columns == column)
            trees = np.flatnonzero(masks)
            offsets = self.first_leaves[trees]
            leaf_idx = leaf_indices[:, trees]
            deltas = (
                self.leaves[offsets + leaf_idx]
                - self.leaves[offsets + (leaf_idx & ~masks[trees])]
            )
            contributions[:, column] += deltas.sum(axis=1)
        return np.hstack([contributions, self._from_effects(text_inputs)])

    def total_shifts(
        self, numeric_inputs: np.ndarray, grids: Sequence[Sequence[float]]
    ) -> np.ndarray:
        """Return the change in summed predictions when one input is set to one value in every row.

        ``grids`` lists the values to evaluate for each numeric input. Results follow that order.
        """
        linear_totals = self._from_terms(numeric_inputs).sum(axis=0)
        leaf_indices = self._leaf_numbers(numeric_inputs)
        level_bits = 1 << np.arange(len(self.split_columns))
        shifts = []
        for column, values in enumerate(grids):
            masks = level_bits @ (self.split_columns == column)
            trees = np.flatnonzero(masks)
            offsets = self.first_leaves[trees]
            leaf_idx = leaf_indices[:, trees]
            baseline = linear_totals[column] + self.leaves[offsets + leaf_idx].sum()
            for value in values:
                split_bits = (
                    level_bits @ (value > self.thresholds[:, trees]) & masks[trees]
                )
                tree_total = self.leaves[
                    offsets + (leaf_idx & ~masks[trees] | split_bits)
                ].sum()
                shifts.append(
                    len(numeric_inputs) * value * self.weights[column]
                    + tree_total
                    - baseline
                )
        return np.array(shifts)

    def _from_effects(self, text_inputs: pa.RecordBatch) -> np.ndarray:
        contributions = np.zeros((len(text_inputs), len(TEXT_INPUTS)))
        for column, name in enumerate(TEXT_INPUTS):
            if name in self.effects:
                categories, weights = self.effects[name]
                category_idx = pc.index_in(text_inputs[name], categories).fill_null(
                    len(categories)
                )
                contributions[:, column] = weights[category_idx.to_numpy()]
            if EFFECT_COLUMNS[column] in text_inputs.schema.names:
                contributions[:, column] += text_inputs[
                    EFFECT_COLUMNS[column]
                ].to_numpy()
        return contributions

    def _from_terms(self, numeric_inputs: np.ndarray) -> np.ndarray:
        return np.where(
            np.isnan(numeric_inputs), self.if_missing, numeric_inputs * self.weights
        )

    def _leaf_numbers(self, numeric_inputs: np.ndarray) -> np.ndarray:
        leaf_indices = np.zeros(
            (len(numeric_inputs), len(self.first_leaves)), dtype=np.intp
        )
        for level, columns in enumerate(self.split_columns):
            leaf_indices |= (
                numeric_inputs[:, columns] > self.thresholds[level]
            ).astype(np.intp) << level
        return leaf_indices


class ModelCache(dict):
    """A cache of models by id, each parsed lazily from JSON on first access within a task."""

    def __init__(self, json_by_id: Mapping[str, str], inputs: Sequence[str]) -> None:
        super().__init__()
        self.encoded = json_by_id
        self.inputs = inputs

    def __missing__(self, model_id: str) -> Model:
        self[model_id] = Model(self.encoded[model_id], self.inputs)
        return self[model_id]
