"""Executor-side recursive forecasting, vectorized over a batch of series."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.model import EFFECT_COLUMNS, ModelCache
from panelcast.operators.scoring import BatchModel, as_pandas, call_model
from panelcast.spec import COVARIATES, TEXT_INPUTS, FeatureGrid


class Timeline:
    """The target values of a batch of packed series, concatenated into one array.

    Each series has ``lookback`` NaN-padded slots for its history, followed by one slot for each of
    its ``rows``. The slots preceding any row are therefore exactly its lookback window.
    """

    def __init__(self, series: pa.RecordBatch, grid: FeatureGrid) -> None:
        self.rows = pa.RecordBatch.from_struct_array(series["rows"].flatten())
        self.owners, self._places = _list_indices_and_positions(series["rows"])
        self._lookback = grid.lookback
        self._slots = np.arange(len(self.rows)) + (self.owners + 1) * grid.lookback
        self._targets = np.full(len(self.rows) + len(series) * grid.lookback, np.nan)
        self._targets[self._slots] = self.rows["qty"].to_numpy(zero_copy_only=False)

        series_indices, offsets = _list_indices_and_positions(series["history"])
        history = series["history"].flatten().to_numpy(zero_copy_only=False)
        self._targets[self._slots[self._places == 0][series_indices] - 1 - offsets] = (
            history
        )

        # Mask of the lookback positions each feature averages, and its minimum observation count.
        lags, widths = np.array(list(grid.spans.values())).T
        distances = np.arange(grid.lookback, 0, -1)[:, None]
        self._reads = ((distances >= lags) & (distances < lags + widths)).astype(
            np.float64
        )
        self._needs = widths if grid.strict else 1

    def steps(self) -> Iterator[np.ndarray]:
        """Yield row indices per forecast step: each series' first day, then its second, etc."""
        days = self.rows["sale_date"].cast(pa.int32()).to_numpy()
        day_changes = np.cumsum(np.diff(days, prepend=days[:1]) != 0)
        steps = day_changes - day_changes[np.arange(len(days)) - self._places]
        for step in range(steps.max() + 1):
            yield np.flatnonzero(steps == step)

    def features(self, row_indices: np.ndarray) -> np.ndarray:
        """Compute features for the given rows from the current targets, with NaN where missing."""
        windows = self._recent(self._targets, row_indices)
        is_present = np.isfinite(windows)
        counts = is_present @ self._reads
        totals = np.where(is_present, windows, 0.0) @ self._reads
        return totals / np.where(counts >= self._needs, counts, np.nan)

    def reads_any(self, row_indices: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
        """Return whether each feature of the given rows depends on any row in ``row_mask``."""
        slot_mask = np.zeros(len(self._targets))
        slot_mask[self._slots] = row_mask
        return self._recent(slot_mask, row_indices) @ self._reads > 0

    def record(self, row_indices: np.ndarray, targets: np.ndarray) -> None:
        """Overwrite the targets of the given rows."""
        self._targets[self._slots[row_indices]] = targets

    def targets(self) -> np.ndarray:
        """Return the current target of every row."""
        return self._targets[self._slots]

    def _recent(self, values: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        return sliding_window_view(values, self._lookback)[
            self._slots[row_indices] - self._lookback
        ]


def _list_indices_and_positions(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its position within that list."""
    sizes = pc.list_value_length(lists).to_numpy()
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(sizes) - sizes)[parent_indices],
    )


class SeriesModels:
    """Predicts each row of a timeline with its series' stored model, or else with ``fallback``."""

    def __init__(
        self,
        series: pa.RecordBatch,
        timeline: Timeline,
        grid: FeatureGrid,
        model_cache: ModelCache,
        fallback: BatchModel | None = None,
    ) -> None:
        model_ids = series["model_id"].dictionary_encode(null_encoding="encode")
        self._choices = model_ids.indices.to_numpy()[timeline.owners]
        self._models = [
            None if key is None else model_cache[key]
            for key in model_ids.dictionary.to_pylist()
        ]
        self._effects = [
            name for name in EFFECT_COLUMNS if name in timeline.rows.schema.names
        ]
        self._texts = timeline.rows.select([*TEXT_INPUTS, *self._effects])
        self._known_ahead = timeline.rows.drop_columns(
            ["qty", "actuals", *self._effects]
        )
        self._feature_names = grid.names
        self._fallback = fallback

    def predict(
        self,
        row_indices: np.ndarray,
        numeric_inputs: np.ndarray,
        text_inputs: pa.RecordBatch | None = None,
    ) -> np.ndarray:
        """Predict the given rows, optionally overriding their text inputs with ``text_inputs``.

        Rows without any model get NaN. Effects joined from a table always correspond to the rows'
        original text inputs.
        """
        predictions = np.full(len(row_indices), np.nan)
        model_indices = self._choices[row_indices]
        if text_inputs is None:
            text_inputs = self._texts.take(row_indices)
        else:
            for name in self._effects:
                text_inputs = text_inputs.append_column(
                    name, self._texts[name].take(row_indices)
                )
        for model_index in np.unique(model_indices):
            positions = np.flatnonzero(model_indices == model_index)
            if model := self._models[model_index]:
                predictions[positions] = model.predict(
                    numeric_inputs[positions], text_inputs.take(positions)
                )
            elif self._fallback is not None:
                features = pd.DataFrame(
                    numeric_inputs[positions, len(COVARIATES) :],
                    columns=self._feature_names,
                )
                model_inputs = pd.concat(
                    [
                        as_pandas(self._known_ahead.take(row_indices[positions])),
                        features,
                    ],
                    axis=1,
                )
                predictions[positions] = call_model(self._fallback, model_inputs)
        return predictions
