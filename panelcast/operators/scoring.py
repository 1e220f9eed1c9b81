"""One-pass scoring, with stored models or with a Python function."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_json, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from panelcast.functions.prediction import build_prediction_column
from panelcast.model import EFFECT_COLUMNS, Model, to_numeric_matrix
from panelcast.operators.blocks import (
    join_lookup_to_blocks,
    map_blocks,
    map_rows,
    pack_blocks,
)
from panelcast.operators.skew import Lookup
from panelcast.spec import NUMERIC_INPUTS, TEXT_INPUTS

# Up to this size, models are inlined in the query plan; beyond it, planning time outweighs the gain.
INLINE_MODEL_BYTES = 128 * 2**10
# Up to this size, a copy of the models uses less task memory than a second Python process.
_MAX_BROADCAST_MODEL_BYTES = 16 * 2**20

# A black-box model: a callable that takes a batch of rows and returns one prediction per row.
BatchModel = Callable[[pd.DataFrame], ArrayLike]


@dataclass(frozen=True)
class Models(Lookup):
    """A lookup with ``model_id`` and ``model`` columns, plus ``levels`` if any model has them.

    ``levels`` has the columns of ``tables.LEVEL_EFFECTS``.
    """

    levels: Lookup | None = None

    def with_levels(self, levels: Lookup | None) -> "Models":
        return replace(self, levels=levels)

    def add_effects(self, rows: DataFrame) -> DataFrame:
        """Add the ``EFFECT_COLUMNS`` to rows that have a ``model_id``, if ``levels`` is set."""
        if self.levels is None:
            return rows
        joined = rows
        for feature, effect_col in zip(TEXT_INPUTS, EFFECT_COLUMNS, strict=True):
            renamed = col("category").alias(feature), col("weight").alias(effect_col)
            effects = self.levels.where(col("feature") == feature).select(
                "model_id", *renamed
            )
            joined = effects.attach(
                joined, ["model_id", feature], "left", keys_from=rows
            )
        return joined.select(*rows.columns, *EFFECT_COLUMNS).fillna(
            0.0, list(EFFECT_COLUMNS)
        )

    def complete(self, scored: DataFrame) -> DataFrame:
        """Add the level effects to the ``prediction`` of rows that have a ``model_id``."""
        if self.levels is None:
            return scored
        total = expr(" + ".join(["prediction", *EFFECT_COLUMNS]))
        return (
            self.add_effects(scored)
            .withColumn("prediction", total)
            .drop(*EFFECT_COLUMNS)
        )


def score_rows(
    rows: DataFrame,
    models: Models,
    on: Sequence[str] = ("cluster_id",),
    inputs: Sequence[str] = NUMERIC_INPUTS,
) -> DataFrame:
    """Join each row to every model that matches the join keys ``on``, and add ``prediction``.

    ``models`` has a ``model`` column in the stored format; its other columns are added to the
    rows. Missing ``inputs`` must be null. Small model sets are inlined as one JVM expression,
    medium ones are shipped in the task closure, and large ones are joined to blocks of rows.
    """
    metadata_cols = [
        column for column in models.table.columns if column not in (*on, "model")
    ]
    if not (models.is_small and models.size <= _MAX_BROADCAST_MODEL_BYTES):
        scored = score_blocks(
            pack_blocks(rows, on), models, on, rows.drop(*on).schema, inputs
        )
        return models.complete(
            scored.select(*rows.columns, *metadata_cols, "prediction")
        )

    serialized = serialize_models(models).transform(
        lambda table: table.withColumn("_key", xxhash64("model"))
    )
    models_by_key = dict(sorted(serialized.table.select("_key", "model").collect()))
    routed = serialized.transform(lambda table: table.drop("model")).attach(rows, on)
    if models.size <= INLINE_MODEL_BYTES:
        scored = routed.withColumn(
            "prediction", build_prediction_column("_key", models_by_key, inputs)
        )
        return models.complete(scored.drop("_key"))

    def score(block: pa.RecordBatch, context: dict) -> list[ArrayLike]:
        model = Model(models_by_key[context["_key"]], inputs)
        return [*block.columns, model.predict(to_numeric_matrix(block, inputs), block)]

    output_schema = _append_double_field(routed.drop("_key").schema, "prediction")
    scored = map_rows(routed, ["_key"], score, output_schema)
    return models.complete(scored.select(*rows.columns, *metadata_cols, "prediction"))


def score_blocks(
    blocks: DataFrame,
    models: Lookup,
    on: Sequence[str],
    passthrough_schema: StructType,
    inputs: Sequence[str] = NUMERIC_INPUTS,
) -> DataFrame:
    """Score packed rows with each model, returning the passthrough columns and ``prediction``."""
    passthrough_cols = passthrough_schema.names

    def score(rows: pa.RecordBatch, context: dict) -> list[ArrayLike]:
        predictions = Model(context["model"], inputs).predict(
            to_numeric_matrix(rows, inputs), rows
        )
        return [*rows.select(passthrough_cols).columns, predictions]

    routed = join_lookup_to_blocks(serialize_models(models), blocks, on)
    metadata_cols = [
        column for column in routed.columns if column not in ("block", "model")
    ]
    return map_blocks(
        routed,
        metadata_cols,
        score,
        _append_double_field(passthrough_schema, "prediction"),
    )


def serialize_models(models: Lookup) -> Lookup:
    """Serialize the ``model`` column to JSON, the format that tasks receive."""
    return models.transform(lambda table: table.withColumn("model", to_json("model")))


def score_batches(
    rows: DataFrame,
    model: BatchModel,
    passthrough: Sequence[str],
    output: str = "prediction",
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Score with a Python model on the executors, without a shuffle.

    The model receives all but the ``hidden`` columns. The result holds the ``passthrough`` columns,
    which stay in Arrow and are therefore unchanged, and the prediction as ``output``.
    """
    passthrough_cols = list(passthrough)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = call_model(model, as_pandas(batch.drop_columns(list(hidden))))
            yield batch.select(passthrough_cols).append_column(
                output, pa.array(predictions, from_pandas=True)
            )

    return rows.mapInArrow(
        score, _append_double_field(rows.select(passthrough_cols).schema, output)
    )


def call_model(model: BatchModel, rows: pd.DataFrame) -> np.ndarray:
    """Call a Python model and validate that it returns one prediction per row."""
    row_count = len(rows)
    predictions = np.asarray(model(rows), dtype=np.float64)
    if predictions.shape not in ((row_count,), (row_count, 1)):
        raise ValueError(
            f"the model returned predictions of shape {predictions.shape} for {row_count} rows"
        )
    return predictions.ravel()


def as_pandas(rows: pa.RecordBatch) -> pd.DataFrame:
    """Convert rows to pandas for user code, with null numbers as NaN and dates as ``datetime64``."""
    return rows.to_pandas(date_as_object=False, use_threads=False)


def _append_double_field(schema: StructType, name: str) -> StructType:
    return StructType([*schema, StructField(name, DoubleType())])
