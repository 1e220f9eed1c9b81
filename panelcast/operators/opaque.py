"""Scoring with a different black-box model for each deployment."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_position, col, lit

from panelcast.operators.scoring import BatchModel, call_model, score_batches
from panelcast.operators.skew import Lookup, Transform
from panelcast.session import BROADCAST_BYTES_SETTING, stage


@dataclass(frozen=True)
class TableModel:
    """A model that adds ``prediction`` to a Spark DataFrame, like an MLlib ``transform``."""

    transform: Transform


OpaqueModel = BatchModel | TableModel
# Takes a registry row, including its ``segment`` and stored ``model``, and returns the loaded model.
ModelLoader = Callable[[Row], OpaqueModel]


def load_models(deployments: Lookup, loader: ModelLoader) -> dict[str, OpaqueModel]:
    """Call ``loader`` once for each registry row.

    The models are serialized into the task closure. If a model is too large for that, the loader
    should return a function that fetches it on the executor.
    """
    if not deployments.is_small:
        raise ValueError(
            f"the registry is larger than {BROADCAST_BYTES_SETTING} lets a job load"
        )
    return {row.deployment_id: loader(row) for row in deployments.table.collect()}


def score_by_deployment(
    rows: DataFrame, models: Mapping[str, OpaqueModel]
) -> DataFrame:
    """Add ``prediction`` to each row using the model for its ``deployment_id``.

    All batch models share one pass. Each table model reads its own partition of the staged rows.
    """
    table_models = {
        name: model for name, model in models.items() if isinstance(model, TableModel)
    }
    predict_batch = partial(
        _predict_by_deployment,
        {name: models[name] for name in models.keys() - table_models.keys()},
    )
    rows = rows.drop("qty")
    score_in_batches = partial(
        score_batches, model=predict_batch, passthrough=rows.columns
    )
    if not table_models:
        return score_in_batches(rows)

    scorer_index = array_position(lit(list(table_models)), col("deployment_id"))
    staged_df = stage(rows.withColumn("_scorer", scorer_index), partition_by="_scorer")
    scorers = [score_in_batches, *(model.transform for model in table_models.values())]
    scored_dfs = (
        scorer(staged_df.where(col("_scorer") == index).drop("_scorer"))
        for index, scorer in enumerate(scorers)
    )
    return reduce(
        DataFrame.union, (df.select(*rows.columns, "prediction") for df in scored_dfs)
    )


def _predict_by_deployment(
    models: Mapping[str, BatchModel], rows: pd.DataFrame
) -> np.ndarray:
    predictions = np.empty(len(rows))
    for deployment_id, indices in rows.groupby("deployment_id").indices.items():
        predictions[indices] = call_model(
            models[deployment_id], rows.iloc[indices].reset_index(drop=True)
        )
    return predictions
