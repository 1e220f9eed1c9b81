"""The model registry, which maps segments to stored models."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    when,
)

from panelcast.functions.labels import (
    format_run_label,
    parse_segment_number,
    deterministic_id,
)
from panelcast.model import MODEL_COLUMNS
from panelcast.operators.scoring import Models
from panelcast.operators.skew import Lookup
from panelcast.session import run_concurrently
from panelcast.sources import folders
from panelcast.sources.tables import ARTIFACTS, DEPLOYMENTS, LEVEL_EFFECTS, table_path
from panelcast.sources.versioned import VersionedTable
from panelcast.spec import PROJECT_NAME

# The ``model_fields`` entry that distinguishes a global model from one with a missing segment.
GLOBAL_FIELD = "named_struct('field_name', 'serves', 'field_text', 'all_segments')"


class Registry:
    """A ``deployments`` table joined to its model artifacts and optional level ``effects``.

    ``resolved`` contains every deployment with its numeric ``segment`` and its ``model``. A
    deployment is ``usable`` if it has both, and ``is_global`` if its model serves all segments.
    """

    def __init__(
        self,
        deployments: DataFrame,
        artifacts: DataFrame,
        effects: DataFrame | None = None,
    ) -> None:
        self.deployments = deployments
        self.artifacts = artifacts
        self.effects = effects
        models_df = artifacts.select("id", struct(*MODEL_COLUMNS).alias("model"))
        segment = parse_segment_number(coalesce("cluster_id", "segmentation_value"))
        resolved_df = (
            deployments.withColumn("segment", segment)
            .join(models_df, "id", "left")
            .selectExpr(
                "*",
                "model IS NOT NULL AND segment IS NOT NULL AS usable",
                f"model IS NOT NULL AND array_contains(model_fields, {GLOBAL_FIELD}) <=> true"
                " AS is_global",
            )
        )
        if effects is None:
            self.resolved = Models.of(resolved_df)
            return
        deployed_effects_df = effects.join(
            deployments.selectExpr("id AS model_id"), "model_id", "left_semi"
        )
        resolved_models, levels = run_concurrently(
            deployments.sparkSession,
            lambda: Models.of(resolved_df),
            lambda: Lookup.of(deployed_effects_df),
        )
        self.resolved = resolved_models.with_levels(levels if levels.size else None)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Registry":
        """Read the registry from a data directory or a training job's output directory."""
        store = ModelStore(spark, folder)
        if store.deployments.exists():
            return cls(store.deployments.read(), store.artifacts(), store.effects())
        read_actions = (
            lambda: DEPLOYMENTS.read(spark, folder),
            lambda: ARTIFACTS.read(spark, folder),
        )
        return cls(*run_concurrently(spark, *read_actions))

    def usable(self) -> Models:
        """Return usable deployments: ``cluster_id``, ``deployment_id``, ``model_id``, ``model``."""
        return self._deployed("usable")

    def for_all_segments(self) -> Models:
        """Return the global deployment with the lowest ID, if any, in the schema of ``usable``."""
        return self._deployed("is_global").transform(first_deployment)

    def unusable(self) -> DataFrame:
        """Return the unusable deployments with a ``reason`` of ``no_segment`` or ``no_model``."""
        reason = when(col("segment").isNull(), "no_segment").otherwise("no_model")
        unusable_df = self.resolved.table.where("NOT (usable OR is_global)")
        return unusable_df.select(*DEPLOYMENTS.columns, reason.alias("reason"))

    def _deployed(self, condition: str) -> Models:
        columns = ("segment AS cluster_id", "deployment_id", "id AS model_id", "model")
        return self.resolved.transform(
            lambda df: df.where(condition).selectExpr(*columns)
        )


def first_deployment(usable: DataFrame) -> DataFrame:
    """Return the first deployment, ordered by segment and then deployment ID."""
    return usable.orderBy("cluster_id", "deployment_id").limit(1)


def first_per_segment(usable: DataFrame) -> DataFrame:
    """Return the deployment with the lowest ID in each segment."""
    row_number = F.row_number().over(
        Window.partitionBy("cluster_id").orderBy("deployment_id")
    )
    return usable.withColumn("place", row_number).where("place = 1").drop("place")


@dataclass(frozen=True)
class TrainingRun:
    """Generates names and IDs for the per-segment models produced by a training run."""

    project: str
    started_at: datetime

    @classmethod
    def start(cls, project: str = PROJECT_NAME) -> "TrainingRun":
        return cls(project, datetime.now(UTC))

    def identify(self, models_df: DataFrame) -> DataFrame:
        """Add ``project_name``, ``project_id``, ``id`` and ``deployment_id`` per ``cluster_id``."""
        segment = coalesce(col("cluster_id").cast("string"), lit("all"))
        run_key = lit(f"{self.project}/{self.started_at.isoformat()}")
        id_names = ("project_id", "id", "deployment_id")
        id_columns = {
            name: deterministic_id(run_key, segment, lit(name)) for name in id_names
        }
        label = format_run_label(self.project, segment, self.started_at)
        return models_df.withColumns({"project_name": label, **id_columns})


def build_training_run_table(models_df: DataFrame) -> DataFrame:
    """Build one training run record per segment from the output of ``TrainingRun.identify``."""
    return models_df.select(
        lit("cluster_id").alias("segmentation_field"),
        col("cluster_id").cast("string").alias("segmentation_value"),
        "project_name",
        col("project_id").alias("project"),
    )


class ModelStore:
    """Saves models and publishes their registry in the layout that ``Registry.read`` expects.

    Model storage is append-only and registry updates are atomic, so every published deployment
    references a saved model even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.path = table_path(folder, ARTIFACTS.name)
        self.effects_path = table_path(folder, LEVEL_EFFECTS.name)
        registry_path = f"{folder.rstrip('/')}/{DEPLOYMENTS.name}"
        self.deployments = VersionedTable(spark, registry_path, ["deployment_id"])

    def registry_or(self, source_dir: str) -> Registry:
        """Read this store's registry, falling back to ``source_dir`` if none is published yet."""
        return Registry.read(
            self.spark, self.folder if self.deployments.exists() else source_dir
        )

    def adopt(self, source_dir: str) -> Registry:
        """Return this store's registry, initializing it from ``source_dir`` if none exists."""
        registry = self.registry_or(source_dir)
        if not self.deployments.exists():
            self.add_artifacts(registry.artifacts, registry.effects)
            self.deployments.replace(registry.deployments)
        return registry

    def url(self, model_id: Column) -> Column:
        """Return the partition path of a saved model; see ``load_model``."""
        return concat(lit(f"{self.path}/model="), model_id)

    def artifacts(self) -> DataFrame:
        """Read all saved model artifacts."""
        return load_model(self.spark, self.path)

    def effects(self) -> DataFrame | None:
        """Read the level effects of all saved models, or return None if none were ever saved."""
        if not folders.exists(self.spark, self.effects_path):
            return None
        effects_df = self.spark.read.schema(LEVEL_EFFECTS.schema).parquet(
            self.effects_path
        )
        return effects_df.select(*LEVEL_EFFECTS.columns)

    def add_artifacts(
        self, artifacts: DataFrame, effects: DataFrame | None = None
    ) -> None:
        """Append ``model_artifacts`` rows and their effects, skipping any already saved."""
        artifacts = artifacts.select(*ARTIFACTS.columns)
        if folders.exists(self.spark, self.path):
            artifacts = artifacts.join(self.artifacts(), "id", "left_anti")
        new_artifacts_df = artifacts.withColumn("model", col("id"))
        write_actions = [
            partial(new_artifacts_df.write.parquet, self.path, "append", "model")
        ]
        if effects is not None:
            if (existing_df := self.effects()) is not None:
                effects = effects.join(
                    existing_df.select("model_id").distinct(), "model_id", "left_anti"
                )
            write_actions.append(
                partial(effects.write.parquet, self.effects_path, "append", "model_id")
            )
        run_concurrently(self.spark, *write_actions)

    def save(self, models_df: DataFrame, levels: Lookup | None = None) -> None:
        """Save fitted models from rows with ``id``, ``project_id``, ``model_type`` and ``model``.

        ``levels`` contains their level effects, keyed by the ``model_id`` used during fitting.
        """
        effects = None
        if levels is not None:
            joined_df = levels.table.join(
                models_df.select("model_id", "id"), "model_id"
            )
            effects = joined_df.withColumn("model_id", col("id")).select(
                *LEVEL_EFFECTS.columns
            )
        self.add_artifacts(
            models_df.select("id", "project_id", "model_type", "model.*"), effects
        )

    def registry_rows(self, models_df: DataFrame, target: str = "qty") -> DataFrame:
        """Build ``deployments`` rows for models with assigned IDs. A null segment means global."""
        attributes = {"model_type": col("model_type"), "target_name": lit(target)}
        fields = [
            struct(lit(name).alias("field_name"), value.alias("field_text"))
            for name, value in attributes.items()
        ]
        segment = col("cluster_id").cast("string")
        global_field = when(segment.isNull(), expr(GLOBAL_FIELD))
        derived_columns = {
            "url": self.url(col("id")),
            "cluster_id": segment,
            "segmentation_value": segment,
            "model_fields": array_compact(array(*fields, global_field)),
        }
        return models_df.withColumns(derived_columns).select(*DEPLOYMENTS.columns)

    def publish(
        self, models_df: DataFrame, levels: Lookup | None = None, target: str = "qty"
    ) -> None:
        """Save models with assigned IDs, then overwrite the registry to deploy only those."""
        self.save(models_df, levels)
        self.deployments.replace(self.registry_rows(models_df, target))


def load_model(spark: SparkSession, url: str) -> DataFrame:
    """Read the ``model_artifacts`` row stored at a deployment's ``url``."""
    return spark.read.schema(ARTIFACTS.schema).parquet(url).select(*ARTIFACTS.columns)
