"""Partitioned streaming tables, where a micro-batch reads and writes only affected partitions.

Each batch adds a delta *layer* to every partition it writes to, then commits a small manifest that
lists all active layers. A partition that reaches ``MAX_LAYERS`` is compacted on its next update.
A retention policy can remove folders that the latest commits no longer reference.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from panelcast.sources import folders

MAX_LAYERS = 8
SKU_BUCKETS = 32


def hour_partition_expr(column: str) -> str:
    return f"{day_partition_expr(column)} * 24 + coalesce(hour({column}), 0)"


def day_partition_expr(column: str = "sale_date") -> str:
    return f"coalesce(unix_date(date({column})), 0)"


def week_partition_expr(column: str = "sale_date") -> str:
    return f"{day_partition_expr(column)} div 7"


def sku_bucket_expr(num_buckets: int = SKU_BUCKETS) -> str:
    return f"pmod(xxhash64(sku), {num_buckets})"


@dataclass(frozen=True)
class Batch:
    """A micro-batch's ID (``number``), partition SQL (``part_of``) and partitions (``parts``)."""

    number: int
    part_of: str
    parts: frozenset[str]

    @classmethod
    def of(cls, rows: DataFrame, number: int, part_of: str) -> "Batch":
        partitions_df = rows.selectExpr(f"string({part_of})").distinct()
        return cls(number, part_of, frozenset(p for (p,) in partitions_df.collect()))


@dataclass(frozen=True)
class LiveTable:
    """A partitioned table where upserts replace all existing rows with the same non-null ``key``.

    Without a key, it is an append-only log. Replaying a committed batch, for example after a crash,
    is a no-op.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()

    def read(self, batch_column: str | None = None) -> DataFrame:
        """Read all current rows; ``batch_column`` adds the ID of the batch that wrote each row."""
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"no committed batch of a table in {self.path}")
        df = self._current(commit, commit["layers"]).drop("_removed")
        if batch_column is None:
            return df.drop("_batch")
        return df.withColumnRenamed("_batch", batch_column)

    def before(self, batch: Batch) -> DataFrame | None:
        """Read the affected partitions as of before ``batch``, or return None if none existed."""
        commit = self._last_commit(before=batch.number)
        if commit is None or not batch.parts & commit["layers"].keys():
            return None
        return self._current(commit, batch.parts).drop("_batch", "_removed")

    def after(self, batch: Batch) -> DataFrame:
        """Read the affected partitions as of the commit of ``batch``."""
        commit = self._last_commit(before=batch.number + 1)
        return self._current(commit, batch.parts).drop("_batch", "_removed")

    def with_stored(
        self, incoming_df: DataFrame, batch: Batch, join_keys: Sequence[str]
    ) -> DataFrame:
        """Union ``incoming_df``, flagged ``is_new``, with stored rows matching on ``join_keys``."""
        new_df = incoming_df.withColumn("is_new", lit(True))
        if (stored_df := self.before(batch)) is None:
            return new_df
        matched_df = stored_df.join(
            incoming_df.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )
        return new_df.union(matched_df.select(*incoming_df.columns, lit(False)))

    def upsert(
        self, rows: DataFrame, batch: Batch, retract: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``. Existing rows for keys in ``retract`` are deleted, replaced or not."""
        changes_df = rows.withColumn("_removed", lit(False))
        if retract is not None:
            tombstones_df = retract.select(*self.key, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_batch", lit(batch.number).cast("bigint"))
        empty_commit = {"batch": -1, "part_of": batch.part_of, "layers": {}}
        commit = self._last_commit() or empty_commit | {
            "schema": changes_df.schema.jsonValue()
        }
        if commit["part_of"] != batch.part_of:
            raise ValueError(
                f"{self.path} is cut by {commit['part_of']}, not {batch.part_of}"
            )
        if commit["batch"] >= batch.number:
            return

        layers = commit["layers"]
        if partitions_to_compact := [
            p for p in batch.parts if len(layers.get(p, ())) >= MAX_LAYERS
        ]:
            changes_df = changes_df.unionByName(
                self._current(commit, partitions_to_compact)
            )
            layers = {
                p: names
                for p, names in layers.items()
                if p not in partitions_to_compact
            }
        layer = f"batch-{batch.number}-{uuid.uuid4().hex[:8]}"
        partitioned_df = changes_df.withColumn("part", expr(batch.part_of)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{layer}")
        for name in folders.list_folder(self.spark, f"{self.path}/{layer}"):
            if name.startswith("part="):
                layers.setdefault(name.removeprefix("part="), []).append(layer)
        manifest = json.dumps(commit | {"batch": batch.number, "layers": layers})
        folders.write_text(
            self.spark, f"{self.path}/commits/{batch.number:010d}", manifest
        )

    def _last_commit(self, before: float = float("inf")) -> dict | None:
        names = folders.list_folder(self.spark, f"{self.path}/commits")
        commit_files = [name for name in names if name.isdigit() and int(name) < before]
        if not commit_files:
            return None
        return json.loads(
            folders.read_text(self.spark, f"{self.path}/commits/{commit_files[-1]}")
        )

    def _current(self, commit: dict, partitions: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.path}/{layer}/part={partition}"
            for partition in partitions
            for layer in commit["layers"].get(partition, ())
        ]
        df = self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *paths
        )
        if self.key and commit["batch"] > 0:
            max_batch_id = F.max("_batch").over(Window.partitionBy(*self.key))
            df = (
                df.withColumn("_newest", max_batch_id)
                .where("_batch = _newest")
                .drop("_newest")
            )
        return df.where("NOT _removed")
