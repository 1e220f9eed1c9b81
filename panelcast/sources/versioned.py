"""Atomic upserts on plain Parquet.

Each write goes to a new version folder and becomes visible only once its commit marker exists, so a
partial write leaves the table unchanged. An upsert writes only the changed rows. Committed versions
are immutable; a retention policy can remove those older than the latest full snapshot.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.sources import folders
from panelcast.sources.formats import write_files

COMMIT_MARKER = "_COMMITTED"
# Compact the table into a full snapshot after this many upserts to keep reads cheap.
UPSERTS_PER_FULL_VERSION = 8

_VERSION_FOLDER = re.compile(r"v([0-9]{10})-(full|upsert)")


class _Version(NamedTuple):
    number: int
    is_full: bool
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table that supports upserts on a non-null ``key``.

    The key need not be unique: an upsert replaces all existing rows for a key with its new rows.
    Without a key, the table is an append-only log.

    Writers that may be replayed, such as micro-batches, pass a monotonically increasing ``version``
    for idempotency: writing an already committed version is a no-op.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self, version_column: str | None = None) -> DataFrame:
        """Read the current rows; ``version_column`` adds the version that wrote each row."""
        active_versions = self._live_versions()
        if not active_versions:
            raise FileNotFoundError(f"no committed version of a table in {self.path}")
        df = self._combine(active_versions).drop("_removed")
        if version_column is None:
            return df.drop("_version")
        return df.withColumnRenamed("_version", version_column)

    def read_log(self) -> DataFrame:
        """Read the latest snapshot and subsequent upserts without a join, keeping superseded rows.

        Each row has the ``_version`` that wrote it. Rows flagged ``_removed`` are tombstones.
        """
        active_versions = self._live_versions()
        if not active_versions:
            raise FileNotFoundError(f"no committed version of a table in {self.path}")
        schema = self.spark.read.parquet(active_versions[0].path).schema
        return self.spark.read.schema(schema).parquet(
            *(v.path for v in active_versions)
        )

    def read_before(self, version: int) -> DataFrame | None:
        """Read the table as it was before ``version``, or return None if it did not exist yet."""
        versions = self._live_versions(before=version)
        return (
            self._combine(versions).drop("_version", "_removed") if versions else None
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``, excluding tombstones."""
        df = self.spark.read.parquet(self._folder(version, "upsert"))
        return df.where("NOT _removed").drop("_version", "_removed")

    def seed(self, build_df: Callable[[], DataFrame]) -> None:
        """Create the table from ``build_df()`` if it does not exist."""
        if not self.exists():
            self.replace(build_df())

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Overwrite the table with ``rows`` and return the version number."""
        active_versions = self._live_versions()
        number = _next_version_number(active_versions) if version is None else version
        if number >= _next_version_number(active_versions):
            self._commit(_with_version_metadata(rows, number), number, "full")
        return number

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        retract: DataFrame | None = None,
    ) -> int:
        """Upsert ``rows`` by key and return the version number.

        Existing rows for keys in ``retract`` are deleted even if ``rows`` has no replacements.
        """
        active_versions = self._live_versions()
        if not active_versions:
            return self.replace(rows, version)
        number = _next_version_number(active_versions) if version is None else version
        if number < _next_version_number(active_versions):
            return number
        changes_df = _with_version_metadata(rows, number)
        if retract is not None:
            tombstones_df = _with_version_metadata(
                retract.select(*self.key), number, removed=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, number, "upsert")
        if len(active_versions) >= UPSERTS_PER_FULL_VERSION:
            self._commit(self._combine(self._live_versions()), number, "full")
        return number

    def _folder(self, number: int, kind: str) -> str:
        return f"{self.path}/v{number:010d}-{kind}"

    def _commit(self, rows: DataFrame, number: int, kind: str) -> None:
        folder = self._folder(number, kind)
        write_files(rows, folder, "parquet")
        folders.touch(self.spark, f"{folder}/{COMMIT_MARKER}")

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """Return the latest committed snapshot, followed by the upserts committed after it."""
        matches = map(
            _VERSION_FOLDER.fullmatch, folders.list_folder(self.spark, self.path)
        )
        versions = [
            _Version(int(match[1]), match[2] == "full", f"{self.path}/{match[0]}")
            for match in matches
            if match and (before is None or int(match[1]) < before)
        ]
        active_versions = []
        for version in sorted(versions, reverse=True):
            if folders.exists(self.spark, f"{version.path}/{COMMIT_MARKER}"):
                active_versions.insert(0, version)
                if version.is_full:
                    break
        return active_versions

    def _combine(self, active_versions: list[_Version]) -> DataFrame:
        snapshot, *upserts = active_versions
        base_df = self.spark.read.parquet(snapshot.path)
        if not upserts:
            return base_df
        changes_df = self.spark.read.schema(base_df.schema).parquet(
            *(v.path for v in upserts)
        )
        if not self.key:
            return base_df.union(changes_df)
        unchanged_df = base_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        if len(upserts) > 1:
            max_version = F.max("_version").over(Window.partitionBy(*self.key))
            changes_df = changes_df.withColumn("_newest", max_version).where(
                "_version = _newest"
            )
        upserted_df = changes_df.where("NOT _removed")
        return unchanged_df.select(base_df.columns).union(
            upserted_df.select(base_df.columns)
        )


def _next_version_number(active_versions: list[_Version]) -> int:
    return active_versions[-1].number + 1 if active_versions else 0


def _with_version_metadata(
    rows: DataFrame, number: int, removed: bool = False
) -> DataFrame:
    return rows.withColumns(
        {"_version": lit(number).cast("bigint"), "_removed": lit(removed)}
    )
