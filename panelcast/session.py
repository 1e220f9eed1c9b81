"""Spark session helpers for size limits, checkpointing, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GROUP_ROWS_SETTING = "spark.panelcast.maxGroupRows"
TASK_ROWS_SETTING = "spark.panelcast.taskRows"
BROADCAST_BYTES_SETTING = "spark.panelcast.maxBroadcastBytes"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key before the key is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "100000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task when shuffling a large table by series."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "400000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured size."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_python_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a limit is already configured.

    Spark's defaults suit flat rows. With packed rows, batches reach 64 MB and each worker holds
    several copies. Evaluation is lazy, so the limit must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * 2**20))


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, where intermediate results survive executor loss.

    ``spark.checkpoint.dir`` is required on a cluster. Local mode defaults to a temp directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="panelcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/panelcast-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to truncate its lineage."""
    get_checkpoint_root(table.sparkSession)
    return table.checkpoint()


def stage(table: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Stage a large DataFrame as Parquet, truncating lineage but allowing pruning and pushdown."""
    spark = table.sparkSession
    path = new_scratch_path(spark)
    table.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(table.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def cached(
    table: DataFrame, fill_first: bool = False, on_disk: bool = False
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit.

    Set ``fill_first`` to materialize the cache up front, so that concurrent actions do not block
    each other populating it. Set ``on_disk`` for input-sized data, which would otherwise fill the
    executor heaps.
    """
    table.persist(
        StorageLevel.DISK_ONLY if on_disk else StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        if fill_first:
            materialize_cache(table)
        yield table
    finally:
        table.unpersist()


def materialize_cache(table: DataFrame) -> None:
    """Materialize a cached DataFrame with a no-op write."""
    table.select().write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs overlap with large ones."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
