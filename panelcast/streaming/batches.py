"""Helpers for running ``availableNow`` streaming queries that write to an output folder."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from panelcast.sources.outputs import Outputs
from panelcast.sources.tables import table_path
from panelcast.streaming.tables import LiveTable


def process_available(
    stream_df: DataFrame,
    outputs: Outputs,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_fn(batch_df, batch_id)`` on each pending micro-batch of the query ``name``."""
    writer = stream_df.writeStream.foreachBatch(batch_fn).trigger(availableNow=True)
    writer.start(
        checkpointLocation=outputs.path(f"checkpoints/{name}")
    ).awaitTermination()


def append_available(stream_df: DataFrame, outputs: Outputs, name: str) -> DataFrame:
    """Append all new rows to the table ``name`` exactly once, and return that table."""
    path = table_path(outputs.folder, name)
    writer = stream_df.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        path, checkpointLocation=outputs.path(f"checkpoints/{name}")
    ).awaitTermination()
    return outputs.spark.read.schema(stream_df.schema).parquet(path)


def open_live_table(outputs: Outputs, name: str, key: Sequence[str] = ()) -> LiveTable:
    """Return the ``LiveTable`` called ``name`` in the output folder."""
    return LiveTable(outputs.spark, outputs.path(name), key)
