"""Publish a run's forecast to the table that the monitoring jobs read."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from panelcast.sources.outputs import Outputs
from panelcast.sources.tables import PUBLISHED


def list_published_cutoffs(outputs: Outputs) -> list[date]:
    return [
        date.fromisoformat(value)
        for value in outputs.partition_values(PUBLISHED.name, "cutoff_date")
    ]


def publish(
    outputs: Outputs,
    forecast_df: DataFrame,
    cutoff: date,
    published_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the ``cutoff`` partition of ``forecast_series`` with a forecast and read it back.

    The new ``row_id`` values are greater than all previously published ones.
    """
    start_row_id = 0
    if list_published_cutoffs(outputs):
        start_row_id = (
            PUBLISHED.read(outputs.spark, outputs.folder)
            .agg(F.max("row_id"))
            .first()[0]
            or 0
        ) + 1
    timestamp = (published_at or datetime.now(UTC)).replace(tzinfo=None)
    audit_columns = {
        "row_id": start_row_id + monotonically_increasing_id(),
        "published_at": lit(timestamp.isoformat()).cast("timestamp_ntz"),
    }
    columns = [column for column in PUBLISHED.columns if column != "cutoff_date"]
    partition_df = forecast_df.withColumns(audit_columns).select(*columns)
    return outputs.write_partition(PUBLISHED.name, partition_df, "cutoff_date", cutoff)
