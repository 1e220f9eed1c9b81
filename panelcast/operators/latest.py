"""Deduplication of versioned records, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, max_by, struct

from panelcast.operators.skew import (
    apply_with_skew_handling,
    partition_by_key,
    estimate_skew,
)


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record per key. Rows with the same key and version must be identical.

    Map-side aggregation makes this safe for skewed keys. Best for narrow, numeric rows.
    """
    version = (
        col(version_columns[0])
        if len(version_columns) == 1
        else struct(*version_columns)
    )
    latest_values = [
        max_by(column, version).alias(column)
        for column in df.columns
        if column not in key_columns
    ]
    return df.groupBy(*key_columns).agg(*latest_values).select(df.columns)


def deduplicate_scan(
    scan_df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Like ``get_latest_records``, for a large scan whose first key column identifies the series.

    Most keys have one version, so map-side aggregation would hold a whole input split in memory.
    It is used only for skewed series. The rest are first repartitioned into tasks of bounded size.
    """
    series_column = key_columns[0]
    hot_keys, row_count = estimate_skew(scan_df, [series_column])

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_records(df, key_columns, version_columns)

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate(partition_by_key(df, series_column, row_count))

    return apply_with_skew_handling(
        scan_df,
        series_column,
        repartition_and_deduplicate,
        deduplicate,
        hot_keys[series_column],
    )


def deduplicate_skewed_series(
    df: DataFrame,
    series_column: str,
    date_column: str,
    version_column: str,
    hot_keys: list | None = None,
) -> DataFrame:
    """Drop superseded and duplicate rows from skewed series, shuffling by series and date."""

    def deduplicate(skewed_df: DataFrame) -> DataFrame:
        # Spark also applies a top-1 window before the shuffle, so each task emits one row per day.
        row_number = F.row_number().over(
            Window.partitionBy(series_column, date_column).orderBy(desc(version_column))
        )
        return (
            skewed_df.withColumn("_place", row_number)
            .where("_place = 1")
            .drop("_place")
        )

    return apply_with_skew_handling(
        df, series_column, lambda unskewed_df: unskewed_df, deduplicate, hot_keys
    )


def deduplicate_by_series(
    df: DataFrame,
    series_column: str,
    date_column: str,
    version_column: str,
    hot_keys: list | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Return the latest record for each non-null series and date.

    The result is partitioned by series and sorted by date, so per-series windows and aggregations
    need no further shuffle. Each series has at most one row per calendar day, which bounds its
    size. The input may have any number of versions and duplicates per series, so the series in
    ``hot_keys`` are deduplicated first. If ``hot_keys`` is omitted, it is estimated along with
    ``row_count``, which determines the number of tasks.
    """
    if hot_keys is None:
        skew = estimate_skew(df, [series_column])
        hot_keys = skew.crowded[series_column]
        row_count = skew.row_count
    reduced_df = deduplicate_skewed_series(
        df, series_column, date_column, version_column, hot_keys
    )
    partitioned_df = partition_by_key(reduced_df, series_column, row_count)
    next_date = lead(date_column).over(
        Window.partitionBy(series_column).orderBy(date_column, version_column)
    )
    is_latest = ~next_date.eqNullSafe(col(date_column))
    return (
        partitioned_df.withColumn("_latest", is_latest).where("_latest").drop("_latest")
    )
