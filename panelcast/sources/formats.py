"""Supported file formats and the reader and writer options needed for a lossless round trip."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.sources import folders

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180 CSV with a header. An empty field is null, and "" is the empty string.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", **_TIMESTAMP_OPTIONS},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
}


def write_files(
    table: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame in ``file_format``, replacing existing data only if the write succeeds."""
    writer = table.write.format(file_format).options(**_get_format_options(file_format))
    with folders.replacing(table.sparkSession, path) as temp_path:
        writer.partitionBy(*partition_by).save(temp_path)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read files in ``file_format``. If ``schema`` is omitted, inferring it takes an extra pass."""
    reader = spark.read.format(file_format).options(**_get_format_options(file_format))
    if file_format == "csv":
        # Empty fields map to this sentinel and then to null, so it must not match any real value.
        reader = reader.options(nullValue=uuid.uuid4().hex, inferSchema=schema is None)
    return reader.load(path, schema=schema)


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format '{file_format}'; choose from {sorted(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]
