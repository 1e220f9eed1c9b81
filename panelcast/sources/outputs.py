"""Write and manage a job's output tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.session import run_concurrently, new_scratch_path
from panelcast.sources import folders
from panelcast.sources.formats import write_files
from panelcast.sources.tables import table_path
from panelcast.sources.versioned import VersionedTable


class Outputs:
    """A job's output directory, laid out like an input directory so that other jobs can read it.

    ``folder`` defaults to a unique path under the shared checkpoint directory. A table is
    overwritten only after the new data is fully written; see ``folders.replacing``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def apart_from(self, data_dir: str) -> "Outputs":
        """Raise if the output directory is ``data_dir``, so a job cannot overwrite its input."""
        if folders.is_same_path(self.spark, self.folder, data_dir):
            raise ValueError(
                f"writing to {self.folder} would replace the job's own input"
            )
        return self

    def write(
        self, name: str, table: DataFrame, **side_outputs: DataFrame
    ) -> DataFrame:
        """Overwrite the table ``name`` and read it back.

        ``side_outputs``, such as reports and quarantine tables, are written concurrently.
        """
        self.write_all(**{name: table}, **side_outputs)
        return self.spark.read.schema(table.schema).parquet(
            table_path(self.folder, name)
        )

    def write_all(self, **tables: DataFrame) -> None:
        """Overwrite multiple tables concurrently, using each keyword as the table name."""
        write_actions = [
            partial(write_files, table, table_path(self.folder, name), "parquet")
            for name, table in tables.items()
        ]
        run_concurrently(self.spark, *write_actions)

    def write_split(self, name: str, table: DataFrame, partition_col: str) -> DataFrame:
        """Overwrite the table ``name``, partitioned by ``partition_col``, and read it back."""
        path = table_path(self.folder, name)
        write_files(table, path, "parquet", partition_by=[partition_col])
        return self.spark.read.schema(table.schema).parquet(path).select(table.columns)

    def write_partition(
        self, name: str, table: DataFrame, partition_col: str, value: object
    ) -> DataFrame:
        """Overwrite the ``partition_col=value`` partition of the table ``name`` and read it back.

        ``table`` contains only the non-partition columns. Other partitions are left unchanged.
        """
        base_path = table_path(self.folder, name)
        partition_path = f"{base_path}/{partition_col}={value}"
        write_files(table, partition_path, "parquet")
        return (
            self.spark.read.schema(table.schema)
            .option("basePath", base_path)
            .parquet(partition_path)
        )

    def partition_values(self, name: str, partition_col: str) -> list[str]:
        """List the partition values written by ``write_partition``, as strings."""
        entries = folders.list_folder(self.spark, table_path(self.folder, name))
        return [
            entry.partition("=")[2]
            for entry in entries
            if entry.startswith(f"{partition_col}=")
        ]

    def versioned(self, name: str, key: Sequence[str] = ()) -> VersionedTable:
        """Open ``name`` as a versioned table, for jobs that update it in place."""
        return VersionedTable(self.spark, self.path(name), key)


def create_single_row_table(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame for recording a job's run metadata."""
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)
