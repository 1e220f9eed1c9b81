"""Input table definitions and their declared schemas.

A table called ``name`` is the Parquet file or folder ``name.parquet`` in a data folder.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.names import quote_identifiers
from panelcast.model import MODEL_COLUMNS
from panelcast.sources import folders
from panelcast.spec import FEATURES, FLAGS, TEXT_INPUTS

# Source types that Spark's Parquet reader can losslessly convert to each declared type.
_COMPATIBLE_SOURCE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}


class TableError(ValueError):
    """Raised when a table is missing or does not match its declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table_by_name(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    path = table_path(folder, name)
    if not folders.exists(spark, path):
        raise TableError(f"table '{name}' does not exist in {folder}")
    return spark.read.parquet(path)


@dataclass(frozen=True)
class Table:
    """A table's name and the SQL type of each column. ``optional`` columns may be missing."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quote_identifiers(column)} {dtype}"
            for column, dtype in self.columns.items()
        )

    def read(
        self,
        spark: SparkSession,
        folder: str,
        column_names: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Validate the schema and read the declared columns.

        ``column_names`` maps declared column names to source column names where they differ.
        """
        source_table = self._renamed(column_names or {})
        source_table.check(spark, folder)
        df = spark.read.schema(source_table.schema).parquet(
            table_path(folder, self.name)
        )
        renames = zip(source_table.columns, self.columns, strict=True)
        return df.selectExpr(
            *(f"{quote_identifiers(old)} AS {new}" for old, new in renames)
        )

    def read_stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, with at most ``files_per_batch`` files per micro-batch."""
        self.check(spark, folder)
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = table_path(folder, self.name)
        if not folders.is_folder(spark, path):
            # The file stream source needs a directory or glob, so match a single file with a glob.
            path = table_path(folder, f"{{{self.name}}}")
        return reader.parquet(path).selectExpr(*self.columns)

    def check(self, spark: SparkSession, folder: str) -> None:
        """Validate the source schema, since Spark would read a missing column as all nulls."""
        source_dtypes = read_table_by_name(spark, folder, self.name).dtypes
        actual_types = {column.lower(): dtype for column, dtype in source_dtypes}
        errors = []
        for column, dtype in self.columns.items():
            actual_type = actual_types.get(column.lower())
            if actual_type is None and column not in self.optional:
                errors.append(f"column '{column}' is absent")
            elif actual_type not in (
                None,
                dtype,
                *_COMPATIBLE_SOURCE_TYPES.get(dtype, ()),
            ):
                errors.append(f"column '{column}' is {actual_type}, not {dtype}")
        if errors:
            raise TableError(f"table '{self.name}' in {folder}: {'; '.join(errors)}")

    def _renamed(self, names: Mapping[str, str]) -> "Table":
        if unknown := sorted(set(names) - set(self.columns)):
            raise TableError(f"table '{self.name}' declares no columns {unknown}")
        columns = {
            names.get(column, column): dtype for column, dtype in self.columns.items()
        }
        return Table(
            self.name, columns, tuple(names.get(name, name) for name in self.optional)
        )


# Raw daily sales per SKU. A later row supersedes an earlier one for the same SKU and date.
PANEL = Table(
    "predict_data",
    {
        "row_id": "bigint",
        "sku": "string",
        **dict.fromkeys(TEXT_INPUTS, "string"),
        "cluster_id": "int",
        "sale_date": "date",
        "qty": "double",
        "actuals": "double",
        "retailprc": "double",
        **dict.fromkeys(FLAGS, "int"),
        "loaded_at": "timestamp_ntz",
    },
)

# Labelled training data with features computed upstream.
TRAINING = Table(
    "modelling_data",
    {
        "row_id": "bigint",
        **dict.fromkeys(TEXT_INPUTS, "string"),
        "cluster_id": "int",
        "sale_date": "date",
        "qty": "double",
        "retailprc": "double",
        **dict.fromkeys(FLAGS, "int"),
        **dict.fromkeys(FEATURES, "double"),
    },
    optional=("row_id",),
)
TRAINING_COLUMNS = tuple(column for column in TRAINING.columns if column != "row_id")

# Maps segments to deployed models. Legacy registries store the segment in ``segmentation_value``.
DEPLOYMENTS = Table(
    "deployments",
    {
        "deployment_id": "string",
        "id": "string",
        "project_id": "string",
        "project_name": "string",
        "url": "string",
        "cluster_id": "string",
        "segmentation_value": "string",
        "model_fields": "array<struct<field_name:string,field_text:string>>",
    },
    optional=(
        "project_name",
        "url",
        "cluster_id",
        "segmentation_value",
        "model_fields",
    ),
)

ARTIFACTS = Table(
    "model_artifacts",
    {"id": "string", "project_id": "string", "model_type": "string", **MODEL_COLUMNS},
)

# Additive effect of each item, store or category on a trained model's prediction. Their cardinality
# is too high to store them in the model's row.
LEVEL_EFFECTS = Table(
    "level_effects",
    {
        "model_id": "string",
        "feature": "string",
        "category": "string",
        "weight": "double",
    },
)

SETTINGS = Table(
    "project_params",
    {"row_id": "bigint", "param_key": "string", "param_value": "string"},
)

# Forecasts published by previous runs. A rerun supersedes the original run's rows.
PUBLISHED = Table(
    "forecast_series",
    {
        "row_id": "bigint",
        "sku": "string",
        "sale_date": "date",
        "qty_predicted": "double",
        "qty_actuals": "double",
        "cluster_id": "int",
        "deployment_id": "string",
        "cutoff_date": "date",
        "published_at": "timestamp_ntz",
    },
)

# Responses from the external scoring service, with the raw CSV body.
REPLIES = Table(
    "scoring_responses",
    {
        "response_id": "bigint",
        "deployment_id": "string",
        "received_at": "timestamp_ntz",
        "status_code": "int",
        "body": "string",
    },
)

# Sales reports and corrections, with the raw JSON payload.
FEED = Table(
    "actuals_feed",
    {"message_id": "bigint", "received_at": "timestamp_ntz", "payload": "string"},
)
