"""Helpers for writing test tables and comparing results."""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, time
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import tables
from panelcast.spec import FOUR_WEEKS

TABLES = (
    tables.PANEL,
    tables.TRAINING,
    tables.DEPLOYMENTS,
    tables.ARTIFACTS,
    tables.SETTINGS,
    tables.PUBLISHED,
    tables.REPLIES,
    tables.FEED,
)
TOLERANCE = 1e-9

_TEXT, _NUMBER = pa.string(), pa.float64()
_SIMPLE_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": _NUMBER,
    "string": _TEXT,
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _list_of_structs(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(fields))


_NESTED_COLUMNS = {
    "model_fields": _list_of_structs(field_name=_TEXT, field_text=_TEXT),
    "terms": _list_of_structs(feature=_TEXT, weight=_NUMBER, fill=_NUMBER),
    "effects": _list_of_structs(feature=_TEXT, category=_TEXT, weight=_NUMBER),
    "trees": _list_of_structs(
        splits=_list_of_structs(feature=_TEXT, threshold=_NUMBER),
        leaves=pa.list_(_NUMBER),
    ),
}


def append_parquet_file(
    data_dir: Path | str, table: tables.Table, rows: list[dict]
) -> None:
    """Append a Parquet file to a table. Columns missing from a row are written as null."""
    arrow_types = {
        name: _NESTED_COLUMNS.get(name) or _SIMPLE_TYPES[spark_type]
        for name, spark_type in table.columns.items()
    }
    table_dir = Path(tables.table_path(str(data_dir), table.name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(arrow_types)), part_file)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, list[dict]], files: int = 1
) -> str:
    """Write all test tables to ``data_dir``. Tables missing from ``rows_by_table`` are empty."""
    for table in TABLES:
        for file_index in range(files):
            append_parquet_file(
                data_dir, table, rows_by_table.get(table.name, [])[file_index::files]
            )
    return str(data_dir)


@cache
def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over ``data_dir``. Results are cached, so the data must not change."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(tables.table_path(data_dir, table.name))
            connection.read_parquet(str(path / "*" if path.is_dir() else path)).to_view(
                table.name
            )
        return pa.table(connection.sql(sql).arrow())


def read_output_table(output_dir: str, name: str) -> pd.DataFrame:
    """Read a job's plain Parquet output table into pandas without using Spark."""
    return pq.read_table(tables.table_path(output_dir, name)).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=TOLERANCE,
                atol=TOLERANCE,
                err_msg=name,
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            mismatches = [(left, right) for left, right in pairs if left != right]
            assert not mismatches, f"{name}: {mismatches[:5]}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert len(expected) > 0
    assert_same_rows(result, expected)


def _sort_canonically(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean(np.square(predicted - actual))))


def build_registry_tables(**models: dict) -> dict[str, list[dict]]:
    """Build model registry tables with one deployment per keyword argument.

    Each model has a ``segment`` (default 0), an ``intercept``, and a weight for each input
    feature. Missing feature values are imputed with 0.
    """
    deployments, artifacts = [], []
    for name, model in models.items():
        weights = dict(model)
        segment = weights.pop("segment", 0)
        intercept = weights.pop("intercept", 0.0)
        terms = [
            {"feature": feature, "weight": weights[feature], "fill": 0.0}
            for feature in weights
        ]
        deployments.append(
            {"deployment_id": name, "id": name, "cluster_id": str(segment)}
        )
        artifacts.append(
            dict(id=name, intercept=intercept, terms=terms, effects=[], trees=[])
        )
    return {tables.DEPLOYMENTS.name: deployments, tables.ARTIFACTS.name: artifacts}


def build_series_rows(
    sku: str, first_step: int, sales: list, **constants: object
) -> list[dict]:
    """Build daily panel rows in segment 0, starting ``first_step`` days after the cutoff."""
    return [
        {"sku": sku, "cluster_id": 0, "sale_date": FOUR_WEEKS.day(step), "qty": qty}
        | constants
        for step, qty in enumerate(sales, first_step)
    ]


def assign_row_ids(*rows: dict) -> list[dict]:
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def make_sales_message(
    message_id: int, sku: str, step: int, qty: float, received_step: int = 0
) -> dict:
    """Build a sales feed message for the date ``step`` days after the cutoff."""
    payload = json.dumps({"SKU": sku, "Date": str(FOUR_WEEKS.day(step)), "Qty": qty})
    received_at = datetime.combine(FOUR_WEEKS.day(received_step), time())
    return {"message_id": message_id, "received_at": received_at, "payload": payload}


def job_name(value: object) -> str:
    """Return the job's name for use as a parametrized test ID."""
    return getattr(value, "__name__", "")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the rows ``action`` reads from files, using an event log written to ``log_dir``."""
    metrics = _collect_task_metrics(spark, log_dir, action)
    return sum(task["Input Metrics"]["Records Read"] for task in metrics)


def count_rows_shuffled(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the shuffle rows written by ``action``; see ``count_rows_read``."""
    metrics = _collect_task_metrics(spark, log_dir, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
    )


def get_max_task_shuffle_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the maximum shuffle rows read by any task of ``action``; see ``count_rows_read``."""
    metrics = _collect_task_metrics(spark, log_dir, action)
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in metrics)


def get_max_python_workers(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the maximum Python workers used by any task of ``action``; see ``count_rows_read``."""
    task_accumulators = (
        event["Task Info"]["Accumulables"]
        for event in _collect_task_end_events(spark, log_dir, action)
    )
    return max(
        sum(acc["Name"] == "data sent to Python workers" for acc in accs)
        for accs in task_accumulators
    )


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    return [
        event["Task Metrics"]
        for event in _collect_task_end_events(spark, log_dir, action)
    ]


def _collect_task_end_events(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / log_name).read_text().splitlines())
    return [event for event in events if "Task Metrics" in event]


@contextmanager
def started_together(request, run: Callable) -> Iterator[dict[str, Future]]:
    """Submit ``run(**parameters)`` for each selected test using the calling module-scoped fixture.

    Jobs run concurrently because tiny tables leave most cores idle. Yields futures by test node ID.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {test.nodeid: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
