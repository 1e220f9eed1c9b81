"""Sequential execution of user-defined jobs, each transforming named tables into one table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.outputs import Outputs
from panelcast.sources.registry import Registry
from panelcast.sources.tables import TableError, read_table_by_name
from panelcast.spec import FOUR_WEEKS, PANEL_KEY


@dataclass(frozen=True)
class TableJob:
    """A transformation, its output table name, and the input table name for each parameter."""

    function: Callable[..., DataFrame]
    output: str
    inputs: Mapping[str, str]


def table_job(
    output: str, **inputs: str
) -> Callable[[Callable[..., DataFrame]], TableJob]:
    """Return a decorator that wraps a function in a ``TableJob``."""
    return lambda function: TableJob(function, output, inputs)


def run_chain(
    spark: SparkSession,
    jobs: Sequence[TableJob],
    data_dir: str,
    output_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Run ``jobs`` in the given order, write every output, and return the outputs by name.

    Each input is an earlier job's stored output, or else a table in ``data_dir``. All inputs are
    resolved before the first job starts.
    """
    output_names = [job.output for job in jobs]
    tables = {}
    for index, job in enumerate(jobs):
        for name in sorted(set(job.inputs.values()) - {*output_names[:index], *tables}):
            try:
                tables[name] = read_table_by_name(spark, data_dir, name)
            except TableError as error:
                raise TableError(f"cannot make '{job.output}': {error}") from None
        if job.output in (*output_names[:index], *tables):
            raise TableError(
                f"cannot make '{job.output}': the chain already has such a table"
            )

    outputs = Outputs(spark, output_dir)
    for job in jobs:
        arguments = {parameter: tables[name] for parameter, name in job.inputs.items()}
        tables[job.output] = outputs.write(job.output, job.function(**arguments))
    return {name: tables[name] for name in output_names}


@table_job("panel_copy", panel="predict_data")
def copy_panel(panel: DataFrame) -> DataFrame:
    return panel


@table_job("horizon_rows", panel="panel_copy")
def keep_horizon(panel: DataFrame) -> DataFrame:
    return panel.where(FOUR_WEEKS.covers())


@table_job(
    "routed_rows",
    rows="horizon_rows",
    deployments="deployments",
    models="model_artifacts",
)
def route_rows(rows: DataFrame, deployments: DataFrame, models: DataFrame) -> DataFrame:
    routed_df = Registry(deployments, models).usable().attach(rows)
    return routed_df.select(
        "row_id", *PANEL_KEY, "cluster_id", "deployment_id", "model_id"
    )


def chained_table_transforms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    jobs: Sequence[TableJob] = (copy_panel, keep_horizon, route_rows),
) -> DataFrame:
    """Run a chain of user-defined jobs and return the last output.

    The default chain copies the raw panel, filters it to the forecast horizon, and joins the
    remaining rows to their models.
    """
    return run_chain(spark, jobs, data_dir, output_dir)[jobs[-1].output]
