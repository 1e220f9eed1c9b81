"""Jobs that export files to external systems and import their responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelcast.functions.numbers import nullify_non_finite
from panelcast.operators.features import compute_features_for_day
from panelcast.operators.ordering import with_position
from panelcast.operators.panel import overwrite_qty
from panelcast.operators.skew import spread
from panelcast.plans.inputs import read_forecast_inputs
from panelcast.session import cached
from panelcast.sources.feed import REPORT_COLUMNS, parse_messages
from panelcast.sources.formats import read_files, write_files
from panelcast.sources.outputs import Outputs
from panelcast.sources.registry import Registry
from panelcast.sources.replies import (
    is_valid_line,
    get_latest_scores,
    read_reply_lines,
    rejected_lines,
)
from panelcast.sources.sales import deduplicate_panel, read_panel, read_published
from panelcast.sources.tables import FEED, PANEL, PUBLISHED
from panelcast.spec import (
    CUTOFF,
    FORECAST_KEY,
    FOUR_WEEKS,
    NUMERIC_INPUTS,
    PANEL_KEY,
    STRICT_GRID,
    TEXT_INPUTS,
    Horizon,
)

_FORECAST_COLUMNS = (
    *PANEL_KEY,
    "qty_predicted",
    "qty_actuals",
    "cluster_id",
    "deployment_id",
)


def compact_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel without duplicate or superseded rows, partitioned by ``sale_date``.

    Jobs produce the same results from the copy, and those that filter by date benefit from
    partition pruning.
    """
    outputs = Outputs(spark, output_dir).apart_from(data_dir)
    current_df = read_panel(spark, data_dir)
    sorted_df = current_df.hint("rebalance", "sale_date").sortWithinPartitions(
        "sale_date", "sku"
    )
    return outputs.write_split(PANEL.name, sorted_df, "sale_date")


def convert_series_format(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "orc",
) -> DataFrame:
    """Copy all published forecast rows to another file format and return the copy."""
    published_df = PUBLISHED.read(spark, data_dir)
    path = Outputs(spark, output_dir).path(f"series_copy.{file_format}")
    write_files(published_df, path, file_format)
    return read_files(spark, path, file_format, published_df.schema)


def export_sorted_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the current published forecasts with line numbers, sorted by SKU and date.

    Reading the ``sorted_forecast`` files in filename order preserves the global sort order.
    """
    current_df = read_published(spark, data_dir).select(
        *_FORECAST_COLUMNS, "cutoff_date"
    )
    numbered_df = with_position(
        current_df, [*FORECAST_KEY, "cutoff_date"], keep_order=True
    )
    lines_df = numbered_df.select(
        (col("position") + 1).alias("line_number"), *current_df.columns
    )
    path = Outputs(spark, output_dir).path(f"sorted_forecast.{file_format}")
    write_files(lines_df, path, file_format)
    return read_files(spark, path, file_format, lines_df.schema)


def export_scoring_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    day: date = CUTOFF,
) -> DataFrame:
    """Export one day's rows with strict features as CSV for an external scorer and read them back.

    ``requests.csv`` has one partition per usable deployment.
    """
    panel, registry = read_forecast_inputs(
        spark, data_dir, registry_dir, Horizon(day, 1)
    )
    routed_df = registry.usable().attach(
        compute_features_for_day(panel, day, STRICT_GRID)
    )
    requests_df = routed_df.select(
        "deployment_id", *PANEL_KEY, *TEXT_INPUTS, *NUMERIC_INPUTS
    )
    # Partition by a copy of the ID so that each file keeps deployment_id and is self-contained.
    export_df = requests_df.withColumn("deployment", col("deployment_id"))
    path = Outputs(spark, output_dir).path("requests.csv")
    write_files(
        export_df.hint("rebalance", "deployment"),
        path,
        "csv",
        partition_by=["deployment"],
    )
    return read_files(spark, path, "csv", export_df.schema).select(requests_df.columns)


def import_scoring_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse an external scorer's responses, keeping the latest score per deployment, SKU and date.

    Writes ``scores``, plus ``rejected_lines`` with each failed response or invalid line and the
    reason it was rejected.
    """
    lines_df = read_reply_lines(spark, data_dir)
    text_if_rejected = when(col("problem").isNotNull(), col("text"))
    with cached(lines_df.withColumn("text", text_if_rejected)) as parsed_df:
        return Outputs(spark, output_dir).write(
            "scores",
            get_latest_scores(parsed_df),
            rejected_lines=rejected_lines(parsed_df),
        )


def write_back_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    horizon: Horizon = FOUR_WEEKS,
) -> DataFrame:
    """Overwrite qty within the horizon with the external scorer's predictions for each deployment.

    Writes ``updated_panel``, plus ``unscored_rows`` with the forecast rows that have no score.
    """
    raw_df = PANEL.read(spark, data_dir)
    deployments = Registry.read(spark, registry_dir or data_dir).usable()
    # Only rows within the horizon can change, so exclude the rest of the panel from the join.
    horizon_df, outside_horizon_df = (
        deployments.attach(deduplicate_panel(raw_df.where(date_filter))).select(
            *FORECAST_KEY, "qty", "actuals"
        )
        for date_filter in (horizon.covers(), ~horizon.covers())
    )
    scores_df = get_latest_scores(read_reply_lines(spark, data_dir))
    scored_df = overwrite_qty(
        horizon_df, scores_df, FORECAST_KEY, horizon.covers(), source="qty"
    )
    outputs = Outputs(spark, output_dir)
    updated_df = outputs.write(
        "updated_panel",
        scored_df.union(outside_horizon_df.withColumn("answered", lit(False))),
    )
    outputs.write_all(
        unscored_rows=updated_df.where(horizon.covers() & col("qty").isNull())
    )
    return updated_df


def parse_actuals_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse sales feed messages into typed reports, deduplicate them, and flag invalid ones.

    Writes ``messages``. Invalid messages go to the ``status=quarantine`` partition with their raw
    payload.
    """
    parsed_df = parse_messages(spread(FEED.read(spark, data_dir)))
    is_valid = col("is_valid")
    messages_df = parsed_df.withColumns(
        {
            "payload": when(~is_valid, col("payload")),
            "status": when(is_valid, "accepted").otherwise("quarantine"),
        }
    )
    stored_df = Outputs(spark, output_dir).write_split(
        "messages", messages_df.distinct(), "status"
    )
    return stored_df.select("message_id", "received_at", "is_valid", *REPORT_COLUMNS)


def union_forecast_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the published forecasts and the external scorer's predictions without deduplicating."""
    published_df = nullify_non_finite(PUBLISHED.read(spark, data_dir))
    remote_df = read_reply_lines(spark, data_dir).where(is_valid_line())
    return published_df.select(
        lit("published").alias("origin"), *_FORECAST_COLUMNS
    ).unionByName(
        remote_df.selectExpr(
            "'remote' AS origin", *FORECAST_KEY, "qty AS qty_predicted"
        ),
        allowMissingColumns=True,
    )
