"""Streaming metrics for forecast accuracy and the health of the external scoring service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from panelcast.functions.numbers import mae, rmse
from panelcast.operators.latest import get_latest_records
from panelcast.operators.skew import spread
from panelcast.session import cached, run_concurrently
from panelcast.sources.feed import invalid_messages, get_latest_reports, parse_messages
from panelcast.sources.outputs import Outputs
from panelcast.sources.replies import is_valid_line, parse_replies
from panelcast.sources.sales import read_published
from panelcast.sources.tables import FEED, REPLIES
from panelcast.spec import PANEL_KEY
from panelcast.streaming.batches import open_live_table, process_available
from panelcast.streaming.tables import (
    Batch,
    day_partition_expr,
    hour_partition_expr,
    week_partition_expr,
)


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each published run's daily error metrics in ``daily_accuracy`` as sales are reported.

    A correction replaces the earlier report in ``latest_reports``. Each batch reads and evaluates
    only the dates it has reports for. Invalid messages are quarantined in ``invalid_messages``.
    """
    outputs = Outputs(spark, output_dir)
    accuracy_key = ["deployment_id", "cutoff_date", "sale_date"]
    accuracy_table = open_live_table(outputs, "daily_accuracy", accuracy_key)
    reports_table = open_live_table(outputs, "latest_reports", PANEL_KEY)
    quarantine_table = open_live_table(outputs, "invalid_messages", ["message_id"])
    forecasts_df = read_published(spark, data_dir).where("qty_predicted IS NOT NULL")
    error = col("qty_predicted") - col("reported_qty")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_messages(spread(batch_df))) as messages_df:
            dates_df = messages_df.where("is_valid").select(
                "sale_date", expr(f"string({day_partition_expr()})")
            )
            # Safe to collect: at most one row per calendar day.
            partition_by_date = dict(dates_df.distinct().collect())
            batch = Batch(
                batch_id, day_partition_expr(), frozenset(partition_by_date.values())
            )
            combined_df = reports_table.with_stored(
                get_latest_reports(messages_df), batch, PANEL_KEY
            )
            latest_df = get_latest_records(
                combined_df.drop("is_new"), PANEL_KEY, ["message_id"]
            )
            invalid_df = invalid_messages(messages_df)
            run_concurrently(
                spark,
                lambda: reports_table.upsert(latest_df, batch),
                lambda: quarantine_table.upsert(
                    invalid_df,
                    Batch.of(invalid_df, batch_id, week_partition_expr("received_at")),
                ),
            )
        is_reported = col("sale_date").isin(list(partition_by_date))
        predicted_df = forecasts_df.where(is_reported)
        actuals_df = reports_table.after(batch).where(is_reported)
        metrics_df = (
            predicted_df.join(actuals_df, PANEL_KEY)
            .groupBy(*accuracy_key)
            .agg(
                count("*").alias("matched_rows"),
                mae(error).alias("mae"),
                rmse(error).alias("rmse"),
            )
        )
        accuracy_table.upsert(metrics_df, batch)

    process_available(
        FEED.read_stream(spark, data_dir, files_per_batch),
        outputs,
        "accuracy",
        process_batch,
    )
    return accuracy_table.read()


def stream_scoring_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    window_minutes: int = 15,
) -> DataFrame:
    """Count scoring responses, failures and null scores per time window in ``scoring_health``.

    Responses are deduplicated against the ``seen_replies`` log, and late ones still update their
    window. Duplicates keep the original timestamp, so a batch reads only its own hourly partitions.
    """
    outputs = Outputs(spark, output_dir)
    window_key = ["deployment_id", "window_start"]
    health_table = open_live_table(outputs, "scoring_health", window_key)
    seen_table = open_live_table(outputs, "seen_replies")
    is_response = col("line_number") == 0
    conditions = {
        "replies": is_response,
        "failed_replies": is_response & col("problem").isNotNull(),
        "valid_lines": is_valid_line(),
        "null_scores": is_valid_line() & col("qty").isNull(),
    }
    window_start = window("received_at", f"{window_minutes} minutes").start

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ids_df = batch_df.select(
            "response_id", window_start.alias("window_start")
        ).distinct()
        batch = Batch.of(ids_df, batch_id, hour_partition_expr("window_start"))
        new_df = batch_df.distinct()
        if (seen_df := seen_table.before(batch)) is not None:
            duplicates_df = seen_df.join(
                new_df.select("response_id"), "response_id", "left_semi"
            )
            new_df = new_df.join(duplicates_df, "response_id", "left_anti")
        counts_df = (
            parse_replies(new_df)
            .withColumn("window_start", window_start)
            .groupBy(*window_key)
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
        )
        totals_df = (
            health_table.with_stored(counts_df, batch, window_key)
            .groupBy(*window_key)
            .agg(*(F.sum(name).alias(name) for name in conditions))
        )
        run_concurrently(
            spark,
            lambda: health_table.upsert(totals_df, batch),
            lambda: seen_table.upsert(ids_df, batch),
        )

    process_available(
        REPLIES.read_stream(spark, data_dir, files_per_batch),
        outputs,
        "health",
        process_batch,
    )
    return health_table.read()
