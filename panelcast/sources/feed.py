"""Read and parse sales reports from the JSON message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from panelcast.functions.dates import parse_iso_date
from panelcast.functions.numbers import finite_or_null
from panelcast.functions.text import (
    json_number,
    parse_json_object,
    json_string,
    evaluate_once,
)
from panelcast.operators.latest import get_latest_records
from panelcast.operators.skew import spread
from panelcast.sources.tables import FEED

REPORT_COLUMNS = ("sku", "sale_date", "qty", "store", "channel")
_PAYLOAD_SCHEMA = "SKU: variant, Date: variant, Qty: variant, origin: struct<store: variant, channel: variant>"


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding ``is_valid`` and the report columns (all null if invalid).

    A valid payload is a single JSON object with a string ``SKU``, a yyyy-MM-dd ``Date`` and a
    finite numeric ``Qty`` (the daily total). Values of other JSON types are not coerced, and other
    fields do not affect validity.
    """
    document = col("document")
    fields = struct(
        json_string(document.SKU).alias("sku"),
        parse_iso_date(json_string(document.Date)).alias("sale_date"),
        finite_or_null(json_number(document.Qty)).alias("qty"),
        json_string(document.origin.store).alias("store"),
        json_string(document.origin.channel).alias("channel"),
    )
    report = col("report")
    is_valid = (
        report.sku.isNotNull() & report.sale_date.isNotNull() & report.qty.isNotNull()
    )
    return (
        messages_df.select(
            "*",
            evaluate_once(parse_json_object(col("payload"), _PAYLOAD_SCHEMA)).alias(
                "document"
            ),
        )
        .select(*messages_df.columns, evaluate_once(fields).alias("report"))
        .select(
            *messages_df.columns,
            is_valid.alias("is_valid"),
            *(
                when(is_valid, report[column]).alias(column)
                for column in REPORT_COLUMNS
            ),
        )
    )


def invalid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with their raw payloads."""
    return parsed_df.where("NOT is_valid").select(*FEED.columns).distinct()


def get_latest_reports(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid ``reported_qty`` and its ``message_id`` for each SKU and date."""
    reports_df = parsed_df.where("is_valid").select(
        "sku", "sale_date", "message_id", col("qty").alias("reported_qty")
    )
    return get_latest_records(reports_df, ["sku", "sale_date"], ["message_id"])


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the feed messages without deduplicating them."""
    return parse_messages(spread(FEED.read(spark, data_dir)))
