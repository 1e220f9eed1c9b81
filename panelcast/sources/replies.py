"""Read and parse CSV responses from an external scoring service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    col,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from panelcast.functions.dates import parse_iso_date
from panelcast.functions.numbers import parse_decimal
from panelcast.functions.text import parse_csv_fields, evaluate_once
from panelcast.operators.latest import get_latest_records
from panelcast.operators.skew import spread
from panelcast.sources.tables import REPLIES

# The scoring service's CSV header names for the series, date and prediction.
SKU_HEADER = "SKU"
DATE_HEADER = "Date"
SCORE_HEADER = "Qty_PREDICTION"
HTTP_OK = 200

_REPLY_COLUMNS = ("response_id", "deployment_id", "received_at")


def parse_replies(replies_df: DataFrame) -> DataFrame:
    """Explode responses into one row per line, with parsed values and any validation error.

    ``line_number`` 0 represents the response itself. If the response is unparseable, ``problem`` is
    ``bad_status`` or ``bad_header``, ``text`` is the entire body and no other rows are emitted.
    Data rows have ``sku``, ``sale_date`` and ``qty`` (null unless it is a finite number), plus a
    ``problem`` if they are invalid. Blank lines are skipped.
    """
    header = col("header")
    required_headers = (SKU_HEADER, DATE_HEADER, SCORE_HEADER)
    matched_headers = array_sort(
        F.filter(header, lambda name: name.isin(*required_headers))
    )
    reply_error = when(~col("status_code").eqNullSafe(HTTP_OK), "bad_status").when(
        ~matched_headers.eqNullSafe(lit(sorted(required_headers))), "bad_header"
    )
    layout = struct(
        reply_error.alias("problem"),
        size(header).alias("width"),
        *(
            (array_position(header, name) - 1).cast("int").alias(name)
            for name in required_headers
        ),
    )
    header_line = get(split("body", r"\r?\n", 2), 0)
    is_parseable = col("layout.problem").isNull()
    raw_lines = when(is_parseable, split("body", r"\r?\n")).otherwise(array("body"))
    is_data_line = col("line_number") > 0
    lines_df = (
        replies_df.select(
            "*", evaluate_once(parse_csv_fields(header_line)).alias("header")
        )
        .select(*_REPLY_COLUMNS, "body", evaluate_once(layout).alias("layout"))
        .select(
            *_REPLY_COLUMNS,
            "layout",
            posexplode(raw_lines).alias("line_number", "text"),
        )
        .where(~is_data_line | (col("text") != ""))
        .select(
            "*",
            evaluate_once(when(is_data_line, parse_csv_fields(col("text")))).alias(
                "fields"
            ),
        )
        .withColumns(
            {
                "sku": _get_field(SKU_HEADER),
                "sale_date": parse_iso_date(_get_field(DATE_HEADER)),
                "qty": parse_decimal(_get_field(SCORE_HEADER)),
            }
        )
    )
    line_error = (
        when(~is_data_line, col("layout.problem"))
        .when(col("fields").isNull(), "bad_quoting")
        .when(size("fields") != col("layout.width"), "wrong_field_count")
        .when(col("sku") == "", "no_sku")
        .when(col("sale_date").isNull(), "bad_date")
    )
    return lines_df.withColumn("problem", line_error).drop("layout", "fields")


def _get_field(name: str) -> Column:
    return get("fields", col("layout")[name])


def is_valid_line() -> Column:
    """Return a predicate matching the valid data rows from ``parse_replies``."""
    return (col("line_number") > 0) & col("problem").isNull()


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return distinct unparseable responses and invalid lines with their raw text and error."""
    rejected_df = lines_df.where(col("problem").isNotNull())
    return rejected_df.select(
        *_REPLY_COLUMNS, "line_number", "problem", "text"
    ).distinct()


def get_latest_scores(lines_df: DataFrame) -> DataFrame:
    """Return the latest valid record per deployment, SKU and date, even if its score is null."""
    key_columns = ["deployment_id", "sku", "sale_date"]
    scores_df = lines_df.where(is_valid_line()).select(
        *key_columns, "qty", "response_id", "line_number"
    )
    return get_latest_records(
        scores_df, key_columns, ["response_id", "line_number"]
    ).drop("line_number")


def read_reply_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored responses and parse them into lines without deduplicating them."""
    return parse_replies(spread(REPLIES.read(spark, data_dir)))
