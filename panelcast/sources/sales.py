"""Read and clean the sales panel, the training extract and published forecasts."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from panelcast.functions.numbers import nullify_non_finite
from panelcast.operators.latest import deduplicate_by_series, deduplicate_scan
from panelcast.operators.skew import (
    is_single_split,
    bloom_filter_rows,
    estimate_skew,
    estimate_skew_from_counts,
)
from panelcast.session import stage
from panelcast.sources import folders
from panelcast.sources.tables import PANEL, PUBLISHED, TRAINING, table_path
from panelcast.sources.versioned import VersionedTable
from panelcast.spec import COVARIATES, CUTOFF, FORECAST_KEY, PANEL_KEY, TEXT_INPUTS

HAS_PANEL_KEY = "sku IS NOT NULL AND sale_date IS NOT NULL"
_DETAIL_COLUMNS = (*TEXT_INPUTS, *COVARIATES, "actuals")


class ItemPanel(NamedTuple):
    """Deduplicated panel ``rows``, and whether any item is skewed enough to split across tasks."""

    rows: DataFrame
    has_crowded_item: bool


def open_merged_panel(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the versioned panel in a job's output directory, the upsert target for sales reports."""
    return VersionedTable(spark, f"{folder.rstrip('/')}/panel", PANEL_KEY)


def read_raw_panel(
    spark: SparkSession, data_dir: str, column_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the raw panel in ``data_dir``, falling back to the merged panel if it is missing."""
    merged_table = open_merged_panel(spark, data_dir)
    if (
        folders.exists(spark, table_path(data_dir, PANEL.name))
        or not merged_table.exists()
    ):
        return PANEL.read(spark, data_dir, column_names)
    null_timestamp = lit(None).cast(PANEL.columns["loaded_at"])
    return (
        merged_table.read("row_id")
        .withColumn("loaded_at", null_timestamp)
        .select(*PANEL.columns)
    )


def deduplicate_panel(
    raw_df: DataFrame,
    needs_details: Column | None = None,
    crowded_skus: list | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Return the latest row per SKU and date, partitioned by SKU, with non-finite numbers nulled.

    Most rows are only used as history and need just the segment and qty. If ``needs_details`` is
    given, model inputs and actuals are nulled in non-matching rows before the shuffle, which more
    than halves their size. Pass ``crowded_skus`` and ``row_count`` to skip skew estimation.
    """
    valid_df = nullify_non_finite(raw_df.where(HAS_PANEL_KEY))
    if needs_details is None:
        return deduplicate_by_series(
            valid_df, *PANEL_KEY, "row_id", crowded_skus, row_count
        )
    pruned_df = valid_df.withColumn(
        "details", when(needs_details, struct(*_DETAIL_COLUMNS))
    ).drop(*_DETAIL_COLUMNS)
    latest_df = deduplicate_by_series(
        pruned_df, *PANEL_KEY, "row_id", crowded_skus, row_count
    )
    return latest_df.selectExpr(
        *(
            f"details.{name}" if name in _DETAIL_COLUMNS else name
            for name in valid_df.columns
        )
    )


def deduplicate_panel_log(
    changelog_df: DataFrame,
    needs_details: Column | None = None,
    crowded_skus: list | None = None,
) -> DataFrame:
    """Apply ``deduplicate_panel`` to a merged panel's changelog, or to a subset of its keys.

    Superseded rows are dropped in the shuffle by SKU, avoiding a join of the panel to its changes.
    """
    # Within a version, a row takes precedence over a tombstone for the same key.
    ranked_df = changelog_df.withColumn(
        "row_id", expr("2 * _version + int(NOT _removed)")
    )
    latest_df = deduplicate_panel(
        ranked_df.drop("_version", "_removed"), needs_details, crowded_skus
    )
    return latest_df.where("row_id % 2 = 1").drop("row_id")


def read_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    details_from: date | None = None,
    column_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the deduplicated panel. Restatements keep their date, so date filters are pushed down.

    Rows before ``details_from`` have null model inputs and actuals.
    """
    sale_date = col("sale_date")
    raw_df = read_raw_panel(spark, data_dir, column_names)
    if first_day is not None:
        raw_df = raw_df.where(sale_date >= first_day)
    if last_day is not None:
        raw_df = raw_df.where(sale_date <= last_day)
    return deduplicate_panel(
        raw_df, None if details_from is None else sale_date >= details_from
    )


def get_current_item_panel(raw_df: DataFrame, group_col: str = "item") -> ItemPanel:
    """Deduplicate the panel, estimating skew on both SKU and ``group_col`` in a single pass."""
    skewed_keys, row_count = estimate_skew(raw_df, ["sku", group_col])
    return ItemPanel(
        deduplicate_panel(raw_df, None, skewed_keys["sku"], row_count),
        bool(skewed_keys[group_col]),
    )


def get_current_segment_panel(raw_df: DataFrame, segment: int | None) -> ItemPanel:
    """Return one segment of the deduplicated panel, after a single column-pruned scan.

    A row can be superseded by one in another segment, so the segment filter must run after
    deduplication. SKUs that were never in the segment can still be dropped at the scan.
    """
    in_segment = col("cluster_id") == segment
    members_df = raw_df.where(in_segment)
    skewed_keys = {"sku": [], "item": []}
    if not is_single_split(raw_df):
        counts_df = stage(
            raw_df.groupBy("sku", "item", in_segment.alias("is_member")).count()
        )
        members_df = counts_df.where("is_member")
        skewed_keys = estimate_skew_from_counts(
            counts_df, ["sku", "item"], col("count")
        ).crowded
    candidates_df = bloom_filter_rows(raw_df, members_df, "sku")
    segment_df = deduplicate_panel(candidates_df, in_segment, skewed_keys["sku"]).where(
        in_segment
    )
    return ItemPanel(segment_df, bool(skewed_keys["item"]))


def filter_training_rows(extract_df: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return the labelled rows that have a segment and are dated before the cutoff."""
    eligible_df = extract_df.where(
        col("cluster_id").isNotNull() & (col("sale_date") < cutoff)
    )
    return nullify_non_finite(eligible_df).where("qty IS NOT NULL")


def read_training_rows(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    return filter_training_rows(TRAINING.read(spark, data_dir), cutoff)


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest published forecast for each SKU, date, deployment and cutoff."""
    published_df = nullify_non_finite(
        PUBLISHED.read(spark, data_dir).where("sku IS NOT NULL")
    )
    return deduplicate_scan(published_df, [*FORECAST_KEY, "cutoff_date"], ["row_id"])
