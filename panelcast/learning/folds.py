"""Out-of-time backtest folds, counted back from each segment's last training date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
)

from panelcast.functions.numbers import finite_or_null, nullify_non_finite
from panelcast.operators.skew import Lookup
from panelcast.spec import NUMERIC_INPUTS, Backtests


def with_validation_period(df: DataFrame, backtests: Backtests) -> DataFrame:
    """Add ``last_day`` (the segment's latest date) and ``period`` (the row's validation fold).

    For rows before the earliest fold, ``period`` is the fold count. Each fold trains on all rows
    with a higher period.
    """
    last_days = Lookup.of(
        df.groupBy("cluster_id").agg(F.max("sale_date").alias("last_day"))
    )
    period = floor(datediff("last_day", "sale_date") / backtests.days).cast("int")
    return last_days.attach(df).withColumn(
        "period", least(period, lit(backtests.folds))
    )


def assign_folds(df: DataFrame, backtests: Backtests) -> DataFrame:
    """Explode each row into one per ``fold`` it belongs to, with its role and validation window."""
    last_fold = least("period", lit(backtests.folds - 1))
    end = date_sub("last_day", col("fold") * backtests.days)
    role = when(col("period") == col("fold"), "validation").otherwise("train")
    start = date_sub(end, backtests.days - 1)
    return (
        with_validation_period(df, backtests)
        .withColumn("fold", explode(sequence(lit(0), last_fold)))
        .withColumns(
            {"fold_role": role, "validation_start": start, "validation_end": end}
        )
        .drop("period", "last_day")
    )


def exclusion_reason(cutoff: date, need_segment: bool = True) -> Column:
    """Return the reason a row is excluded from training, or null if it is usable."""
    reason = (
        when(col("sale_date").isNull(), "no_date")
        .when(col("sale_date") >= cutoff, "after_cutoff")
        .when(finite_or_null(col("qty")).isNull(), "no_target")
    )
    return (
        reason.when(col("cluster_id").isNull(), "no_segment")
        if need_segment
        else reason
    )


def unfit_rows(extract: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows excluded from training, with a ``reason`` column."""
    return extract.withColumn("reason", exclusion_reason(cutoff)).where(
        "reason IS NOT NULL"
    )


def build_training_report(
    extract: DataFrame, cutoff: date, backtests: Backtests
) -> DataFrame:
    """Count usable rows, excluded rows by reason, and usable folds for each segment."""
    reason, row_count = col("reason"), col("size")
    is_usable = reason.isNull()
    is_incomplete = expr(" OR ".join(f"{name} IS NULL" for name in NUMERIC_INPUTS))
    counts_by_key = (
        nullify_non_finite(extract)
        .withColumn("reason", exclusion_reason(cutoff, need_segment=False))
        .groupBy("cluster_id", "reason", "item", "store", "sale_date")
        .agg(count("*").alias("size"), count_if(is_incomplete).alias("incomplete"))
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    segments = counts_by_key.groupBy("cluster_id").agg(
        F.sum(row_count).alias("total_rows"),
        *(
            sum_if(reason == name, row_count).alias(name)
            for name in ("no_date", "after_cutoff", "no_target")
        ),
        sum_if(is_usable, row_count).alias("train_rows"),
        sum_if(is_usable, row_count - 1).alias("repeated_keys"),
        sum_if(is_usable, col("incomplete")).alias("incomplete_rows"),
        collect_set(when(is_usable, col("sale_date"))).alias("days"),
    )

    def to_period(date_col: Column) -> Column:
        return floor(datediff("last_date", date_col) / backtests.days)

    # A fold is usable if its period has rows and there is an earlier period to train on.
    limit = least(to_period(col("first_date")), lit(backtests.folds))
    usable = F.filter(
        array_distinct(transform("days", to_period)), lambda fold: fold < limit
    )
    bounds = {"first_date": array_min("days"), "last_date": array_max("days")}
    return (
        segments.withColumns(bounds)
        .withColumn("usable_folds", size(usable))
        .drop("days")
    )
