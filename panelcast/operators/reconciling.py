"""Reconciliation of sku forecasts with item-level and store-level forecasts.

Each day's reconciled values minimize their squared deviations from the base forecast plus, for
every group of n rows, the squared deviation of its total from the group forecast, divided by n. At
the minimum, each row equals its base forecast minus one *shift* per group, where the shift is the
group's mean minus its per-row target.

Items and stores are crossed groupings, so all skus of a day are coupled. One aggregation gives the
shifts of either grouping from those of the other, and alternating between the two reduces the error
by a factor of at least 4 per iteration. Successive over-relaxation (Young, 1954) raises that factor
to 14, regardless of the data.

An iteration needs only the row count of each item-store pair per day. The solver therefore runs on
those counts instead of the rows, with the days of each four-week period packed into arrays.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, floor, lit

from panelcast.operators.skew import Lookup
from panelcast.session import stage

GROUPINGS = ("item", "store")
_RELAXATION = 2 / (1 + math.sqrt(3 / 4))
# Enough to reduce the error to 1e-12 of its initial value.
_NUM_ITERATIONS = 12
_PERIOD_DAYS = 28


def with_weekday_targets(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``item_target`` and ``store_target``, the expected qty per row of each group.

    A target is the pooled mean qty in ``history`` of the group's skus on the same weekday. It is
    null if the row's group key is null, or if the group has no matching sales history.
    """
    weekday = F.weekday("sale_date").alias("weekday")
    aggregates = F.sum("qty").alias("sold"), count("qty").alias("days")
    sales = history.groupBy("sku", weekday).agg(*aggregates)
    rows = stage(forecast.select("*", weekday).join(sales, ["sku", "weekday"], "left"))
    with_targets = rows = _with_periods(rows)
    pooled_mean = "try_divide(sum(sold) {day}, sum(days) {day})"
    for level in GROUPINGS:
        members = rows.where(col(level).isNotNull())
        targets = Lookup.of(_aggregate_by_period(members, [level], targets=pooled_mean))
        joined = _join_group_lookup(targets, level, with_targets, rows)
        with_targets = joined.withColumn(f"{level}_target", expr("targets[slot]")).drop(
            "targets"
        )
    return with_targets.drop("weekday", "sold", "days", "period", "slot")


def reconcile(forecast: DataFrame) -> DataFrame:
    """Add ``qty_reconciled`` to rows that have ``qty_base`` and their groups' targets."""
    rows = _with_periods(stage(forecast))
    reconciled = rows.withColumn("qty_reconciled", col("qty_base"))
    shifted_qty = expr("qty_reconciled - coalesce(shifts[slot], 0D)")
    for level, shifts in _solve_shifts(rows.where("qty_base IS NOT NULL")).items():
        joined = _join_group_lookup(shifts, level, reconciled, rows)
        reconciled = joined.withColumn("qty_reconciled", shifted_qty).drop("shifts")
    return reconciled.select(*forecast.columns, "qty_reconciled")


def _solve_shifts(rows: DataFrame) -> dict[str, Lookup]:
    """Solve for the ``shifts`` of each item and each store, by period."""
    has_target = {level: col(f"{level}_target").isNotNull() for level in GROUPINGS}
    with_both_targets = rows.where(has_target["item"] & has_target["store"])
    pair_counts = stage(
        _aggregate_by_period(with_both_targets, GROUPINGS, shared="sum(1) {day}")
    )
    # A group's excess over its target, minus the shifts applied by the other grouping.
    residual_sql = "excess[{0}] - coalesce(taken[{0}], 0D)"
    update_sql = f"{1 - _RELAXATION}D * shifts[{{0}}] + {_RELAXATION / 2}D * ({residual_sql}) / skus[{{0}}]"
    groups: dict[str, Lookup] = {}
    for level in GROUPINGS:
        aggregates = {
            "skus": "sum(1) {day}",
            "excess": f"sum(qty_base - {level}_target) {{day}}",
        }
        group_totals = _aggregate_by_period(
            rows.where(has_target[level]), [level], **aggregates
        )
        # The initial guess is exact if all groups miss their targets by the same amount per row.
        initial_shifts = _build_daily_array("excess[{0}] / skus[{0}] / 3")
        groups[level] = Lookup.of(group_totals.withColumn("shifts", initial_shifts))

    def get_shifts(level: str) -> Lookup:
        # Halve the size estimate: shifts are one of two similar double arrays in the measured table.
        return Lookup(
            groups[level].table.select(level, "period", "shifts"),
            groups[level].size // 2,
        )

    for level, other in (GROUPINGS, GROUPINGS[::-1]) * _NUM_ITERATIONS:
        grouped = _join_group_lookup(
            get_shifts(other), other, pair_counts, pair_counts
        ).groupBy(level, "period")
        applied_shifts = grouped.agg(
            _build_daily_array("sum(shared[{0}] * shifts[{0}])").alias("taken")
        )
        joined = groups[level].table.join(
            applied_shifts.hint("merge"), [level, "period"], "left"
        )
        updated = joined.withColumn("shifts", _build_daily_array(update_sql)).drop(
            "taken"
        )
        # The set of groups does not change, so reuse the measured size.
        groups[level] = replace(groups[level], table=stage(updated))
    return {level: get_shifts(level) for level in GROUPINGS}


def group_totals(reconciled: DataFrame) -> DataFrame:
    """Compute each item's and store's daily forecast and totals before and after reconciliation."""
    groups_sql = ", ".join(
        f"struct('{level}' AS level, {level} AS member, {level}_target AS target)"
        for level in GROUPINGS
    )
    return (
        reconciled.selectExpr(
            "sale_date", "qty_base", "qty_reconciled", f"inline(array({groups_sql}))"
        )
        .where("member IS NOT NULL")
        .groupBy("level", "member", "sale_date")
        .agg(
            count("*").alias("skus"),
            F.sum("target").alias("own_forecast"),
            F.sum("qty_base").alias("total_before"),
            F.sum("qty_reconciled").alias("total_after"),
        )
    )


def _with_periods(rows: DataFrame) -> DataFrame:
    """Add ``period``, counted from the first day, and ``slot``, the day offset within it."""
    first_day = rows.select(F.min("sale_date")).first()[0]
    offset = datediff("sale_date", lit(first_day).cast("date"))
    return rows.withColumns(
        {"period": floor(offset / _PERIOD_DAYS), "slot": offset % _PERIOD_DAYS}
    )


def _aggregate_by_period(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute each SQL aggregate as a daily array per key and period, null on days without rows.

    In each aggregate, ``{day}`` is a placeholder for the FILTER clause that selects one day.
    """
    arrays = (
        _build_daily_array(aggregate.format(day="FILTER (WHERE slot = {0})")).alias(
            name
        )
        for name, aggregate in aggregates.items()
    )
    return rows.groupBy(*keys, "period").agg(*arrays)


def _build_daily_array(template: str) -> Column:
    """Build an array by substituting each slot of a period for ``{0}`` in a SQL template."""
    return expr(f"array({', '.join(map(template.format, range(_PERIOD_DAYS)))})")


def _join_group_lookup(
    lookup: Lookup, level: str, rows: DataFrame, key_source: DataFrame
) -> DataFrame:
    return lookup.attach(rows, [level, "period"], "left", keys_from=key_source)
