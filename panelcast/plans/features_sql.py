"""Reference SQL for the feature jobs with their default arguments."""

from panelcast.plans.common_sql import (
    CUTOFF,
    EXTRACT,
    FLAG_LIST,
    PANEL,
    features,
    finite_or_null_sql,
    query,
)
from panelcast.spec import TEXT_INPUTS

FEATURE_GRID = query(PANEL, f"SELECT sku, sale_date, qty, {features('sku')} FROM panel")

FEATURE_GRID_STRICT = query(
    PANEL, f"SELECT sku, sale_date, qty, {features('sku', strict=True)} FROM panel"
)

FEATURE_GRID_BY_ITEM = query(
    PANEL, f"SELECT sku, sale_date, item, qty, {features('item')} FROM panel"
)

GAP_FILLED_FEATURES = query(
    PANEL,
    """calendar AS (
        SELECT sku,
            unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
                AS sale_date
        FROM panel GROUP BY sku)""",
    f"""SELECT sku, sale_date, row_id IS NULL AS added, qty, {features("sku")}
    FROM calendar LEFT JOIN panel USING (sku, sale_date)""",
)

LAGS_IN_ARRIVAL_ORDER = f"""
SELECT *, lag(qty, 3) OVER arrival AS lag_3, lag(qty, 7) OVER arrival AS lag_7,
    lag(qty, 14) OVER arrival AS lag_14, lag(qty, 28) OVER arrival AS lag_28,
    coalesce(max(sale_date) OVER arrival > sale_date, false) AS out_of_order
FROM (SELECT DISTINCT row_id, sku, sale_date, {finite_or_null_sql("qty")}
    FROM predict_data WHERE sku IS NOT NULL)
WINDOW arrival AS (PARTITION BY sku ORDER BY row_id)"""

BUILD_MODELLING_TABLE = query(
    PANEL,
    f"""FROM (
        SELECT sku, item, store, cat, cluster_id, sale_date, qty, retailprc, {FLAG_LIST},
            {features("cluster_id, sku")}
        FROM panel WHERE sale_date < {CUTOFF} AND cluster_id IS NOT NULL)
    WHERE qty IS NOT NULL""",
)

GROUPED_SERIES_TRANSFORM = query(
    PANEL,
    """SELECT sku, sale_date, qty,
        CASE WHEN len(known) > 0
            THEN list_reduce(known, lambda level, sold: 0.3 * sold + 0.7 * level)
        END AS smoothed
    FROM (
        SELECT *, list(qty) FILTER (qty IS NOT NULL)
            OVER (PARTITION BY sku ORDER BY sale_date) AS known
        FROM panel)""",
)

EXTEND_PANEL_TO_HORIZON = query(
    PANEL,
    f"""steps AS (
        SELECT sku, unnest(range(28))::INT AS step
        FROM (SELECT DISTINCT sku FROM panel
            WHERE sale_date BETWEEN {CUTOFF} - 59 AND {CUTOFF} - 1)),
    wanted AS (SELECT *, {CUTOFF} + step AS day FROM steps)""",
    """SELECT wanted.sku, day AS sale_date, step, strftime(day, '%Y-%m-%d') AS iso_date,
        day != panel.sale_date AS added, item, cluster_id, retailprc
    FROM wanted ASOF JOIN panel ON wanted.sku = panel.sku AND day >= panel.sale_date""",
)

_PRIOR_DAYS_WINDOW = (
    "ORDER BY sale_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"
)
_TARGET_ENCODINGS = ", ".join(
    f"""coalesce(avg(qty) OVER (PARTITION BY cluster_id, {name} {_PRIOR_DAYS_WINDOW}),
        avg(qty) OVER (PARTITION BY cluster_id {_PRIOR_DAYS_WINDOW})) AS {name}_mean"""
    for name in TEXT_INPUTS
)
ENCODE_CATEGORIES = query(
    EXTRACT, f"SELECT row_id, cluster_id, {_TARGET_ENCODINGS} FROM training"
)
