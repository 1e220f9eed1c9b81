"""Reference SQL for the planning jobs with their default arguments."""

from panelcast.plans.common_sql import (
    CUTOFF,
    FLAG_LIST,
    PANEL,
    PREDICTION,
    PUBLISHED,
    REGISTRY,
    features,
    query,
    recursive_forecast_sql,
)
from panelcast.spec import FLAGS

FORECAST_ROLLUP = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(rows="panel JOIN first_routes USING (cluster_id)"),
    """SELECT date_trunc('week', sale_date)::DATE AS week_start, group_name, group_value,
        count(*) AS forecast_rows, sum(qty) AS qty_predicted, sum(actuals) AS qty_actuals
    FROM (
        SELECT *, unnest(['item', 'store', 'cat', 'total']) AS group_name,
            unnest([item, store, cat, 'all']) AS group_value
        FROM forecast)
    GROUP BY ALL""",
)

_NO_FLAGS = ", ".join(f"0 AS {flag}" for flag in FLAGS)
FORECAST_PROMOTION_UPLIFT = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql("planned"),
    recursive_forecast_sql(
        "plain",
        f"(SELECT * REPLACE ({_NO_FLAGS}) FROM panel) JOIN routes USING (cluster_id)",
    ),
    f"""SELECT deployment_id, sku, count(*) AS forecast_days,
        count(*) FILTER (1 IN ({FLAG_LIST})) AS promoted_days,
        sum(qty) AS planned_qty, sum(plain_qty) AS unpromoted_qty
    FROM planned JOIN (SELECT deployment_id, sku, sale_date, qty AS plain_qty FROM plain)
        USING (deployment_id, sku, sale_date)
    GROUP BY ALL""",
)

FORECAST_INTERVALS = query(
    PANEL,
    REGISTRY,
    PUBLISHED,
    recursive_forecast_sql(),
    f"""past AS (
        SELECT cluster_id, sale_date - cutoff_date AS step, count(*) AS size,
            list_sort(list(qty_actuals - qty_predicted)) AS errors
        FROM measured WHERE sale_date < {CUTOFF} GROUP BY ALL)""",
    f"""SELECT sku, sale_date, deployment_id, qty AS qty_predicted,
        coalesce(size, 0) AS error_count,
        qty + errors[(size + 9) // 10] AS qty_low, qty + errors[(9 * size + 9) // 10] AS qty_high
    FROM forecast LEFT JOIN past
        ON past.cluster_id = forecast.cluster_id AND step = sale_date - {CUTOFF}""",
)

RECURSIVE_BACKTEST = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(
        "august", first_day=f"{CUTOFF} - 56", last_day=f"{CUTOFF} - 29"
    ),
    recursive_forecast_sql(
        "september", first_day=f"{CUTOFF} - 28", last_day=f"{CUTOFF} - 1"
    ),
    f"""replays AS (
        SELECT *, {CUTOFF} - 56 AS cutoff_date FROM august
        UNION ALL SELECT *, {CUTOFF} - 28 FROM september),
    one_pass AS (
        SELECT deployment_id, sku, sale_date, {PREDICTION} AS direct
        FROM (SELECT *, {features("cluster_id, sku")} FROM panel)
        JOIN routes USING (cluster_id) JOIN models USING (deployment_id))""",
    """SELECT deployment_id, cutoff_date, (sale_date - cutoff_date)::INT AS step,
        count(*) AS scored_rows, sqrt(avg((qty - actuals) ** 2)) AS rmse,
        avg(abs(qty - actuals)) AS mae, sqrt(avg((direct - actuals) ** 2)) AS one_pass_rmse
    FROM replays JOIN one_pass USING (deployment_id, sku, sale_date)
    WHERE actuals IS NOT NULL
    GROUP BY ALL""",
)
