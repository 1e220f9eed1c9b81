"""SQL for the expected first-run output of the update jobs with default arguments."""

from panelcast.plans.common_sql import (
    CUTOFF,
    FORECAST_COLUMNS,
    MESSAGES,
    PANEL,
    PUBLISHED,
    REGISTRY,
    features,
    query,
    recursive_forecast_sql,
)

RESUME_FORECAST_AFTER_STOP = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(),
    f"SELECT {FORECAST_COLUMNS}, if(sale_date < {CUTOFF} + 14, 1, 2) AS run_number FROM forecast",
)

PUBLISH_FORECAST_UPSERT = query(
    PANEL,
    REGISTRY,
    PUBLISHED,
    recursive_forecast_sql(),
    f"""versions AS (
        SELECT {FORECAST_COLUMNS}, {CUTOFF} AS cutoff_date, true AS is_new FROM forecast
        UNION ALL
        SELECT * EXCLUDE (row_id, published_at), false FROM published)""",
    """SELECT * EXCLUDE (is_new),
        CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER same_key > 1 THEN 'updated'
            ELSE 'inserted' END AS outcome
    FROM versions
    WINDOW same_key AS (PARTITION BY sku, sale_date, deployment_id)
    QUALIFY row_number() OVER (same_key ORDER BY cutoff_date DESC, is_new DESC) = 1""",
)

MERGE_LATE_ACTUALS = query(
    PANEL,
    MESSAGES,
    f"""SELECT sku, sale_date, cluster_id,
        if(sale_date < {CUTOFF}, coalesce(reported, qty), qty) AS qty,
        coalesce(reported, actuals) AS actuals, if(reported IS NULL, 'kept', 'updated') AS outcome
    FROM panel LEFT JOIN reports USING (sku, sale_date)
    UNION ALL
    SELECT sku, sale_date, segment, if(sale_date < {CUTOFF}, reported, NULL), reported, 'inserted'
    FROM reports ANTI JOIN panel USING (sku, sale_date)
    JOIN (SELECT sku, arg_max_null(cluster_id, sale_date) AS segment FROM panel GROUP BY ALL)
        USING (sku)""",
)

CORRECTED_PANEL = f"""marked AS (
    SELECT *, sale_date < {CUTOFF} AND reported IS NOT NULL AND reported IS DISTINCT FROM qty
        AS changed
    FROM panel LEFT JOIN reports USING (sku, sale_date)),
corrected AS (SELECT * REPLACE (if(changed, reported, qty) AS qty) FROM marked)"""

REFRESH_CHANGED_FEATURES = query(
    PANEL,
    MESSAGES,
    CORRECTED_PANEL,
    f"""SELECT sku, sale_date, {features("sku")}
    FROM corrected
    QUALIFY bool_or(changed) OVER (
        PARTITION BY sku ORDER BY sale_date ROWS BETWEEN 55 PRECEDING AND 3 PRECEDING)""",
)

REFORECAST_CHANGED_SERIES = query(
    PANEL,
    REGISTRY,
    MESSAGES,
    CORRECTED_PANEL,
    recursive_forecast_sql("earlier"),
    recursive_forecast_sql("later", "corrected JOIN routes USING (cluster_id)"),
    """SELECT sku, sale_date, deployment_id, earlier.qty AS qty_before, later.qty AS qty_predicted
    FROM earlier JOIN later USING (sku, sale_date, deployment_id)
    WHERE sku IN (SELECT sku FROM marked WHERE changed)""",
)

ADVANCE_FORECAST_ORIGIN = query(
    PANEL,
    REGISTRY,
    MESSAGES,
    f"""known AS (
        SELECT * REPLACE (if(sale_date BETWEEN {CUTOFF} AND {CUTOFF} + 6, reported, qty) AS qty)
        FROM panel LEFT JOIN reports USING (sku, sale_date))""",
    recursive_forecast_sql(
        rows="known JOIN routes USING (cluster_id)",
        first_day=f"{CUTOFF} + 7",
        last_day=f"{CUTOFF} + 34",
    ),
    f"SELECT {FORECAST_COLUMNS}, {CUTOFF} + 7 AS cutoff_date FROM forecast",
)
