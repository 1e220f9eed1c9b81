"""Reference SQL for the import and export jobs with their default arguments."""

from panelcast.plans.common_sql import (
    CUTOFF,
    FEATURE_LIST,
    FLAG_LIST,
    IN_HORIZON,
    MESSAGES,
    PANEL,
    PUBLISHED,
    REGISTRY,
    REPLY_LINES,
    features,
    finite_or_null_sql,
    query,
)

COMPACT_PANEL = query(PANEL, "SELECT * FROM panel")

CONVERT_SERIES_FORMAT = "SELECT * FROM forecast_series"

EXPORT_SORTED_FORECAST = query(
    PUBLISHED,
    """SELECT
        row_number() OVER (ORDER BY sku, sale_date, deployment_id, cutoff_date) AS line_number,
        * EXCLUDE (row_id, published_at)
    FROM published""",
)

EXPORT_SCORING_REQUESTS = query(
    PANEL,
    REGISTRY,
    f"""SELECT deployment_id, sku, sale_date, item, store, cat, retailprc,
        {FLAG_LIST}, {FEATURE_LIST}
    FROM (SELECT *, {features("cluster_id, sku", strict=True)} FROM panel)
    JOIN routes USING (cluster_id)
    WHERE sale_date = {CUTOFF}""",
)

IMPORT_SCORING_RESPONSES = query(
    REPLY_LINES,
    "SELECT deployment_id, sku, sale_date, score AS qty, response_id FROM answers",
)

WRITE_BACK_PREDICTIONS = query(
    PANEL,
    REGISTRY,
    REPLY_LINES,
    f"""SELECT sku, sale_date, deployment_id, if({IN_HORIZON}, score, qty) AS qty, actuals,
        {IN_HORIZON} AND response_id IS NOT NULL AS answered
    FROM panel JOIN routes USING (cluster_id)
    LEFT JOIN answers USING (deployment_id, sku, sale_date)""",
)

PARSE_ACTUALS_FEED = query(
    MESSAGES,
    """SELECT message_id, received_at, sku IS NOT NULL AS is_valid,
        sku, sale_date, qty, store, channel
    FROM payloads LEFT JOIN valid_messages USING (message_id, received_at)""",
)

UNION_FORECAST_SOURCES = query(
    REPLY_LINES,
    f"""SELECT 'published' AS origin, sku, sale_date, {finite_or_null_sql("qty_predicted", "qty_actuals")},
        cluster_id, deployment_id
    FROM forecast_series
    UNION ALL
    SELECT 'remote', sku, sale_date, score, NULL, NULL, deployment_id FROM valid_lines""",
)
