"""DuckDB reference queries that compute the streaming jobs' final results from the full tables."""

from panelcast.plans.common_sql import (
    EXTRACT,
    MESSAGES,
    PANEL,
    PREDICTION,
    PUBLISHED,
    REGISTRY,
    REPLY_LINES,
    query,
    recursive_forecast_sql,
)

CURRENT_PANEL = query(
    PANEL,
    """SELECT sku, sale_date, row_id, cluster_id, qty, actuals, loaded_at, version_count
    FROM panel JOIN (
        SELECT sku, sale_date, count(DISTINCT row_id) AS version_count
        FROM predict_data GROUP BY ALL
    ) USING (sku, sale_date)""",
)

# Features are row-based, so each series can be reindexed to consecutive dates from its origin.
_EPOCH_DATE = "DATE '2000-01-01'"
NEXT_ROWS_FORECAST = query(
    PANEL,
    REGISTRY,
    f"""origins AS (
        SELECT *, max(sale_date) FILTER (qty IS NOT NULL) OVER (PARTITION BY cluster_id, sku)
            AS origin_date
        FROM panel),
    aligned AS (
        SELECT * RENAME (sale_date AS true_date),
            {_EPOCH_DATE} + (row_number() OVER (series ORDER BY origins.sale_date)
                - count(*) FILTER (origins.sale_date <= origin_date) OVER series)::INT AS sale_date
        FROM origins WHERE origin_date IS NOT NULL
        WINDOW series AS (PARTITION BY cluster_id, sku))""",
    recursive_forecast_sql(
        rows="aligned JOIN routes USING (cluster_id)",
        first_day=f"{_EPOCH_DATE} + 1",
        last_day=f"{_EPOCH_DATE} + 7",
    ),
    """SELECT sku, true_date AS sale_date, deployment_id, origin_date, forecast.qty AS qty_predicted
    FROM forecast JOIN aligned USING (cluster_id, sku, sale_date)""",
)

ROW_SCORES = query(
    EXTRACT,
    REGISTRY,
    f"""SELECT row_id, deployment_id, cluster_id, item, sale_date, {PREDICTION} AS prediction
    FROM extracted JOIN routes USING (cluster_id) JOIN models USING (deployment_id)""",
)

DAILY_ACCURACY = query(
    PUBLISHED,
    MESSAGES,
    """SELECT deployment_id, cutoff_date, sale_date, count(*) AS matched_rows,
        avg(abs(qty_predicted - reported)) AS mae,
        sqrt(avg((qty_predicted - reported) ** 2)) AS rmse
    FROM published JOIN reports USING (sku, sale_date)
    WHERE qty_predicted IS NOT NULL
    GROUP BY ALL""",
)

SCORING_HEALTH = query(
    REPLY_LINES,
    """line_counts AS (
        SELECT response_id, count(*) AS lines, count(*) - count(score) AS blanks
        FROM (SELECT DISTINCT response_id, line_number, score FROM valid_lines) GROUP BY ALL),
    distinct_replies AS (
        SELECT DISTINCT response_id, deployment_id, received_at,
            response_id NOT IN (SELECT response_id FROM readable_replies) AS failed
        FROM scoring_responses)""",
    """SELECT deployment_id, time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start,
        count(*) AS replies, count(*) FILTER (failed) AS failed_replies,
        coalesce(sum(lines), 0)::BIGINT AS valid_lines,
        coalesce(sum(blanks), 0)::BIGINT AS null_scores
    FROM distinct_replies LEFT JOIN line_counts USING (response_id)
    GROUP BY ALL""",
)
