"""Reference SQL for the monitoring jobs with their default arguments."""

from panelcast.plans.common_sql import PANEL, PUBLISHED, query

FORECAST_MISMATCHES = query(
    PUBLISHED,
    """SELECT * EXCLUDE (row_id, published_at), qty_predicted - qty_actuals AS difference
    FROM published WHERE qty_predicted != qty_actuals""",
)

FORECAST_ACCURACY_BY_STEP = query(
    PUBLISHED,
    """SELECT cluster_id, deployment_id, (sale_date - cutoff_date)::INT AS step,
        count(*) AS forecast_rows, count(miss) AS scored_rows, sqrt(avg(miss ** 2)) AS rmse,
        avg(miss) AS mae,
        sum(miss) / nullif(sum(abs(qty_actuals)) FILTER (miss IS NOT NULL), 0) AS wape,
        sum(qty_predicted) FILTER (miss IS NOT NULL) AS predicted_total,
        sum(qty_actuals) FILTER (miss IS NOT NULL) AS actual_total
    FROM (SELECT *, abs(qty_predicted - qty_actuals) AS miss FROM published)
    GROUP BY ALL""",
)

WORST_FORECAST_SERIES = query(
    PUBLISHED,
    """SELECT deployment_id,
        row_number() OVER (deployment ORDER BY round(total_error, 6) DESC, sku)::INT AS place,
        sku, scored_rows, total_error,
        total_error / nullif(sum(total_error) OVER deployment, 0) AS error_share
    FROM (SELECT deployment_id, sku, count(*) AS scored_rows, sum(miss) AS total_error
        FROM measured GROUP BY ALL)
    WINDOW deployment AS (PARTITION BY deployment_id)
    QUALIFY place <= 10""",
)

COMPARE_DEPLOYMENTS = query(
    PUBLISHED,
    """SELECT *, pair_count - wins_a - wins_b AS draws
    FROM (
        SELECT a.deployment_id AS deployment_a, b.deployment_id AS deployment_b, cutoff_date,
            count(*) AS pair_count, avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
            count(*) FILTER (b.miss - a.miss > 0.000001) AS wins_a,
            count(*) FILTER (a.miss - b.miss > 0.000001) AS wins_b
        FROM measured a JOIN measured b USING (sku, sale_date, cutoff_date)
        WHERE a.deployment_id < b.deployment_id
        GROUP BY ALL)""",
)

FORECAST_SKILL_OVER_NAIVE = query(
    PUBLISHED,
    PANEL,
    """SELECT deployment_id, cutoff_date, count(*) AS compared_rows, avg(miss) AS mae,
        avg(abs(qty - qty_actuals)) AS naive_mae, mae / nullif(naive_mae, 0) AS relative_mae
    FROM measured ASOF JOIN (FROM panel WHERE qty IS NOT NULL) known
        ON measured.sku = known.sku AND dayofweek(measured.sale_date) = dayofweek(known.sale_date)
            AND cutoff_date > known.sale_date
    GROUP BY deployment_id, cutoff_date""",
)
