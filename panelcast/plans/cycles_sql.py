"""Reference SQL for the weekly forecast cycle with its default arguments."""

from panelcast.plans.common_sql import (
    CUTOFF,
    MESSAGES,
    PANEL,
    REGISTRY,
    query,
    recursive_forecast_sql,
)

_RUN_DATES = {week: f"({CUTOFF} + {7 * week})" for week in range(3)}


def _weekly_run_sql(week: int, run_date: str) -> str:
    known_sales_cte = f"""known_{week} AS (
        SELECT * REPLACE (coalesce(reported, if(sale_date < {CUTOFF}, qty, NULL)) AS qty)
        FROM panel LEFT JOIN (
            SELECT sku, sale_date, arg_max(qty, message_id) AS reported FROM valid_messages
            WHERE received_at < {run_date} + INTERVAL 6 HOUR AND sale_date < {run_date} GROUP BY ALL
        ) USING (sku, sale_date))"""
    from_clause = f"known_{week} JOIN routes USING (cluster_id)"
    return f"{known_sales_cte}, {recursive_forecast_sql(f'run_{week}', from_clause, first_day=run_date, last_day=f'{run_date} + 27')}"


def _union_runs_sql(table: str, date_column: str) -> str:
    selects = (
        f"SELECT {run_date} AS {date_column}, * FROM {table}_{week}"
        for week, run_date in _RUN_DATES.items()
    )
    return " UNION ALL ".join(selects)


WEEKLY_FORECAST_CYCLE = query(
    PANEL,
    REGISTRY,
    MESSAGES,
    *(_weekly_run_sql(week, run_date) for week, run_date in _RUN_DATES.items()),
    f"forecasts AS ({_union_runs_sql('run', 'cutoff_date')})",
    f"sales AS ({_union_runs_sql('known', 'run_date')})",
    """SELECT run_date, cutoff_date, deployment_id, sale_date, count(*) AS forecast_rows,
        sum(forecasts.qty) AS predicted_total, count(sales.qty) AS scored_rows,
        avg(abs(forecasts.qty - sales.qty)) AS mae
    FROM forecasts JOIN sales USING (sku, sale_date)
    WHERE cutoff_date <= run_date
    GROUP BY ALL""",
)
