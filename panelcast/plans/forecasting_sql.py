"""Reference SQL for the forecasting jobs with their default arguments."""

from panelcast.plans.common_sql import (
    CUTOFF,
    FORECAST_COLUMNS,
    IN_HORIZON,
    PANEL,
    PREDICTION,
    PROMOTION_MODEL,
    REGISTRY,
    features,
    query,
    parse_date_sql,
    recursive_forecast_sql,
)
from panelcast.spec import FEATURES

_FORECAST = f"SELECT {FORECAST_COLUMNS} FROM forecast"

SEGMENTED_FORECAST = query(PANEL, REGISTRY, recursive_forecast_sql(), _FORECAST)

FORECAST_28_DAYS_STRICT = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(strict=True),
    f"SELECT sale_date, * EXCLUDE (sale_date) FROM ({_FORECAST})",
)

FORECAST_7_DAYS_BY_ITEM = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(last_day=f"{CUTOFF} + 6", series="deployment_id, item"),
    _FORECAST,
)

FORECAST_FROM_PARAMS = query(
    PANEL,
    REGISTRY,
    f"""entries AS (
        SELECT arg_max_null(param_value, row_id) FILTER (param_key = 'MAX_TRAINING_DATE') AS day,
            arg_max_null(param_value, row_id) FILTER (param_key = 'NUMBER_PREDICTION_STEPS')
                AS steps
        FROM project_params),
    settings AS (
        SELECT coalesce({parse_date_sql("day")}, {CUTOFF}) AS cutoff,
            if(regexp_full_match(steps, '[0-9]+') AND TRY_CAST(steps AS INT) BETWEEN 1 AND 366,
                TRY_CAST(steps AS INT), 28) AS days
        FROM entries)""",
    recursive_forecast_sql(
        first_day="(SELECT cutoff FROM settings)",
        last_day="(SELECT cutoff + days - 1 FROM settings)",
    ),
    f"""SELECT *, (sale_date - cutoff_date)::INT AS step
    FROM (SELECT {FORECAST_COLUMNS}, (SELECT cutoff FROM settings) AS cutoff_date FROM forecast)""",
)

FORECAST_HISTORY_WINDOW = query(
    PANEL,
    REGISTRY,
    f"recent AS (FROM panel WHERE sale_date BETWEEN {CUTOFF} - 59 AND {CUTOFF} + 28)",
    recursive_forecast_sql(rows="recent JOIN routes USING (cluster_id)"),
    f"""SELECT {FORECAST_COLUMNS}, history_rows
    FROM forecast JOIN (
        SELECT sku, cluster_id, count(*) FILTER (sale_date < {CUTOFF}) AS history_rows
        FROM recent GROUP BY ALL) USING (sku, cluster_id)""",
)

FORECAST_WITH_FALLBACK = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(
        rows="panel LEFT JOIN first_routes USING (cluster_id)",
        model=f"coalesce({PREDICTION}, lag_7, rmean_3_28, 0)",
    ),
    f"SELECT {FORECAST_COLUMNS}, deployment_id IS NULL AS used_fallback FROM forecast",
)

_PEER_WINDOW = "(PARTITION BY deployment_id, sale_date, cat)"
_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}, avg({name}) OVER {_PEER_WINDOW}) AS {name}" for name in FEATURES
)
_IMPUTED_COUNT = " + ".join(
    f"({name} IS NULL AND count({name}) OVER {_PEER_WINDOW} > 0)::INT"
    for name in FEATURES
)
FORECAST_NEW_SERIES_FROM_PEERS = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(revised=f"* REPLACE ({_IMPUTED_FEATURES})"),
    f"""SELECT {FORECAST_COLUMNS}, {_IMPUTED_COUNT} AS borrowed
    FROM (SELECT *, {features("deployment_id, sku")} FROM forecast_table)
    WHERE {IN_HORIZON}""",
)

_SERIES_WINDOW = "PARTITION BY deployment_id, cluster_id, sku ORDER BY sale_date, sku"
_LAG_AND_EXPANDING_MEAN = f"""* REPLACE (
    lag(qty) OVER ({_SERIES_WINDOW}) AS lag_3,
    avg(qty) OVER ({_SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rmean_28_28)"""
FORECAST_WITH_FEATURE_HOOK = query(
    PANEL, REGISTRY, recursive_forecast_sql(revised=_LAG_AND_EXPANDING_MEAN), _FORECAST
)

FORECAST_WITH_TABLE_HOOK = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(
        last_day=f"{CUTOFF} + 6",
        revised=f"* REPLACE ((rmean_3_7 + avg(rmean_3_7) OVER {_PEER_WINDOW}) / 2 AS rmean_3_7)",
    ),
    _FORECAST,
)

FORECAST_WITH_CALLABLE = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(
        rows="(SELECT *, NULL::VARCHAR AS deployment_id FROM panel)",
        series="sku",
        strict=True,
        model=PROMOTION_MODEL,
    ),
    "SELECT sku, sale_date, qty AS qty_predicted, actuals AS qty_actuals FROM forecast",
)

_PEER_QTY = """*, avg(qty) OVER (PARTITION BY deployment_id, item ORDER BY sale_date
    RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS peer_qty"""
_PEER_BLEND = f"""list_transform([{PREDICTION}], lambda own: if(cluster_id % 2 = 0,
    0.8 * own + 0.2 * coalesce(peer_qty, own),
    greatest(0, 0.6 * own + 0.4 * least(coalesce(peer_qty, own), 2 * own))))[1]"""
FORECAST_WITH_OPAQUE_MODELS = query(
    PANEL,
    REGISTRY,
    recursive_forecast_sql(strict=True, revised=_PEER_QTY, model=_PEER_BLEND),
    f"""SELECT {FORECAST_COLUMNS}, peer_qty
    FROM (SELECT {_PEER_QTY} FROM forecast_table) WHERE {IN_HORIZON}""",
)
