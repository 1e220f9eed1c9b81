"""Reference SQL for the scoring jobs with their default arguments."""

from panelcast.plans.common_sql import (
    CUTOFF,
    EXTRACT,
    PANEL,
    PREDICTION,
    PROMOTION_MODEL,
    REGISTRY,
    features,
    prediction_sql,
    query,
)
from panelcast.spec import NUMERIC_INPUTS, TEXT_INPUTS

_SKU_FEATURES_CTE = f"featured AS (SELECT *, {features('cluster_id, sku')} FROM panel)"
_JOIN_MODELS = "JOIN routes USING (cluster_id) JOIN models USING (deployment_id)"
_JOIN_FIRST_MODEL = """
    JOIN (FROM routes ORDER BY cluster_id, deployment_id LIMIT 1) USING (cluster_id)
    JOIN models USING (deployment_id)"""
_UNNEST_INPUT_NAMES = f"unnest({[*NUMERIC_INPUTS, *TEXT_INPUTS]}) AS lost"

SCORE_ALL_SEGMENTS = query(
    PANEL,
    REGISTRY,
    _SKU_FEATURES_CTE,
    f"""SELECT sku, sale_date, deployment_id, cluster_id, qty, {PREDICTION} AS prediction
    FROM featured {_JOIN_MODELS}""",
)

SCORE_FIRST_DEPLOYMENT = query(
    PANEL,
    REGISTRY,
    _SKU_FEATURES_CTE,
    f"SELECT featured.*, {PREDICTION} AS prediction FROM featured {_JOIN_FIRST_MODEL}",
)

BATCH_SCORE_PASSTHROUGH = query(
    PANEL,
    REGISTRY,
    f"""SELECT sale_date, item, {PREDICTION} AS qty_prediction
    FROM (SELECT *, {features("cluster_id, item", strict=True)} FROM panel) {_JOIN_FIRST_MODEL}""",
)

SCORE_WITH_CALLABLE = query(
    EXTRACT,
    f"SELECT row_id, item, sale_date, {PROMOTION_MODEL} AS qty_prediction FROM extracted",
)

PREDICTION_EXPLANATIONS = query(
    PANEL,
    REGISTRY,
    _SKU_FEATURES_CTE,
    f"""strengths AS MATERIALIZED (
        SELECT deployment_id, sku, lost AS feature, {PREDICTION} AS prediction,
            {PREDICTION} - {prediction_sql(without="lost")} AS strength
        FROM (SELECT *, {_UNNEST_INPUT_NAMES} FROM featured WHERE sale_date = {CUTOFF}) {_JOIN_MODELS})""",
    """SELECT deployment_id, sku,
        row_number() OVER (
            PARTITION BY deployment_id, sku ORDER BY round(abs(strength), 9) DESC, feature
        )::INT AS place,
        feature, strength, prediction
    FROM strengths WHERE abs(strength) >= 0.000001
    QUALIFY place <= 3""",
)

FEATURE_IMPACT = query(
    EXTRACT,
    REGISTRY,
    f"""SELECT deployment_id, lost AS feature, count(*) AS scored_rows,
        sqrt(avg((base - qty) ** 2)) AS base_rmse,
        sqrt(avg(({prediction_sql(without="lost")} - qty) ** 2)) AS rmse_without
    FROM (SELECT *, {_UNNEST_INPUT_NAMES}
        FROM (SELECT *, {PREDICTION} AS base FROM training {_JOIN_MODELS}))
    GROUP BY deployment_id, lost""",
)

_OBSERVED_VALUE = f"CASE feature {' '.join(f'WHEN {name!r} THEN {name}' for name in NUMERIC_INPUTS)} END"
_INPUTS_AT_GRID_VALUE = ", ".join(
    f"if(feature = {name!r}, grid_value, {name}) AS {name}" for name in NUMERIC_INPUTS
)
FEATURE_EFFECTS = query(
    EXTRACT,
    REGISTRY,
    f"""melted AS MATERIALIZED (
        SELECT *, ({_OBSERVED_VALUE})::DOUBLE AS own_value
        FROM (SELECT *, unnest({list(NUMERIC_INPUTS)}) AS feature FROM training))""",
    """ranked AS (
        SELECT cluster_id, feature, own_value AS grid_value,
            row_number() OVER (PARTITION BY cluster_id, feature ORDER BY own_value) AS place,
            count(*) OVER (PARTITION BY cluster_id, feature) AS n
        FROM melted WHERE own_value IS NOT NULL),
    grid AS (
        SELECT *, row_number() OVER rising::INT AS grid_point, lag(grid_value) OVER rising AS below
        FROM (SELECT DISTINCT cluster_id, feature, grid_value FROM ranked, range(11) AS tenths(j)
            WHERE place = greatest(1, (j * n + 9) // 10))
        WINDOW rising AS (PARTITION BY cluster_id, feature ORDER BY grid_value))""",
    f"""SELECT deployment_id, feature, grid_point, grid_value, avg({PREDICTION}) AS mean_prediction,
        count(*) FILTER (in_bin) AS bin_rows, avg(qty) FILTER (in_bin) AS bin_qty,
        avg(base) FILTER (in_bin) AS bin_prediction
    FROM (SELECT * REPLACE ({_INPUTS_AT_GRID_VALUE}),
            own_value <= grid_value AND coalesce(own_value > below, true) AS in_bin
        FROM (SELECT *, {PREDICTION} AS base FROM melted {_JOIN_MODELS})
        JOIN grid USING (cluster_id, feature))
    GROUP BY deployment_id, feature, grid_point, grid_value""",
)
