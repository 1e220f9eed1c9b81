"""Reference SQL for the data quality jobs with their default arguments."""

from panelcast.plans.common_sql import (
    CUTOFF,
    EXTRACT,
    FEATURE_LIST,
    IN_HORIZON,
    PANEL,
    REGISTRY,
    features,
    query,
)
from panelcast.spec import FEATURES, FLAGS, NUMERIC_INPUTS

_INPUT_LIST = ", ".join(NUMERIC_INPUTS)

LOAD_PANEL = f"""
SELECT row_id, sku, sale_date, cluster_id, copies,
    CASE WHEN sku IS NULL THEN 'no_sku'
        WHEN sale_date IS NULL THEN 'no_date'
        WHEN row_id < max(row_id) OVER (PARTITION BY sku, sale_date) THEN 'superseded'
        WHEN cluster_id IS NULL THEN 'no_segment'
        WHEN {" OR ".join(f"{flag} NOT IN (0, 1)" for flag in FLAGS)} THEN 'bad_flag'
        ELSE 'accepted' END AS verdict
FROM (SELECT *, count(*) AS copies FROM predict_data GROUP BY ALL)"""

SERIES_HISTORY_AUDIT = query(
    PANEL,
    f"""history AS (
        SELECT sku, count(*) AS size, count(*) - count(qty) AS holes, min(sale_date) AS first_date,
            max(sale_date) AS last_date, max(gap) AS gap, count(qty) FILTER (age <= 55) AS recent
        FROM (
            SELECT *, row_number() OVER backward AS age,
                sale_date - lead(sale_date) OVER backward - 1 AS gap
            FROM panel WHERE sale_date < {CUTOFF}
            WINDOW backward AS (PARTITION BY sku ORDER BY sale_date DESC))
        GROUP BY ALL),
    skus AS (
        SELECT sku, count(*) FILTER ({IN_HORIZON}) AS horizon_rows,
            count(DISTINCT cluster_id) AS segment_count
        FROM panel GROUP BY ALL)""",
    """SELECT sku, coalesce(size, 0) AS history_rows, coalesce(holes, 0) AS null_targets,
        first_date, last_date, coalesce(last_date - first_date + 1 - size, 0) AS absent_days,
        coalesce(gap, 0) AS longest_gap, coalesce(recent = 55, false) AS full_lookback,
        horizon_rows, segment_count
    FROM skus LEFT JOIN history USING (sku)""",
)

VALIDATE_TRAINING_DATA = query(
    EXTRACT,
    f"""sorted AS (
        SELECT *, CASE WHEN sale_date IS NULL THEN 'no_date' WHEN sale_date >= {CUTOFF} THEN 'late'
            WHEN qty IS NULL THEN 'no_target' ELSE 'train' END AS kind
        FROM extracted),
    aged AS (
        SELECT *, if(kind = 'train',
            max(sale_date) OVER (PARTITION BY cluster_id, kind) - sale_date, NULL) AS age
        FROM sorted)""",
    f"""SELECT cluster_id, count(*) AS total_rows, count(*) FILTER (kind = 'no_date') AS no_date,
        count(*) FILTER (kind = 'late') AS after_cutoff,
        count(*) FILTER (kind = 'no_target') AS no_target, count(age) AS train_rows,
        count(age) - count(DISTINCT (item, store, sale_date)) FILTER (kind = 'train')
            AS repeated_keys,
        count(age) FILTER (list_count([{_INPUT_LIST}]) < 30) AS incomplete_rows,
        min(sale_date) FILTER (kind = 'train') AS first_date,
        max(sale_date) FILTER (kind = 'train') AS last_date,
        if(max(age) >= 28, 1, 0) + if(bool_or(age BETWEEN 28 AND 55) AND max(age) >= 56, 1, 0)
            AS usable_folds
    FROM aged GROUP BY ALL""",
)

FREQUENT_LEVELS = query(
    EXTRACT,
    """SELECT cluster_id, column_name, category, segment_rows, count(*) AS approx_rows
    FROM (
        SELECT *, unnest(['item', 'store', 'cat']) AS column_name,
            unnest([item, store, cat]) AS category
        FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS segment_rows FROM training))
    WHERE category IS NOT NULL
    GROUP BY cluster_id, column_name, category, segment_rows
    HAVING 100 * count(*) >= segment_rows""",
)

FEATURE_DRIFT = query(
    PANEL,
    EXTRACT,
    f"""sides AS (
        SELECT true AS is_training, cluster_id, [{_INPUT_LIST}] AS numbers FROM training
        UNION ALL
        SELECT false, cluster_id, [{_INPUT_LIST}]
        FROM (SELECT *, {features("cluster_id, sku")} FROM panel)
        WHERE sale_date BETWEEN {CUTOFF} - 28 AND {CUTOFF} - 1),
    cells AS (
        SELECT is_training, cluster_id, unnest({list(NUMERIC_INPUTS)}) AS feature,
            round(unnest(numbers), 6) AS number
        FROM sides),
    deciles AS (
        SELECT cluster_id, feature,
            list_transform(range(1, 10), lambda j: known[(j * len(known) + 9) // 10]) AS edges
        FROM (SELECT cluster_id, feature, list_sort(list(number)) AS known
            FROM cells WHERE is_training AND number IS NOT NULL GROUP BY ALL)),
    binned AS (
        SELECT *, CASE WHEN number IS NOT NULL
            THEN coalesce(len(list_filter(edges, lambda edge: edge < number)), 0) END AS bin
        FROM cells LEFT JOIN deciles USING (cluster_id, feature)),
    bins AS (
        SELECT cluster_id, feature, bin, count(*) FILTER (is_training) AS trained,
            count(*) FILTER (NOT is_training) AS recent
        FROM binned GROUP BY ALL),
    shares AS (
        SELECT *, greatest(trained / sum(trained) OVER same_input, 0.0001) AS p,
            greatest(recent / sum(recent) OVER same_input, 0.0001) AS q
        FROM bins WINDOW same_input AS (PARTITION BY cluster_id, feature))""",
    """SELECT cluster_id, feature, sum(trained)::BIGINT AS train_rows,
        sum(recent)::BIGINT AS recent_rows, sum((p - q) * ln(p / q)) AS psi
    FROM shares GROUP BY ALL HAVING train_rows > 0 AND recent_rows > 0""",
)


def _unpivot_features_sql(series_key: str, strict: bool = False) -> str:
    return f"""SELECT cluster_id, sku, sale_date, unnest({list(FEATURES)}) AS feature,
        unnest([{FEATURE_LIST}]) AS number
    FROM (SELECT *, {features(f"cluster_id, {series_key}", strict)} FROM panel)"""


FEATURE_DEFINITION_SKEW = query(
    PANEL,
    f"""base AS ({_unpivot_features_sql("sku")}),
    variants AS (
        SELECT *, 'strict' AS variant_name FROM ({_unpivot_features_sql("sku", strict=True)})
        UNION ALL SELECT *, 'by_item' FROM ({_unpivot_features_sql("item")}))""",
    f"""SELECT cluster_id, variant_name, feature, count(*) AS compared_rows,
        count(*) FILTER ((base.number IS NULL) != (variants.number IS NULL)) AS null_mismatches,
        count(*) FILTER (abs(base.number - variants.number) > 0.000001) AS value_mismatches
    FROM base JOIN variants USING (cluster_id, sku, sale_date, feature)
    WHERE sale_date < {CUTOFF}
    GROUP BY ALL""",
)

_ATTRIBUTES = ", ".join(
    f"list_filter(model_fields, lambda entry: entry.field_name = '{name}')[-1].field_text AS {name}"
    for name in ("model_type", "target_name", "build")
)
REGISTRY_CATALOG = query(
    REGISTRY,
    f"""SELECT deployment_id, segment, usable, string_split(project_name, ' ')[3] AS label_segment,
        'models/' || project_id || '/' || id AS model_uri, {_ATTRIBUTES}
    FROM listed""",
)

SEGMENT_ROUTING_AUDIT = query(
    PANEL,
    REGISTRY,
    f"""stocked AS (
        SELECT cluster_id, count(*) AS size, count(DISTINCT sku) AS skus,
            count(*) FILTER ({IN_HORIZON}) AS ahead
        FROM panel GROUP BY ALL),
    served AS (
        SELECT segment AS cluster_id, count(*) AS known, count(*) FILTER (usable) AS working
        FROM listed WHERE segment IS NOT NULL GROUP BY ALL)""",
    """SELECT cluster_id, coalesce(size, 0) AS panel_rows, coalesce(skus, 0) AS sku_count,
        coalesce(known, 0) AS listed_deployments, coalesce(working, 0) AS usable_deployments,
        coalesce(working * ahead, 0) AS forecast_rows,
        CASE WHEN panel_rows = 0 THEN 'no_data' WHEN usable_deployments = 0 THEN 'no_model'
            WHEN usable_deployments > 1 THEN 'several' ELSE 'ok' END AS routing
    FROM stocked FULL JOIN served USING (cluster_id)""",
)
