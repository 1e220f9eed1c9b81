"""Reference SQL for the fitting jobs that can be expressed in SQL, with their default arguments."""

from panelcast.plans.common_sql import CUTOFF, PANEL, query

_PROFILE = ", ".join(
    f"ln(1 + greatest(avg(qty) FILTER (isodow(sale_date) = {day}), 0))"
    for day in range(1, 8)
)
_CENTER = ", ".join(f"avg(profile[{day}])" for day in range(1, 8))
_DISTANCE = " + ".join(f"(profile[{day}] - center[{day}]) ** 2" for day in range(1, 8))

ASSIGN_SERIES_TO_SEGMENTS = query(
    PANEL,
    f"""profiles AS (
        SELECT sku, arg_max_null(cluster_id, sale_date) AS cluster_id, [{_PROFILE}] AS profile
        FROM panel WHERE sale_date < {CUTOFF} AND qty IS NOT NULL GROUP BY sku),
    centers AS (
        SELECT cluster_id AS nearest_cluster_id, [{_CENTER}] AS center
        FROM profiles WHERE cluster_id IS NOT NULL GROUP BY cluster_id)""",
    f"""SELECT sku, cluster_id, nearest_cluster_id, {_DISTANCE} AS distance
    FROM profiles LEFT JOIN centers ON true
    QUALIFY row_number() OVER (
        PARTITION BY sku ORDER BY round(distance, 9), nearest_cluster_id) = 1""",
)
