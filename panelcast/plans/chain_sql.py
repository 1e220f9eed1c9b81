"""Reference SQL for the default chain of user-defined jobs."""

from panelcast.plans.common_sql import IN_HORIZON, REGISTRY, query

ROUTED_HORIZON_ROWS = query(
    REGISTRY,
    f"""SELECT row_id, sku, sale_date, cluster_id, deployment_id, model_id
    FROM predict_data JOIN routes USING (cluster_id) JOIN models USING (deployment_id)
    WHERE {IN_HORIZON}""",
)
