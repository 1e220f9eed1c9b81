"""Reference SQL for the training jobs expressible in SQL, with their default arguments."""

from panelcast.plans.common_sql import EXTRACT, query

BACKTEST_FOLDS = query(
    EXTRACT,
    """folds AS (
        SELECT cluster_id, fold, last_day - 28 * fold AS validation_end,
            validation_end - 27 AS validation_start
        FROM (SELECT cluster_id, max(sale_date) AS last_day, unnest([0, 1]) AS fold
            FROM training GROUP BY cluster_id))""",
    """SELECT row_id, fold, cluster_id, sale_date,
        if(sale_date >= validation_start, 'validation', 'train') AS fold_role,
        validation_start, validation_end
    FROM training JOIN folds USING (cluster_id)
    WHERE sale_date <= validation_end""",
)
