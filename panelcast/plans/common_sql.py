"""DuckDB common table expressions (CTEs) shared by the reference queries.

They favor clarity over performance and share no logic with the Spark code.
"""

from panelcast.spec import FEATURES, FLAGS, NUMERIC_INPUTS, TEXT_INPUTS

CUTOFF = "DATE '2018-10-01'"
LAST_DAY = "DATE '2018-10-28'"
IN_HORIZON = f"sale_date BETWEEN {CUTOFF} AND {LAST_DAY}"
FEATURE_LIST = ", ".join(FEATURES)
FLAG_LIST = ", ".join(FLAGS)
FORECAST_COLUMNS = "sku, sale_date, qty AS qty_predicted, actuals AS qty_actuals, cluster_id, deployment_id"
_WINDOW_SIZES = (3, 7, 14, 28)


def query(*parts: str) -> str:
    """Build a query from CTEs followed by the statement that uses them."""
    *ctes, statement = parts
    return f"WITH RECURSIVE {', '.join(ctes)}\n{statement}"


def finite_or_null_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"""


def features(series: str, strict: bool = False) -> str:
    """Build window expressions for the 20 lag and rolling features, partitioned by ``series``."""
    window = f"PARTITION BY {series} ORDER BY sale_date, sku"
    columns = [f"lag(qty, {lag}) OVER ({window}) AS lag_{lag}" for lag in _WINDOW_SIZES]
    for width in _WINDOW_SIZES:
        for lag in _WINDOW_SIZES:
            frame = f"({window} ROWS BETWEEN {lag + width - 1} PRECEDING AND {lag} PRECEDING)"
            mean = f"avg(qty) OVER {frame}"
            if strict:
                mean = f"CASE WHEN count(qty) OVER {frame} = {width} THEN {mean} END"
            columns.append(f"{mean} AS rmean_{lag}_{width}")
    return ",\n".join(columns)


def prediction_sql(without: str = "NULL") -> str:
    """Build a stored model's prediction SQL, treating the input named by ``without`` as missing."""

    def input_sql(name: str, inputs: tuple[str, ...]) -> str:
        cases = " ".join(f"WHEN '{column}' THEN {column}" for column in inputs)
        return f"(CASE {name} WHEN {without} THEN NULL {cases} END)"

    return f"""(intercept
        + coalesce(list_sum(list_transform(terms, lambda term:
            term.weight * coalesce({input_sql("term.feature", NUMERIC_INPUTS)}, term.fill))), 0)
        + coalesce(list_sum(list_transform(effects, lambda effect:
            if({input_sql("effect.feature", TEXT_INPUTS)} = effect.category, effect.weight, 0))), 0)
        + coalesce(list_sum(list_transform(trees, lambda tree: tree.leaves[1 + coalesce(list_sum(
            list_transform(tree.splits, lambda split, place:
                if({input_sql("split.feature", NUMERIC_INPUTS)} > split.threshold, 1 << (place - 1), 0))
        ), 0)::BIGINT])), 0))"""


PREDICTION = prediction_sql()
PROMOTION_MODEL = """exp(0.6 * ln(1 + greatest(rmean_3_7, 0)) + 0.4 * ln(1 + greatest(lag_7, 0))
    + if(onad = 1, 0.3, 0)) - 1"""

PANEL = f"""panel AS (
    SELECT * REPLACE ({finite_or_null_sql("qty", "actuals", "retailprc")})
    FROM predict_data
    WHERE sku IS NOT NULL AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, sale_date ORDER BY row_id DESC) = 1)"""

EXTRACT = f"""extracted AS (
    SELECT * REPLACE ({finite_or_null_sql("qty", "retailprc", *FEATURES)}) FROM modelling_data),
training AS (
    FROM extracted WHERE cluster_id IS NOT NULL AND qty IS NOT NULL AND sale_date < {CUTOFF})"""

PUBLISHED = f"""published AS (
    SELECT * REPLACE ({finite_or_null_sql("qty_predicted", "qty_actuals")})
    FROM forecast_series
    WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku, sale_date, deployment_id, cutoff_date ORDER BY row_id DESC) = 1),
measured AS (
    SELECT *, abs(qty_predicted - qty_actuals) AS miss FROM published WHERE miss IS NOT NULL)"""

REGISTRY = """listed AS (
    SELECT *,
        CASE WHEN regexp_full_match(coalesce(cluster_id, segmentation_value), ' *[0-9]{1,9} *')
            THEN TRY_CAST(trim(coalesce(cluster_id, segmentation_value)) AS INT) END AS segment,
        segment IS NOT NULL AND id IN (SELECT id FROM model_artifacts) AS usable
    FROM deployments),
routes AS (SELECT segment AS cluster_id, deployment_id FROM listed WHERE usable),
first_routes AS (SELECT cluster_id, min(deployment_id) AS deployment_id FROM routes GROUP BY ALL),
models AS (
    SELECT deployment_id, id AS model_id, intercept, terms, effects, trees
    FROM deployments JOIN model_artifacts USING (id))"""

MESSAGES = f"""payloads AS (
    SELECT DISTINCT message_id, received_at,
        if(json_valid(payload), payload, NULL)::JSON AS document
    FROM actuals_feed),
typed_fields AS (
    SELECT message_id, received_at,
        if(json_type(document, '$.SKU') = 'VARCHAR', document ->> '$.SKU', NULL) AS sku,
        {parse_date_sql("(document ->> '$.Date')")} AS sale_date,
        if(json_type(document, '$.Qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            TRY_CAST(document ->> '$.Qty' AS DOUBLE), NULL) AS qty,
        if(json_type(document, '$.origin.store') = 'VARCHAR',
            document ->> '$.origin.store', NULL) AS store,
        if(json_type(document, '$.origin.channel') = 'VARCHAR',
            document ->> '$.origin.channel', NULL) AS channel
    FROM payloads),
valid_messages AS (
    FROM typed_fields WHERE sku IS NOT NULL AND sale_date IS NOT NULL AND isfinite(qty)),
reports AS (
    SELECT sku, sale_date, arg_max(qty, message_id) AS reported FROM valid_messages GROUP BY ALL)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
REPLY_LINES = rf"""numbered_replies AS MATERIALIZED (
    SELECT *, row_number() OVER () AS reply, regexp_split_to_array(body, '\r?\n') AS texts
    FROM scoring_responses),
split_lines AS MATERIALIZED (
    SELECT reply, line_number, CASE WHEN regexp_full_match(text || ',', '({_CSV_FIELD},)*') THEN
        list_transform(regexp_extract_all(text || ',', '{_CSV_FIELD},', 1), lambda field:
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM (SELECT reply, unnest(texts) AS text, unnest(range(1, len(texts) + 1)) AS line_number
        FROM numbered_replies)),
readable_replies AS MATERIALIZED (
    SELECT reply, response_id, deployment_id, fields AS names
    FROM numbered_replies JOIN split_lines USING (reply)
    WHERE status_code = 200 AND line_number = 1
        AND list_sort(list_filter(fields, lambda name: name IN ('SKU', 'Date', 'Qty_PREDICTION')))
            = ['Date', 'Qty_PREDICTION', 'SKU']),
readable_lines AS MATERIALIZED (FROM readable_replies JOIN split_lines USING (reply)),
valid_lines AS (
    SELECT response_id, deployment_id, line_number,
        fields[list_position(names, 'SKU')] AS sku,
        {parse_date_sql("fields[list_position(names, 'Date')]")} AS sale_date,
        fields[list_position(names, 'Qty_PREDICTION')] AS score_text,
        CASE WHEN regexp_full_match(score_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(score_text AS DOUBLE)) THEN TRY_CAST(score_text AS DOUBLE)
        END AS score
    FROM readable_lines
    WHERE line_number > 1 AND len(fields) = len(names) AND sku != '' AND sale_date IS NOT NULL),
answers AS (
    FROM valid_lines
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id, sku, sale_date ORDER BY response_id DESC, line_number DESC
    ) = 1)"""


def recursive_forecast_sql(
    name: str = "forecast",
    rows: str = "panel JOIN routes USING (cluster_id)",
    *,
    first_day: str = CUTOFF,
    last_day: str = LAST_DAY,
    series: str = "deployment_id, cluster_id, sku",
    strict: bool = False,
    revised: str = "*",
    model: str = PREDICTION,
) -> str:
    """Build the recursive forecast as CTE ``name``, with the predictions in ``qty``.

    Each step computes features for the whole table, applies the select list ``revised``, and
    overwrites one day's qty. ``{name}_table`` is the final table including history.
    """
    input_columns = f"item, store, cat, retailprc, {FLAG_LIST}"
    passthrough_columns = (
        f"deployment_id, cluster_id, sku, sale_date, actuals, {input_columns}"
    )
    return f"""{name}_steps AS (
        SELECT {first_day} AS today, {passthrough_columns}, qty FROM {rows} WHERE sale_date <= {last_day}
        UNION ALL
        SELECT today + 1, {passthrough_columns}, CASE WHEN sale_date = today THEN {model} ELSE qty END
        FROM (SELECT {revised} FROM (
            SELECT *, {features(series, strict)} FROM {name}_steps WHERE today <= {last_day}))
        LEFT JOIN (SELECT * RENAME (deployment_id AS served) FROM models)
            ON served = if(sale_date = today, deployment_id, NULL)),
    {name}_table AS (FROM {name}_steps WHERE today > {last_day}),
    {name} AS (FROM {name}_table WHERE sale_date >= {first_day})"""
