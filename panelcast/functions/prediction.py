"""Compile stored models into a Spark SQL expression."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from panelcast.spec import TEXT_INPUTS

# Whole-stage code generation would put all models into one method, too large for the JVM to
# compile. A lambda makes Spark generate the projection separately, split into small methods.
_NULL_PREDICTION_SQL = (
    "aggregate(array({key}), double(NULL), (nothing, key) -> nothing)"
)


def build_prediction_column(
    key: str, models: Mapping[int, str], inputs: Sequence[str]
) -> Column:
    """Build an expression that scores each row with the JSON model selected by column ``key``."""
    cases = [
        f"WHEN {model_key}L THEN {_model_to_sql(json.loads(model_json), inputs)}"
        for model_key, model_json in models.items()
    ]
    if not cases:
        return lit(None).cast("double")
    return expr(
        f"CASE {key} {' '.join(cases)} ELSE {_NULL_PREDICTION_SQL.format(key=key)} END"
    )


def _model_to_sql(model: dict, inputs: Sequence[str]) -> str:
    def feature_to_sql(name: str) -> str:
        return name if name in inputs else "double(NULL)"

    parts = [f"{model['intercept']}D"]
    for term in model["terms"]:
        parts.append(
            f"{term['weight']}D * coalesce({feature_to_sql(term['feature'])}, {term['fill']}D)"
        )
    for name in TEXT_INPUTS:
        weights = defaultdict(float)
        for effect in model["effects"]:
            if effect["feature"] == name:
                weights[effect["category"]] += effect["weight"]
        if weights:
            entries = ", ".join(
                f"{_sql_string_literal(level)}, {weight}D"
                for level, weight in weights.items()
            )
            parts.append(f"coalesce(map({entries})[{name}], 0D)")
    for tree in model["trees"]:
        bits = [
            f"IF({feature_to_sql(split['feature'])} > {split['threshold']}D, {1 << level}, 0)"
            for level, split in enumerate(tree["splits"])
        ]
        leaves = ", ".join(f"{leaf}D" for leaf in tree["leaves"])
        parts.append(f"get(array({leaves}), {' | '.join(bits) or 0})")
    return _balanced_sum_sql(parts)


def _sql_string_literal(value: str) -> str:
    """Build a hex-encoded SQL string literal, so no characters need escaping."""
    return f"string(X'{value.encode().hex()}')"


def _balanced_sum_sql(parts: Sequence[str]) -> str:
    """Sum ``parts`` as a balanced expression tree to limit Catalyst's recursion depth."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    return (
        f"({_balanced_sum_sql(parts[:middle])} + {_balanced_sum_sql(parts[middle:])})"
    )
