"""A small test dataset with a high density of edge cases.

All data is synthetic, including the deliberately malformed CSV and JSON.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from panelcast.spec import CUTOFF, FEATURES, FLAGS, NUMERIC_INPUTS

EDGE_CASE_SKUS = [
    "",
    " a",
    "a",
    "A",
    "007",
    "café",
    "café",
    "～",
    "\U0001f600",
    'q"t,x',
]
SKUS = [*EDGE_CASE_SKUS, *(f"sku{i:02d}" for i in range(14))]
CATEGORIES = [
    None,
    "",
    "Dairy",
    "Dairy",
    " dairy ",
    'a,"b"\\',
    "two\nlines\r\nthree\r",
    "\\N",
    "it's",
]
SEGMENTS = [0, 0, 1, 1, 2, 3, 5, None]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
START_TIMESTAMP = datetime(2018, 10, 1, 5, 58, 59, 999999)


def build(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    return {
        "predict_data": _generate_panel_rows(rng),
        "modelling_data": _generate_training_rows(rng),
        "deployments": _build_deployment_rows(),
        "model_artifacts": [
            *(_generate_model(rng, f"m{i}") for i in range(4)),
            _INTERCEPT_ONLY_MODEL,
        ],
        "project_params": _build_settings_rows(),
        "forecast_series": _generate_published_rows(rng),
        "scoring_responses": _generate_response_rows(rng),
        "actuals_feed": _generate_feed_messages(rng),
    }


def _date_from_cutoff(offset: int) -> date:
    return CUTOFF + timedelta(days=offset)


def _generate_sales(rng: Random, level: float, missing: float = 0.03) -> float | None:
    if rng.random() < missing:
        return rng.choice(MISSING_VALUES)
    return (
        rng.choice([-1.25, 0.0])
        if rng.random() < 0.05
        else float(int(rng.uniform(0, 2 * level)))
    )


def _generate_covariates(rng: Random) -> dict:
    flags = {
        flag: rng.choices([0, 1, None, 2, -1], [160, 30, 4, 1, 1])[0] for flag in FLAGS
    }
    return {
        "retailprc": rng.choice([1.99, 2.5, 2.5, 2.5, 4.0, 0.0, *MISSING_VALUES[:3]]),
        **flags,
    }


def _assign_ids_and_add_duplicates(
    rng: Random, rows: list[dict], id_column: str, time_column: str
) -> list[dict]:
    """Shuffle the rows, assign IDs and timestamps, and add exact duplicates of some rows."""
    rng.shuffle(rows)
    for i, row in enumerate(rows):
        row[id_column] = 3 * i - 50
        row[time_column] = START_TIMESTAMP + timedelta(
            seconds=rng.randrange(4000), microseconds=i % 2
        )
    rows += rng.sample(rows, len(rows) // 15) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _generate_panel_rows(rng: Random) -> list[dict]:
    def make_row(sku: str | None, offset: int, attributes: dict) -> dict:
        has_qty = offset < 0 or rng.random() < 0.15
        return {
            "sku": sku,
            "sale_date": _date_from_cutoff(offset),
            "qty": _generate_sales(rng, 8) if has_qty else None,
            "actuals": _generate_sales(rng, 8),
            **_generate_covariates(rng),
            **{
                name: None if rng.random() < 0.01 else value
                for name, value in attributes.items()
            },
        }

    rows = []
    for i, sku in enumerate(SKUS):
        attributes = {
            "item": rng.choice(["0042", "0042", "42", "", None]),
            "store": rng.choice(["S1", "S2", None]),
            "cat": CATEGORIES[i % len(CATEGORIES)],
            "cluster_id": SEGMENTS[i % len(SEGMENTS)],
        }
        start = rng.choice([-130, -100, -70, -56, -20, -2, 0, 5])
        end = rng.choice([36, 30, 30, 30, 10, -3])
        density = rng.choice([1, 1, 0.9, 0.4])
        segment_change_offset = rng.choice([None, None, None, -15, 9])
        for offset in range(start, end):
            if offset == segment_change_offset:
                attributes["cluster_id"] = rng.choice(SEGMENTS)
            if rng.random() < density:
                rows.append(make_row(sku, offset, attributes))
            if rng.random() < 0.04:
                rows.append(
                    make_row(
                        sku, offset, attributes | {"cluster_id": rng.choice(SEGMENTS)}
                    )
                )

    # A SKU with a complete history, plus peer SKUs with progressively later start dates.
    peer_attrs = {"item": "whole", "store": "S1", "cat": "Dairy", "cluster_id": 1}
    rows += [
        make_row("whole", offset, {}) | peer_attrs | {"qty": 5.0 + offset % 7}
        for offset in range(-60, 28)
    ]
    rows += [
        make_row(f"new{start}", offset, peer_attrs)
        for start in (-4, 2, 6, 11)
        for offset in range(start, 28)
    ]
    # An item with more SKUs per day than the feature lookback window, and a SKU with many restatements.
    wide_attrs = {"item": "wide", "store": "S2", "cat": "Dairy", "cluster_id": 0}
    rows += [
        make_row(f"wide{sku:03d}", offset, wide_attrs)
        for sku in range(130)
        for offset in (-1, 0, 1, 4, 5)
    ]
    rows += [
        make_row(f"wide{sku:03d}", offset, wide_attrs)
        for sku in range(30)
        for offset in (2, 3, 6)
    ]
    rows += [make_row("busy", i % 6 - 3, wide_attrs) for i in range(400)]
    rows += [
        make_row(None, -5, wide_attrs),
        make_row(None, 2, wide_attrs),
        make_row("a", 0, wide_attrs) | {"sale_date": None},
    ]
    return _assign_ids_and_add_duplicates(rng, rows, "row_id", "loaded_at")


def _generate_training_rows(rng: Random) -> list[dict]:
    # Segment 2 has no rows in its second fold, 3 has too little history to backtest and 4 has one row.
    offsets_by_segment = {
        0: range(-150, 3),
        1: range(-200, -20),
        2: [*range(-90, -60), *range(-25, 0)],
        3: range(-20, 0),
        4: [-9],
        5: range(-45, 0),
        None: range(-40, 0, 3),
    }
    rows = []
    for segment, offsets in offsets_by_segment.items():
        for offset in [*offsets, *offsets][: 1 if segment == 4 else None]:
            level = rng.choice([2, 6, 15])
            features = {
                name: _generate_sales(rng, level, missing=0.1) for name in FEATURES
            }
            row = {
                "item": rng.choice(
                    ["0042", "42", "", None, f"rare{rng.randrange(60)}"]
                ),
                "store": rng.choice(["S1", "S2", None]),
                "cat": rng.choice(CATEGORIES),
                "cluster_id": segment,
                "sale_date": _date_from_cutoff(offset),
                "qty": _generate_sales(rng, level, missing=0 if segment == 4 else 0.04),
                **_generate_covariates(rng),
                **features,
            }
            if segment == 1:
                row |= {
                    "lag_28": None,
                    "lag_14": 0.1,
                    "retailprc": 1e6 + rng.randrange(3),
                }
            rows.append(row)
    rows += [dict(row) for row in rows[:30]] + [rows[0] | {"sale_date": None}]
    rng.shuffle(rows)
    return [row | {"row_id": 7 * i - 9} for i, row in enumerate(rows)]


def _build_deployment_rows() -> list[dict]:
    def make_fields(*pairs: tuple[str, str | None]) -> list[dict]:
        return [{"field_name": name, "field_text": text} for name, text in pairs]

    columns = (
        "deployment_id",
        "id",
        "cluster_id",
        "segmentation_value",
        "project_name",
        "model_fields",
    )
    rows = [
        (
            "007",
            "m0",
            "0",
            "4",
            "run cluster: 0 Time: x",
            make_fields(("build", "1"), ("build", None)),
        ),
        (
            "d/0 b=%",
            "m1",
            " 00 ",
            None,
            "two  spaces",
            make_fields(("Build", "2"), ("model_type", "x")),
        ),
        ("d1", "m2", None, "1", "short", None),
        ("d2", "m2", "2", None, None, []),
        ("", "bare", "2", None, "a b ", [None]),
        ("d3", "lost", "3", None, "", None),
        ("d4", "m3", "None", "5", None, None),
        ("d5", "m3", "5\n", None, None, None),
        ("d6", "m3", "0000000005", None, None, None),
        ("d7", "m3", "٥", None, None, None),
        ("d8", "m3", "40", None, None, None),
    ]
    return [dict(zip(columns, row, strict=True), project_id="p") for row in rows]


_INTERCEPT_ONLY_MODEL = {
    "id": "bare",
    "project_id": "p",
    "model_type": "linear",
    "intercept": -1.5e-7,
    "terms": [],
    "effects": [],
    "trees": [],
}


def _generate_model(rng: Random, model_id: str) -> dict:
    """Generate a model with duplicate, unknown and wrongly typed features, and a tree with no splits."""
    candidate_features = [*NUMERIC_INPUTS, "qty", "actuals", "cat", "LAG_3"]

    def make_tree(depth: int) -> dict:
        features = rng.choices(
            [*rng.sample(candidate_features, 3), "lag_3", "rmean_28_28"], k=depth
        )
        splits = [
            {"feature": feature, "threshold": rng.uniform(-1, 9)}
            for feature in features
        ]
        return {
            "splits": splits,
            "leaves": [rng.uniform(-1, 1) for _ in range(2**depth)],
        }

    category_levels = [("cat", cat) for cat in CATEGORIES[1:]] + [
        ("item", "0042"),
        ("store", "S1"),
        ("sku", "a"),
    ]
    return _INTERCEPT_ONLY_MODEL | {
        "id": model_id,
        "intercept": rng.random(),
        "terms": [
            {
                "feature": feature,
                "weight": rng.uniform(-0.03, 0.1),
                "fill": rng.uniform(0, 5),
            }
            for feature in [
                *rng.choices(candidate_features, k=24),
                "lag_3",
                "rmean_28_28",
                "qty",
            ]
        ],
        "effects": [
            {"feature": feature, "category": category, "weight": rng.uniform(-1, 1)}
            for feature, category in category_levels
        ],
        "trees": [make_tree(depth) for depth in (0, 1, 3, 4)],
    }


def _build_settings_rows() -> list[dict]:
    entries = [
        ("NUMBER_PREDICTION_STEPS", "5"),
        ("MAX_TRAINING_DATE", "2018-09-20"),
        ("NUMBER_PREDICTION_STEPS", "0016"),
        ("max_training_date", "2018-01-01"),
        (None, None),
    ]
    return [
        {"row_id": row_id, "param_key": key, "param_value": value}
        for row_id, (key, value) in enumerate(entries)
    ]


def _generate_published_rows(rng: Random) -> list[dict]:
    deployment_segments = [("007", 0), ("d/0 b=%", 0), ("gone", 0), ("d1", 1)]
    rows = [
        {
            "sku": sku,
            "sale_date": _date_from_cutoff(start + step),
            "qty_predicted": _generate_sales(rng, 3, missing=0.1),
            "qty_actuals": 0.0 if step == 3 else _generate_sales(rng, 3, missing=0.1),
            "cluster_id": segment,
            "deployment_id": deployment_id,
            "cutoff_date": _date_from_cutoff(start),
        }
        for deployment_id, segment in deployment_segments
        for start in (-14, -4, 3)
        for sku in [None, "unknown", *SKUS[:12]]
        for step in range(7)
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    return _assign_ids_and_add_duplicates(rng, rows, "row_id", "published_at")


def _generate_response_rows(rng: Random) -> list[dict]:
    def format_csv_line(fields: list[str]) -> str:
        quote_flags = (
            any(char in field for char in '",') or rng.random() < 0.2
            for field in fields
        )
        quoted_fields = ('"' + field.replace('"', '""') + '"' for field in fields)
        return ",".join(
            quoted if should_quote else raw
            for should_quote, quoted, raw in zip(
                quote_flags, quoted_fields, fields, strict=True
            )
        )

    predictions = [
        "1.5",
        "-2",
        "+3.",
        ".5",
        "1e2",
        "2.5E-1",
        "",
        "nan",
        "Infinity",
        "1e999",
        " 1",
        "1d",
        "0x1",
    ]
    invalid_dates = ["2018-02-30", "2018-10-1", "2018-10-01 ", "2018/10/01", ""]
    bodies = []
    for _ in range(60):
        header = rng.sample(["SKU", "Date", "Qty_PREDICTION", "note"], 4)
        lines = [format_csv_line(header)]
        for _ in range(rng.randrange(20)):
            values = {
                "SKU": rng.choice(SKUS),
                "Date": rng.choice(
                    [str(_date_from_cutoff(offset)) for offset in range(-1, 20)]
                    + invalid_dates
                ),
                "Qty_PREDICTION": rng.choice(predictions),
                "note": rng.choice(["", 'said "a, b"', "x"]),
            }
            lines.append(
                format_csv_line([values[name] for name in header])
                + rng.choice([""] * 9 + [","])
            )
        bodies.append(rng.choice(["\n", "\r\n", "\n\n"]).join(lines))
    header = "SKU,Date,Qty_PREDICTION"
    bodies += [
        None,
        "",
        "<html>\n</html>",
        f"\n{header}\na,2018-10-01,1",
        f"{header},SKU\na,2018-10-01,1,a",
        f"{header.lower()}\na,2018-10-01,1",
        f'{header}\n12",2018-10-01,1\na,2018-10-01,"2\na,2018-10-02,3\na,2018-10-02,4\n',
        f'{header},note\na,2018-10-03,5,"' + 'long "" note, ' * 20_000 + '"',
    ]
    rows = [
        {
            "deployment_id": rng.choice(["007", "d1", "gone"]),
            "status_code": 200,
            "body": body,
        }
        for body in bodies
    ]
    rows += [rows[1] | {"status_code": status} for status in (None, 500)]
    return _assign_ids_and_add_duplicates(rng, rows, "response_id", "received_at")


def _generate_feed_messages(rng: Random) -> list[dict]:
    origins = [
        {"store": "S1", "channel": "café\n"},
        {"store": 7, "channel": None},
        "till",
        None,
    ]
    payloads = [
        json.dumps(
            {
                "Qty": rng.choice([0, 3, 8, 2.5, -1, 1e-3]),
                "SKU": rng.choice([*SKUS[::2], "whole", "unknown"]),
                "Date": str(
                    _date_from_cutoff(rng.choice([-200, -70, -30, -29, -5, *range(12)]))
                ),
                "origin": rng.choice(origins),
            },
            indent=rng.choice([None, 1]),
        )
        for _ in range(250)
    ]
    valid_payload = '{"SKU": "a", "Date": "2018-10-02", "Qty": 4}'
    payloads += [
        None,
        "",
        "ping",
        "null",
        "{}",
        valid_payload[:-1],
        f" \n{valid_payload}\t",
        f"[{valid_payload}]",
        f"{valid_payload} trailing",
        f"{valid_payload},{valid_payload}",
        f"{valid_payload}]",
        valid_payload.replace('"', "'"),
        valid_payload.replace("SKU", "sku"),
        valid_payload.replace('"a"', "7"),
        valid_payload.replace("10-02", "09-31"),
        *(
            valid_payload.replace("4", qty)
            for qty in ('"4"', "true", "null", "NaN", "[4]", "04", "4E1")
        ),
    ]
    return _assign_ids_and_add_duplicates(
        rng, [{"payload": payload} for payload in payloads], "message_id", "received_at"
    )
