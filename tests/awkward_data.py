"""A small synthetic test dataset in which edge cases that are rare in real data occur frequently.

Values are sampled from short lists, so rows often tie on their key and on their leading columns.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from product_signals.sources.schemas import (
    DATED_TABLES,
    FEED,
    FEED_TARGETS,
    MODEL_RUNS,
    PPC,
    PREDICTIONS,
    PRICING,
    PRODUCTS,
    PROFITS,
    SCHEMAS,
    SEARCH,
    Field,
)
from tests.support import INF, NAN

LAST_SEARCH_DAY = dt.date(2024, 12, 10)
PRODUCT_IDS = [
    "P1",
    "p1",
    "P1 ",
    "",
    "it's",
    "a\\b",
    "${x}",
    "～",
    "😀",
    *(f"P{number}" for number in range(2, 14)),
]
RUN_IDS = [
    "unregistered",
    None,
    "unknown",
    "",
    "r1",
    "R1",
    "r2",
    "r3",
    "～",
    "😀",
    "reused",
    "reused too",
]
# Days before LAST_SEARCH_DAY: every window boundary, a few later dates, and one far in the past.
BOUNDARY_AGES = [
    -2,
    -1,
    0,
    0,
    1,
    2,
    3,
    6,
    7,
    10,
    13,
    14,
    15,
    29,
    30,
    89,
    90,
    119,
    120,
    253,
    254,
    364,
    365,
    366,
    500,
]

VALUE_CHOICES = {
    "keyword": [
        "lamp",
        "Lamp",
        "lamp ",
        "",
        "café",
        "café",
        'a,"b"',
        "～",
        "😀",
        "[set]",
        "{x}",
    ],
    "marketplace": ["north", "NORTH", "", "south"],
    "category": ["Home", "home", "unknown", "(all)"],
    "scenario_name": ["calm", "storm", "it's bad"],
    "price": [0.0, 19.5, 30.0, 32.25, 41.0, 45.0],
    "cogs": [4.0, 4.0, 9.5],
    "landed": [None, 6.0, 6.0, 12.5],
    "referral_fee_pct": [0.125, 0.25],
    "cpc_p70": [-1.0, 0.0, 0.25, 0.25, 0.5, 0.5, 1.5],
    "images_count": [6, 7, 9],
    "keyword_coverage_pct": [0.5, 0.9, 0.95, 87.0],
    "rating_avg": [0.0, 2.5, 4.25, 5.0, 5.5],
    "net_profit_30d": [-250.0, 0.0, 12.5, 300.0, 9000.0],
    "shap_top5_json": [
        '[{"feature": "margin", "value": -2}, {"feature": "cpc", "value": 2.0}, {"feature": "cpc", "value": 0}]',
        '[null, {"feature": "cpc", "value": "9"}, {"feature": "buzz", "value": 1e-1}]',
        '[{"feature": "cut off", "value": 1}',
    ],
    "string": ["alpha", "beta", "line\nbreak"],
    "bigint": [-1, 0, 0, 1, 2, 7, 40, 5_000_000_000],
    "double": [-0.5, 0.0, 0.25, 0.25, 1.0, 1.5],
    "boolean": [True, True, False],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every stored table, keyed by table name."""
    rng = random.Random(seed)
    tables = {table: _random_history(rng, table) for table in DATED_TABLES}
    # The latest search row has a null product_id but still determines the cutoff.
    tables[SEARCH] = [
        row for row in tables[SEARCH] if row[2] is None or row[2] < LAST_SEARCH_DAY
    ]
    tables[SEARCH].append((None, "lamp", LAST_SEARCH_DAY, 3))
    tables[PRODUCTS] = [
        (
            product_id,
            *(_random_stored_value(rng, field) for field in SCHEMAS[PRODUCTS][1:]),
        )
        for product_id in [*PRODUCT_IDS[2:], "never seen"]
    ]
    records = [_random_feed_record(rng, record_id) for record_id in range(900)]
    tables[FEED] = records + rng.sample(records, 60)
    tables[MODEL_RUNS] = _add_duplicates(
        rng,
        [_random_model_run(rng, run_id) for run_id in [*RUN_IDS[1:], *RUN_IDS[-2:]]],
    )
    tables[PREDICTIONS] = _add_duplicates(
        rng, [_random_prediction(rng, row) for row in tables[PROFITS] * 4]
    )
    return tables


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 4)


def _random_model_run(rng: random.Random, run_id: str | None) -> tuple:
    started_at = dt.datetime(2024, 12, 1, rng.randrange(2), tzinfo=dt.UTC)
    return (
        run_id,
        started_at,
        *(_random_stored_value(rng, field) for field in SCHEMAS[MODEL_RUNS][2:]),
    )


def _random_prediction(rng: random.Random, profit_row: tuple) -> tuple:
    return (
        rng.choice(RUN_IDS),
        *profit_row[:2],
        *(_random_stored_value(rng, field) for field in SCHEMAS[PREDICTIONS][3:]),
    )


def _random_history(rng: random.Random, table: str) -> list[tuple]:
    rows = []
    for product_id in [None, *rng.sample(PRODUCT_IDS, len(PRODUCT_IDS) - 2)]:
        keywords = rng.sample(
            [
                None,
                *VALUE_CHOICES["keyword"],
                *(f"{product_id} only {n}" for n in range(9)),
            ],
            3,
        )
        for _ in range(
            rng.choice([1, 2, 12, 40, 90 if table in (SEARCH, PPC, PRICING) else 25])
        ):
            row = {
                field.name: _random_stored_value(rng, field) for field in SCHEMAS[table]
            }
            row.update(
                {"product_id": product_id},
                **({"keyword": rng.choice(keywords)} if "keyword" in row else {}),
            )
            rows.append(tuple(row.values()))
    rows += rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_value(rng: random.Random, field: Field) -> object:
    if field.name == "product_id":
        return rng.choice([*PRODUCT_IDS, "new product"])
    if field.data_type == "date":
        age_days = rng.choice(
            [rng.choice(BOUNDARY_AGES), rng.randrange(20), rng.randrange(400)]
        )
        return LAST_SEARCH_DAY - dt.timedelta(days=age_days)
    return rng.choice(VALUE_CHOICES.get(field.name, VALUE_CHOICES[field.data_type]))


def _random_stored_value(rng: random.Random, field: Field) -> object:
    if rng.random() < 0.07:
        return (
            rng.choice([None, NAN, INF, -INF]) if field.data_type == "double" else None
        )
    return _random_value(rng, field)


def _random_feed_record(rng: random.Random, record_id: int) -> tuple:
    target_table = rng.choice([*FEED_TARGETS, PRICING, PRICING])
    payload_fields = {}
    for field in SCHEMAS[target_table]:
        value = _random_value(rng, field)
        # Synthetic values that are malformed on purpose.
        malformed_value = rng.choice(
            [None, str(value), "n/a", " 1", "2024-02-30", 3.75, "YES", [1], {"a": 1}]
        )
        name = field.name if rng.random() < 0.97 else field.name.upper()
        payload_fields[name] = value if rng.random() < 0.93 else malformed_value
    payload = json.dumps(payload_fields, default=str, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.08:
        payload = rng.choice(
            [
                None,
                "",
                "null",
                f"[{payload}]",
                payload[:-3],
                payload + payload,
                payload + " x",
            ]
        )
    if rng.random() < 0.04:
        target_table = rng.choice(
            [None, target_table.upper(), "quarantine", "model_runs"]
        )
    received_at = dt.datetime(2024, 12, 1, second=rng.randrange(3), tzinfo=dt.UTC)
    return record_id, received_at, target_table, payload
