"""Synthetic source tables covering the edge cases allowed in source data.

Values are sampled from small pools so that nulls, duplicates, ties, zeros, negatives and near-identical strings
occur in combination.
"""

import random
from pathlib import Path

from tallyworks.explore.patients import CODE_LABELS, MEASURES
from tallyworks.sources.schemas import MOVEMENT_TYPES
from tests.support import day, write_parquet

ENTRY_SCHEMA = (
    "athlete_id bigint, athlete_name string, sex string, age string, height double, weight double, team string,"
    " noc string, games_year int, season string, sport string, event_name string, medal string"
)
CAR_SCHEMA = (
    "manufacturer string, model string, sales_in_thousands string, vehicle_type string, price_in_thousands string,"
    " horsepower string, fuel_efficiency string"
)
BUDGET_SCHEMA = "budget_line_id bigint, budget_month date, expense_category string, cost_centre string, budget_amount decimal(18,2)"
ACCOUNT_SCHEMA = "customer_id bigint, customer_name string, credit_limit decimal(18,2)"
OWNER_SCHEMA = "order_id string, customer_id bigint"
PATIENT_SCHEMA = "record_id bigint, " + ", ".join(
    f"{name} string" for name in (*MEASURES, *CODE_LABELS)
)

WORDS = ["a", "A", "a ", " a", "", " ", "\N{NO-BREAK SPACE}", "é", "Ａ", "\U0001f600"]
WORDS += ['x,"y"', "two\nlines", "cr\r\nlf", "<NA>"]
SKUS = [f"S{i}" for i in range(14)] + ["s1", "S1 ", "", "ß"]
BINS = ["B1", "B2", "B3", "b1", " ", "Ａ", "\U0001f600"]
MAKERS = [
    "Velmora Motors",
    "VM",
    "Quarnex",
    "Kövesta",
    "Ko\N{COMBINING DIAERESIS}vesta",
    "Brindlecar",
    "",
]
FLAGS = ["Y", "Y", "Y", "Y", "y", "N", "Y ", "Yes", ""]
COSTS = ["0.00", "0.01", "1.25", "2.50", "2.50", "10.00", "1234.56", "-1.00"]
AMOUNTS = ["0.00", "0.05", "2.50", "5.00", "10.00", "25.00", "-2.50", "99999.99"]
NUMBERS = [
    "1",
    " 1",
    "1.0",
    "2.",
    ".5",
    "+7",
    "1.2e1",
    "0.1",
    "0.2",
    "0.3",
    "-3",
    "-0",
    "30.1 ",
]
INVALID_NUMBERS = [
    "",
    "NaN",
    "12d",
    "1,204.5",
    "1e999",
    "Infinity",
    "1\n",
    "\t1",
    "٣",
    "0x1p3",
    ".",
]
CODES = [
    "0",
    "1",
    "0",
    "1",
    "2",
    "3",
    " 1",
    "1.0",
    "-0",
    "7",
    "-1",
    "1e1",
    "0.5",
    "?",
    "",
]
DOUBLES = [170.0, 170.0, 171.5, 180.25, 0.0, -0.0, 60.0, float("nan"), float("inf")]


def _value_pools() -> dict[str, tuple[str, int, list[list]]]:
    """Return the schema, row count and per-column value pools for each table."""
    stock_dates = [day(offset) for offset in (0, 1, 2, 3, 5, 8, 9, 16, 23, 119)]
    transaction_dates = [
        day(offset)
        for offset in (-400, -92, -62, -61, -32, -31, -30, -2, -1, 0, 30, 31, 95)
    ]
    quantities = [0, 0, 1, 2, 4, 4, 4, 4, 4, 4, 30, -2]
    order_ids = [f"O{i}" for i in range(40)] + ["o1", "O1 "]
    ids = [f"N{i}" for i in range(300)] + ["", " N1"]
    return {
        "product_master": (
            "product_master",
            22,
            [
                SKUS,
                WORDS,
                WORDS[:5],
                WORDS[:5],
                COSTS,
                [0, 4, 8, 40, 400, -3],
                [0, 12, 40],
                [0, 8, 30],
                [1],
                [*"YNn"],
            ],
        ),
        "inventory_snapshot": (
            "inventory_snapshot",
            500,
            [
                stock_dates,
                SKUS,
                BINS,
                WORDS[:5] + ["ALL"],
                quantities,
                quantities,
                COSTS,
            ],
        ),
        "stock_transactions": (
            "stock_transactions",
            400,
            [
                ids,
                stock_dates,
                SKUS,
                BINS,
                WORDS,
                [*MOVEMENT_TYPES, "PICK", "pick"],
                quantities,
                WORDS[:3],
                WORDS[3:7],
            ],
        ),
        "demand_orders": (
            "demand_orders",
            50,
            [
                ids,
                transaction_dates,
                SKUS,
                quantities + [120],
                quantities,
                transaction_dates,
                transaction_dates,
                WORDS,
            ],
        ),
        "cycle_counts": (
            "cycle_counts",
            900,
            [ids, stock_dates, SKUS, BINS, WORDS, *[FLAGS] * 3, [0, 2, -4], WORDS],
        ),
        "sales_orders": (
            "sales_orders",
            90,
            [
                order_ids,
                transaction_dates,
                WORDS[:5],
                WORDS[7:11],
                WORDS,
                quantities,
                AMOUNTS,
                COSTS,
                [0, 1, 30, -5],
            ],
        ),
        "cash_receipts": (
            "cash_receipts",
            90,
            [
                ids,
                order_ids + ["none"],
                transaction_dates + [day(60), day(400)],
                AMOUNTS,
            ],
        ),
        "operating_expenses": (
            "operating_expenses",
            60,
            [ids, transaction_dates + [day(200)], WORDS, WORDS, AMOUNTS],
        ),
        "athlete_entries": (
            ENTRY_SCHEMA,
            400,
            [
                [1, 2, 3],
                ids,
                ["M", "F", "m"],
                NUMBERS + INVALID_NUMBERS,
                DOUBLES,
                DOUBLES,
                WORDS,
                order_ids,
            ]
            + [
                [1979, 1980, 2020, 2021],
                ["Summer", "Summer", "summer"],
                order_ids,
                WORDS,
                ["Gold", "gold", "", None],
            ],
        ),
        "car_models": (
            CAR_SCHEMA,
            150,
            [
                MAKERS,
                WORDS[:6],
                NUMBERS + INVALID_NUMBERS,
                WORDS[:2],
                NUMBERS * 20 + INVALID_NUMBERS,
                NUMBERS,
                NUMBERS,
            ],
        ),
        "patient_records": (
            PATIENT_SCHEMA,
            200,
            [[0]]
            + [NUMBERS + INVALID_NUMBERS] * len(MEASURES)
            + [CODES] * len(CODE_LABELS),
        ),
        "expense_budgets": (
            BUDGET_SCHEMA,
            60,
            [[1, 2], transaction_dates + [day(300)], WORDS, WORDS[:2], AMOUNTS],
        ),
        "customer_accounts": (ACCOUNT_SCHEMA, 8, [range(6), WORDS, AMOUNTS]),
        "order_customers": (OWNER_SCHEMA, 50, [order_ids, range(8)]),
    }


def write_messy_tables(output_dir: Path, seed: int, size: float = 1.0) -> str:
    """Write the tables as Parquet files. All columns except the first are nullable, and some rows are duplicated."""
    rng = random.Random(seed)
    for table_name, (
        schema,
        row_count,
        (first_pool, *nullable_pools),
    ) in _value_pools().items():
        rows = [
            (
                rng.choice(first_pool),
                *(
                    None if rng.random() < 0.06 else rng.choice(pool)
                    for pool in nullable_pools
                ),
            )
            for _ in range(int(row_count * size))
        ]
        rows += rng.sample(rows, len(rows) // 8)
        if table_name == "patient_records":
            rows = [(record_id, *row[1:]) for record_id, row in enumerate(rows)]
        write_parquet(output_dir / f"{table_name}.parquet", schema, rows)
    return str(output_dir)
