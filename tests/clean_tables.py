"""A minimal synthetic warehouse dataset that passes every data quality check."""

from pathlib import Path

from tallyworks.quality.sources import Expectations
from tallyworks.sources.schemas import MOVEMENT_TYPES
from tests.support import day, write_parquet

EXPECTED = Expectations(min_orders=3, min_movements=6, min_counts=1)

ROWS = {
    "product_master": [
        (sku, "Bolt", "Parts", "Acme", 2, 7, 10, 5, 100, "Y") for sku in "ABC"
    ],
    "inventory_snapshot": [
        (day(0), "A", "B1", "Z", 3, 1, 2),
        (day(179), "A", "B1", "Z", 1, 0, 2),
        (day(179), "B", "B1", "Z", 90, 90, 2),
        (day(179), "C", "B2", "Z", 80, 80, 2),
    ],
    "stock_transactions": [
        (movement_type, day(1), "A", "B1", "Z", movement_type, 1, "Early", "P1")
        for movement_type in MOVEMENT_TYPES
    ],
    "demand_orders": [
        (sku, day(1), sku, 5, 4, day(2), day(3), "Trade") for sku in "ABC"
    ],
    "cycle_counts": [("C1", day(1), "A", "B1", "Z", "Y", "Y", "N", 0, "Crew")],
}


def write_clean_tables(output_dir: Path, **overrides: list[tuple]) -> str:
    for name, rows in (ROWS | overrides).items():
        write_parquet(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
