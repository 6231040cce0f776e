"""Track the owner, target date and status of actions raised by successive inventory reviews."""

from collections.abc import Mapping
from datetime import date, timedelta
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, struct, when

from tallyworks.functions.numbers import MONEY_TYPE
from tallyworks.functions.text import map_values_to_labels
from tallyworks.inventory.analysis import InventoryAnalysis
from tallyworks.operators.joins import union_by_name
from tallyworks.sources.errors import RequestError
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.schemas import INVENTORY_FACT_DATES
from tallyworks.sources.store import Batch, Tables, TableStore

ACTIONS_TABLE = "actions"

_ACTION_KEY = ["action", "sku", "location"]
_TRACKER_SCHEMA = (
    "action string, sku string, location string, opened_on date, last_raised_on date, priority_rank bigint,"
    f" expected_impact {MONEY_TYPE}, status string, owner string, target_date date"
)


class Assignment(NamedTuple):
    """The role that owns an action type, and the days allowed from the review that opens or reopens an action."""

    owner: str
    days_allowed: int


ASSIGNMENTS = MappingProxyType(
    {
        "replenish": Assignment("Purchasing lead", 7),
        "count": Assignment("Inventory control lead", 14),
        "investigate": Assignment("Warehouse manager", 30),
    }
)


def filter_sources_as_of(tables: Tables, day: date) -> dict[str, DataFrame]:
    """Return the fact tables filtered to rows dated on or before ``day``, plus the full product master."""
    facts = {
        name: tables[name].filter(col(date_col) <= day)
        for name, date_col in INVENTORY_FACT_DATES.items()
    }
    return facts | {"product_master": tables["product_master"]}


def raised_actions(analysis: InventoryAnalysis) -> DataFrame:
    """Return the SKUs to replenish, bins to count and locations to investigate, with rank and financial impact."""
    skus, bins, locations = analysis.build(
        "replenishment_queue", "count_queue", "location_summary"
    )

    def to_actions(
        df: DataFrame, action: str, sku_expr: str, location_expr: str, impact_expr: str
    ) -> DataFrame:
        key_exprs = [
            f"{expr} AS {name}"
            for name, expr in zip(_ACTION_KEY, (f"'{action}'", sku_expr, location_expr))
        ]
        return df.selectExpr(
            *key_exprs,
            "priority_rank",
            f"CAST({impact_expr} AS {MONEY_TYPE}) AS expected_impact",
        )

    shortfall_value = "unit_cost * greatest(reorder_point - total_physical_qty, 0)"
    flagged_locations = locations.filter(
        "recurring_variance_pairs > 0 AND total_adjustment_value > 0"
    )
    return union_by_name(
        [
            to_actions(
                skus.filter("action_flag = 'Y'"),
                "replenish",
                "sku",
                "''",
                shortfall_value,
            ),
            to_actions(
                bins.filter("count_action_flag = 'Y'"),
                "count",
                "sku",
                "location",
                "location_adjustment_exposure",
            ),
            to_actions(
                flagged_locations,
                "investigate",
                "''",
                "location",
                "total_adjustment_value",
            ),
        ]
    )


def upsert_actions(
    tracker: DataFrame,
    updates: DataFrame,
    day: date,
    assignments: Mapping[str, Assignment],
) -> DataFrame:
    """Upsert a review's actions. Still-open actions keep their target date; closing one changes only its status."""
    owner, days_allowed = (
        map_values_to_labels(col("action"), dict(zip(assignments, values)))
        for values in zip(*assignments.values())
    )
    status_expr = """
        CASE WHEN now IS NULL THEN 'closed'
             WHEN status IS NULL THEN 'new'
             WHEN status = 'closed' THEN 'reopened'
             ELSE 'open'
        END"""
    update_cols = [
        lit(day).alias("last_raised_on"),
        "priority_rank",
        "expected_impact",
        owner.alias("owner"),
    ]
    joined = tracker.join(
        updates.select(*_ACTION_KEY, struct(*update_cols).alias("now")),
        _ACTION_KEY,
        "full",
    )
    changes = {
        name: coalesce(f"now.{name}", name) for name in joined.select("now.*").columns
    }
    new_target = when(
        col("status").isin("new", "reopened"), date_add(lit(day), days_allowed)
    )
    changes |= {
        "opened_on": coalesce("opened_on", lit(day)),
        "target_date": coalesce(new_target, "target_date"),
    }
    return (
        joined.withColumn("status", F.expr(status_expr))
        .withColumns(changes)
        .select(tracker.columns)
    )


def _make_review_batch(day: date) -> Batch:
    return Batch("reviews", day.toordinal())


def has_later_review(store: TableStore, day: date) -> bool:
    """Return whether a review dated after ``day`` has been applied to the tracker."""
    return store.has_applied(_make_review_batch(day + timedelta(1)))


def run_review(
    tables: Tables,
    tracker_dir: str,
    day: date,
    assignments: Mapping[str, Assignment] = ASSIGNMENTS,
) -> DataFrame:
    """Review the inventory as of ``day``, update the stored tracker atomically, and return it.

    Rerunning the latest review is a no-op, and an earlier day is rejected. ``assignments`` may omit action types.
    """
    if invalid := [
        kind
        for kind, config in assignments.items()
        if kind not in ASSIGNMENTS or config.days_allowed < 1
    ]:
        raise RequestError(
            f"These are no kinds of action, or are allowed no days: {invalid}"
        )
    spark = tables["product_master"].sparkSession
    store = TableStore(spark, tracker_dir)
    batch = _make_review_batch(day)
    if has_later_review(store, day):
        raise RequestError(f"The tracker has already had a review later than {day}")
    if not store.has_applied(batch):
        tracker = (
            store[ACTIONS_TABLE]
            if ACTIONS_TABLE in store
            else literal_rows(spark, [], _TRACKER_SCHEMA)
        )
        updates = raised_actions(InventoryAnalysis(filter_sources_as_of(tables, day)))
        store.write(
            replace={
                ACTIONS_TABLE: upsert_actions(
                    tracker, updates, day, {**ASSIGNMENTS, **assignments}
                )
            },
            batch=batch,
        )
    return store[ACTIONS_TABLE]
