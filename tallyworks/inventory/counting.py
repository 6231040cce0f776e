"""Cycle count prioritization and frequency, based on inventory record accuracy rather than demand or supply."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, zeroifnull

from tallyworks.functions.numbers import (
    percent,
    safe_divide,
    rounded_percent,
    round_score,
)
from tallyworks.functions.text import (
    flags_to_yes_no,
    money_text,
    percent_text,
    map_values_to_labels,
)
from tallyworks.inventory.policy import (
    ACTION_TIERS,
    COUNT_FREQUENCIES,
    CRITICAL,
    HIGH,
    MAX_SCORE,
    RANKING_DECIMAL_PLACES,
    ROUTINE,
    TIERS,
    WATCH,
    ControlPolicy,
    TierRule,
    evaluate_tier_rules,
    normalized_score_sql,
)
from tallyworks.inventory.positions import (
    PAIR_KEYS,
    deduplicate_products,
    location_totals,
    with_location_facts,
)
from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.operators.ordering import get_top_rows, with_rank
from tallyworks.operators.quantiles import compute_money_percentiles

TOP_PRIORITY_LIMIT = 15

TIER_REASONS = {
    CRITICAL: "The bin is wrong again despite repeated recounts, and so are others in its location.",
    HIGH: "The bin keeps going wrong, and that has cost recounts or a large amount of money.",
    WATCH: "The bin is off now, has been off repeatedly or has needed a recount.",
    ROUTINE: "Book and shelf agree and no count had to be repeated.",
}

ACTIVITY_COUNT_COLUMNS = [
    "count_records",
    "completed_count",
    "recount_count",
    "transaction_volume",
]

QUEUE_COLUMNS = (
    "priority_rank sku product_name category location zone latest_system_qty latest_physical_qty quantity_variance "
    "absolute_quantity_variance unit_cost inventory_value location_adjustment_exposure variance_event_count "
    "recurring_variance count_records recount_count recount_rate transaction_volume location_recurrence_flag "
    "control_tier control_reason count_action_flag priority_score recommended_count_frequency"
).split()

LOCATION_COLUMNS = (
    "zone location sku_location_records total_adjustment_value average_inventory_accuracy recurring_variance_pairs "
    "recount_count transaction_volume priority_rank"
).split()

_TIER_COLUMNS = (
    "sku location recurring_variance_pairs location_recurrence_flag control_tier count_action_flag "
    "recommended_count_frequency"
).split()


def _rules(policy: ControlPolicy) -> list[TierRule]:
    conditions = {
        CRITICAL: f"recurring_variance AND location_recurrence_flag AND recount_count >= {policy.critical_recounts}"
        f" AND abs(quantity_variance) >= {policy.critical_variance}",
        HIGH: f"recurring_variance AND (recount_count >= {policy.high_recounts}"
        " OR adjustment_exposure >= high_exposure)",
        WATCH: "recurring_variance OR recount_count > 0 OR quantity_variance <> 0",
        ROUTINE: "true",
    }
    return [
        TierRule(condition, tier, TIER_REASONS[tier])
        for tier, condition in conditions.items()
    ]


def cycle_count_indicators(counts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return 0/1 indicators for each cycle count. Completed requires scheduled, and recounted requires completed."""
    is_scheduled = "scheduled_flag IN ('Y', 'y')"
    is_completed = f"{is_scheduled} AND completed_flag IN ('Y', 'y')"
    is_recounted = f"{is_completed} AND recount_flag IN ('Y', 'y')"
    return counts.selectExpr(
        *PAIR_KEYS,
        *extra_columns,
        f"IF({is_scheduled}, 1, 0) AS count_records",
        f"IF({is_completed}, 1, 0) AS completed_count",
        f"IF({is_recounted}, 1, 0) AS recount_count",
    )


def _aggregate_activity(
    counts: DataFrame, movements: DataFrame, *keys: str
) -> DataFrame:
    events = union_by_name(
        [
            cycle_count_indicators(counts),
            movements.selectExpr(*PAIR_KEYS, "1 AS transaction_volume"),
        ]
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in ACTIVITY_COUNT_COLUMNS
    ]
    return events.dropna(subset=keys).groupBy(*keys).agg(*sum_exprs)


def pair_activity(counts: DataFrame, movements: DataFrame) -> DataFrame:
    """Aggregate scheduled counts, completed counts, recounts and movements per SKU-location pair in either input."""
    recount_fraction = zeroifnull(
        safe_divide("recount_count", "completed_count")
    ).alias("recount_fraction")
    return _aggregate_activity(counts, movements, *PAIR_KEYS).select(
        *PAIR_KEYS,
        "count_records",
        "completed_count",
        "recount_count",
        recount_fraction,
        "transaction_volume",
    )


def pair_recounts(counts: DataFrame) -> DataFrame:
    """Count recounts per pair without reading movements. This is the only ``pair_activity`` metric tiering needs."""
    return (
        cycle_count_indicators(counts)
        .filter("recount_count = 1")
        .groupBy(*PAIR_KEYS)
        .agg(expr("count(*) AS recount_count"))
    )


def _with_tiers(
    facts: DataFrame, exposure_threshold: Column, policy: ControlPolicy
) -> DataFrame:
    tier, reason = evaluate_tier_rules(_rules(policy))
    location_flag = expr(
        f"recurring_variance_pairs >= {policy.recurring_pairs_per_location}"
    )
    return facts.withColumns(
        {"high_exposure": exposure_threshold, "location_recurrence_flag": location_flag}
    ).withColumns(
        {
            "control_tier": tier,
            "control_reason": reason,
            "count_action_flag": tier.isin(*ACTION_TIERS),
            "recommended_count_frequency": map_values_to_labels(
                tier, dict(zip(TIERS, COUNT_FREQUENCIES))
            ),
        }
    )


def assign_control_tiers(
    pairs: DataFrame, activity: DataFrame, policy: ControlPolicy
) -> DataFrame:
    """Join activity metrics to each SKU-location pair and assign its control tier and count frequency.

    The high-exposure threshold is a fraction of the maximum adjustment exposure across all pairs.
    """
    facts = with_location_facts(pairs).join(activity, PAIR_KEYS, "left")
    facts = facts.fillna(
        0, [name for name in activity.columns if name not in PAIR_KEYS]
    )
    exposure_threshold = pairs.selectExpr(
        f"{policy.high_share_of_top_exposure} * max(adjustment_exposure)"
    ).scalar()
    return _with_tiers(facts, exposure_threshold, policy)


def control_tier_report(tiered_pairs: DataFrame) -> DataFrame:
    """Report each pair's control tier and count frequency, with its location's recurring variance metrics."""
    return flags_to_yes_no(tiered_pairs.selectExpr(*_TIER_COLUMNS))


def assign_strict_control_tiers(
    pairs: DataFrame, counts: DataFrame, movements: DataFrame, policy: ControlPolicy
) -> DataFrame:
    """Assign tiers only to pairs with both counts and movements, using a percentile as the high-exposure threshold.

    Ignores ``scheduled_flag`` and treats only an uppercase ``Y`` as true in the other count flags.
    """
    (exposure_threshold,) = compute_money_percentiles(
        pairs, ["adjustment_exposure"], policy.high_exposure_percentile
    ).values()
    count_totals = counts.groupBy(*PAIR_KEYS).agg(
        expr("count(*) AS count_records"),
        expr("count_if(completed_flag = 'Y') AS completed_count"),
        expr("count_if(completed_flag = 'Y' AND recount_flag = 'Y') AS recount_count"),
    )
    movement_totals = movements.groupBy(*PAIR_KEYS).agg(
        expr("count(*) AS transaction_volume")
    )
    facts = (
        with_location_facts(pairs)
        .join(count_totals, PAIR_KEYS)
        .join(movement_totals, PAIR_KEYS)
    )
    return _with_tiers(facts, lit(exposure_threshold), policy).select(
        *PAIR_KEYS,
        col("adjustment_exposure").alias("location_adjustment_exposure"),
        col("high_exposure").alias("exposure_p75"),
        "count_records",
        "recount_count",
        percent("recount_count", "completed_count").alias("recount_rate"),
        "transaction_volume",
        "control_tier",
    )


def score_pairs(
    pairs: DataFrame, activity: DataFrame, products: DataFrame, policy: ControlPolicy
) -> DataFrame:
    """Return unranked count queue rows with a ``ranking_score`` column to sort by."""
    score_terms = (
        normalized_score_sql(
            policy.exposure_weight, "adjustment_exposure", "top_exposure"
        ),
        f"IF(recurring_variance, {policy.recurring_weight}, 0)",
        f"{policy.recount_weight} * least(recount_fraction / {policy.full_recount_fraction}, 1)",
        normalized_score_sql(policy.volume_weight, "transaction_volume", "top_volume"),
    )
    score = f"least({MAX_SCORE}, {' + '.join(score_terms)})"
    product_lookup = deduplicate_products(products).select(
        "sku", "product_name", "category", "unit_cost"
    )
    scored_pairs = (
        lookup_join(
            assign_control_tiers(pairs, activity, policy),
            product_lookup,
            "sku",
            keys_from=pairs,
        )
        .withColumns(
            {
                "top_exposure": pairs.selectExpr("max(adjustment_exposure)").scalar(),
                "top_volume": activity.selectExpr("max(transaction_volume)").scalar(),
            }
        )
        .withColumns(
            {
                "ranking_score": round_score(score, RANKING_DECIMAL_PLACES).cast(
                    "double"
                ),
                "priority_score": round_score(score, 2),
                "absolute_quantity_variance": expr("abs(quantity_variance)"),
                "inventory_value": expr("latest_physical_qty * unit_cost"),
                "location_adjustment_exposure": col("adjustment_exposure"),
                "recount_rate": zeroifnull(
                    rounded_percent("recount_count", "completed_count")
                ),
            }
        )
    )
    return flags_to_yes_no(scored_pairs.selectExpr("ranking_score", *QUEUE_COLUMNS[1:]))


def rank_count_queue(scored_pairs: DataFrame, first: int | None = None) -> DataFrame:
    """Rank pairs by descending score. Pass ``first`` to return only the top N rows and avoid a full sort."""
    sort_order = [desc("ranking_score"), *PAIR_KEYS]
    if first is None:
        return with_rank(scored_pairs, sort_order, "priority_rank").drop(
            "ranking_score"
        )
    return get_top_rows(scored_pairs, sort_order, first, "priority_rank").drop(
        "ranking_score"
    )


def top_priorities(queue: DataFrame, limit: int = TOP_PRIORITY_LIMIT) -> DataFrame:
    """Return the highest-priority count assignments, with amounts and rates formatted for a management report."""
    return (
        queue.orderBy(desc("priority_score"), "priority_rank")
        .limit(limit)
        .select(
            "priority_rank",
            *PAIR_KEYS,
            "control_tier",
            "recommended_count_frequency",
            money_text(col("location_adjustment_exposure")).alias("exposure_text"),
            "variance_event_count",
            percent_text(col("recount_rate")).alias("recount_rate_text"),
            "priority_score",
        )
    )


def location_summary(
    pairs: DataFrame, counts: DataFrame, movements: DataFrame
) -> DataFrame:
    """Rank locations by exposure. Recounts and transaction volume include SKUs with no snapshot at the location."""
    activity = _aggregate_activity(counts, movements, "location")
    summary = (
        location_totals(pairs)
        .join(activity, "location", "left")
        .fillna(0, ACTIVITY_COUNT_COLUMNS)
        .withColumn(
            "average_inventory_accuracy",
            rounded_percent("accuracy_base - absolute_variance", "accuracy_base"),
        )
        .selectExpr(*LOCATION_COLUMNS[:-1])
    )
    ranked = with_rank(
        summary, [desc("total_adjustment_value"), "location"], "priority_rank"
    )
    return ranked.selectExpr(*LOCATION_COLUMNS)


def hotspots(locations: DataFrame) -> DataFrame:
    """Return locations with positive adjustment exposure, highest first."""
    return locations.filter("total_adjustment_value > 0").orderBy(
        desc("total_adjustment_value"), "location"
    )
