"""DuckDB reference SQL for the inventory reports, used to verify the jobs in tests. Money is computed in integer cents."""

from tallyworks.functions.duckdb_sql import rounded_division_sql, text
from tallyworks.inventory.counting import TIER_REASONS as CONTROL_REASONS
from tallyworks.inventory.kpis import METRICS
from tallyworks.inventory.replenishment import TIER_RULES as SKU_RULES
from tallyworks.inventory.replenishment import STOCKOUT_ACTION, STOCKOUT_REASON

_COMMON_CTES = """
master AS (
    SELECT sku, max(product_name) AS product_name, max(category) AS category, max(supplier) AS supplier,
           CAST(coalesce(max(unit_cost), 0) * 100 AS HUGEINT) AS cost, coalesce(max(reorder_point), 0) AS reorder_point,
           coalesce(max(safety_stock), 0) AS safety_stock, coalesce(max(lead_time_days), 0) AS lead_time_days
    FROM product_master GROUP BY sku),
usable AS (
    SELECT *, CAST(system_qty AS BIGINT) - physical_qty AS variance, CAST(unit_cost * 100 AS HUGEINT) AS cost
    FROM inventory_snapshot
    WHERE location IS NOT NULL AND system_qty IS NOT NULL AND physical_qty IS NOT NULL AND unit_cost IS NOT NULL
      AND sku IN (SELECT sku FROM master)),
span AS (
    SELECT min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
           max(snapshot_date) - min(snapshot_date) + 1 AS days
    FROM inventory_snapshot),
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY sku, location ORDER BY snapshot_date DESC, physical_qty DESC, system_qty DESC, cost DESC) = 1),
zones AS (
    SELECT location, zone FROM usable WHERE zone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY snapshot_date DESC, zone DESC) = 1),
history AS (
    SELECT sku, location, count(*) AS snapshots, sum(abs(variance) * cost) AS exposure,
           count(*) FILTER (variance <> 0) AS events, sum(abs(variance)) AS all_variance
    FROM usable GROUP BY ALL),
pairs AS (
    SELECT history.*, zones.zone, latest.snapshot_date, latest.system_qty, latest.physical_qty, latest.variance,
           latest.cost, events >= 2 AS recurring,
           count(*) FILTER (events >= 2) OVER (PARTITION BY location) AS recurring_pairs
    FROM history JOIN latest USING (sku, location) LEFT JOIN zones USING (location)),
positions AS (
    SELECT master.*, count(*) AS locations, sum(system_qty) AS system, sum(physical_qty) AS physical,
           sum(abs(variance)) AS latest_variance, sum(all_variance) AS all_variance, sum(exposure) AS exposure,
           sum(physical_qty * master.cost) AS value, sum(physical_qty * pairs.cost) AS snapshot_value,
           max(pairs.cost) AS snapshot_cost
    FROM pairs JOIN master USING (sku) GROUP BY ALL),
demand AS (SELECT sku, coalesce(sum(ordered_qty), 0) AS ordered FROM demand_orders GROUP BY sku),
counted AS (
    SELECT sku, location,
           count(*) FILTER (upper(scheduled_flag) = 'Y') AS scheduled,
           count(*) FILTER (upper(scheduled_flag) = 'Y' AND upper(completed_flag) = 'Y') AS completed,
           count(*) FILTER (
               upper(scheduled_flag) = 'Y' AND upper(completed_flag) = 'Y' AND upper(recount_flag) = 'Y') AS recounts
    FROM cycle_counts GROUP BY ALL),
moved AS (SELECT sku, location, count(*) AS volume FROM stock_transactions GROUP BY ALL)
"""


def _sku_tiers_sql(stock_query: str, when_idle: str) -> str:
    """Build CTEs that tier the SKUs in ``stock_query``. Small-integer division is precise enough for days-of-supply checks."""
    return f"""
    stock AS ({stock_query}),
    flagged AS (
        SELECT *, ordered / days AS daily, coalesce(physical * days / nullif(ordered, 0), {when_idle}) AS supply,
               physical <= reorder_point AS reorder, physical <= safety_stock AS safety,
               coalesce(supply <= lead_time_days, false) AS lead,
               value >= quantile_cont(CAST(value AS DOUBLE), 0.75) OVER ()
                   OR exposure >= quantile_cont(CAST(exposure AS DOUBLE), 0.75) OVER ()
                   OR cost >= quantile_cont(CAST(cost AS DOUBLE), 0.75) OVER () AS material
        FROM (SELECT *, (SELECT days FROM span) AS days FROM stock)),
    tiered AS (
        SELECT *, CASE WHEN physical = 0 OR supply <= lead_time_days / 4 THEN 'Critical'
                       WHEN safety AND lead AND material THEN 'Critical'
                       WHEN reorder AND lead THEN 'High'
                       WHEN reorder OR lead OR (material AND exposure > 0) THEN 'Watch'
                       ELSE 'Routine' END AS tier
        FROM flagged)"""


def _control_tier_sql(high_exposure_condition: str) -> str:
    return f"""
    CASE WHEN recurring AND abs(variance) >= 2 AND recounts >= 3 AND recurring_pairs >= 2 THEN 'Critical'
         WHEN recurring AND (recounts >= 2 OR {high_exposure_condition}) THEN 'High'
         WHEN recurring OR recounts > 0 OR variance <> 0 THEN 'Watch'
         ELSE 'Routine' END"""


_SKU_TIER_CTES = _sku_tiers_sql(
    "SELECT positions.*, coalesce(ordered, 0) AS ordered FROM positions LEFT JOIN demand USING (sku)",
    when_idle="0",
)

_STRICT_SKU_TIER_CTES = _sku_tiers_sql(
    "SELECT * REPLACE (snapshot_value AS value, snapshot_cost AS cost) FROM positions JOIN demand USING (sku)",
    when_idle="NULL",
)

_PAIR_TIER_CTES = f"""
active AS (
    SELECT pairs.*, coalesce(scheduled, 0) AS scheduled, coalesce(completed, 0) AS completed,
           coalesce(recounts, 0) AS recounts, coalesce(volume, 0) AS volume, max(exposure) OVER () AS top_exposure
    FROM pairs LEFT JOIN counted USING (sku, location) LEFT JOIN moved USING (sku, location)),
controlled AS (
    SELECT *, {_control_tier_sql("4 * exposure >= 3 * top_exposure")} AS tier,
           CASE tier WHEN 'Critical' THEN 'Weekly' WHEN 'High' THEN 'Biweekly' WHEN 'Watch' THEN 'Monthly'
                     ELSE 'Quarterly' END AS frequency
    FROM active)
"""

PAIR_VARIANCE_HISTORY = f"""
WITH {_COMMON_CTES}
SELECT sku, location, zone, snapshots AS snapshot_count, exposure / 100 AS adjustment_exposure,
       events AS variance_event_count, IF(recurring, 'Y', 'N') AS recurring_variance, snapshot_date AS latest_date,
       system_qty::BIGINT AS latest_system_qty, physical_qty::BIGINT AS latest_physical_qty,
       variance AS quantity_variance
FROM pairs
"""

SKU_POSITION = f"""
WITH {_COMMON_CTES}
SELECT sku, product_name, category, supplier, cost / 100 AS unit_cost, reorder_point, safety_stock, lead_time_days,
       locations AS location_count, system::BIGINT AS total_system_qty, physical::BIGINT AS total_physical_qty,
       (system - physical)::BIGINT AS total_quantity_variance,
       latest_variance::BIGINT AS total_absolute_quantity_variance,
       value / 100 AS inventory_value, exposure / 100 AS adjustment_exposure
FROM positions
"""

SKU_SUPPLY_TRIGGERS = f"""
WITH {_COMMON_CTES}, {_SKU_TIER_CTES}
SELECT sku, daily AS average_daily_demand, supply AS days_of_supply, IF(reorder, 'Y', 'N') AS reorder_point_trigger,
       IF(safety, 'Y', 'N') AS safety_stock_trigger, IF(lead, 'Y', 'N') AS lead_time_trigger,
       IF(material, 'Y', 'N') AS materiality_flag
FROM tiered
"""

REPLENISHMENT_QUEUE = f"""
WITH {_COMMON_CTES}, {_SKU_TIER_CTES},
scored AS (
    SELECT *, coalesce(nullif(top_exposure, 0), 1) AS e, coalesce(nullif(top_value, 0), 1) AS v,
           IF(top_exposure = 0, 0, 45 * exposure * v) + IF(reorder OR lead, 35 * e * v, 0)
               + IF(top_value = 0, 0, 20 * value * e) AS points
    FROM (SELECT *, max(exposure) OVER () AS top_exposure, max(value) OVER () AS top_value FROM tiered))
SELECT row_number() OVER (ORDER BY least(100, {rounded_division_sql("points", "e * v", 9)}) DESC, sku) AS priority_rank,
       sku, product_name, category, supplier, locations AS location_count, system::BIGINT AS total_system_qty,
       physical::BIGINT AS total_physical_qty, (system - physical)::BIGINT AS total_quantity_variance,
       latest_variance::BIGINT AS total_absolute_quantity_variance, cost / 100 AS unit_cost,
       value / 100 AS inventory_value, exposure / 100 AS adjustment_exposure,
       {rounded_division_sql("ordered", "days")} AS average_daily_demand,
       coalesce({rounded_division_sql("physical * days", "ordered")}, 0) AS days_of_supply,
       reorder_point, safety_stock, lead_time_days, IF(reorder, 'Y', 'N') AS reorder_point_trigger,
       IF(safety, 'Y', 'N') AS safety_stock_trigger, IF(lead, 'Y', 'N') AS lead_time_trigger,
       IF(material, 'Y', 'N') AS materiality_flag, tier AS replenishment_tier,
       CASE WHEN physical = 0 OR supply <= lead_time_days / 4 THEN {text(SKU_RULES[0].reason)}
            {" ".join(f"WHEN tier = '{rule.tier}' THEN {text(rule.reason)}" for rule in SKU_RULES[1:])}
       END AS replenishment_reason,
       IF(tier IN ('Critical', 'High'), 'Y', 'N') AS action_flag,
       least(100, {rounded_division_sql("points", "e * v")}) AS priority_score
FROM scored
"""

STOCKOUT_REPORT = f"""
SELECT priority_rank, sku, product_name, category, supplier, total_physical_qty, average_daily_demand, days_of_supply,
       reorder_point, safety_stock, lead_time_days, materiality_flag, replenishment_tier, replenishment_reason,
       action_flag, {text(STOCKOUT_REASON)} AS stockout_risk_reason, {text(STOCKOUT_ACTION)} AS recommended_action
FROM ({REPLENISHMENT_QUEUE}) WHERE replenishment_tier IN ('Critical', 'High')
"""

REPLENISHMENT_TIER_STRICT = f"""
WITH {_COMMON_CTES}, {_STRICT_SKU_TIER_CTES}
SELECT sku, physical::BIGINT AS total_physical_qty, all_variance::BIGINT AS total_absolute_quantity_variance,
       cost / 100 AS unit_cost, value / 100 AS inventory_value, exposure / 100 AS adjustment_exposure,
       daily AS average_daily_demand, supply AS days_of_supply, IF(material, 'Y', 'N') AS materiality_flag,
       tier AS replenishment_tier
FROM tiered
"""

HISTORICAL_STOCKOUT_RATE = f"""
WITH {_COMMON_CTES},
tallies AS (
    SELECT count(*) AS observations,
           count(*) FILTER (
               physical_qty <= reorder_point
               OR coalesce(physical_qty * (SELECT days FROM span) / nullif(ordered, 0), 0) <= lead_time_days
           ) AS triggered_observations
    FROM usable JOIN master USING (sku) LEFT JOIN demand USING (sku))
SELECT *, coalesce({rounded_division_sql("100 * triggered_observations", "observations")}, 0)
          AS historical_stockout_observation_rate_pct
FROM tallies
"""

PAIR_COUNT_ACTIVITY = f"""
WITH {_COMMON_CTES}
SELECT sku, location, coalesce(scheduled, 0) AS count_records, coalesce(completed, 0) AS completed_count,
       coalesce(recounts, 0) AS recount_count, coalesce(recounts / nullif(completed, 0), 0) AS recount_fraction,
       coalesce(volume, 0) AS transaction_volume
FROM counted FULL JOIN moved USING (sku, location) WHERE sku IS NOT NULL AND location IS NOT NULL
"""

PAIR_CONTROL_TIER = f"""
WITH {_COMMON_CTES}, {_PAIR_TIER_CTES}
SELECT sku, location, recurring_pairs AS recurring_variance_pairs,
       IF(recurring_pairs >= 2, 'Y', 'N') AS location_recurrence_flag, tier AS control_tier,
       IF(tier IN ('Critical', 'High'), 'Y', 'N') AS count_action_flag, frequency AS recommended_count_frequency
FROM controlled
"""

CYCLE_COUNT_QUEUE = f"""
WITH {_COMMON_CTES}, {_PAIR_TIER_CTES},
scaled AS (
    SELECT *, coalesce(nullif(top_exposure, 0), 1) AS e, greatest(completed, 1) AS c,
           (SELECT coalesce(max(volume), 1) FROM moved WHERE sku IS NOT NULL AND location IS NOT NULL) AS v
    FROM controlled),
scored AS (
    SELECT *, IF(top_exposure = 0, 0, 45 * exposure * c * v) + IF(recurring, 25 * e * c * v, 0)
              + least(40 * recounts, 20 * c) * e * v + 10 * volume * e * c AS points
    FROM scaled)
SELECT row_number() OVER (ORDER BY least(100, {rounded_division_sql("points", "e * c * v", 9)}) DESC, sku, location)
           AS priority_rank,
       sku, product_name, category, location, zone, system_qty::BIGINT AS latest_system_qty,
       physical_qty::BIGINT AS latest_physical_qty, variance AS quantity_variance,
       abs(variance) AS absolute_quantity_variance, master.cost / 100 AS unit_cost,
       physical_qty * master.cost / 100 AS inventory_value, exposure / 100 AS location_adjustment_exposure,
       events AS variance_event_count, IF(recurring, 'Y', 'N') AS recurring_variance, scheduled AS count_records,
       recounts AS recount_count, {rounded_division_sql("100 * recounts", "c")} AS recount_rate, volume AS transaction_volume,
       IF(recurring_pairs >= 2, 'Y', 'N') AS location_recurrence_flag, tier AS control_tier,
       CASE tier {" ".join(f"WHEN '{tier}' THEN {text(reason)}" for tier, reason in CONTROL_REASONS.items())}
       END AS control_reason,
       IF(tier IN ('Critical', 'High'), 'Y', 'N') AS count_action_flag,
       least(100, {rounded_division_sql("points", "e * c * v")}) AS priority_score, frequency AS recommended_count_frequency
FROM scored JOIN master USING (sku)
"""

CONTROL_TIER_P75 = f"""
WITH {_COMMON_CTES},
any_counts AS (
    SELECT sku, location, count(*) AS records, count(*) FILTER (completed_flag = 'Y') AS completed,
           count(*) FILTER (completed_flag = 'Y' AND recount_flag = 'Y') AS recounts
    FROM cycle_counts GROUP BY ALL),
cut_pairs AS (SELECT *, quantile_cont(CAST(exposure AS DOUBLE), 0.75) OVER () AS cut FROM pairs)
SELECT sku, location, exposure / 100 AS location_adjustment_exposure, cut / 100 AS exposure_p75,
       records AS count_records, recounts AS recount_count, 100 * recounts / nullif(completed, 0) AS recount_rate,
       volume AS transaction_volume, {_control_tier_sql("exposure >= cut")} AS control_tier
FROM cut_pairs JOIN any_counts USING (sku, location) JOIN moved USING (sku, location)
"""

TOP_COUNT_PRIORITIES = f"""
SELECT priority_rank, sku, location, control_tier, recommended_count_frequency,
       format('${{:,.2f}}', location_adjustment_exposure) AS exposure_text, variance_event_count,
       format('{{:.2f}}%', recount_rate) AS recount_rate_text, priority_score
FROM ({CYCLE_COUNT_QUEUE}) ORDER BY priority_score DESC, priority_rank LIMIT 15
"""

_ACCURACY_SQL = rounded_division_sql(
    "100 * sum(greatest(physical_qty, 1) - abs(variance))",
    "sum(greatest(physical_qty, 1))",
)

LOCATION_VARIANCE_SUMMARY = f"""
WITH {_COMMON_CTES},
places AS (
    SELECT location, count(DISTINCT sku) AS skus, sum(abs(variance) * cost) AS exposure, {_ACCURACY_SQL} AS accuracy
    FROM usable GROUP BY location)
SELECT zone, location, skus AS sku_location_records, exposure / 100 AS total_adjustment_value,
       accuracy AS average_inventory_accuracy,
       (SELECT count(*) FROM history WHERE history.location = places.location AND events >= 2)
           AS recurring_variance_pairs,
       (SELECT coalesce(sum(recounts), 0)::BIGINT FROM counted WHERE counted.location = places.location)
           AS recount_count,
       (SELECT coalesce(sum(volume), 0)::BIGINT FROM moved WHERE moved.location = places.location)
           AS transaction_volume,
       row_number() OVER (ORDER BY exposure DESC, location) AS priority_rank
FROM places LEFT JOIN zones USING (location)
"""

LOCATION_HOTSPOTS = (
    f"SELECT * FROM ({LOCATION_VARIANCE_SUMMARY}) WHERE total_adjustment_value > 0"
)

TIER_DISTRIBUTION = f"""
WITH bins AS ({CYCLE_COUNT_QUEUE}),
labelled AS (
    SELECT 'replenishment_tier' AS breakdown, replenishment_tier AS label FROM ({REPLENISHMENT_QUEUE})
    UNION ALL SELECT 'control_tier', control_tier FROM bins
    UNION ALL SELECT 'count_frequency', recommended_count_frequency FROM bins),
labels AS (
    SELECT breakdown, unnest(names) AS label, unnest([1, 2, 3, 4]) AS sort_order
    FROM (VALUES ('replenishment_tier', ['Critical', 'High', 'Watch', 'Routine']),
                 ('control_tier', ['Critical', 'High', 'Watch', 'Routine']),
                 ('count_frequency', ['Weekly', 'Biweekly', 'Monthly', 'Quarterly'])) AS lists(breakdown, names)),
tallies AS (
    SELECT labels.*, count(labelled.label) AS records
    FROM labels LEFT JOIN labelled USING (breakdown, label) GROUP BY ALL)
SELECT *, coalesce(100 * records / nullif(sum(records) OVER (PARTITION BY breakdown), 0), 0) AS share_pct FROM tallies
"""

OPERATING_RATES = f"""
WITH {_COMMON_CTES}
SELECT (SELECT coalesce({_ACCURACY_SQL}, 0) FROM usable) AS inventory_accuracy_pct,
       (SELECT coalesce(sum(abs(variance) * cost), 0) / 100 FROM usable) AS adjustment_value,
       (SELECT coalesce({rounded_division_sql("100 * sum(completed)", "sum(scheduled)")}, 0) FROM counted)
           AS cycle_count_completion_pct,
       (SELECT coalesce({rounded_division_sql("100 * sum(recounts)", "sum(completed)")}, 0) FROM counted) AS recount_rate_pct,
       (SELECT coalesce({rounded_division_sql("100 * count(*) FILTER (ship_date <= promised_date)", "count(*)")}, 0)
        FROM demand_orders WHERE shipped_qty > 0) AS on_time_shipment_rate_pct
"""

KPI_SUMMARY = f"""
WITH skus AS ({REPLENISHMENT_QUEUE}), tiers AS ({TIER_DISTRIBUTION}), rates AS ({OPERATING_RATES}),
measured(metric_name, metric_value, metric_unit) AS (
    SELECT name, value, IF(name = 'adjustment_value', 'currency', 'percent') FROM (UNPIVOT rates ON COLUMNS(*))
    UNION ALL
    SELECT unnest(['historical_stockout_observation_rate_pct', 'historical_exposure_statement']),
           historical_stockout_observation_rate_pct, 'percent'
    FROM ({HISTORICAL_STOCKOUT_RATE})
    UNION ALL
    SELECT CASE breakdown WHEN 'replenishment_tier' THEN 'replenishment_' || lower(label) || '_count'
                          WHEN 'control_tier' THEN 'count_priority_' || lower(label) || '_count'
                          ELSE lower(label) || '_count_priority_statement' END,
           records, IF(breakdown = 'replenishment_tier', 'SKUs', 'SKU/location records')
    FROM tiers
    UNION ALL
    SELECT unnest(['count_priority_sku_location_count', 'cycle_count_decision_grain',
                   'count_priority_critical_high_rate_pct']),
           unnest([sum(records), sum(records),
                   {rounded_division_sql("100 * sum(records) FILTER (sort_order <= 2)", "sum(records)")}]),
           unnest(['SKU/location records', 'records', 'percent'])
    FROM tiers WHERE breakdown = 'control_tier'
    UNION ALL
    SELECT unnest(['replenishment_sku_count', 'replenishment_decision_grain', 'current_replenishment_queue_statement',
                   'replenishment_critical_high_rate_pct', 'inventory_value', 'materiality_p75_inventory_value',
                   'materiality_p75_adjustment_exposure']),
           unnest([count(*), count(*), count(*) FILTER (action_flag = 'Y'),
                   {rounded_division_sql("100 * count(*) FILTER (action_flag = 'Y')", "count(*)")},
                   sum(round(100 * inventory_value)) / 100,
                   round(quantile_cont(round(100 * inventory_value), 0.75)) / 100,
                   round(quantile_cont(round(100 * adjustment_exposure), 0.75)) / 100]),
           unnest(['SKUs', 'records', 'SKUs', 'percent', 'currency', 'currency', 'currency'])
    FROM skus),
notes(metric_name, calculation_note) AS (
    VALUES {", ".join(f"({text(metric.name)}, {text(metric.note)})" for metric in METRICS)})
SELECT metric_name, coalesce(metric_value, 0) AS metric_value, metric_unit, calculation_note
FROM measured LEFT JOIN notes USING (metric_name)
"""

KPI_CARDS = f"""
SELECT value['current_replenishment_queue_statement']::BIGINT AS action_skus,
       value['replenishment_critical_high_rate_pct'] AS action_sku_rate_pct,
       value['weekly_count_priority_statement']::BIGINT AS weekly_counts,
       value['biweekly_count_priority_statement']::BIGINT AS biweekly_counts,
       value['inventory_accuracy_pct'] AS inventory_accuracy_pct, value['adjustment_value'] AS adjustment_value,
       value['cycle_count_completion_pct'] AS cycle_count_completion_pct, value['recount_rate_pct'] AS recount_rate_pct,
       value['on_time_shipment_rate_pct'] AS on_time_shipment_rate_pct
FROM (SELECT map(list(metric_name), list(metric_value)) AS value FROM ({KPI_SUMMARY}))
"""

STOCK_ROLL_FORWARD = """
WITH RECURSIVE starts AS (
    SELECT sku, location, snapshot_date, greatest(physical_qty, 0)::BIGINT AS stock FROM inventory_snapshot
    WHERE sku IS NOT NULL AND location IS NOT NULL AND physical_qty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, location ORDER BY snapshot_date, physical_qty DESC) = 1),
days AS (
    SELECT sku, location, transaction_date,
           coalesce(sum(quantity) FILTER (transaction_type = 'PICK'), 0)::BIGINT AS demand,
           coalesce(sum(quantity) FILTER (transaction_type = 'RECEIPT'), 0)::BIGINT AS received,
           row_number() OVER (PARTITION BY sku, location ORDER BY transaction_date) AS step
    FROM stock_transactions JOIN starts USING (sku, location)
    WHERE transaction_date > snapshot_date AND quantity > 0 AND transaction_type IN ('PICK', 'RECEIPT')
    GROUP BY sku, location, transaction_date),
rolled AS (
    SELECT sku, location, 0::BIGINT AS step, 0::BIGINT AS opening, stock AS closing FROM starts
    UNION ALL
    SELECT days.sku, days.location, days.step, closing, closing - least(closing, demand) + received
    FROM rolled JOIN days ON days.sku = rolled.sku AND days.location = rolled.location AND days.step = rolled.step + 1)
SELECT sku, location, transaction_date AS movement_date, opening AS opening_qty, demand AS demand_qty,
       received AS received_qty, least(opening, demand) AS picked_qty, closing AS closing_qty
FROM rolled JOIN days USING (sku, location, step)
"""

STOCKOUT_EPISODES = """
WITH days AS (
    SELECT sku, location, snapshot_date, max(physical_qty) <= 0 AS is_empty FROM inventory_snapshot
    WHERE sku IS NOT NULL AND location IS NOT NULL AND physical_qty IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, lead(snapshot_date) OVER by_date AS next_date, count(*) FILTER (NOT is_empty) OVER by_date AS run
    FROM days WINDOW by_date AS (PARTITION BY sku, location ORDER BY snapshot_date))
SELECT sku, location, min(snapshot_date) AS start_date, max(snapshot_date) AS last_empty_date,
       count(*) AS empty_snapshots, last(next_date ORDER BY snapshot_date) AS recovered_date,
       (recovered_date - start_date)::INTEGER AS days_to_recover
FROM runs WHERE is_empty GROUP BY sku, location, run
"""

MOVEMENT_MIX = (
    "SELECT transaction_type, count(*) AS records FROM stock_transactions GROUP BY ALL"
)

ADJUSTMENTS_BY_SHIFT = f"""
WITH {_COMMON_CTES}
SELECT coalesce(shift, '<NA>') AS shift, coalesce(zone, '<NA>') AS zone, count(*) AS movements,
       count(*) FILTER (transaction_type = 'ADJUSTMENT') AS adjustments,
       100 * adjustments / movements AS adjustment_rate_pct,
       coalesce(sum(abs(quantity::BIGINT)) FILTER (transaction_type = 'ADJUSTMENT'), 0)::BIGINT AS adjusted_qty,
       coalesce(sum(abs(quantity::BIGINT) * cost) FILTER (transaction_type = 'ADJUSTMENT'), 0) / 100 AS adjusted_value
FROM stock_transactions LEFT JOIN master USING (sku) GROUP BY 1, 2
"""

TRANSFER_LOCATION_GROUPS = """
WITH RECURSIVE legs AS (
    SELECT DISTINCT sku, reference_id, location, transaction_type FROM stock_transactions
    WHERE transaction_type IN ('TRANSFER_OUT', 'TRANSFER_IN') AND location IS NOT NULL),
links AS (
    SELECT DISTINCT here.location AS here, there.location AS there
    FROM legs AS here JOIN legs AS there USING (sku, reference_id)
    WHERE here.transaction_type <> there.transaction_type AND trim(reference_id, ' ') <> ''),
reached AS (
    SELECT location, location AS member FROM legs
    UNION
    SELECT location, there FROM reached JOIN links ON here = member)
SELECT location, min(member) AS group_id, count(DISTINCT member) AS group_size FROM reached GROUP BY location
"""

INVENTORY_TURNOVER = f"""
WITH {_COMMON_CTES},
bins AS (SELECT sku, location, avg(physical_qty * cost) / 100 AS value FROM usable GROUP BY ALL),
stock AS (SELECT sku, sum(value) AS value FROM bins GROUP BY sku),
shipped AS (
    SELECT sku, sum(shipped_qty) AS units FROM demand_orders
    WHERE ship_date BETWEEN (SELECT first_day FROM span) AND (SELECT last_day FROM span) GROUP BY sku)
SELECT sku, category, coalesce(units, 0) * cost / 100 AS cogs, value AS average_inventory_value,
       IF(value > 0, cogs / value, NULL) AS turnover
FROM stock JOIN master USING (sku) LEFT JOIN shipped USING (sku)
"""

SLOW_MOVING_STOCK = f"""
WITH {_COMMON_CTES}, {_SKU_TIER_CTES},
picks AS (
    SELECT sku, max(transaction_date) AS last_pick_date FROM stock_transactions
    WHERE transaction_type = 'PICK' AND transaction_date <= (SELECT last_day FROM span) GROUP BY sku),
classed AS (
    SELECT sku, CASE WHEN last_pick_date IS NULL THEN 'obsolete'
                     WHEN (SELECT last_day FROM span) - last_pick_date > 90 THEN 'slow'
                     WHEN supply > 365 THEN 'overstocked' END AS stock_class,
           physical::BIGINT AS total_physical_qty, value / 100 AS inventory_value, supply AS days_of_supply,
           last_pick_date
    FROM tiered LEFT JOIN picks USING (sku) WHERE physical > 0)
SELECT * FROM classed WHERE stock_class IS NOT NULL
"""

VARIANCE_BY_CATEGORY_AND_ZONE = f"""
WITH {_COMMON_CTES},
placed AS (
    SELECT unnest(['category_zone', 'category', 'zone', 'total']) AS level, coalesce(category, '<NA>') AS own_category,
           coalesce(zone, '<NA>') AS own_zone, variance, usable.cost, physical_qty
    FROM usable JOIN master USING (sku))
SELECT level, IF(level LIKE 'category%', own_category, 'ALL') AS category,
       IF(level LIKE '%zone', own_zone, 'ALL') AS zone, count(*) AS snapshot_count,
       count(*) FILTER (variance <> 0) AS variance_events, sum(abs(variance) * cost) / 100 AS adjustment_value,
       100 * (1 - sum(abs(variance)) / sum(greatest(physical_qty, 1))) AS accuracy_pct
FROM placed GROUP BY ALL
"""

VALUE_RISK_SEGMENTS = f"""
WITH {_COMMON_CTES},
banded AS (
    SELECT *, IF(value >= quantile_cont(CAST(value AS DOUBLE), 0.75) OVER (), 'high', 'low') AS value_band,
           IF(exposure > 0 AND exposure >= quantile_cont(CAST(exposure AS DOUBLE), 0.75) OVER (), 'high', 'low')
               AS risk_band
    FROM positions)
SELECT value_band, risk_band, count(sku) AS sku_count, coalesce(sum(value), 0) / 100 AS inventory_value,
       coalesce(sum(exposure), 0) / 100 AS adjustment_exposure
FROM (VALUES ('high', 'high'), ('high', 'low'), ('low', 'high'), ('low', 'low')) AS segments(value_band, risk_band)
LEFT JOIN banded USING (value_band, risk_band) GROUP BY ALL
"""

EXPOSURE_PARETO = f"""
WITH {_COMMON_CTES}
SELECT row_number() OVER falling AS exposure_rank, sku, exposure / 100 AS adjustment_exposure,
       100 * sum(exposure) OVER falling / nullif(sum(exposure) OVER (), 0) AS cumulative_share_pct,
       exposure > 0 AND row_number() OVER falling <= (count(*) OVER () + 4) // 5 AS weekly_count
FROM positions WINDOW falling AS (ORDER BY exposure DESC, sku)
"""

SUPPLIER_SERVICE_SCORECARD = f"""
WITH {_COMMON_CTES}
SELECT coalesce(supplier, '<NA>') AS supplier, count(*) AS order_lines,
       100 * count(*) FILTER (shipped_qty < ordered_qty) / count(*) AS short_line_rate_pct,
       100 * sum(least(shipped_qty, ordered_qty)) / nullif(sum(ordered_qty), 0) AS fill_rate_pct,
       100 * count(*) FILTER (shipped_qty > 0 AND ship_date <= promised_date)
           / nullif(count(*) FILTER (shipped_qty > 0), 0) AS on_time_rate_pct
FROM demand_orders LEFT JOIN master USING (sku) WHERE ordered_qty IS NOT NULL AND shipped_qty IS NOT NULL GROUP BY 1
"""

CYCLE_COUNT_SCHEDULE = f"""
WITH queue AS (SELECT *, (SELECT max(snapshot_date) FROM inventory_snapshot) AS as_of FROM ({CYCLE_COUNT_QUEUE})),
timed AS (
    SELECT *, CASE recommended_count_frequency WHEN 'Weekly' THEN 7 WHEN 'Biweekly' THEN 14 WHEN 'Monthly' THEN 30
                   ELSE 91 END AS step,
           (SELECT max(count_date) FROM cycle_counts c
            WHERE c.sku = queue.sku AND c.location = queue.location AND completed_flag IN ('Y', 'y')
              AND count_date <= as_of) AS last_count_date
    FROM queue),
started AS (
    SELECT *, last_count_date IS NULL OR last_count_date + step <= as_of AS overdue,
           IF(overdue, as_of + 1, last_count_date + step) AS first_date
    FROM timed),
days AS (SELECT *, as_of + unnest(range(1, 92))::INTEGER AS planned_date FROM started)
SELECT sku, location, planned_date, zone, recommended_count_frequency, last_count_date, overdue,
       row_number() OVER (PARTITION BY planned_date, zone ORDER BY priority_rank) AS visit_order
FROM days WHERE planned_date >= first_date AND (planned_date - first_date) % step = 0
"""

CYCLE_COUNT_PERFORMANCE = f"""
WITH counts AS (
    SELECT unnest(['zone', 'location', 'counter_team', 'total']) AS dimension,
           unnest([coalesce(zone, '<NA>'), coalesce(location, '<NA>'), coalesce(counter_team, '<NA>'), 'ALL'])
               AS member,
           date_trunc('week', count_date)::DATE AS week_start, scheduled_flag IN ('Y', 'y') AS scheduled,
           scheduled AND completed_flag IN ('Y', 'y') AS done, recount_flag IN ('Y', 'y') AS again, variance_qty
    FROM cycle_counts WHERE count_date IS NOT NULL),
weeks AS (
    SELECT dimension, member, week_start, count(*) FILTER (scheduled) AS scheduled_counts,
           count(*) FILTER (done) AS completed_counts, count(*) FILTER (done AND again) AS recounts,
           count(*) FILTER (done AND variance_qty <> 0) AS variance_counts,
           coalesce(sum(variance_qty) FILTER (done), 0)::BIGINT AS net_variance_qty,
           coalesce(sum(abs(variance_qty::BIGINT)) FILTER (done), 0)::BIGINT AS absolute_variance_qty
    FROM counts GROUP BY ALL),
trailed AS (
    SELECT weeks.*, sum(recent.variance_counts) AS found, sum(recent.completed_counts) AS counted
    FROM weeks JOIN weeks recent USING (dimension, member)
    WHERE recent.week_start BETWEEN weeks.week_start - 21 AND weeks.week_start GROUP BY ALL)
SELECT * EXCLUDE (found, counted),
       coalesce({rounded_division_sql("100 * completed_counts", "scheduled_counts")}, 0) AS completion_pct,
       coalesce({rounded_division_sql("100 * recounts", "completed_counts")}, 0) AS recount_rate_pct,
       coalesce({rounded_division_sql("100 * found", "counted")}, 0) AS trailing_variance_pct
FROM trailed
"""

ADJUSTMENT_APPROVAL_REVIEW = """
WITH adjustments AS (
    SELECT *, row_number() OVER () AS number,
           abs(quantity::BIGINT) * (SELECT max(unit_cost) FROM product_master m WHERE m.sku = t.sku) AS value
    FROM stock_transactions t WHERE transaction_type = 'ADJUSTMENT')
SELECT transaction_id, transaction_date, a.sku, a.location, shift, quantity, value::DOUBLE AS adjustment_value,
       max(count_date) AS last_count_date,
       ['no_count', 'quantity_differs', 'not_recounted', 'confirmed'][max(
           CASE WHEN abs(variance_qty) = abs(quantity) THEN IF(recount_flag IN ('Y', 'y'), 4, 3)
                ELSE IF(count_date IS NULL, 1, 2) END)] AS verdict
FROM adjustments a LEFT JOIN (SELECT * FROM cycle_counts WHERE completed_flag IN ('Y', 'y')) c
    ON a.sku = c.sku AND a.location = c.location AND count_date BETWEEN transaction_date - 7 AND transaction_date
WHERE value IS NULL OR value > 100
GROUP BY number, transaction_id, transaction_date, a.sku, a.location, shift, quantity, value
"""

DEMAND_TREND_RISK = f"""
WITH queue AS ({REPLENISHMENT_QUEUE}),
span AS (SELECT min(snapshot_date) AS first_day, max(snapshot_date) AS last_day FROM inventory_snapshot),
weeks AS (SELECT sku, last_day, -unnest(range((last_day - first_day + 1) // 7))::INTEGER AS week FROM queue, span),
weekly AS (
    SELECT weeks.sku, week, coalesce(sum(ordered_qty), 0) AS demand
    FROM weeks LEFT JOIN demand_orders o
        ON o.sku = weeks.sku AND order_date BETWEEN last_day + 7 * week - 6 AND last_day + 7 * week
    GROUP BY ALL),
trends AS (SELECT sku, regr_slope(demand, week) AS weekly_trend FROM weekly GROUP BY sku HAVING count(*) > 1),
recent AS (
    SELECT sku, sum(ordered_qty) AS units FROM demand_orders, span
    WHERE order_date BETWEEN last_day - 27 AND last_day GROUP BY sku)
SELECT sku, replenishment_tier, total_physical_qty, reorder_point, safety_stock, lead_time_days, days_of_supply,
       weekly_trend, coalesce(units, 0) / 28 AS recent_daily_demand,
       IF(units > 0, total_physical_qty * 28 / units, NULL) AS recent_days_of_supply,
       coalesce(replenishment_tier IN ('Watch', 'Routine') AND recent_days_of_supply <= lead_time_days, false)
           AS emerging_risk
FROM queue LEFT JOIN trends USING (sku) LEFT JOIN recent USING (sku)
"""

REORDER_POLICY_REVIEW = f"""
WITH {_COMMON_CTES},
calendar AS (SELECT sku, first_day + unnest(range(days))::INTEGER AS order_date FROM positions, span),
daily AS (
    SELECT sku, order_date, coalesce(sum(ordered_qty), 0) AS units
    FROM calendar LEFT JOIN demand_orders USING (sku, order_date) GROUP BY ALL),
spread AS (SELECT sku, sum(units) AS total, count(*) AS days, stddev_pop(units) AS deviation FROM daily GROUP BY sku),
advice AS (
    SELECT *, ceil(round(1.645 * deviation * sqrt(greatest(lead_time_days, 0)), 9))::BIGINT AS advised
    FROM positions JOIN spread USING (sku))
SELECT sku, lead_time_days, safety_stock, reorder_point, total / days AS demand_mean, deviation AS demand_stddev,
       advised AS recommended_safety_stock,
       advised + ceil(total * greatest(lead_time_days, 0) / days)::BIGINT AS recommended_reorder_point,
       (advised - safety_stock) * cost / 100 AS capital_change
FROM advice
"""

DAILY_ORDER_BACKLOG = """
WITH dated AS (
    SELECT * REPLACE (coalesce(customer_segment, '<NA>') AS customer_segment)
    FROM demand_orders WHERE order_date IS NOT NULL),
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS backlog_date FROM dated),
states AS (
    SELECT *, order_date <= backlog_date AND coalesce(ship_date > backlog_date, true) AS is_open FROM days, dated)
SELECT backlog_date, customer_segment, count(*) FILTER (order_date = backlog_date) AS orders_placed,
       count(*) FILTER (is_open) AS open_orders, coalesce(sum(ordered_qty) FILTER (is_open), 0)::BIGINT AS open_qty,
       count(*) FILTER (is_open AND promised_date <= backlog_date) AS overdue_orders,
       (backlog_date - min(order_date) FILTER (is_open))::INTEGER AS oldest_open_days
FROM states GROUP BY backlog_date, customer_segment
"""
