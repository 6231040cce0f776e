"""The finance reports stated plainly in DuckDB SQL. The tests compare the jobs with it."""

from tallyworks.functions.duckdb_sql import rounded_division_sql

_SALES_LINES_CTE = """
lines AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month, units * unit_price::DECIMAL(28,2) AS earned,
           units * unit_cost::DECIMAL(28,2) AS spent, earned - spent AS kept
    FROM sales_orders)
"""

_GROSS_MARGIN_SQL = rounded_division_sql("10000 * sum(kept)", "100 * sum(earned)")

_MONTHLY_CTES = f"""
{_SALES_LINES_CTE},
sold AS (
    SELECT month, sum(earned) AS earned, sum(spent) AS spent, sum(kept) AS kept, {_GROSS_MARGIN_SQL} AS margin
    FROM lines WHERE month IS NOT NULL GROUP BY month),
months AS (
    SELECT *,
           (SELECT coalesce(sum(cash_received), 0) FROM cash_receipts WHERE date_trunc('month', receipt_date) = month)
               AS cash_in,
           (SELECT coalesce(sum(amount), 0) FROM operating_expenses WHERE date_trunc('month', expense_date) = month)
               AS cash_out
    FROM sold)
"""

ORDER_ECONOMICS = f"""
WITH {_SALES_LINES_CTE}
SELECT order_id, order_date, region, channel, product, units, unit_price::DOUBLE AS unit_price,
       unit_cost::DOUBLE AS unit_cost, payment_terms_days, earned::DOUBLE AS revenue, spent::DOUBLE AS cogs,
       kept::DOUBLE AS gross_profit
FROM lines
"""

REVENUE_BY_MONTH = f"WITH {_MONTHLY_CTES} SELECT month AS sales_month, earned::DOUBLE AS revenue FROM sold"

REVENUE_BY_REGION = f"WITH {_SALES_LINES_CTE} SELECT region, sum(earned)::DOUBLE AS revenue FROM lines GROUP BY ALL"

REVENUE_BY_CHANNEL = f"WITH {_SALES_LINES_CTE} SELECT channel, sum(earned)::DOUBLE AS revenue FROM lines GROUP BY ALL"

REVENUE_BREAKDOWN = f"""
WITH {_SALES_LINES_CTE},
members AS (
    SELECT unnest(['month', 'region', 'channel']) AS dimension, unnest([month::VARCHAR, region, channel]) AS member,
           earned, kept
    FROM lines)
SELECT dimension, member, sum(earned)::DOUBLE AS revenue, sum(kept)::DOUBLE AS gross_profit,
       {_GROSS_MARGIN_SQL} AS gross_margin_pct,
       row_number() OVER (PARTITION BY dimension ORDER BY sum(earned) DESC NULLS LAST, member NULLS LAST)
           AS revenue_rank
FROM members GROUP BY dimension, member
"""

PRODUCT_PERFORMANCE = f"""
WITH {_SALES_LINES_CTE}
SELECT product, sum(earned)::DOUBLE AS revenue, sum(spent)::DOUBLE AS cogs, sum(kept)::DOUBLE AS gross_profit,
       {_GROSS_MARGIN_SQL} AS gross_margin_pct
FROM lines GROUP BY product
"""

REVENUE_MOM = f"""
WITH {_MONTHLY_CTES}, compared AS (SELECT *, lag(earned) OVER (ORDER BY month) AS earlier FROM sold)
SELECT month AS sales_month, earned::DOUBLE AS revenue, earlier::DOUBLE AS prior_month_revenue,
       (earned - earlier)::DOUBLE AS revenue_change,
       {rounded_division_sql("100 * (earned - earlier)", "100 * earlier", 4)} AS revenue_change_pct
FROM compared
"""

MONTHLY_CASH_FLOW = f"""
WITH {_MONTHLY_CTES}
SELECT month, earned::DOUBLE AS revenue_booked, cash_in::DOUBLE AS cash_received,
       cash_out::DOUBLE AS operating_expenses, (cash_in - cash_out)::DOUBLE AS operating_cash_flow,
       (earned - cash_in)::DOUBLE AS sales_booked_minus_cash_received,
       (sum(cash_in - cash_out) OVER (ORDER BY month))::DOUBLE AS cumulative_operating_cash_flow
FROM months
"""

MANAGEMENT_SUMMARY = f"""
WITH {_MONTHLY_CTES},
first_months AS (SELECT order_id, min(month) AS month FROM lines GROUP BY order_id),
collected AS (
    SELECT month, sum(cash_received) AS collected FROM first_months JOIN cash_receipts USING (order_id) GROUP BY month)
SELECT month, earned::DOUBLE AS revenue, spent::DOUBLE AS cogs, kept::DOUBLE AS gross_profit,
       margin AS gross_margin_pct, cash_in::DOUBLE AS cash_received, cash_out::DOUBLE AS operating_expenses,
       (cash_in - cash_out)::DOUBLE AS operating_cash_flow,
       (coalesce(earned, 0) - coalesce(collected, 0))::DOUBLE AS sales_not_collected,
       (sum(cash_in - cash_out) OVER (ORDER BY month))::DOUBLE AS cumulative_operating_cash_flow
FROM months LEFT JOIN collected USING (month)
"""

EXPENSE_CATEGORY_SHARE = """
WITH totals AS (
    SELECT date_trunc('month', expense_date)::DATE AS month, expense_category, count(*) AS expense_count,
           coalesce(sum(amount), 0) AS total
    FROM operating_expenses WHERE expense_date IS NOT NULL GROUP BY ALL)
SELECT month, expense_category, expense_count, total::DOUBLE AS amount,
       100 * total / nullif(sum(total) OVER (PARTITION BY month), 0) AS share_pct,
       row_number() OVER (PARTITION BY month ORDER BY total DESC, expense_category NULLS LAST) AS category_rank
FROM totals
"""

CASH_FLOW_SCENARIOS = """
WITH entries AS (
    SELECT unnest(['base', 'slow_collections', 'higher_expenses', 'both']) AS scenario,
           receipt_date + unnest([0, 30, 0, 30]) AS day, cash_received AS cash_in, 0 AS cash_out
    FROM cash_receipts WHERE receipt_date IS NOT NULL AND cash_received IS NOT NULL
    UNION ALL
    SELECT unnest(['base', 'slow_collections', 'higher_expenses', 'both']), expense_date, 0,
           amount * unnest([1.0, 1.0, 1.1, 1.1])
    FROM operating_expenses WHERE expense_date IS NOT NULL AND amount IS NOT NULL),
months AS (
    SELECT scenario, date_trunc('month', day)::DATE AS month, sum(cash_in) AS cash_in, sum(cash_out) AS cash_out
    FROM entries GROUP BY ALL)
SELECT scenario, month, cash_in::DOUBLE AS cash_received, cash_out::DOUBLE AS operating_expenses,
       (cash_in - cash_out)::DOUBLE AS operating_cash_flow,
       (sum(cash_in - cash_out) OVER (PARTITION BY scenario ORDER BY month))::DOUBLE AS cumulative_operating_cash_flow,
       cash_in < cash_out AS under_pressure
FROM months
"""

RECEIVABLES_AGING = f"""
WITH {_SALES_LINES_CTE},
owed AS (
    SELECT order_id, order_date, sum(earned) AS value, (DATE '2024-12-31' - order_date)::INTEGER AS age,
           (SELECT coalesce(sum(cash_received), 0) FROM cash_receipts WHERE cash_receipts.order_id = lines.order_id)
               AS paid
    FROM lines GROUP BY order_id, order_date, payment_terms_days)
SELECT order_id, order_date, value::DOUBLE AS original_order_value, paid::DOUBLE AS total_collected,
       (value - paid)::DOUBLE AS remaining_balance, DATE '2024-12-31' AS as_of_date, age AS days_outstanding,
       CASE ceil(age / 30) WHEN 1 THEN '1-30' WHEN 2 THEN '31-60' ELSE '61+' END || ' Days Past Due' AS aging_bucket
FROM owed WHERE value > paid
"""

RECEIVABLES_PAST_DUE = f"""
WITH {_SALES_LINES_CTE},
owed AS (
    SELECT order_id, min(order_date) AS first_date, coalesce(sum(earned), 0) AS value,
           DATE '2024-12-31' - min(order_date) - coalesce(max(payment_terms_days), 0) AS overdue,
           (SELECT coalesce(sum(cash_received), 0) FROM cash_receipts
            WHERE cash_receipts.order_id = lines.order_id AND receipt_date <= DATE '2024-12-31') AS paid
    FROM lines WHERE order_date <= DATE '2024-12-31' GROUP BY order_id)
SELECT order_id, first_date AS order_date, value::DOUBLE AS original_order_value, paid::DOUBLE AS total_collected,
       (value - paid)::DOUBLE AS remaining_balance, DATE '2024-12-31' AS as_of_date, overdue AS days_outstanding,
       IF(overdue <= 0, 'Current',
          CASE ceil(overdue / 30) WHEN 1 THEN '1-30' WHEN 2 THEN '31-60' ELSE '61+' END || ' Days Past Due')
           AS aging_bucket
FROM owed WHERE value > paid
"""

CUSTOMER_AGING = f"""
WITH open_orders AS (
    SELECT remaining_balance::DECIMAL(30,2) AS balance, days_outstanding AS overdue,
           (SELECT max(customer_id) FROM order_customers WHERE order_id = due.order_id) AS customer_id
    FROM ({RECEIVABLES_PAST_DUE}) due),
accounts AS (
    SELECT customer_id, max(customer_name) AS customer_name, max(credit_limit) AS allowed
    FROM customer_accounts GROUP BY customer_id)
SELECT customer_id, customer_name, allowed::DOUBLE AS credit_limit, count(*) AS open_orders,
       sum(balance)::DOUBLE AS open_balance, sum(IF(overdue <= 0, balance, 0))::DOUBLE AS current_balance,
       sum(IF(overdue BETWEEN 1 AND 30, balance, 0))::DOUBLE AS past_due_1_30,
       sum(IF(overdue BETWEEN 31 AND 60, balance, 0))::DOUBLE AS past_due_31_60,
       sum(IF(overdue > 60, balance, 0))::DOUBLE AS past_due_61_plus, sum(balance) > allowed AS over_limit,
       row_number() OVER (ORDER BY sum(IF(overdue > 0, balance, 0)) DESC, customer_id NULLS LAST) AS collection_rank
FROM open_orders LEFT JOIN accounts USING (customer_id) GROUP BY customer_id, customer_name, allowed
"""

BUDGET_VARIANCE = """
WITH planned AS (
    SELECT date_trunc('month', budget_month)::DATE AS month, expense_category AS category, sum(budget_amount) AS total
    FROM expense_budgets WHERE budget_month IS NOT NULL GROUP BY ALL),
spent AS (
    SELECT date_trunc('month', expense_date)::DATE AS month, expense_category AS category, sum(amount) AS total
    FROM operating_expenses WHERE expense_date IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT coalesce(p.month, s.month) AS month, coalesce(p.category, s.category) AS expense_category,
           coalesce(p.total, 0) AS budget, coalesce(s.total, 0) AS actual, actual - budget AS excess,
           p.month IS NULL AS unplanned
    FROM planned p FULL JOIN spent s ON p.month = s.month AND p.category IS NOT DISTINCT FROM s.category)
SELECT month, expense_category, budget::DOUBLE AS budget_amount, actual::DOUBLE AS actual_amount,
       excess::DOUBLE AS variance_amount, (100 * excess)::DOUBLE / nullif(budget, 0)::DOUBLE AS variance_pct,
       (sum(excess) OVER (PARTITION BY expense_category, year(month) ORDER BY month))::DOUBLE AS ytd_variance_amount,
       IF(unplanned, 'unbudgeted', ['under', 'on_budget', 'over'][sign(excess) + 2]) AS status
FROM compared
"""

_ORDER_CTES = f"""
{_SALES_LINES_CTE},
whole_orders AS (
    SELECT order_id, min(order_date) AS order_date, coalesce(max(payment_terms_days), 0) AS terms,
           coalesce(sum(earned), 0) AS value
    FROM lines GROUP BY order_id)
"""

RECEIVABLES_MONTH_END = f"""
WITH {_ORDER_CTES},
month_ends AS (
    SELECT *, last_day(unnest(generate_series(
               date_trunc('month', order_date), (SELECT max(order_date) FROM whole_orders), INTERVAL 1 MONTH)))
           AS as_of_date
    FROM whole_orders WHERE order_date IS NOT NULL),
balances AS (
    SELECT as_of_date, as_of_date - (order_date + terms) AS overdue,
           value - (SELECT coalesce(sum(cash_received), 0) FROM cash_receipts
                    WHERE cash_receipts.order_id = month_ends.order_id AND receipt_date <= as_of_date) AS balance
    FROM month_ends)
SELECT as_of_date,
       CASE WHEN overdue <= 0 THEN 'Current' WHEN overdue <= 30 THEN '1-30' WHEN overdue <= 60 THEN '31-60'
            ELSE '61+' END AS aging_bucket,
       count(*) AS open_orders, sum(balance)::DOUBLE AS open_balance
FROM balances WHERE balance > 0 GROUP BY ALL
"""

ORDER_RECEIPT_RECONCILIATION = f"""
WITH {_ORDER_CTES},
payments AS (
    SELECT order_id, sum(cash_received) AS cash, count(*) AS receipts, max(receipt_date) AS last_paid
    FROM cash_receipts GROUP BY order_id)
SELECT order_id, coalesce(value, 0)::DOUBLE AS order_value, coalesce(cash, 0)::DOUBLE AS total_collected,
       (coalesce(value, 0) - coalesce(cash, 0))::DOUBLE AS balance, coalesce(receipts, 0) AS receipt_count,
       CASE WHEN value IS NULL THEN 'no_order' WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'overpaid'
            WHEN total_collected = 0 THEN 'unpaid' ELSE 'partial' END AS status,
       (last_paid - order_date)::INTEGER AS days_to_last_receipt
FROM whole_orders FULL JOIN payments USING (order_id)
"""

STRONG_REGION_MONTHS = f"""
WITH {_SALES_LINES_CTE},
totals AS (
    SELECT region, month, sum(earned) AS earned FROM lines
    WHERE month IS NOT NULL AND region IS NOT NULL AND earned IS NOT NULL GROUP BY ALL),
regions AS (SELECT region, sum(earned) AS total, count(*) AS months FROM totals GROUP BY region)
SELECT region, month, earned::DOUBLE AS revenue, total / months AS region_mean
FROM totals JOIN regions USING (region) WHERE 10 * earned * months >= 11 * total
"""

COST_TO_SERVE = """
WITH spent AS (
    SELECT date_trunc('month', expense_date) AS month, region,
           coalesce(sum(amount) FILTER (expense_category = 'Haulage'), 0) AS freight,
           coalesce(sum(amount) FILTER (expense_category = 'Wages'), 0) AS labor
    FROM operating_expenses GROUP BY ALL
), lines AS (
    SELECT *, date_trunc('month', order_date) AS month, abs(units::BIGINT) AS moved,
           (SELECT max(customer_id) FROM order_customers WHERE order_id = s.order_id)::VARCHAR AS customer
    FROM sales_orders s
), shares AS (
    SELECT *, freight::DOUBLE * moved / nullif(sum(moved) OVER pool, 0) AS freight_share,
           labor::DOUBLE / count(*) OVER pool AS labor_share
    FROM lines LEFT JOIN spent USING (month, region)
    WINDOW pool AS (PARTITION BY month, region)
), totals AS (
    SELECT dimension, coalesce(member, '<NA>') AS member, count(*) AS order_lines,
           coalesce(sum(units * unit_price), 0)::DOUBLE AS revenue,
           coalesce(sum(units * unit_price - units * unit_cost), 0)::DOUBLE AS gross_profit,
           coalesce(fsum(freight_share), 0) AS freight_cost, coalesce(fsum(labor_share), 0) AS labor_cost
    FROM (SELECT *, unnest(['customer', 'product', 'region', 'channel']) AS dimension,
                 unnest([customer, product, region, channel]) AS member
          FROM shares)
    GROUP BY ALL
    UNION ALL
    SELECT 'unallocated', '<NA>', 0, 0, 0, coalesce(sum(freight) FILTER (coalesce(moved, 0) = 0), 0),
           coalesce(sum(labor) FILTER (takers IS NULL), 0)
    FROM spent LEFT JOIN (SELECT month, region, sum(moved) AS moved, count(*) AS takers FROM lines GROUP BY ALL)
    USING (month, region)
)
SELECT *, gross_profit - freight_cost - labor_cost AS contribution,
       IF(revenue > 0, 100 * (freight_cost + labor_cost) / revenue, NULL) AS service_cost_pct
FROM totals
"""
