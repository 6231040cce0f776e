"""DuckDB reference queries for the joins between source tables. Tests compare job output against them."""

from itertools import combinations

from tallyworks.sources.schemas import SCHEMAS, TEXT

ORDER_RECEIPT_VIEW = """
SELECT receipt_id, receipts.order_id, receipt_date, cash_received::DOUBLE AS cash_received,
       sales.order_id AS order_id_sales_orders, order_date, region, channel, product, units,
       unit_price::DOUBLE AS unit_price, unit_cost::DOUBLE AS unit_cost, payment_terms_days
FROM cash_receipts AS receipts JOIN sales_orders AS sales ON receipts.order_id = sales.order_id
"""

JOIN_KEY_EVIDENCE = " UNION ALL ".join(
    f"""
    SELECT *, shared_values / nullif(source_distinct, 0) AS source_containment,
           shared_values / nullif(target_distinct, 0) AS target_containment
    FROM (SELECT '{source}' AS source_table, '{target}' AS target_table, '{field.name}' AS column_name,
                 (SELECT count(DISTINCT {field.name}) FROM {source}) AS source_distinct,
                 (SELECT count(DISTINCT {field.name}) FROM {target}) AS target_distinct,
                 (SELECT count(DISTINCT {field.name}) FROM {source}
                  WHERE {field.name} IN (SELECT {field.name} FROM {target})) AS shared_values,
                 (SELECT count({field.name}) = count(DISTINCT {field.name}) FROM {source}) AS source_unique,
                 (SELECT count({field.name}) = count(DISTINCT {field.name}) FROM {target}) AS target_unique)"""
    for source, target in combinations(sorted(SCHEMAS), 2)
    for field in SCHEMAS[source]
    if field.dataType == TEXT and field in SCHEMAS[target].fields
)
