"""Declared schemas and keys of the inventory and finance source tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
AMOUNT = DecimalType(18, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INVENTORY_SCHEMAS = {
    "product_master": _schema(
        sku=TEXT,
        product_name=TEXT,
        category=TEXT,
        supplier=TEXT,
        unit_cost=AMOUNT,
        lead_time_days=INT,
        reorder_point=INT,
        safety_stock=INT,
        annual_demand_estimate=INT,
        active_flag=TEXT,
    ),
    "inventory_snapshot": _schema(
        snapshot_date=DATE,
        sku=TEXT,
        location=TEXT,
        zone=TEXT,
        system_qty=INT,
        physical_qty=INT,
        unit_cost=AMOUNT,
    ),
    "stock_transactions": _schema(
        transaction_id=TEXT,
        transaction_date=DATE,
        sku=TEXT,
        location=TEXT,
        zone=TEXT,
        transaction_type=TEXT,
        quantity=INT,
        shift=TEXT,
        reference_id=TEXT,
    ),
    "demand_orders": _schema(
        order_id=TEXT,
        order_date=DATE,
        sku=TEXT,
        ordered_qty=INT,
        shipped_qty=INT,
        promised_date=DATE,
        ship_date=DATE,
        customer_segment=TEXT,
    ),
    "cycle_counts": _schema(
        count_id=TEXT,
        count_date=DATE,
        sku=TEXT,
        location=TEXT,
        zone=TEXT,
        scheduled_flag=TEXT,
        completed_flag=TEXT,
        recount_flag=TEXT,
        variance_qty=INT,
        counter_team=TEXT,
    ),
}

FINANCE_SCHEMAS = {
    "sales_orders": _schema(
        order_id=TEXT,
        order_date=DATE,
        region=TEXT,
        channel=TEXT,
        product=TEXT,
        units=INT,
        unit_price=AMOUNT,
        unit_cost=AMOUNT,
        payment_terms_days=INT,
    ),
    "cash_receipts": _schema(
        receipt_id=TEXT, order_id=TEXT, receipt_date=DATE, cash_received=AMOUNT
    ),
    "operating_expenses": _schema(
        expense_id=TEXT,
        expense_date=DATE,
        expense_category=TEXT,
        region=TEXT,
        amount=AMOUNT,
    ),
}

SCHEMAS = INVENTORY_SCHEMAS | FINANCE_SCHEMAS

# Alternative file names accepted for two of the CSV feeds.
SHORT_FEED_NAMES = {"stock_transactions": "transactions", "demand_orders": "orders"}

# Columns added at load time. A source may include them, but they are always recomputed where needed.
DERIVED_COLUMNS = {"sales_orders": ("revenue", "cogs", "gross_profit")}

# Expected primary keys. The sources are raw exports, so uniqueness is not enforced.
INVENTORY_KEYS = {
    "product_master": ("sku",),
    "inventory_snapshot": ("snapshot_date", "sku", "location"),
    "stock_transactions": ("transaction_id",),
    "demand_orders": ("order_id",),
    "cycle_counts": ("count_id",),
}

# The date column of each inventory fact table. These tables reference the product master by sku.
INVENTORY_FACT_DATES = {
    "inventory_snapshot": "snapshot_date",
    "stock_transactions": "transaction_date",
    "demand_orders": "order_date",
    "cycle_counts": "count_date",
}

MOVEMENT_TYPES = (
    "RECEIPT",
    "PICK",
    "ADJUSTMENT",
    "TRANSFER_IN",
    "TRANSFER_OUT",
    "RETURN",
)
