"""Declared schemas of the raw zone and column lists of the warehouse tables.

The raw schemas are what the load jobs expect to receive; CSV sources are
read against them rather than inferred, so ids stay integers and zip codes
stay text.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = ("raw_orders", "raw_customers", "raw_products", "raw_deliveries")

# Columns every landed file carries besides its business columns.
LANDING_COLUMNS = ("source_file", "landed_at")

RAW_ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_customer_id", T.LongType()),
        T.StructField("order_product_id", T.LongType()),
        T.StructField("order_quantity", T.IntegerType()),
        T.StructField("discount_percentage", T.DecimalType(5, 2)),
        T.StructField("discount_rate", T.DecimalType(5, 4)),
        T.StructField("profit_ratio", T.DecimalType(5, 4)),
        T.StructField("payment_type", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("product_price", T.DecimalType(9, 2)),
    ]
)

RAW_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_county", T.StringType()),
        T.StructField("customer_zipcode", T.StringType()),
    ]
)

RAW_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

RAW_DELIVERY = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("shipping_days", T.IntegerType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_delivery_risk", T.LongType()),
        T.StructField("shipping_date", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "raw_orders": RAW_ORDER,
    "raw_customers": RAW_CUSTOMER,
    "raw_products": RAW_PRODUCT,
    "raw_deliveries": RAW_DELIVERY,
}


def with_landing(schema: T.StructType) -> T.StructType:
    """The schema of a landed file: business columns plus file name and arrival."""
    return T.StructType(
        list(schema.fields)
        + [
            T.StructField("source_file", T.StringType()),
            T.StructField("landed_at", T.TimestampType()),
        ]
    )


# Output tables, columns in stored order.
ORDER_DIM_COLUMNS = (
    "order_id",
    "order_customer_id",
    "order_product_id",
    "order_quantity",
    "discount_percentage",
    "discount_rate",
    "profit_ratio",
    "payment_type",
    "order_status",
    "product_price",
)
CUSTOMER_DIM_COLUMNS = (
    "customer_id",
    "customer_fname",
    "customer_lname",
    "customer_segment",
    "customer_city",
    "customer_state",
    "customer_county",
    "customer_zipcode",
    "customer_category",
)
PRODUCT_DIM_COLUMNS = (
    "product_id",
    "product_name",
    "department_id",
    "department_name",
    "category_id",
    "category_name",
    "product_priority",
)
DELIVERY_DIM_COLUMNS = (
    "delivery_id",
    "shipping_days",
    "delivery_status",
    "late_delivery_risk",
    "shipping_date",
    "shipping_mode",
    "is_late_delivery",
    "delivery_category",
)

# The sales fact's grain: one fact row per distinct combination of these.
GRAIN = (
    "order_id",
    "order_customer_id",
    "customer_fname",
    "customer_segment",
    "order_product_id",
    "product_name",
    "shipping_date",
    "delivery_status",
    "shipping_mode",
    "payment_type",
    "order_status",
)

FACT_COLUMNS = (
    "fact_id",
    "order_id",
    "order_customer_id",
    "customer_fname",
    "customer_segment",
    "order_product_id",
    "product_name",
    "shipping_date",
    "delivery_status",
    "shipping_mode",
    "total_order_quantity",
    "total_sales",
    "total_discount_amount",
    "avg_discount_rate",
    "avg_profit_ratio",
    "order_size_category",
    "payment_type",
    "order_status",
)

DIMENSION_TABLES = ("order_dim", "customer_dim", "delivery_dim", "product_dim")
WAREHOUSE_TABLES = DIMENSION_TABLES + ("fact_sales",)
