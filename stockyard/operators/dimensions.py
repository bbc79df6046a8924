"""Raw tables to the four dimensions.

Each build is one projection followed by a whole-row ``distinct``, which
compares NULLs as equal. Rows are dealt out by their id first. Copies share an
id, so the distinct moves nothing, nor does what later groups by the id or joins on it.
Landing columns (``source_file``, ``landed_at``) are not projected, so a
row re-sent in a later file collapses with its first copy.

Deduplication is always over the whole cleaned row, never by key: rows of
one key that differ elsewhere (a customer with two cities) are kept, and
the fact build counts them as the star join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import cleaning as C


def order_dim(raw_orders: DataFrame) -> DataFrame:
    """Order lines with padded ids and defaults for missing measures."""
    return order_select(raw_orders).repartition("order_id").distinct()


def order_select(raw_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned order lines before deduplication, plus the raw columns named in ``keep``."""
    return raw_orders.select(
        C.pad_id("order_id").alias("order_id"),
        F.col("order_customer_id"),
        F.col("order_product_id"),
        C.with_default("order_quantity", 0, "int").alias("order_quantity"),
        C.with_default("discount_percentage", 0, "decimal(5,2)").alias("discount_percentage"),
        C.with_default("discount_rate", 0, "decimal(5,4)").alias("discount_rate"),
        C.with_default("profit_ratio", 0, "decimal(5,4)").alias("profit_ratio"),
        C.with_default("payment_type", "Unknown", "string").alias("payment_type"),
        C.with_default("order_status", "Pending", "string").alias("order_status"),
        F.col("product_price"),
        *[F.col(c) for c in keep],
    )


def customer_select(raw_customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned customer rows before deduplication, plus the raw columns named in ``keep``."""
    return raw_customers.select(
        F.col("customer_id"),
        C.sentence_case("customer_fname").alias("customer_fname"),
        C.sentence_case("customer_lname").alias("customer_lname"),
        C.with_default("customer_segment", "Unknown", "string").alias("customer_segment"),
        F.col("customer_city"),
        F.col("customer_state"),
        F.col("customer_county"),
        F.col("customer_zipcode"),
        C.customer_category("customer_segment").alias("customer_category"),
        *[F.col(c) for c in keep],
    )


def customer_dim(raw_customers: DataFrame) -> DataFrame:
    """Customers with sentence-cased names, a defaulted segment and a value category."""
    return customer_select(raw_customers).repartition("customer_id").distinct()


def product_dim(raw_products: DataFrame) -> DataFrame:
    """Products with sentence-cased names and a priority flag."""
    return product_select(raw_products).repartition("product_id").distinct()


def product_select(raw_products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned product rows before deduplication, plus the raw columns named in ``keep``."""
    return raw_products.select(
        F.col("product_id"),
        C.sentence_case("product_name").alias("product_name"),
        F.col("department_id"),
        F.col("department_name"),
        F.col("category_id"),
        F.col("category_name"),
        C.product_priority("department_name").alias("product_priority"),
        *[F.col(c) for c in keep],
    )


def delivery_select(raw_deliveries: DataFrame, keep_missing_dates: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned delivery rows before deduplication, plus the raw columns named in ``keep``.

    Rows whose raw date text is NULL are dropped unless ``keep_missing_dates``;
    the filter tests the raw text, so empty or unparseable dates are kept and
    become NULL dates.
    """
    rows = raw_deliveries if keep_missing_dates else raw_deliveries.where(F.col("shipping_date").isNotNull())
    return rows.select(
        C.pad_id("order_id").alias("delivery_id"),
        F.col("shipping_days"),
        F.col("delivery_status"),
        F.col("late_delivery_risk").try_cast("int").alias("late_delivery_risk"),
        C.parse_ship_date("shipping_date").alias("shipping_date"),
        C.shipping_mode("shipping_mode").alias("shipping_mode"),
        C.is_late("late_delivery_risk").alias("is_late_delivery"),
        C.delivery_category("shipping_days").alias("delivery_category"),
        *[F.col(c) for c in keep],
    )


def delivery_dim(raw_deliveries: DataFrame) -> DataFrame:
    """Deliveries with padded ids, parsed dates, normalised modes, late flag and speed band."""
    return delivery_select(raw_deliveries).repartition("delivery_id").distinct()


DIMENSION_BUILDS = {
    "order_dim": ("raw_orders", order_dim),
    "customer_dim": ("raw_customers", customer_dim),
    "delivery_dim": ("raw_deliveries", delivery_dim),
    "product_dim": ("raw_products", product_dim),
}

#: Cleaned rows of each dimension before deduplication, and the id by which they are dealt out.
DIMENSION_ROWS = {
    "order_dim": (order_select, "order_id"),
    "customer_dim": (customer_select, "customer_id"),
    "delivery_dim": (delivery_select, "delivery_id"),
    "product_dim": (product_select, "product_id"),
}
