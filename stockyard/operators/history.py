"""Customer history: every version of a customer's record with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.dimensions import customer_select, delivery_select, order_select
from stockyard.schemas import CUSTOMER_DIM_COLUMNS


def sales_as_of_ship_date(raw_orders: DataFrame, raw_customers: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Every distinct order line once, with the customer's record that was valid when it shipped.

    The ship date is that of the order's latest delivery record. A sale shipped before the customer's
    first record takes the first, one without a ship date the newest; a sale of an unknown
    customer has none. A customer's periods of validity neither overlap nor leave a gap, so the join, on
    the customer with the dates as a condition, gives every sale one row.
    """
    sales = order_select(raw_orders.withColumn("_id", F.col("order_id")), keep=("_id",)).withColumn("order_id", F.col("_id")).drop("_id").distinct()
    shipped = latest_deliveries(raw_deliveries).select("order_id", "shipping_date")
    first = F.lag("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from")).isNull()
    versions = customer_history(raw_customers).withColumn("_first", first).drop("customer_fname", "customer_lname")
    moment = F.to_timestamp_ltz(F.concat(F.col("shipping_date").cast("string"), F.lit("T00:00:00Z")))
    valid = F.when(F.col("_moment").isNull(), F.col("is_current")).otherwise(
        (F.col("_first") | (F.col("valid_from") <= F.col("_moment"))) & (F.col("is_current") | (F.col("valid_to") > F.col("_moment")))
    )
    dated = sales.join(shipped, "order_id", "left").withColumn("_moment", moment)
    customer = ["customer_segment", "customer_category", "customer_city", "customer_state", "customer_county", "customer_zipcode", "valid_from"]
    return dated.join(versions, (F.col("order_customer_id") == F.col("customer_id")) & valid, "left").select(*sales.columns, "shipping_date", *customer)


def latest_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """The cleaned delivery record of each order that landed last; of several, the one with the largest raw values."""
    values = ("shipping_days", "delivery_status", "shipping_date", "shipping_mode", "late_delivery_risk")
    rows = raw_deliveries.withColumn("_rank", F.struct("landed_at", *values)).groupBy("order_id").agg(F.max("_rank").alias("_last"))
    return delivery_select(rows.select("order_id", "_last.*"), keep_missing_dates=True, keep=("order_id", "landed_at"))


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """One row per version: its cleaned values, ``valid_from``, ``valid_to`` (NULL for the newest) and ``is_current``.

    Records apply in order of arrival. Of differing records of a customer
    with the same arrival the smallest counts, NULLs first. Successive
    records with equal values are one version; a return to earlier values
    opens a new one. Rows are first reduced to one per customer and arrival
    (map-side), so the windows sort at most one row per landed drop for any
    customer.
    """
    values = [c for c in CUSTOMER_DIM_COLUMNS if c != "customer_id"]
    counted = customer_select(raw_customers, keep=("landed_at",)).groupBy("customer_id", "landed_at").agg(
        F.min(F.struct(*values)).alias("_v")
    )
    in_order = Window.partitionBy("customer_id").orderBy("landed_at")
    before = F.lag("_v").over(in_order)
    versions = counted.withColumn("_same", before.isNotNull() & before.eqNullSafe(F.col("_v"))).where("NOT _same")
    valid_to = F.lead("landed_at").over(in_order)
    return versions.select(
        "customer_id", "_v.*", F.col("landed_at").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
