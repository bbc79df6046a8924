"""How complete each month's sales were at earlier month ends, while rows kept arriving."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import cleaning as C
from stockyard.operators.dimensions import customer_select, delivery_select, order_select, product_select
from stockyard.operators.facts import line_amount
from stockyard.sources.tables import RawZone


def _with_arrival(rows: DataFrame) -> DataFrame:
    """Distinct cleaned rows with ``arrived``, the month in which the first copy landed."""
    month = F.trunc(C.utc_date("landed_at"), "month")
    return rows.groupBy(*[c for c in rows.columns if c != "landed_at"]).agg(F.min(month).alias("arrived"))


def arrival_months(zone: RawZone) -> list[date]:
    """The months in which a row of any raw table landed; as many as the calendar has at most."""
    tables = (zone.orders, zone.customers, zone.products, zone.deliveries)
    months = [t.select(F.trunc(C.utc_date("landed_at"), "month").alias("m")).distinct() for t in tables]
    found = months[0].union(months[1]).union(months[2]).union(months[3]).where("m IS NOT NULL").distinct()
    return sorted(r.m for r in found.collect())


def sales_completeness(zone: RawZone) -> DataFrame:
    """Orders and gross sales of each ship month as they were known at each month end.

    A joined sale is known from the month in which the last of its four rows
    arrived, so one join serves all month ends: sales are summed by the month
    they became known, an order counts from its first sale in the ship month,
    and both are added up over the calendar. Rows without an arrival time count
    from the start.
    """
    keep = ("landed_at",)
    orders = _with_arrival(order_select(zone.orders, keep)).groupBy(
        "order_id", "order_customer_id", "order_product_id", F.col("arrived").alias("o")
    ).agg(F.sum(line_amount(F.col("product_price"), F.col("order_quantity"))).alias("sales"))
    deliveries = _with_arrival(delivery_select(zone.deliveries, keep=keep)).groupBy(
        F.col("delivery_id").alias("order_id"), F.trunc("shipping_date", "month").alias("ship_month"), F.col("arrived").alias("d")
    ).agg(F.count("*").alias("dn"))
    customers = _with_arrival(customer_select(zone.customers, keep)).groupBy(
        F.col("customer_id").alias("order_customer_id"), F.col("arrived").alias("c")
    ).agg(F.count("*").alias("cn"))
    products = _with_arrival(product_select(zone.products, keep)).groupBy(
        F.col("product_id").alias("order_product_id"), F.col("arrived").alias("p")
    ).agg(F.count("*").alias("pn"))
    joined = orders.join(deliveries, "order_id").join(customers, "order_customer_id").join(products, "order_product_id")
    known = F.coalesce(F.greatest("o", "d", "c", "p"), F.lit("0001-01-01").cast("date")).alias("known")
    per_order = joined.groupBy("ship_month", "order_id", known).agg(
        F.sum(F.col("sales") * F.col("dn") * F.col("cn") * F.col("pn")).cast("decimal(38,2)").alias("sales")
    )
    first = F.min("known").over(Window.partitionBy("ship_month", "order_id"))
    added = per_order.withColumn("new", (F.col("known") == first).cast("long")).groupBy("ship_month", "known").agg(
        F.sum("new").alias("new"), F.sum("sales").alias("sales")
    )
    month_ends = F.array(*map(F.lit, arrival_months(zone))).cast("array<date>")
    at = added.withColumn("as_of_month", F.explode(F.filter(month_ends, lambda m: m >= F.col("known"))))
    totals = at.groupBy("ship_month", "as_of_month").agg(
        F.sum("new").alias("orders"), F.sum("sales").cast("decimal(38,2)").alias("gross_sales")
    )
    final = F.max_by("gross_sales", "as_of_month").over(Window.partitionBy("ship_month")).cast("double")
    return totals.withColumn("final_share", F.try_divide(F.col("gross_sales").cast("double"), final))
