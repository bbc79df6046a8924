"""Dimensions to the sales fact.

The fact groups order lines joined with their customer, product and
delivery rows by an eleven-column grain. Two observations make the plan
cheap and exact at any scale:

* Every grain column comes from exactly one input: the order key
  (order id, customer id, product id, payment type, order status), the
  customer attributes (first name, segment), the product name, and the
  delivery attributes (date, status, mode). So each input can be reduced to
  one row per its share of the grain *before* the join, with a row count.
* Within one grain group every order line meets the same number ``m`` of
  matching dimension rows (the product of the three counts), so the star
  join's sums are ``m`` times the order lines' sums and its means are the
  order lines' means. After the reduction each joined row is already one
  grain group, so no aggregation follows the joins.

Orders and deliveries come dealt out by order id, so the order side is reduced
and joined to deliveries (the largest join, both sides growing with order
volume) where its rows are, then joined to customers and products. All joins are plain equi-joins; adaptive execution picks
broadcast or sort-merge from measured sizes and splits skewed keys (hot
products, heavy customers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import cleaning as C
from stockyard.schemas import FACT_COLUMNS, GRAIN
from stockyard.session import run_folder

_ORDER_KEY = ("order_id", "order_customer_id", "order_product_id", "payment_type", "order_status")


def line_amount(price: Column, quantity: Column) -> Column:
    """Gross amount of an order line: price times quantity."""
    return price * quantity


def line_discount(price: Column, quantity: Column, percentage: Column) -> Column:
    """Discount of an order line: price times quantity times percentage / 100, unrounded.

    Multiplying by the exact decimal 0.01 keeps six decimal places exactly.
    """
    return price * quantity * percentage * F.lit(0.01).cast("decimal(3,2)")


def order_measures(orders: DataFrame) -> DataFrame:
    """Order dimension reduced to one row per order key, with sums and counts."""
    price, qty = F.col("product_price"), F.col("order_quantity")
    return orders.groupBy(*_ORDER_KEY).agg(
        F.sum(qty).alias("_qty"),
        F.sum(line_amount(price, qty)).alias("_sales"),
        F.sum(line_discount(price, qty, F.col("discount_percentage"))).alias("_discount"),
        F.sum("discount_rate").alias("_rate_sum"),
        F.sum("profit_ratio").alias("_profit_sum"),
        F.count(F.lit(1)).alias("_lines"),
    )


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add first name and segment; orders with no or an unknown customer drop out."""
    c = customers.groupBy("customer_id", "customer_fname", "customer_segment").agg(
        F.count(F.lit(1)).alias("_cn")
    )
    return orders.join(c, orders["order_customer_id"] == c["customer_id"], "inner").drop("customer_id")


def join_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product name; orders with no or an unknown product drop out."""
    p = products.groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("_pn"))
    return orders.join(p, orders["order_product_id"] == p["product_id"], "inner").drop("product_id")


def join_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ship date, status and mode on the padded id; orders without a delivery drop out."""
    d = deliveries.groupBy("delivery_id", "shipping_date", "delivery_status", "shipping_mode").agg(
        F.count(F.lit(1)).alias("_dn")
    )
    return orders.join(d, orders["order_id"] == d["delivery_id"], "inner").drop("delivery_id")


def star_join(orders: DataFrame, customers: DataFrame, products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The four-table inner join at grain level, carrying each side's row count."""
    joined = join_deliveries(order_measures(orders), deliveries)
    joined = join_customers(joined, customers)
    return join_products(joined, products)


def aggregate_sales(orders: DataFrame, customers: DataFrame, products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The sales fact without its surrogate key: one row per grain group."""
    return with_measures(star_join(orders, customers, products, deliveries)).select(*[c for c in FACT_COLUMNS if c != "fact_id"])


def with_measures(j: DataFrame) -> DataFrame:
    """The fact's measures from the sums and row counts of ``star_join``; ``fact_id`` stays if there is one."""
    m = (F.col("_cn") * F.col("_pn") * F.col("_dn")).cast("bigint")
    qty = (F.col("_qty") * m).cast("bigint")
    return j.select(
        *[F.col(c) for c in ("fact_id", *GRAIN) if c in j.columns],
        qty.alias("total_order_quantity"),
        (F.col("_sales") * m).cast("decimal(38,2)").alias("total_sales"),
        (F.col("_discount") * m).cast("decimal(38,6)").alias("total_discount_amount"),
        # divided as decimals, so that a mean of exactly 0.05 is 0.05
        (F.col("_rate_sum") / F.col("_lines")).cast("double").alias("avg_discount_rate"),
        (F.col("_profit_sum") / F.col("_lines")).cast("double").alias("avg_profit_ratio"),
        C.order_size(qty).alias("order_size_category"),
    )


def with_surrogate_key(df: DataFrame, order_by: list[str], name: str = "fact_id") -> DataFrame:
    """Number rows 1..N without gaps in ascending order of ``order_by``, NULLs first.

    A global window would move every row into one task. Instead rows are
    range-partitioned on the sort key and sorted within each partition; the
    position inside a partition comes from ``monotonically_increasing_id``
    and is pinned by storing the rows, so both reads see the same
    numbering. Sorted rows take far less room in Parquet than in a checkpoint,
    and the count reads one column of them. Per-partition counts (one row per partition, a bound known
    in advance) give running offsets, broadcast back to every partition.
    The sort key must identify rows for the numbering to be unique per row.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    path = run_folder(df.sparkSession, "numbered")
    tagged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    tagged.write.parquet(path)
    located = df.sparkSession.read.parquet(path).select(
        "*",
        F.shiftright("_row", 33).alias("_part"),
        F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"),
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = located.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")).drop(
        "_row", "_part", "_pos", "_offset"
    )


def fact_sales(orders: DataFrame, customers: DataFrame, products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The sales fact with a gapless ``fact_id`` in grain order.

    Rows are numbered before their measures are worked out, since sums and counts are smaller to move and store.
    """
    joined = star_join(orders, customers, products, deliveries)
    return with_measures(with_surrogate_key(joined, list(GRAIN))).select(*FACT_COLUMNS)
