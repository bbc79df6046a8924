"""Products bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import checkpoint_root


def product_affinity(fact: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with confidence both ways and lift.

    A basket is an order with its distinct products. Lift compares the
    number of shared baskets with what independent purchases would give,
    over all baskets. The baskets are stored once, then read for the pairs
    and for each product's own count. Only products of one order are paired.
    """
    checkpoint_root(fact.sparkSession)
    items = fact.select("order_id", "order_product_id").distinct().checkpoint()
    baskets = items.select("order_id").distinct().count()
    first = items.select("order_id", F.col("order_product_id").alias("product_a"))
    second = items.select("order_id", F.col("order_product_id").alias("product_b"))
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_both")
    )
    sizes = items.groupBy("order_product_id").agg(F.count("*").alias("_n"))
    for side in ("a", "b"):
        own = sizes.select(F.col("order_product_id").alias(f"product_{side}"), F.col("_n").alias(f"orders_{side}"))
        pairs = pairs.join(own, f"product_{side}")
    both, a, b = (F.col(c).cast("double") for c in ("orders_both", "orders_a", "orders_b"))
    return pairs.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"), (both * baskets / (a * b)).alias("lift"),
    )
