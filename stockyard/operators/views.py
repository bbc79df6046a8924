"""Reporting views over the fact: sales enriched for dashboards, and the
delivery rows that stand behind the sales.

The fact carries no category, shipping days or late flag, so reports that
need them go through these views rather than through the fact's grain.
Delivery metrics in particular must come from ``delivery_view``: taken from
the fact, an order would be weighted by its number of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_VIEW_COLUMNS = (
    "fact_id",
    "order_id",
    "order_customer_id",
    "customer_segment",
    "order_product_id",
    "product_name",
    "shipping_date",
    "shipping_mode",
    "total_order_quantity",
    "total_sales",
    "order_size_category",
    "category_id",
    "category_name",
    "ship_year",
    "ship_quarter",
    "ship_month",
    "net_sales",
    "net_profit",
)

# The columns a fact row and a delivery row share.
DELIVERY_MATCH = (("order_id", "delivery_id"), ("shipping_date", "shipping_date"),
                  ("delivery_status", "delivery_status"), ("shipping_mode", "shipping_mode"))


def product_category(products: DataFrame) -> DataFrame:
    """One category per product: the row with the lowest id, then name, NULLs last.

    An aggregate (``min_by``) rather than a window, so a product with many
    rows is combined map-side instead of being gathered into one task.
    """
    order_key = F.struct(
        F.col("category_id").isNull(), F.col("category_id"),
        F.col("category_name").isNull(), F.col("category_name"),
    )
    picked = products.groupBy("product_id").agg(
        F.min_by(F.struct("category_id", "category_name"), order_key).alias("_c")
    )
    return picked.select(
        "product_id",
        F.col("_c.category_id").alias("category_id"),
        F.col("_c.category_name").alias("category_name"),
    )


def sales_view(fact: DataFrame, products: DataFrame, keep: tuple[str, ...] = SALES_VIEW_COLUMNS) -> DataFrame:
    """Fact rows with category, ship year/quarter/month, net sales and net profit.

    A left join to one category row per product: no row is added or lost.
    ``fact`` may lack ``fact_id``, in which case the view lacks it too.
    """
    cats = product_category(products)
    j = fact.join(cats, fact["order_product_id"] == cats["product_id"], "left").drop("product_id")
    net_sales = (F.col("total_sales") - F.col("total_discount_amount")).cast("decimal(38,6)")
    out = j.select(
        "*",
        F.year("shipping_date").alias("ship_year"),
        F.quarter("shipping_date").alias("ship_quarter"),
        F.trunc("shipping_date", "month").alias("ship_month"),
        net_sales.alias("net_sales"),
        (net_sales.cast("double") * F.col("avg_profit_ratio")).alias("net_profit"),
    )
    have = set(out.columns)
    return out.select(*[c for c in keep if c in have])


def match_deliveries(fact: DataFrame, deliveries: DataFrame, how: str) -> DataFrame:
    """Join deliveries to fact rows on id, date, status and mode, NULLs equal.

    The fact side's match columns are renamed ``_f_<name>`` first, so the
    condition stays unambiguous when both sides come from the same plan.
    """
    renamed = fact.select(
        *[F.col(fc).alias("_f_" + fc) for fc, _ in DELIVERY_MATCH],
        *[F.col(c) for c in fact.columns if c not in {fc for fc, _ in DELIVERY_MATCH}],
    )
    cond = None
    for fc, dc in DELIVERY_MATCH:
        term = F.col(dc).eqNullSafe(F.col("_f_" + fc))
        cond = term if cond is None else cond & term
    return deliveries.join(renamed, cond, how)


def delivery_view(deliveries: DataFrame, fact: DataFrame) -> DataFrame:
    """Delivery rows with at least one sale behind them, each once."""
    keys = fact.select(*[fc for fc, _ in DELIVERY_MATCH]).distinct()
    return match_deliveries(keys, deliveries, "left_semi")
