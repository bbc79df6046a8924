"""Data-quality reports over the raw tables and the dimensions.

Every report is a handful of aggregates: per table one pass computes all
column counts at once, and tables are combined with ``unionByName`` of
their (few) result rows. Distinct counts are grouped aggregates, combined
map-side before the shuffle, so a key repeated on a third of all rows
costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import cleaning as C
from stockyard.schemas import LANDING_COLUMNS


def business_columns(df: DataFrame) -> list[str]:
    """Columns of a raw table other than the landing file and arrival time."""
    return [c for c in df.columns if c not in LANDING_COLUMNS]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_report(tables: Mapping[str, DataFrame], mark: float = 0.001) -> DataFrame:
    """NULL count and rate per column of each table, flagged above ``mark``.

    One aggregate per table counts rows and the NULLs of every column; the
    single result row is unpivoted into one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = list(df.columns)
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        long = counts.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                          for i, c in enumerate(cols)])
            ).alias("_c"),
        )
        parts.append(long.select("table_name", "_c.column_name", "rows", "_c.nulls"))
    out = _union(parts)
    rate = F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows"))
    return out.select(
        "table_name", "column_name", "rows", "nulls",
        rate.alias("null_rate"), (rate > mark).alias("over_mark"),
    )


def duplicate_summary(name: str, df: DataFrame, key: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Surplus whole-row copies (over ``compare``) and repeated values of ``key``, in one scan.

    Rows are first grouped by their whole value (with a copy count), which
    is the distinct; the key's columns are among them, so a second grouping
    of those few rows by key gives the rows per key.
    """
    copies = df.groupBy(*compare).agg(F.count(F.lit(1)).alias("_c"))
    per_key = copies.groupBy(*key).agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_d"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_n") - F.sum("_d"), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.count_if(F.col("_n") >= 2).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") >= 2, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_on_repeated_keys"),
    ).select(F.lit(name).alias("table_name"), "rows", "surplus_rows", "repeated_keys", "rows_on_repeated_keys")


DUPLICATE_KEYS = {
    "raw_orders": ("order_id", "order_product_id"),
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_deliveries": ("order_id",),
    "order_dim": ("order_id", "order_product_id"),
    "customer_dim": ("customer_id",),
    "product_dim": ("product_id",),
    "delivery_dim": ("delivery_id",),
}


def duplicate_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = DUPLICATE_KEYS) -> DataFrame:
    return _union([duplicate_summary(n, df, keys[n], business_columns(df)) for n, df in tables.items()])


def cast_report(raw_orders: DataFrame, raw_deliveries: DataFrame, width: int = 10) -> DataFrame:
    """Values that fail conversion: unparseable ship dates and ids too long to pad."""

    def check(df: DataFrame, table: str, column: str, name: str, failing) -> DataFrame:
        bad = df.select(F.col(column).alias("_v")).where(failing(F.col("_v")))
        return bad.agg(
            F.count(F.lit(1)).alias("failing_rows"),
            F.count_distinct("_v").alias("failing_values"),
        ).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(name).alias("check"),
            "failing_rows", "failing_values",
        )

    def unparsed(c):
        return c.isNotNull() & C.parse_ship_date(c).isNull()

    def too_long(c):
        return F.length(c.cast("string")) > width

    return _union([
        check(raw_deliveries, "raw_deliveries", "shipping_date", "shipping_date_unparsed", unparsed),
        check(raw_orders, "raw_orders", "order_id", "order_id_too_long", too_long),
        check(raw_deliveries, "raw_deliveries", "order_id", "order_id_too_long", too_long),
    ])


def join_partners(order_dim: DataFrame, customer_dim: DataFrame, product_dim: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    """Order dimension rows flagged by which join partner they lack.

    Each dimension contributes its distinct keys only, so the left joins
    never multiply order rows.
    """
    cust = customer_dim.select(F.col("customer_id").alias("_cust")).distinct()
    prod = product_dim.select(F.col("product_id").alias("_prod")).distinct()
    deliv = delivery_dim.select(F.col("delivery_id").alias("_deliv")).distinct()
    j = (
        order_dim.join(deliv, order_dim["order_id"] == deliv["_deliv"], "left")
        .join(cust, F.col("order_customer_id") == F.col("_cust"), "left")
        .join(prod, F.col("order_product_id") == F.col("_prod"), "left")
    )
    return j.select(
        *order_dim.columns,
        F.col("_cust").isNull().alias("no_customer"),
        F.col("_prod").isNull().alias("no_product"),
        F.col("_deliv").isNull().alias("no_delivery"),
    )


def orphan_order_lines(order_dim: DataFrame, customer_dim: DataFrame, product_dim: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    flagged = join_partners(order_dim, customer_dim, product_dim, delivery_dim)
    return flagged.where(F.col("no_customer") | F.col("no_product") | F.col("no_delivery")).select(
        "order_id", "order_customer_id", "order_product_id", "order_quantity", "product_price",
        "no_customer", "no_product", "no_delivery",
    )


def key_conflicts(name: str, dim: DataFrame, key: str) -> DataFrame:
    """Per entity and attribute, the number of distinct values (NULL counting) when above one.

    ``dim`` has distinct rows, so only entities with several of them can disagree.
    """
    attrs = [c for c in dim.columns if c != key]
    several = dim.groupBy(F.col(key).alias("_several")).agg(F.count("*").alias("_n")).where("_n > 1")
    long = dim.join(several, F.col(key).eqNullSafe(F.col("_several")), "left_semi").select(
        F.col(key).alias("entity_id"),
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attrs
        ])).alias("_a"),
    ).select("entity_id", "_a.attribute", "_a.value")
    per = long.groupBy("entity_id", "attribute").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("values_seen")
    )
    return per.where(F.col("values_seen") >= 2).select(
        F.lit(name).alias("table_name"), "entity_id", "attribute", F.col("values_seen").cast("bigint")
    )


def dimension_key_conflicts(customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    return key_conflicts("customer_dim", customer_dim, "customer_id").unionByName(
        key_conflicts("product_dim", product_dim, "product_id")
    )


def file_arrival(name: str, raw: DataFrame) -> DataFrame:
    """Rows per landed file, and rows already sent in an earlier-landed file.

    A row is re-sent when the same business values first landed earlier.
    Rows are counted per value and file first (map-side), and the earliest
    arrival of a value is taken over those counts.
    """
    cols = business_columns(raw)
    counts = raw.groupBy(*cols, "source_file", "landed_at").agg(F.count("*").alias("_n"))
    first = F.min("landed_at").over(Window.partitionBy(*cols))
    return counts.withColumn("_first", first).groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("landed_at") > F.col("_first"), F.col("_n")).otherwise(0)).alias("resent_rows"),
    ).select(F.lit(name).alias("table_name"), "source_file", "landed_at", "rows", "resent_rows")


def file_arrival_audit(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([file_arrival(n, df) for n, df in raw_tables.items()])


def late_arrival_report(raw_deliveries: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How many days after the ship date delivery rows land, per UTC landing month."""
    d = raw_deliveries.select(
        C.parse_ship_date("shipping_date").alias("_ship"),
        C.utc_date("landed_at").alias("_landed"),
    )
    lag = F.datediff("_landed", "_ship")
    return d.groupBy(F.trunc("_landed", "month").alias("landing_month")).agg(
        F.count_if(F.col("_ship").isNotNull()).cast("bigint").alias("rows"),
        F.count_if(lag > late_after_days).cast("bigint").alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(F.col("_ship").isNull()).cast("bigint").alias("unparsed_rows"),
    )
