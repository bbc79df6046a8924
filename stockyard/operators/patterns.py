"""Circumstances in which deliveries run late more often than simpler circumstances explain."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES = ("shipping_mode", "customer_segment", "category_name", "order_size_category", "ship_quarter")


def _part(of: Column, kept: tuple[bool, ...]) -> Column:
    """The pattern ``of`` with only the values ``kept``; the others are null, so left open."""
    return F.struct(*[F.when(F.lit(k), of[v]).alias(v) for v, k in zip(VALUES, kept)])


def late_delivery_patterns(delivery_view: DataFrame, sales_view: DataFrame, errors: float = 3.0) -> DataFrame:
    """Combinations of ``VALUES`` with more late deliveries than each combination with one value less.

    A combination counts the deliveries that have a single sale with all its values, each once. Its late rate must
    exceed that of each simpler one by more than ``errors`` standard errors; the simplest is the
    rate of all deliveries, of which ``lift`` is the multiple. Values that a combination leaves open are null.

    An order's sales are gathered first, so no distinct ids need to be counted, and deliveries with
    the same kinds of sales are counted together. All later steps are on combinations.
    """
    units = delivery_view.groupBy("delivery_id").agg(F.coalesce(F.max("is_late_delivery"), F.lit(False)).alias("late"))
    sales = sales_view.groupBy("order_id").agg(F.sort_array(F.collect_set(F.struct(*VALUES))).alias("sales"))
    alike = units.join(sales, units["delivery_id"] == sales["order_id"]).groupBy("sales").agg(F.count("*").alias("deliveries"), F.count_if("late").alias("late"))
    subsets = list(product((True, False), repeat=len(VALUES)))
    # a sale that lacks a value gives the pattern that leaves it open, which it gives anyway; as text, repeats are found by their hash
    covering = F.array_distinct(F.flatten(F.transform("sales", lambda s: F.array(*[F.to_json(_part(s, kept)) for kept in subsets]))))
    counted = alike.select("deliveries", "late", F.explode(covering).alias("text")).groupBy("text").agg(
        F.sum("deliveries").alias("deliveries"), (F.sum("late") / F.sum("deliveries")).alias("late_rate")
    )
    schema = ", ".join(f"{v} {sales_view.schema[v].dataType.simpleString()}" for v in VALUES)
    counted = counted.select(F.from_json("text", schema).alias("pattern"), "deliveries", "late_rate").checkpoint()

    pattern, everything = F.col("pattern"), (False,) * len(VALUES)
    simpler = [_part(pattern, tuple(v != dropped for v in VALUES)) for dropped in VALUES]
    others = F.array_distinct(F.array(_part(pattern, everything), *simpler))
    fixed = reduce(lambda a, b: a + b, [pattern[v].isNotNull().cast("int") for v in VALUES])
    compared = counted.where(fixed > 0).select("*", fixed.alias("fixed"), F.explode(others).alias("other")).where(~F.col("other").eqNullSafe(pattern))
    rates = counted.select(pattern.alias("_other"), F.col("late_rate").alias("rate"))
    compared = compared.join(rates, F.col("other").eqNullSafe(F.col("_other")))
    overall = F.col("other").eqNullSafe(_part(F.col("other"), everything))
    exceeds = F.col("late_rate") > F.col("rate") + errors * F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("deliveries"))
    found = compared.groupBy("pattern", "deliveries", "late_rate").agg(
        F.bool_and(exceeds | (overall & (F.col("fixed") > 1))).alias("stands_out"), F.max(F.when(overall, F.col("rate"))).alias("all_rate")
    )
    return found.where("stands_out").select("pattern.*", "deliveries", "late_rate", F.try_divide("late_rate", "all_rate").alias("lift"))
