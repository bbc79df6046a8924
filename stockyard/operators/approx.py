"""Approximate and sampled reports for interactive dashboards at scale.

* Distinct counts use theta sketches, which hold small sets whole, so small
  counts are never off and large ones have a relative error of about 1%.
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``)
  with accuracy 10,000, i.e. a rank error of at most n/10,000; the returned
  values are always values present in the data.
* Heavy hitters come from a single map-side-combined aggregation, which on
  Spark is already one pass and exact, so the reported units carry no error.
* The sample is a Bernoulli sample decided per row by a seeded hash of the
  row's grain, so it needs no shuffle, repeats exactly for a seed whatever
  the partitioning, and differs between seeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import checkpoint_root

# Distinct values a sketch holds, as a power of two: counts up to there are exact, larger ones within about 1%.
SKETCH_SIZE_LOG2 = 14


def approx_distinct_per_group(df: DataFrame, group: str, columns: dict[str, str]) -> DataFrame:
    """Estimated distinct counts of ``columns`` (output name -> column) per ``group``, in one pass."""
    return df.groupBy(group).agg(*[
        F.theta_sketch_estimate(F.theta_sketch_agg(c, SKETCH_SIZE_LOG2)).cast("double").alias(name)
        for name, c in columns.items()
    ])


def approx_distinct_customers(fact: DataFrame) -> DataFrame:
    return approx_distinct_per_group(
        fact, "customer_segment", {"est_customers": "order_customer_id", "est_orders": "order_id"}
    )


def approx_shipping_days_quantiles(delivery_dim: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                                   accuracy: int = 10_000) -> DataFrame:
    rows = delivery_dim.where(F.col("shipping_days").isNotNull())
    per = rows.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("shipping_days", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return per.select(
        "shipping_mode", "deliveries", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )


def approx_top_products(fact: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Products whose units are at least ``report_share`` of all units.

    The threshold sits between the must-report (1%) and must-not-report
    (0.5%) shares. Per-product units are an exact aggregate combined
    map-side and stored, so that the total, a single scalar, comes from them.
    """
    checkpoint_root(fact.sparkSession)
    per = fact.groupBy("order_product_id").agg(F.sum("total_order_quantity").alias("_units")).checkpoint()
    total = per.agg(F.sum("_units")).collect()[0][0] or 0
    return per.where(F.col("_units") >= F.lit(report_share * total)).select(
        "order_product_id", F.col("_units").cast("double").alias("est_units")
    )


def bernoulli_keep(fraction: float, seed: int, keys: Sequence[str]):
    """A per-row coin with P(keep) = ``fraction``, decided by a seeded hash of ``keys``."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < fraction


def sampled_sales_estimate(fact: DataFrame, keys: Sequence[str], fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Units and gross sales per shipping mode, estimated from a ``fraction`` sample of fact rows."""
    sample = fact.where(bernoulli_keep(fraction, seed, keys))
    return sample.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("total_order_quantity"), F.lit(0)).cast("double") / fraction).alias("est_units"),
        (F.coalesce(F.sum("total_sales"), F.lit(0)).cast("double") / fraction).alias("est_gross_sales"),
    )
