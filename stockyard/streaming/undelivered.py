"""Alerts for orders that nobody delivers, from the order and delivery feeds together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.session import join_path
from stockyard.streaming.feeds import earlier_batches, raw_feed, read_batches, run_available, write_batch

_ALERTS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("ordered_at", T.TimestampType()), T.StructField("due_at", T.TimestampType())])
_CLOCK = T.StructType([T.StructField("latest", T.TimestampType())])


def undelivered_order_alerts(spark: SparkSession, orders: str, deliveries: str, table_path: str, checkpoint: str,
                             days: int = 14) -> DataFrame:
    """One alert for each order without a delivery record ``days`` after its first line landed.

    ``orders`` and ``deliveries`` are landing folders that are read together, in order of arrival. An
    order is due when a row of either feed has landed after its time was up. Lines sent
    again and deliveries that come after that change nothing.

    The first order line and the first delivery of each order are kept in the state store. A micro-batch sees
    the orders that it touched; those that still wait are handed on from batch to batch
    in a table of their own, which never holds more than the last ``days`` of orders.
    Each batch writes alerts, waiting orders and its latest arrival into its own
    folders, so a batch that is repeated after a failure replaces what it wrote.
    """
    alerts_path, waiting_path, clock_path = (join_path(table_path, x) for x in ("alerts", "waiting", "clock"))
    ordered = raw_feed(spark, orders, "raw_orders").select("order_id", "landed_at", F.col("landed_at").alias("ordered_at"))
    delivered = raw_feed(spark, deliveries, "raw_deliveries").select("order_id", "landed_at", F.col("landed_at").alias("delivered_at"))
    both = ordered.unionByName(delivered, allowMissingColumns=True).withColumn("_seen", F.current_timestamp())
    first = both.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), F.min("delivered_at").alias("delivered_at"), F.max("landed_at").alias("landed_at"),
        F.min(F.when(F.col("ordered_at").isNotNull(), F.col("_seen"))).alias("known_since"), F.max("_seen").alias("_now"),
    )
    due_at = F.col("ordered_at") + F.expr(f"INTERVAL {days * 24} HOURS")

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = batch.checkpoint()
        before = earlier_batches(spark, clock_path, _CLOCK, batch_id).agg(F.max("latest")).first()[0]
        now = max(filter(None, (before, touched.agg(F.max("landed_at")).first()[0])), default=None)
        write_batch(spark.createDataFrame([(now,)], _CLOCK).coalesce(1), clock_path, batch_id)
        # an order that was known and due before has been decided
        decided = (F.col("known_since") < F.col("_now")) & (due_at < F.lit(before)) if before else F.lit(False)
        missing = F.col("delivered_at").isNull() | (F.col("delivered_at") > due_at)
        changed = touched.where(F.col("ordered_at").isNotNull() & missing & ~decided).select("order_id", "ordered_at", due_at.alias("due_at"))
        waited = read_batches(spark, waiting_path, _ALERTS).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        open_orders = changed.unionByName(waited.join(touched, "order_id", "left_anti")).checkpoint()
        write_batch(open_orders.where(F.col("due_at") < F.lit(now)), alerts_path, batch_id)
        write_batch(open_orders.where(F.col("due_at") >= F.lit(now)), waiting_path, batch_id)

    run_available(first.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return read_batches(spark, alerts_path, _ALERTS).drop("batch_id")
