"""Jobs that follow several feeds at once: undelivered orders and active customers."""

import datetime
from stockyard.schemas import RAW_SCHEMAS, with_landing
from stockyard.streaming.undelivered import undelivered_order_alerts

START = datetime.datetime(2021, 1, 1)


def land(spark, table, folder, rows):
    """Rows ``(order_id, days after the start)`` with all other values missing."""
    schema = with_landing(RAW_SCHEMAS[table])
    full = [tuple({"order_id": k, "landed_at": START + datetime.timedelta(days=d), "source_file": "x"}.get(c) for c in schema.names) for k, d in rows]
    spark.createDataFrame(full, schema).write.mode("append").parquet(folder)


def test_each_undelivered_order_is_alerted_once(spark, scratch):
    orders, deliveries = f"{scratch}/orders", f"{scratch}/deliveries"

    def landed(order_rows, delivery_rows):
        land(spark, "raw_orders", orders, order_rows)
        land(spark, "raw_deliveries", deliveries, delivery_rows)
        got = undelivered_order_alerts(spark, orders, deliveries, f"{scratch}/table", f"{scratch}/checkpoint").collect()
        assert all(r.due_at - r.ordered_at == datetime.timedelta(days=14) for r in got)
        return sorted((r.order_id, (r.ordered_at - START).days) for r in got)

    # 1 has no delivery, 2 one at the last moment, 3 one before it was ordered; 9 was never ordered
    assert landed([(1, 0), (1, 3), (2, 0), (3, 2)], [(3, 1), (9, 1), (2, 14)]) == []  # day 14 isn't after the time of order 1
    assert landed([(4, 15)], [(1, 15)]) == [(1, 0)]
    # lines and deliveries that come again, and a late delivery of order 1, change nothing
    assert landed([(1, 20), (2, 20), (5, 29)], [(1, 21), (9, 22)]) == [(1, 0)]
    assert landed([(6, 30)], [(5, 43)]) == [(1, 0), (4, 15)]
    assert landed([], [(9, 44.5)]) == [(1, 0), (4, 15), (6, 30)]
