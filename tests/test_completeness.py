"""Sales known at each month end equal the sales trend of the rows that had landed by then."""

import datetime

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from golden import raw_frames
from stockyard.operators.analytics import sales_trend
from stockyard.operators.completeness import arrival_months, sales_completeness
from stockyard.operators.star import Star
from stockyard.sources.tables import RawZone

NAMES = ("raw_orders", "raw_customers", "raw_products", "raw_deliveries")


def landed_by(zone, month):
    end = (month.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
    return RawZone(*[t.where(F.col("landed_at") < F.lit(end)) for t in (zone.orders, zone.customers, zone.products, zone.deliveries)])


def check(zone, months):
    got = sales_completeness(zone).cache()
    for month in months:
        want = sales_trend(Star.from_zone(landed_by(zone, month)).sales_view()).select("ship_month", "orders", "gross_sales")
        here = got.where(F.col("as_of_month") == F.lit(month)).select("ship_month", "orders", "gross_sales")
        assert {tuple(r) for r in here.collect()} == {tuple(r) for r in want.collect()}
    last = got.where(F.col("as_of_month") == F.lit(max(months))).collect()
    assert all(r.final_share == (1.0 if r.gross_sales else None) for r in last)
    return got


def test_rows_that_arrive_later(spark):
    """Product 11 arrives a month late and customer 3 has a second row two months late."""
    raw = raw_frames(spark)
    later = lambda months: F.add_months("landed_at", months).cast("timestamp")
    raw["raw_products"] = raw["raw_products"].withColumn("landed_at", F.when(F.col("product_id") == 11, later(1)).otherwise(F.col("landed_at")))
    raw["raw_customers"] = raw["raw_customers"].withColumn("landed_at", F.when(F.col("customer_city") == "B", later(2)).otherwise(F.col("landed_at")))
    zone = RawZone(*[raw[n] for n in NAMES])
    months = arrival_months(zone)
    assert months == [datetime.date(2021, m, 1) for m in (1, 2, 3)]
    got = check(zone, months)
    shares = {r.as_of_month.month: r.final_share for r in got.where("ship_month = '2095-01-01'").collect()}
    assert shares == {1: 0.5, 2: 0.5, 3: 1.0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables(spark, folder):
    zone = RawZone.read(spark, data_dir(folder))
    months = arrival_months(zone)
    check(zone, [months[len(months) // 2], months[-1]])
