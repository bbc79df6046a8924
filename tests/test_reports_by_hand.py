"""Reports on small hand-made tables (made up for the tests), against figures worked out by hand."""

import datetime
import math
from decimal import Decimal as Dec

import pytest

from golden import LANDED, ORDERS, raw_frames, write_zone
from stockyard.operators import dimensions as D
from stockyard.operators.facts import aggregate_sales
from stockyard.operators.history import customer_history
from stockyard.operators.segmentation import kmeans_fixed_point
from stockyard.plans import reports
from stockyard.schemas import RAW_SCHEMAS, with_landing

FEB_2018, JAN_2095, DEC_2017 = datetime.date(2018, 2, 1), datetime.date(2095, 1, 1), datetime.date(2017, 12, 1)

BY_HAND = {
    "sales_kpis": [(21, 1700, 338, 3)],
    "delivery_kpis": [(13 / 3, 2, 4)],
    "profit_share_by_segment": [("Corporate", 278, 278 / 338), ("Unknown", None, None), ("Consumer", 60, 60 / 338)],
    "segment_behaviour": [("Corporate", 1, 1, 15, 1100, 1100), ("Unknown", 1, 1, 0, None, None),
                          ("Consumer", 1, 1, 6, 600, 600)],
    "delivery_by_mode": [("First class", 1, 0, 0, 1), ("Unknown", 1, 0, 0, 1), ("Standard class", 1, 1, 1, 0),
                         ("Second class", 1, 1, 1, 0)],
    "top_products": [(1, 10, "Desk lamp", 1600), (2, 11, "Canoe", 100)],
    "fulfilment_mix": [("First class", "On time", "Fast", 1, 2), ("Unknown", "Late", "Slow", 1, None),
                       ("Standard class", "Late", "Standard", 1, 5), ("Second class", "Late", "Slow", 1, 6)],
    "margin_by_category": [(1, "Lighting", 1600, 348, 0.2175, 0.15875, 16 / 17), (2, "Water", 100, -10, -0.1, -0.15875, 1 / 17)],
    "margin_by_order_size": [("Lighting", "Large Order", 1, 1000, 288, 0.288), ("Lighting", "Medium Order", 1, 600, 60, 0.1),
                             ("Water", "Medium Order", 1, 100, -10, -0.1), ("Water", "Small Order", 1, None, None, None)],
    "discount_band_margin": [("none", 2, 700, 0, 50, 50 / 700), ("mid", 2, 1000, 40, 288, 0.288)],
    "sales_trend": [(FEB_2018, 1, 1100, 278, 278 / 1100), (JAN_2095, 1, 600, 60, 0.1), (None, 1, None, None, None)],
    "shipping_days_trend": [(FEB_2018, 1, 2, 0), (JAN_2095, 1, 5, 1), (DEC_2017, 1, 6, 1), (None, 1, None, 0)],
    "product_affinity": [(10, 11, 1, 2, 2, 0.5, 0.5, 0.75)],
}


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    return write_zone(spark, str(tmp_path_factory.mktemp("by-hand")))


def plain(rows):
    """Rows in one order, with decimals as floats."""
    return sorted(([float(v) if isinstance(v, (Dec, int)) else v for v in r] for r in rows), key=str)


def same(got, want):
    close = lambda a, b: math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if isinstance(a, float) and isinstance(b, float) else a == b
    names = lambda rows: sorted(rows, key=lambda r: [str(v) for v in r if not isinstance(v, float)] + [str(round(v, 6)) for v in r if isinstance(v, float)])
    got, want = names(plain(got)), names(plain(want))
    return len(got) == len(want) and all(len(g) == len(w) and all(map(close, g, w)) for g, w in zip(got, want))


@pytest.mark.parametrize("name", BY_HAND)
def test_report(spark, zone, name):
    got = [tuple(r) for r in getattr(reports, name)(spark, zone).collect()]
    assert same(got, BY_HAND[name]), got


def test_mean_rate_on_a_band_boundary(spark):
    """Three lines at 0.05 have a mean of exactly 0.05."""
    frames = raw_frames(spark)
    lines = [ORDERS[0][:3] + (q, Dec("5"), Dec("0.05")) + ORDERS[0][6:] + ("f", LANDED) for q in (1, 2, 3)]
    orders = spark.createDataFrame(lines, with_landing(RAW_SCHEMAS["raw_orders"]))
    fact = aggregate_sales(D.order_dim(orders), D.customer_dim(frames["raw_customers"]),
                           D.product_dim(frames["raw_products"]), D.delivery_dim(frames["raw_deliveries"]))
    assert [r.avg_discount_rate for r in fact.collect()] == [0.05]


def test_customer_history_versions(spark):
    """A move away and back gives three versions; a record sent again and letter case of names give none."""
    day = lambda n: LANDED + datetime.timedelta(days=n)
    row = lambda name, city, n: (1, name, "li", "Consumer", city, "S", "C", "00725", "f", day(n))
    rows = [row("bo", "A", 0), row("BO", "A", 1), row("bo", "B", 2), row("bo", "C", 2), row("bo", "A", 3), row("bo", "A", 4)]
    raw = spark.createDataFrame(rows, with_landing(RAW_SCHEMAS["raw_customers"]))
    got = customer_history(raw).orderBy("valid_from").collect()
    assert [(r.customer_city, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        ("A", day(0), day(2), False), ("B", day(2), day(3), False), ("A", day(3), None, True)]


def test_clusters_end_with_fewer_points_than_clusters(spark):
    points = spark.createDataFrame([(float(x % 2), 0.0) for x in range(10)], "x double, y double")
    found = kmeans_fixed_point(points, ["x", "y"], k=4).groupBy("x").agg({"cluster": "min"}).collect()
    assert len({r[1] for r in found}) == 2
