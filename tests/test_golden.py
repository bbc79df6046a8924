import math

import pytest

from golden import FACT, write_zone
from stockyard.plans import reports


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    return write_zone(spark, str(tmp_path_factory.mktemp("golden")))


def test_golden_fact(spark, zone):
    got = [tuple(r) for r in reports.fact_sales(spark, zone).orderBy("fact_id").collect()]
    assert len(got) == len(FACT)
    for g, w in zip(got, FACT):
        assert all(close(a, b) for a, b in zip(g, w)), (g, w)


def test_golden_dimensions(spark, zone):
    customers = sorted(tuple(r) for r in reports.customer_dim(spark, zone).collect())
    assert [(c[0], c[1], c[2], c[3], c[4], c[8]) for c in customers] == [
        (1, "Ann marie", "Smith", "Corporate", "A", "High Value"),
        (2, None, "O'neil", "Unknown", "A", "Low Value"),
        (3, "Bo", "Li", "Consumer", "A", "Regular Value"),
        (3, "Bo", "Li", "Consumer", "B", "Regular Value"),
        (4, "", "X", "corporate", "A", "Low Value"),
    ]
    products = sorted((r.product_id, r.product_name, r.product_priority) for r in reports.product_dim(spark, zone).collect())
    assert products == [(10, "Desk lamp", "High Priority"), (11, "Canoe", "Regular Priority")]
    deliveries = sorted(reports.delivery_dim(spark, zone).collect())
    assert [d.delivery_id for d in deliveries] == ["0000000001", "0000000002", "0000000003", "0000000005"]
    assert reports.order_dim(spark, zone).count() == 7


def test_golden_copies_change_nothing(spark, tmp_path):
    """Every raw row landed three times, in three files, gives the same fact."""
    zone = write_zone(spark, str(tmp_path), copies=3)
    got = [tuple(r) for r in reports.fact_sales(spark, zone).orderBy("fact_id").collect()]
    for g, w in zip(got, FACT):
        assert all(close(a, b) for a, b in zip(g, w)), (g, w)
    assert len(got) == len(FACT)


def test_golden_orphans_and_reconciliation(spark, zone):
    orphans = sorted((r.order_id, r.no_customer, r.no_product, r.no_delivery)
                     for r in reports.orphan_order_lines(spark, zone).collect())
    assert orphans == [("0000000004", False, False, True), ("0000000005", True, False, False)]
