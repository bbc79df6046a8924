"""Properties of the fact and views on the shared test tables."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from stockyard.operators.star import Star
from stockyard.session import checkpoint_root


@pytest.fixture(scope="module")
def star(spark):
    return Star.read(spark, data_dir("sf0.001"))


def test_fact_id_is_gapless_and_in_grain_order(star):
    fact = star.fact
    stats = fact.agg(F.count("*").alias("n"), F.min("fact_id").alias("lo"), F.max("fact_id").alias("hi"),
                     F.count_distinct("fact_id").alias("d")).collect()[0]
    assert (stats.lo, stats.hi, stats.d) == (1, stats.n, stats.n)
    rows = fact.orderBy("fact_id").collect()
    from stockyard.schemas import GRAIN

    def key(r):
        return tuple((v is not None, v) for v in (r[c] for c in GRAIN))
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_sales_view_keeps_rows_and_totals(star):
    fact, view = star.sales, star.sales_view()
    f = fact.agg(F.count("*"), F.sum("total_sales")).collect()[0]
    v = view.agg(F.count("*"), F.sum("total_sales")).collect()[0]
    assert tuple(f) == tuple(v)


def test_delivery_view_rows_are_distinct_delivery_rows(star):
    view = star.delivery_view
    assert view.count() == view.distinct().count()
    assert view.exceptAll(star.delivery_dim).count() == 0


def test_drill_down_subtotals_add_up(spark, star):
    from stockyard.operators.analytics import drill_down

    d = drill_down(star.sales).cache()
    total = d.where("level = 'total'").collect()[0].units
    customers = d.where("level = 'customer'").agg(F.sum("units")).collect()[0][0]
    assert total == customers
    per_customer = d.where("level = 'product'").groupBy("order_customer_id").agg(F.sum("units").alias("u"))
    joined = per_customer.join(d.where("level = 'customer'"), "order_customer_id")
    assert joined.where(F.col("u") != F.col("units")).count() == 0


def test_no_python_in_report_plans(spark, star):
    from stockyard.operators.analytics import margin_by_category, sales_trend

    for df in (star.fact, margin_by_category(star.sales_view()), sales_trend(star.sales_view()), star.delivery_view):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_plan_has_no_aggregate_after_the_joins(star):
    """Inputs are reduced to grain level before joining, so the joins are not followed by a regrouping."""
    plan = star.sales._jdf.queryExecution().optimizedPlan().toString()
    above, *below = plan.split("Join")
    assert len(below) == 3 and "Aggregate" not in above


def test_numbering_stores_rows_compactly(spark, star):
    root = checkpoint_root(spark).removeprefix("file:")

    def stored() -> int:
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)

    before = stored()
    fact = Star(star.order_dim, star.customer_dim, star.product_dim, star.delivery_dim).fact
    assert 0 < stored() - before < 60 * fact.count()
