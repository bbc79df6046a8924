"""Forecasts and scores against held-out sales, and on rows made up for the tests."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from stockyard.operators.anomalies import order_anomaly_scores
from stockyard.operators.forecast import demand_forecast
from stockyard.operators.lifetime_value import customer_lifetime_value, expected_months
from stockyard.operators.star import Star
from stockyard.plans import reports

SALES = "order_customer_id long, category_name string, shipping_date date, total_order_quantity long, total_sales long"


@pytest.fixture(scope="module")
def stored_sales(spark):
    return Star.read(spark, data_dir("sf0.01")).sales_view().checkpoint()


def sales(spark, rows):
    return spark.createDataFrame(rows, SALES).withColumn("ship_month", F.trunc("shipping_date", "month"))


def day(month, day=15):
    return datetime.date(2020 + month // 12, month % 12 + 1, day)


def test_forecast_beats_last_year(stored_sales):
    got = demand_forecast(stored_sales).toPandas()
    assert sorted(set(got["month"])) == [datetime.date(2024, m, 1) for m in range(1, 7)]
    assert not got.duplicated(["category_name", "month"]).any() and (got["expected_units"] >= 0).all()
    known = got.dropna(subset=["held_out_error", "last_year_error"])
    assert known["held_out_error"].sum() < known["last_year_error"].sum()


def test_forecast_of_odd_categories(spark):
    rows = [(1, "steady", day(m), 100, 1) for m in range(36)] + [(1, None, day(m), 7, 1) for m in range(0, 36, 2)]
    rows += [(1, "new", day(35, 31), 5, 1), (1, "new", day(35, 31), None, 1), (1, "undated", None, 9, 1), (1, "steady", day(36, 2), 1, 1)]
    got = {(r.category_name, r.month): r for r in demand_forecast(sales(spark, rows), months=2).collect()}
    # the last month has only begun, so it is forecast
    assert set(got) == {(c, day(m, 1)) for c in ("steady", None, "new") for m in (36, 37)}
    assert got["steady", day(36, 1)].expected_units == pytest.approx(100)
    assert got["steady", day(36, 1)].held_out_error == pytest.approx(0, abs=1e-9)
    assert got["new", day(36, 1)].held_out_error is None and got["new", day(36, 1)].last_year_error is None
    assert demand_forecast(sales(spark, [])).collect() == []


def test_lifetime_value_beats_last_year(stored_sales):
    start, half_year = datetime.date(2023, 7, 1), 6
    before = stored_sales.where(F.col("shipping_date") < F.lit(start))
    value = customer_lifetime_value(before, half_year).toPandas().set_index("order_customer_id")["expected_sales"]
    monthly = stored_sales.groupBy("order_customer_id", "ship_month").agg(F.sum("total_sales").cast("double").alias("sales")).toPandas()

    def sold(year):
        own = monthly[monthly["ship_month"].isin([datetime.date(year, m, 1) for m in range(7, 13)])]
        return own.groupby("order_customer_id")["sales"].sum().reindex(value.index, fill_value=0.0)

    def missed(guess):
        tenth = pd.qcut(guess.rank(method="first"), 10, labels=False)
        return (guess.groupby(tenth).sum() - sold(2023).groupby(tenth).sum()).abs().sum()

    assert missed(value) < 0.5 * missed(sold(2022))


def test_purchase_model_finds_simulated_customers():
    """Half the customers buy in 60% of the months and leave with a chance of 10% each month, half buy in 20% and stay."""
    draw = np.random.default_rng(0)
    n, age, ahead = 20_000, 30, 5
    frequent = np.arange(n) < n // 2
    there = (draw.random((n, age + ahead)) >= np.where(frequent, 0.1, 0)[:, None]).cumprod(axis=1) > 0
    bought = there & (draw.random(there.shape) < np.where(frequent, 0.6, 0.2)[:, None])
    seen = bought[:, :age]
    last = np.where(seen.any(axis=1), age - seen[:, ::-1].argmax(axis=1), 0)
    histories = pd.DataFrame({"repeats": seen.sum(axis=1), "last": last, "later": bought[:, age:].sum(axis=1), "there": there[:, age - 1]})
    told = histories.groupby(["repeats", "last"]).agg(n=("later", "size"), later=("later", "mean"), there=("there", "mean")).reset_index()
    months, active = expected_months(*(told[c].to_numpy(float) for c in ("repeats", "last")), np.full(len(told), float(age)), told["n"].to_numpy(float), ahead)
    assert np.average(np.abs(months - told["later"]), weights=told["n"]) < 0.15
    assert np.average(np.abs(active - told["there"]), weights=told["n"]) < 0.1


def test_lifetime_value_of_odd_rows(spark):
    rows = [(1, "a", day(m, 28), 1, 50) for m in range(12)] + [(2, "a", day(0), 1, 50), (2, "a", day(0), 1, None)]
    rows += [(None, "a", day(1), 1, 50), (3, "a", None, 1, 50), (4, "a", day(12, 2), 1, 50)]
    got = {r.order_customer_id: r for r in customer_lifetime_value(sales(spark, rows)).collect()}
    assert set(got) == {1, 2}  # the others have no dated sale in a finished month
    assert got[1].expected_months > got[2].expected_months and got[1].still_active > got[2].still_active
    assert got[1].monthly_sales == pytest.approx(50) and got[1].expected_sales == pytest.approx(50 * got[1].expected_months)
    assert customer_lifetime_value(sales(spark, [])).collect() == []


def test_planted_lines_stand_out(spark):
    """Lines changed for the test: ten times the quantity, a third of the price, or far too high a discount."""
    lines = Star.read(spark, data_dir("sf0.01")).order_dim
    chosen = F.pmod(F.xxhash64("order_id", "order_product_id"), F.lit(3_000))
    planted = lines.select(
        *[c for c in lines.columns if c not in ("order_quantity", "product_price", "discount_rate")], (chosen < 3).alias("planted"),
        F.when(chosen == 0, 10 * F.greatest("order_quantity", F.lit(4))).otherwise(F.col("order_quantity")).alias("order_quantity"),
        F.when(chosen == 1, F.col("product_price") / 3).otherwise(F.col("product_price")).alias("product_price"),
        F.when(chosen == 2, F.lit(0.9)).otherwise(F.col("discount_rate").cast("double")).alias("discount_rate"),
    )
    got = order_anomaly_scores(planted).select("planted", "score").toPandas()
    found = got[got["planted"]]["score"]
    assert len(found) > 20
    assert (found > got[~got["planted"]]["score"].quantile(0.95)).mean() >= 0.9


def test_anomaly_scores_of_odd_lines(spark):
    schema = "order_id string, order_product_id long, order_quantity int, product_price double, discount_rate double, profit_ratio double"
    usual = [(str(i), 1, 2, 10.0, 0.1, 0.2) for i in range(30)]
    odd = [("dear", 1, 2, 30.0, 0.1, 0.2), ("rare", 2, 2, 999.0, 0.1, 0.2), ("empty", None, None, None, None, None)]
    got = {r.order_id: r for r in order_anomaly_scores(spark.createDataFrame(usual + odd, schema)).collect()}
    assert len(got) == 33 and got["dear"].reason == "product_price" and got["dear"].score > 10
    assert all(got[x].score == 0 and got[x].reason is None for x in ("0", "rare", "empty"))
    assert order_anomaly_scores(spark.createDataFrame([], schema)).collect() == []


def test_sales_trend_by_other_periods(spark):
    root = data_dir("sf0.001")
    months = reports.sales_trend(spark, root).toPandas()
    years = reports.sales_trend(spark, root, "year").toPandas()
    by_year = months.groupby(months["ship_month"].map(lambda d: d and d.replace(month=1)))["gross_sales"].sum()
    assert by_year.to_dict() == years.groupby("ship_year")["gross_sales"].sum().to_dict()
    with pytest.raises(ValueError):
        reports.sales_trend(spark, root, "moon")
