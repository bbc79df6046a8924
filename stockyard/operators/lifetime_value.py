"""What each customer is expected to buy in the coming months.

The model is a purchase-and-dropout one. In every month a customer first may
leave for good, and buys with a chance of their own if still there. How these two
chances are spread among customers is learned from all of them. A
customer's own months then tell which chances fit, and whether they are still there.

All that counts of a customer are three numbers: months with a purchase, the last of
them, and months since the first. Customers are counted by these numbers in Spark,
so the model is fitted on a table whose size hangs on the number of months alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chances to buy in a month, and to leave in a month, that customers may have.
BUYING, LEAVING = np.linspace(0.01, 0.99, 33), np.r_[0, np.geomspace(0.002, 0.6, 16)]
#: The fit ends when a further step explains the customers less than this better (log likelihood of one customer).
SETTLED = 1e-6
_HISTORY = ("repeats", "last", "age")


def expected_months(repeats: np.ndarray, last: np.ndarray, age: np.ndarray, customers: np.ndarray, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected months with a purchase among the next ``ahead``, and the chance of still being a customer.

    Each entry stands for so many ``customers`` whose first purchase was ``age`` months ago and who
    bought in ``repeats`` months since, of which the ``last`` counts from the first purchase.
    """
    buying, leaving = (x.ravel() for x in np.meshgrid(BUYING, LEAVING))
    repeats, last, quiet = repeats[:, None], last[:, None], (age - last)[:, None]
    until_last = buying**repeats * (1 - buying) ** (last - repeats) * (1 - leaving) ** last
    idle = (1 - buying) * (1 - leaving)
    staying = until_last * idle**quiet
    either = staying + until_last * leaving * (1 - idle**quiet) / (1 - idle)
    weight, before = np.full(len(buying), 1 / len(buying)), -np.inf
    while True:
        likelihood = either @ weight
        fit = customers @ np.log(likelihood) / customers.sum()
        if fit - before < SETTLED:
            break
        weight, before = weight * ((customers / likelihood) @ either) / customers.sum(), fit
    months = buying * sum((1 - leaving) ** k for k in range(1, ahead + 1))
    there = staying * weight / likelihood[:, None]
    return there @ months, there.sum(axis=1)


def customer_lifetime_value(sales_view: DataFrame, months: int = 12) -> DataFrame:
    """Each customer's expected gross sales in the next ``months`` after the latest finished one.

    ``still_active`` is the chance that the customer hasn't left, ``expected_months`` in how many
    of the months they will buy, and ``monthly_sales`` what such a month brings: their own mean,
    drawn towards that of all customers as far as single months vary more than customers do.
    Only sales with a ship date in finished months count; customers without any are left out,
    as are sales without a customer.
    """
    dated = sales_view.where("shipping_date IS NOT NULL AND order_customer_id IS NOT NULL")
    monthly = dated.groupBy("order_customer_id", "ship_month").agg(
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("double").alias("sales"), F.max("shipping_date").alias("last_day")
    ).checkpoint()
    # the month of the day after the latest sale is the first that isn't over
    start = monthly.agg(F.trunc(F.date_add(F.max("last_day"), 1), "month")).first()[0]
    number = F.year("ship_month") * 12 + F.month("ship_month")
    now = F.year(F.lit(start)) * 12 + F.month(F.lit(start)) - 1
    customers = monthly.where(F.col("ship_month") < F.lit(start)).groupBy("order_customer_id").agg(
        (F.count("*") - 1).alias("repeats"), (F.max(number) - F.min(number)).cast("long").alias("last"),
        (now - F.min(number)).cast("long").alias("age"), F.sum("sales").alias("sales"), F.sum(F.col("sales") ** 2).alias("squares"),
    ).checkpoint()

    histories = customers.groupBy(*_HISTORY).agg(F.count("*").alias("customers")).toPandas()
    result = "still_active double, expected_months double"
    schema = ", ".join(f"{c} long" for c in _HISTORY) + ", " + result
    if len(histories):
        bought, there = expected_months(*(histories[c].to_numpy(float) for c in (*_HISTORY, "customers")), months)
        histories = histories[[*_HISTORY]].assign(still_active=there, expected_months=bought)
        told = customers.sparkSession.createDataFrame(histories, schema)
    else:
        told = customers.sparkSession.createDataFrame([], schema)

    mean, pull = _shared_mean(customers)
    own = (F.col("sales") + F.lit(pull * mean)) / (F.col("repeats") + 1 + F.lit(pull))
    return customers.withColumn("monthly_sales", own).join(told, [*_HISTORY]).select(
        "order_customer_id", "still_active", "expected_months", "monthly_sales",
        (F.col("expected_months") * F.col("monthly_sales")).alias("expected_sales"),
    )


def _shared_mean(customers: DataFrame) -> tuple[float, float]:
    """Mean sales of a month with purchases, and how many months of a customer's own weigh as much as it."""
    n = F.col("repeats") + 1
    total = customers.agg(
        F.count("*").alias("customers"), F.sum(n).alias("months"), F.sum(n * n).alias("squared_months"), F.sum("sales").alias("sales"),
        F.sum("squares").alias("squares"), F.sum(F.col("sales") ** 2 / n).alias("between"),
    ).first()
    if not total.customers:
        return 0.0, 0.0
    mean = total.sales / total.months
    within = (total.squares - total.between) / max(1, total.months - total.customers)
    spread = total.between - total.months * mean**2 - (total.customers - 1) * within
    between = spread / max(1.0, total.months - total.squared_months / total.months)
    # customers that don't differ more than their months do are best told by the shared mean
    return mean, min(within / between, 1e6) if between > 0 else 1e6
