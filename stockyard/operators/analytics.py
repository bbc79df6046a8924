"""Dashboard reports over the sales and delivery views.

Each report is one declarative aggregate. Grouping keys match exactly
(``'Consumer'`` and ``'consumer'`` are separate rows) and NULL keys form
their own group. Totals over the whole result (shares, mean margins,
running sums) are window functions over the already-aggregated rows, whose
number is bounded by the grouping vocabulary, never by the data volume.
Ratios use ``try_divide`` so a zero denominator gives NULL under any ANSI
setting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.views import DELIVERY_MATCH, match_deliveries


def _all_rows() -> Window:
    """A window over every row of an (already small, aggregated) result."""
    return Window.partitionBy()


def _gross(c: str = "total_sales") -> Column:
    return F.sum(c).cast("decimal(38,2)")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _units() -> Column:
    return F.coalesce(F.sum("total_order_quantity"), F.lit(0)).cast("bigint")


# Headline figures -----------------------------------------------------------


def sales_kpis(sales_view: DataFrame) -> DataFrame:
    """Units, gross sales, net profit and orders placed, as one row."""
    return sales_view.agg(
        _units().alias("units"),
        _gross().alias("gross_sales"),
        F.sum("net_profit").alias("net_profit"),
        F.count_distinct("order_id").alias("orders"),
    )


def delivery_kpis(delivery_dim: DataFrame) -> DataFrame:
    """Mean shipping days over rows, distinct late orders and distinct delivered orders.

    Rows are first combined per delivery id (map-side), so the distinct
    counts are plain counts over one row per id.
    """
    per_id = delivery_dim.groupBy("delivery_id").agg(
        F.sum("shipping_days").alias("_days"),
        F.count("shipping_days").alias("_n"),
        F.max(F.col("is_late_delivery").cast("int")).alias("_late"),
    )
    return per_id.agg(
        _ratio(F.sum("_days"), F.sum("_n")).alias("avg_shipping_days"),
        F.count_if(F.col("_late") == 1).cast("bigint").alias("late_orders"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
    )


# Segments and customers ---------------------------------------------------------


def profit_share_by_segment(sales_view: DataFrame) -> DataFrame:
    per = sales_view.groupBy("customer_segment").agg(F.sum("net_profit").alias("net_profit"))
    total = F.sum("net_profit").over(_all_rows())
    return per.select(
        "customer_segment",
        "net_profit",
        F.when(total != 0, F.try_divide(F.col("net_profit"), total)).alias("profit_share"),
    )


def segment_behaviour(sales_view: DataFrame) -> DataFrame:
    per = sales_view.groupBy("customer_segment").agg(
        F.count_distinct("order_customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        _units().alias("units"),
        _gross().alias("gross_sales"),
    )
    return per.withColumn("avg_order_value", _ratio(F.col("gross_sales"), F.col("orders")))


def customer_sales_summary(sales_view: DataFrame) -> DataFrame:
    return sales_view.groupBy("order_customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        _units().alias("units"),
        _gross().alias("gross_sales"),
        F.sum("net_profit").alias("net_profit"),
        F.min("shipping_date").alias("first_ship_date"),
        F.max("shipping_date").alias("last_ship_date"),
    )


def repeat_customer_rate(fact: DataFrame) -> DataFrame:
    per_customer = fact.groupBy("customer_segment", "order_customer_id").agg(
        F.count_distinct("order_id").alias("_orders")
    )
    return per_customer.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_orders") >= 2).cast("bigint").alias("repeat_customers"),
    ).withColumn("repeat_rate", _ratio(F.col("repeat_customers"), F.col("customers")))


def sales_by_state(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Sales per customer country and state; a fact row counts once per distinct place."""
    places = customer_dim.select("customer_id", "customer_county", "customer_state").distinct()
    pairs = fact.join(places, fact["order_customer_id"] == places["customer_id"], "inner")
    return pairs.groupBy("customer_county", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("order_customer_id").alias("customers"),
        _gross().alias("gross_sales"),
    )


def customer_cohorts(sales_view: DataFrame) -> DataFrame:
    """Retention of customers by the month of their first shipment."""
    active = sales_view.where(F.col("ship_month").isNotNull()).select(
        "order_customer_id", "ship_month"
    ).distinct()
    cohorts = active.groupBy("order_customer_id").agg(F.min("ship_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = active.join(cohorts, "order_customer_id").select(
        "cohort_month",
        F.months_between("ship_month", "cohort_month").cast("int").alias("months_since"),
    )
    counts = months.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        _ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


# Deliveries ----------------------------------------------------------------------


def delivery_by_mode(delivery_dim: DataFrame) -> DataFrame:
    per = delivery_dim.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("is_late_delivery").cast("bigint").alias("late"),
    )
    rate = _ratio(F.col("late"), F.col("deliveries"))
    return per.select("shipping_mode", "deliveries", "late", rate.alias("late_rate"), (1 - rate).alias("on_time_rate"))


def fulfilment_mix(delivery_dim: DataFrame) -> DataFrame:
    return delivery_dim.groupBy("shipping_mode", "delivery_status", "delivery_category").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("shipping_days").alias("avg_shipping_days"),
    )


def shipping_days_trend(delivery_dim: DataFrame) -> DataFrame:
    return delivery_dim.groupBy(F.trunc("shipping_date", "month").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("shipping_days").alias("avg_shipping_days"),
        _ratio(F.count_if("is_late_delivery"), F.count(F.lit(1))).alias("late_rate"),
    )


def shipping_days_histogram(delivery_dim: DataFrame) -> DataFrame:
    per = delivery_dim.groupBy("shipping_mode", "shipping_days").agg(F.count(F.lit(1)).alias("deliveries"))
    mode_total = F.sum("deliveries").over(Window.partitionBy("shipping_mode"))
    return per.withColumn("share", _ratio(F.col("deliveries"), mode_total))


def conflicting_deliveries(delivery_dim: DataFrame) -> DataFrame:
    per = delivery_dim.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("delivery_status").alias("statuses"),
        F.bool_or("is_late_delivery").alias("has_late"),
        F.bool_or(~F.col("is_late_delivery")).alias("has_not_late"),
    )
    return per.where(F.col("versions") >= 2)


def _pairs_with_deliveries(delivery_view: DataFrame, sales: DataFrame, attribute: str) -> DataFrame:
    """Each delivery row paired with the distinct values of ``attribute`` among its matching sales rows.

    Only delivery rows with a sale behind them can pair, so the delivery
    dimension itself may be passed in place of the delivery view: the inner
    match does the view's filtering.
    """
    keys = sales.select(*[fc for fc, _ in DELIVERY_MATCH], attribute).distinct()
    return match_deliveries(keys, delivery_view, "inner")


def late_rate_by_mode_and_segment(delivery_view: DataFrame, sales: DataFrame) -> DataFrame:
    pairs = _pairs_with_deliveries(delivery_view, sales, "customer_segment")
    return pairs.groupBy("shipping_mode", "customer_segment").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("is_late_delivery").cast("bigint").alias("late"),
    ).withColumn("late_rate", _ratio(F.col("late"), F.col("deliveries")))


def late_rate_by_category(delivery_view: DataFrame, sales_view: DataFrame) -> DataFrame:
    pairs = _pairs_with_deliveries(delivery_view, sales_view, "category_name")
    return pairs.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("is_late_delivery").cast("bigint").alias("late"),
        F.avg("shipping_days").alias("avg_shipping_days"),
    ).select(
        "category_name", "deliveries", "late",
        _ratio(F.col("late"), F.col("deliveries")).alias("late_rate"), "avg_shipping_days",
    )


def late_deliveries_detail(fact: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    """Fact rows with a late delivery behind them, and the longest such delivery."""
    late = delivery_dim.where("is_late_delivery").groupBy(*[dc for _, dc in DELIVERY_MATCH]).agg(
        F.max("shipping_days").alias("max_shipping_days")
    )
    joined = match_deliveries(fact, late, "inner")
    return joined.select(
        "fact_id",
        F.col("_f_order_id").alias("order_id"),
        "order_customer_id",
        "order_product_id",
        F.col("_f_shipping_date").alias("shipping_date"),
        F.col("_f_shipping_mode").alias("shipping_mode"),
        "max_shipping_days",
    )


# Products and categories --------------------------------------------------------


def top_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest gross sales (a top-k report)."""
    per = fact.groupBy("order_product_id", "product_name").agg(_gross().alias("gross_sales"))
    order = [F.col("gross_sales").desc_nulls_last(), F.col("order_product_id").asc(), F.col("product_name").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "order_product_id",
        "product_name",
        "gross_sales",
    )


def top_products_per_category(sales_view: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each category.

    The rank filter lets Spark insert a per-group limit before the window's
    shuffle, so each category ships at most ``k`` rows per partition.
    """
    per = sales_view.groupBy("category_name", "order_product_id").agg(_gross().alias("gross_sales"))
    w = Window.partitionBy("category_name").orderBy(
        F.col("gross_sales").desc_nulls_last(), F.col("order_product_id").asc()
    )
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("category_name", "rank", "order_product_id", "gross_sales")


def margin_by_category(sales_view: DataFrame) -> DataFrame:
    per = sales_view.groupBy("category_id", "category_name").agg(
        _gross().alias("gross_sales"),
        F.sum("net_profit").alias("net_profit"),
    )
    margin = F.when(F.col("gross_sales") != 0, _ratio(F.col("net_profit"), F.col("gross_sales")))
    with_margin = per.withColumn("margin", margin)
    return with_margin.select(
        "category_id",
        "category_name",
        "gross_sales",
        "net_profit",
        "margin",
        (F.col("margin") - F.avg("margin").over(_all_rows())).alias("margin_gap"),
        _ratio(F.col("gross_sales"), F.sum("gross_sales").over(_all_rows())).alias("sales_share"),
    )


def margin_by_order_size(sales_view: DataFrame) -> DataFrame:
    per = sales_view.groupBy("category_name", "order_size_category").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        _gross().alias("gross_sales"),
        F.sum("net_profit").alias("net_profit"),
    )
    return per.withColumn(
        "margin", F.when(F.col("gross_sales") != 0, _ratio(F.col("net_profit"), F.col("gross_sales")))
    )


def priority_sales(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Sales per product priority and department; a fact row counts once per distinct pair."""
    pairs = product_dim.select("product_id", "product_priority", "department_name").distinct()
    j = fact.join(pairs, fact["order_product_id"] == pairs["product_id"], "inner")
    return j.groupBy("product_priority", "department_name").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        _units().alias("units"),
        _gross().alias("gross_sales"),
    )


def category_growth_yoy(sales_view: DataFrame) -> DataFrame:
    per = sales_view.where(F.col("ship_year").isNotNull()).groupBy("category_name", "ship_year").agg(
        _gross().alias("gross_sales")
    )
    prior = per.select(
        F.col("category_name").alias("_p_category"),
        (F.col("ship_year") + 1).alias("_p_year"),
        F.col("gross_sales").alias("prior_sales"),
    )
    cond = F.col("category_name").eqNullSafe(F.col("_p_category")) & (F.col("ship_year") == F.col("_p_year"))
    j = per.join(prior, cond, "left")
    growth = F.when(F.col("prior_sales") != 0, _ratio(F.col("gross_sales"), F.col("prior_sales")) - 1)
    return j.select("category_name", "ship_year", "gross_sales", "prior_sales", growth.alias("growth"))


def discount_band(rate: Column) -> Column:
    """'none' at 0, then 'low' (0, 0.05), 'mid' [0.05, 0.15), 'high' from 0.15."""
    return (
        F.when(rate == 0, "none")
        .when((rate > 0) & (rate < 0.05), "low")
        .when((rate >= 0.05) & (rate < 0.15), "mid")
        .when(rate >= 0.15, "high")
    )


def discount_band_margin(sales_view: DataFrame) -> DataFrame:
    per = sales_view.groupBy(discount_band(F.col("avg_discount_rate")).alias("discount_band")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        _gross().alias("gross_sales"),
        F.sum("total_discount_amount").cast("decimal(38,6)").alias("discount"),
        F.sum("net_profit").alias("net_profit"),
    )
    return per.withColumn(
        "margin", F.when(F.col("gross_sales") != 0, _ratio(F.col("net_profit"), F.col("gross_sales")))
    )


# Trends ------------------------------------------------------------------------------


def sales_trend(sales_view: DataFrame, period: str = "month") -> DataFrame:
    """Sales by the first day of each ``period`` of the ship date, in ``ship_<period>``: week, month, quarter or year."""
    if period not in ("week", "month", "quarter", "year"):
        raise ValueError(f"not a period: {period}")
    start = F.col("ship_month") if period == "month" else F.trunc("shipping_date", period)
    per = sales_view.groupBy(start.alias(f"ship_{period}")).agg(
        F.count_distinct("order_id").alias("orders"),
        _gross().alias("gross_sales"),
        F.sum("net_profit").alias("net_profit"),
    )
    return per.withColumn(
        "margin", F.when(F.col("gross_sales") != 0, _ratio(F.col("net_profit"), F.col("gross_sales")))
    )


def monthly_segment_trend(sales_view: DataFrame) -> DataFrame:
    return sales_view.groupBy("ship_month", "customer_segment").agg(
        F.count_distinct("order_id").alias("orders"),
        _gross().alias("gross_sales"),
        F.sum("net_profit").alias("net_profit"),
    )


def running_sales_total(sales_view: DataFrame) -> DataFrame:
    per = sales_view.where(F.col("ship_month").isNotNull()).groupBy("ship_month").agg(
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(38,2)").alias("gross_sales")
    )
    running = Window.orderBy("ship_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("running_sales", F.sum("gross_sales").over(running).cast("decimal(38,2)"))


def order_size_mix(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_size_category", "shipping_mode").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        _units().alias("units"),
        _gross().alias("gross_sales"),
    )


def payment_status_mix(fact: DataFrame) -> DataFrame:
    return fact.groupBy("payment_type", "order_status").agg(
        F.count_distinct("order_id").alias("orders"),
        _units().alias("units"),
        _gross().alias("gross_sales"),
    )


# Dashboard filters and drill-down -----------------------------------------------------


def slice_sales(
    sales_view: DataFrame,
    years: Sequence[int] | None = None,
    quarters: Sequence[int] | None = None,
    modes: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Rows passing the dashboard's four filters; an omitted filter keeps every value, NULLs included."""
    out = sales_view
    for column, values in (("ship_year", years), ("ship_quarter", quarters),
                           ("shipping_mode", modes), ("category_name", categories)):
        if values is not None:
            out = out.where(F.col(column).isin(list(values)))
    return out


def _with_late(sales_view: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    """Sales rows whose ``_l_delivery_id`` is set when a late delivery stands behind them."""
    late_keys = delivery_dim.where("is_late_delivery").select(
        *[F.col(dc).alias("_l_" + dc) for _, dc in DELIVERY_MATCH]
    ).distinct()
    cond = None
    for fc, dc in DELIVERY_MATCH:
        term = F.col(fc).eqNullSafe(F.col("_l_" + dc))
        cond = term if cond is None else cond & term
    return sales_view.join(late_keys, cond, "left")


def filtered_kpis(sales_view: DataFrame, delivery_dim: DataFrame, **filters) -> DataFrame:
    """Headline figures of one filter selection, with its distinct late orders.

    ``sales_view`` must carry ``delivery_status`` to match deliveries.
    """
    return _with_late(slice_sales(sales_view, **filters), delivery_dim).agg(
        _units().alias("units"),
        _gross().alias("gross_sales"),
        F.sum("net_profit").alias("net_profit"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("_l_delivery_id").isNotNull(), F.col("order_id"))).alias("late_orders"),
    )


FILTERS = ("ship_year", "ship_quarter", "shipping_mode", "category_name")


def dashboard_cube(sales_view: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    """The figures of ``filtered_kpis`` for every combination of values of every subset of the filters.

    ``filters`` names the subset, joined by commas. Rows are first reduced to
    one per order and filter values, and those of an order are brought together.
    Within a subset, the first of them with the same values counts the order, so
    distinct orders are plain sums and nothing but totals moves after that.
    """
    measures = [F.sum("units").alias("units"), F.sum("gross_sales").alias("gross_sales"),
                F.sum("net_profit").alias("net_profit"), F.max("late").alias("late")]
    cells = _with_late(sales_view, delivery_dim).select(
        *FILTERS, "order_id", F.col("total_order_quantity").alias("units"), F.col("total_sales").alias("gross_sales"),
        "net_profit", F.col("_l_delivery_id").isNotNull().alias("late"),
    ).repartition("order_id").groupBy(*FILTERS, "order_id").agg(*measures)
    types = {f.name: f.dataType for f in cells.schema.fields}
    orders = cells.groupBy("order_id").agg(F.collect_list(F.struct(*FILTERS, "units", "gross_sales", "net_profit", "late")).alias("cells"))

    def spread(chosen: list[str]) -> Column:
        """The cells of an order with the values of ``chosen`` only."""
        def alike(a: Column, b: Column) -> Column:
            return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in chosen], F.lit(True))

        def cell(own: Column, place: Column) -> Column:
            first = ~F.exists(F.slice("cells", F.lit(1), place), lambda x: alike(x, own))
            return F.struct(
                F.lit(",".join(chosen)).alias("filters"),
                *[(own[c] if c in chosen else F.lit(None).cast(types[c])).alias(c) for c in FILTERS],
                *[own[c].alias(c) for c in ("units", "gross_sales", "net_profit")], first.alias("first"),
                (first & F.exists("cells", lambda x: x["late"] & alike(x, own))).alias("late"),
            )

        return F.transform("cells", cell)

    subsets = [[c for i, c in enumerate(FILTERS) if mask >> i & 1] for mask in range(2 ** len(FILTERS))]
    choices = orders.select(F.explode(F.array(*[spread(chosen) for chosen in subsets])).alias("_s")).select(F.explode("_s").alias("_c"))
    return choices.select("_c.*").groupBy("filters", *FILTERS).agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        _gross("gross_sales").alias("gross_sales"),
        F.sum("net_profit").alias("net_profit"),
        F.count_if("first").cast("bigint").alias("orders"),
        F.count_if("late").cast("bigint").alias("late_orders"),
    )


def drill_down(fact: DataFrame) -> DataFrame:
    """Grand total, customer subtotals and customer-by-product detail, labelled by level."""
    rolled = fact.rollup("order_customer_id", "order_product_id").agg(
        F.sum("total_order_quantity").cast("bigint").alias("units"),
        _gross().alias("gross_sales"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "product").when(F.col("_g") == 1, "customer").otherwise("total")
    return rolled.select(level.alias("level"), "order_customer_id", "order_product_id", "units", "gross_sales")


def late_rate_by_state(delivery_view: DataFrame, sales: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Late rate per customer country and state.

    Each delivery row is paired with the distinct places (country, state) of
    the customers of the sales behind it, so a delivery counts once per place.
    """
    places = customer_dim.select("customer_id", "customer_county", "customer_state").distinct()
    keys = sales.select(*[fc for fc, _ in DELIVERY_MATCH], "order_customer_id").distinct()
    placed = keys.join(places, keys["order_customer_id"] == places["customer_id"], "inner").select(
        *[fc for fc, _ in DELIVERY_MATCH], "customer_county", "customer_state"
    ).distinct()
    pairs = match_deliveries(placed, delivery_view, "inner")
    return pairs.groupBy("customer_county", "customer_state").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("is_late_delivery").cast("bigint").alias("late"),
    ).withColumn("late_rate", _ratio(F.col("late"), F.col("deliveries")))
