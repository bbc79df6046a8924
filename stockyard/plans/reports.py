"""Report jobs: each reads a raw zone folder and returns the report as a DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds the raw tables
as ``<table>.parquet``. The dimensions, fact and views are rebuilt from the
whole raw tables inside the same plan, so Catalyst prunes what a report
does not use. Reports on sales and deliveries also take an open warehouse,
``Star.stored(spark, database)``, and then read its published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import analytics as A
from stockyard.operators import approx as X
from stockyard.operators import quality as Q
from stockyard.operators.anomalies import order_anomaly_scores as anomaly_scores
from stockyard.operators.baskets import product_affinity as bought_together
from stockyard.operators.completeness import sales_completeness as completeness
from stockyard.operators.forecast import demand_forecast as forecast_demand
from stockyard.operators.history import sales_as_of_ship_date as as_of_ship_date
from stockyard.operators.lifetime_value import customer_lifetime_value as lifetime_value
from stockyard.operators.patterns import late_delivery_patterns as late_patterns
from stockyard.operators.prediction import late_delivery_model as late_model
from stockyard.operators.prediction import score_deliveries
from stockyard.operators.segmentation import customer_rfm_clusters as customer_segments
from stockyard.operators.star import Star
from stockyard.operators.views import SALES_VIEW_COLUMNS
from stockyard.schemas import (
    CUSTOMER_DIM_COLUMNS, DELIVERY_DIM_COLUMNS, GRAIN, ORDER_DIM_COLUMNS, PRODUCT_DIM_COLUMNS,
)
from stockyard.session import join_path, run_folder
from stockyard.sources.tables import RawZone

# The dashboard's filter selection used by the sliced reports.
DASHBOARD_SLICE = {
    "years": [2022, 2023],
    "quarters": [2, 4],
    "modes": ["Standard class", "Same day"],
    "categories": None,
}

_WITH_STATUS = SALES_VIEW_COLUMNS + ("delivery_status",)


def order_dim(spark: SparkSession, root: str) -> DataFrame:
    return Star.read(spark, root).order_dim.select(*ORDER_DIM_COLUMNS)


def customer_dim(spark: SparkSession, root: str) -> DataFrame:
    return Star.read(spark, root).customer_dim.select(*CUSTOMER_DIM_COLUMNS)


def product_dim(spark: SparkSession, root: str) -> DataFrame:
    return Star.read(spark, root).product_dim.select(*PRODUCT_DIM_COLUMNS)


def delivery_dim(spark: SparkSession, root: str) -> DataFrame:
    return Star.read(spark, root).delivery_dim.select(*DELIVERY_DIM_COLUMNS)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return Star.read(spark, root).fact


def sales_view(spark: SparkSession, root: str) -> DataFrame:
    return Star.read(spark, root).sales_view(numbered=True)


def delivery_view(spark: SparkSession, root: str) -> DataFrame:
    return Star.read(spark, root).delivery_view


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return A.sales_kpis(Star.read(spark, root).sales_view())


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    return A.delivery_kpis(Star.read(spark, root).delivery_dim)


def profit_share_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return A.profit_share_by_segment(Star.read(spark, root).sales_view())


def segment_behaviour(spark: SparkSession, root: str) -> DataFrame:
    return A.segment_behaviour(Star.read(spark, root).sales_view())


def delivery_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return A.delivery_by_mode(Star.read(spark, root).delivery_dim)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return A.top_products(Star.read(spark, root).sales, k=5)


def fulfilment_mix(spark: SparkSession, root: str) -> DataFrame:
    return A.fulfilment_mix(Star.read(spark, root).delivery_dim)


def margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    return A.margin_by_category(Star.read(spark, root).sales_view())


def margin_by_order_size(spark: SparkSession, root: str) -> DataFrame:
    return A.margin_by_order_size(Star.read(spark, root).sales_view())


def sales_trend(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    return A.sales_trend(Star.read(spark, root).sales_view(), period)


def sales_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Each ship month's sales as they were known at each month end."""
    return completeness(RawZone.read(spark, root)).select("ship_month", "as_of_month", "orders", "gross_sales", "final_share")


def sales_as_of_ship_date(spark: SparkSession, root: str) -> DataFrame:
    """Every order line once, with its customer's segment and address as they stood when it shipped."""
    raw = RawZone.read(spark, root)
    return as_of_ship_date(raw.orders, raw.customers, raw.deliveries)


def shipping_days_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.shipping_days_trend(Star.read(spark, root).delivery_dim)


def slice_sales(spark: SparkSession, root: str) -> DataFrame:
    sv = Star.read(spark, root).sales_view(numbered=True)
    kept = A.slice_sales(sv, **DASHBOARD_SLICE)
    return kept.select("fact_id", "ship_year", "ship_quarter", "shipping_mode", "category_name",
                       "total_sales", "net_profit")


def filtered_kpis(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return A.filtered_kpis(star.sales_view(keep=_WITH_STATUS), star.delivery_dim, **DASHBOARD_SLICE)


def drill_down(spark: SparkSession, root: str) -> DataFrame:
    return A.drill_down(Star.read(spark, root).sales)


def conflicting_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return A.conflicting_deliveries(Star.read(spark, root).delivery_dim)


def late_deliveries_detail(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return A.late_deliveries_detail(star.fact, star.delivery_dim)


def late_rate_by_mode_and_segment(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return A.late_rate_by_mode_and_segment(star.delivery_dim, star.sales)


def late_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return A.late_rate_by_category(star.delivery_dim, star.sales_view(keep=_WITH_STATUS))


def customer_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_sales_summary(Star.read(spark, root).sales_view())


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return A.top_products_per_category(Star.read(spark, root).sales_view(), k=3)


def payment_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return A.payment_status_mix(Star.read(spark, root).sales)


def discount_band_margin(spark: SparkSession, root: str) -> DataFrame:
    keep = SALES_VIEW_COLUMNS + ("avg_discount_rate", "total_discount_amount")
    return A.discount_band_margin(Star.read(spark, root).sales_view(keep=keep))


def sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return A.sales_by_state(star.sales, star.customer_dim)


def monthly_segment_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_segment_trend(Star.read(spark, root).sales_view())


def category_growth_yoy(spark: SparkSession, root: str) -> DataFrame:
    return A.category_growth_yoy(Star.read(spark, root).sales_view())


def running_sales_total(spark: SparkSession, root: str) -> DataFrame:
    return A.running_sales_total(Star.read(spark, root).sales_view())


def shipping_days_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.shipping_days_histogram(Star.read(spark, root).delivery_dim)


def order_size_mix(spark: SparkSession, root: str) -> DataFrame:
    return A.order_size_mix(Star.read(spark, root).sales)


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    return A.repeat_customer_rate(Star.read(spark, root).sales)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_cohorts(Star.read(spark, root).sales_view())


def priority_sales(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return A.priority_sales(star.sales, star.product_dim)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(Star.read(spark, root).sales)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return A.dashboard_cube(star.sales_view(keep=_WITH_STATUS), star.delivery_dim)


# Data quality ----------------------------------------------------------------------


def _raw_and_dims(spark: SparkSession, root: str) -> tuple[RawZone, Star]:
    zone = RawZone.read(spark, root)
    return zone, Star.from_zone(zone)


def null_report(spark: SparkSession, root: str) -> DataFrame:
    zone, star = _raw_and_dims(spark, root)
    tables = {**zone.by_name(), "order_dim": star.order_dim, "customer_dim": star.customer_dim,
              "product_dim": star.product_dim, "delivery_dim": star.delivery_dim}
    return Q.null_report(tables)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    zone, star = _raw_and_dims(spark, root)
    tables = {**zone.by_name(), "order_dim": star.order_dim, "customer_dim": star.customer_dim,
              "product_dim": star.product_dim, "delivery_dim": star.delivery_dim}
    return Q.duplicate_report(tables)


def cast_report(spark: SparkSession, root: str) -> DataFrame:
    zone = RawZone.read(spark, root)
    return Q.cast_report(zone.orders, zone.deliveries)


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return Q.orphan_order_lines(star.order_dim, star.customer_dim, star.product_dim, star.delivery_dim)


def dimension_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return Q.dimension_key_conflicts(star.customer_dim, star.product_dim)


def file_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    return Q.file_arrival_audit(RawZone.read(spark, root).by_name())


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_arrival_report(RawZone.read(spark, root).deliveries)


# Approximate, sampled and learned reports ------------------------------------------------


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct_customers(Star.read(spark, root).sales)


def approx_shipping_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_shipping_days_quantiles(Star.read(spark, root).delivery_dim)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_top_products(Star.read(spark, root).sales)


def sampled_sales_estimate(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return X.sampled_sales_estimate(Star.read(spark, root).sales, GRAIN, fraction=0.1, seed=seed)


def customer_rfm_clusters(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(Star.read(spark, root).sales_view())


def late_delivery_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Held-out deliveries scored by a new model, which is stored in ``model_path`` or a fresh folder."""
    star = Star.read(spark, root)
    sv = star.sales_view(keep=SALES_VIEW_COLUMNS + ("delivery_status", "payment_type"))
    model_path = model_path or join_path(run_folder(spark, "late-delivery-model"), "pipeline")
    return late_model(star.delivery_dim, sv, model_path)


def late_delivery_scores(spark: SparkSession, root: str, records: DataFrame, model_path: str) -> DataFrame:
    """Incoming raw delivery records with their risk of being late, by a stored model."""
    star = Star.read(spark, root)
    return score_deliveries(records, star.order_dim, star.customer_dim, star.product_dim, model_path)


def late_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    star = Star.read(spark, root)
    return A.late_rate_by_state(star.delivery_dim, star.sales, star.customer_dim)


def late_delivery_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of mode, segment, category, size and quarter that run late more often than simpler ones."""
    star = Star.read(spark, root)
    return late_patterns(star.delivery_view, star.sales_view())


def demand_forecast(spark: SparkSession, root: str, months: int = 6) -> DataFrame:
    """Units that each product category is expected to sell in the coming months."""
    return forecast_demand(Star.read(spark, root).sales_view(), months)


def customer_lifetime_value(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """What each customer is expected to buy in the coming months."""
    return lifetime_value(Star.read(spark, root).sales_view(), months)


def order_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with how unlike the other lines of its product it is, and in what."""
    return anomaly_scores(Star.read(spark, root).order_dim)
