"""The star schema of one load, built lazily from a raw zone or opened from the stored warehouse.

Reports share one object so that each dimension, the fact and the views
are declared once per query plan. Nothing runs until an action, except
numbering the fact (``fact``), which stores its rows to pin their
positions; reports that do not show ``fact_id`` use ``sales`` instead and
skip that step. A stored warehouse has its fact already, so its reports
read it and join nothing to rebuild it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import dimensions as D
from stockyard.operators import facts as FX
from stockyard.operators import views as V
from stockyard.schemas import WAREHOUSE_TABLES
from stockyard.sources.tables import RawZone, read_table


class Star:
    def __init__(self, order_dim: DataFrame, customer_dim: DataFrame, product_dim: DataFrame, delivery_dim: DataFrame,
                 fact_sales: DataFrame | None = None):
        self.order_dim = order_dim
        self.customer_dim = customer_dim
        self.product_dim = product_dim
        self.delivery_dim = delivery_dim
        self._stored_fact = fact_sales

    @classmethod
    def from_zone(cls, zone: RawZone) -> "Star":
        return cls(
            D.order_dim(zone.orders),
            D.customer_dim(zone.customers),
            D.product_dim(zone.products),
            D.delivery_dim(zone.deliveries),
        )

    @classmethod
    def stored(cls, spark: SparkSession, database: str = "warehouse") -> "Star":
        """The published dimensions and fact of a catalog database."""
        return cls(**{t: read_table(spark, t, database) for t in WAREHOUSE_TABLES})

    @classmethod
    def read(cls, spark: SparkSession, source: str | "Star") -> "Star":
        """The star over the raw tables in a folder; one that is open already stays as it is."""
        return source if isinstance(source, Star) else cls.from_zone(RawZone.read(spark, source))

    @cached_property
    def sales(self) -> DataFrame:
        """Fact rows without ``fact_id``."""
        if self._stored_fact is not None:
            return self._stored_fact.drop("fact_id")
        return FX.aggregate_sales(self.order_dim, self.customer_dim, self.product_dim, self.delivery_dim)

    @cached_property
    def fact(self) -> DataFrame:
        """Fact rows numbered 1..N in grain order."""
        if self._stored_fact is not None:
            return self._stored_fact
        return FX.fact_sales(self.order_dim, self.customer_dim, self.product_dim, self.delivery_dim)

    def sales_view(self, numbered: bool = False, keep: tuple[str, ...] = V.SALES_VIEW_COLUMNS) -> DataFrame:
        return V.sales_view(self.fact if numbered else self.sales, self.product_dim, keep)

    @cached_property
    def delivery_view(self) -> DataFrame:
        return V.delivery_view(self.delivery_dim, self.sales)
