"""Reading the raw zone and the stored warehouse tables.

A raw zone is a folder holding one Parquet dataset per raw table, named
``<table>.parquet``. Reads are lazy; Catalyst prunes the columns a query
does not use and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockyard.schemas import RAW_TABLES
from stockyard.session import join_path


def raw_path(root: str, table: str) -> str:
    return join_path(root, f"{table}.parquet")


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw table of the zone at ``root``."""
    return spark.read.parquet(raw_path(root, table))


@dataclass(frozen=True)
class RawZone:
    """The four raw datasets of one load."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    deliveries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "RawZone":
        o, c, p, d = (read_raw(spark, root, t) for t in RAW_TABLES)
        return cls(o, c, p, d)

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(RAW_TABLES, (self.orders, self.customers, self.products, self.deliveries)))


def read_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """A table by catalog name, optionally qualified by database."""
    return spark.table(f"{database}.{table}" if database else table)
