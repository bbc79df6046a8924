"""Approximate, sampled and learned reports checked against exact answers and their error rules."""

import datetime

import numpy as np
import pandas as pd
import pytest

from compare import data_dir, duckdb_rows
from stockyard.operators.views import SALES_VIEW_COLUMNS
from stockyard.plans import reports
from stockyard.plans.expected_sql import with_star_schema

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return data_dir(ROOT)


def exact(root, sql):
    return duckdb_rows(root, with_star_schema(sql))[1]


def test_rfm_clusters_are_a_kmeans_fixed_point(spark, root):
    got = reports.customer_rfm_clusters(spark, root).toPandas()
    x = got[["recency_days", "frequency", "monetary"]].astype(float).to_numpy()
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    cluster = got["cluster"].to_numpy()
    assert sorted(set(cluster)) == [0, 1, 2, 3]
    means = np.array([z[cluster == j].mean(axis=0) for j in range(4)])
    dist = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert (dist[np.arange(len(z)), cluster] <= dist.min(axis=1) + 1e-9).all()


def _auc(label, score):
    ranks = pd.Series(score).rank().to_numpy()
    pos = label == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_stored_model_scores_new_records(spark, root, scratch):
    """Unknown orders and missing values get a score; days, status and risk play no part."""
    reports.late_delivery_model(spark, root, f"{scratch}/model")
    raw = spark.read.parquet(f"{root}/raw_deliveries.parquet").select("order_id", "shipping_date", "shipping_mode", "late_delivery_risk")
    odd = spark.createDataFrame([(-5, None, None, 0), (-5, None, None, 1), (-6, "junk", "by mule", None)], raw.schema)
    scored = reports.late_delivery_scores(spark, root, raw.unionByName(odd), f"{scratch}/model").toPandas()
    assert len(scored) == raw.count() + 3 and scored["p_late"].between(0, 1).all()
    assert scored.groupby(["order_id", "shipping_date", "shipping_mode"], dropna=False)["p_late"].nunique().max() == 1
    known = scored[scored["late_delivery_risk"].isin([0, 1])]
    late = known["late_delivery_risk"].to_numpy()
    by_mode = known.groupby("shipping_mode", dropna=False)["late_delivery_risk"].transform("mean")
    assert _auc(late, known["p_late"].to_numpy()) >= _auc(late, by_mode.to_numpy()) - 0.02
