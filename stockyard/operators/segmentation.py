"""Customer segmentation on recency, frequency and monetary value (RFM).

Features are one aggregate over the sales view. Clustering starts from
Spark ML's distributed k-means (k-means|| seeding) and is then refined with
Lloyd steps written as DataFrame expressions until no customer changes
cluster, so the result is an exact fixed point: every customer is nearest
to the mean of its own cluster. Only the k centroids (k x 3 numbers) ever
travel to the driver; each step's assignment is checkpointed to keep the
lineage short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("recency_days", "frequency", "monetary")


def rfm_features(sales_view: DataFrame) -> DataFrame:
    """Per customer with dated sales: days since last shipment, distinct orders, gross sales."""
    dated = sales_view.where(F.col("shipping_date").isNotNull())
    per = dated.groupBy("order_customer_id").agg(
        F.max("shipping_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("double").alias("monetary"),
    ).checkpoint(eager=True)
    latest = per.agg(F.max("_last")).collect()[0][0]
    return per.select(
        "order_customer_id",
        F.datediff(F.lit(latest), "_last").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def standardise(df: DataFrame, columns=FEATURES) -> DataFrame:
    """Add ``z_<c>``: minus the mean, divided by the population standard deviation when it is not 0."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns]).collect()[0]
    z = []
    for c in columns:
        centred = F.col(c).cast("double") - F.lit(stats[f"_m_{c}"] or 0.0)
        sd = stats[f"_s_{c}"] or 0.0
        z.append((centred / F.lit(sd) if sd > 0 else centred).alias(f"z_{c}"))
    return df.select(*df.columns, *z)


def _nearest(centroids: list[list[float]], dims: list[str]) -> Column:
    """Index of the nearest centroid (lowest index among ties)."""
    dist = [reduce(lambda a, b: a + b, [(F.col(d) - F.lit(float(c[i]))) ** 2 for i, d in enumerate(dims)])
            for c in centroids]
    best = F.least(*dist) if len(dist) > 1 else dist[0]
    choice = None
    for j, d in enumerate(dist):
        choice = (F if choice is None else choice).when(d == best, j)
    return choice


def kmeans_fixed_point(points: DataFrame, dims: list[str], k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each row a ``cluster`` in 0..k-1 that is a fixed point of k-means on ``dims``.

    A row moves only to a mean nearer than its own by more than 1e-9. Every
    move lowers the total squared distance, so the steps end. With fewer
    than ``k`` different points some clusters stay empty.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=dims, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]

    assigned = points.withColumn("cluster", _nearest(centroids, dims)).checkpoint(eager=True)
    while True:
        means = assigned.groupBy("cluster").agg(*[F.avg(d).alias(d) for d in dims]).collect()
        found = {int(r["cluster"]): [r[d] for d in dims] for r in means}
        if len(found) < k:
            # Reseed an empty cluster with the point farthest from its centroid.
            far = assigned.withColumn("_gap", _gap(found, dims)).orderBy(F.desc("_gap")).limit(k - len(found))
            extra = [[r[d] for d in dims] for r in far.where(F.col("_gap") > 1e-18).collect()]
            for j in range(k):
                if j not in found and extra:
                    found[j] = extra.pop()
        used = sorted(found)
        nearest = F.element_at(F.array(*map(F.lit, used)), _nearest([found[j] for j in used], dims) + 1)
        step = assigned.withColumn("_next", nearest)
        nearer = F.sqrt(_gap(found, dims)) - F.sqrt(_gap(found, dims, "_next")) > 1e-9
        moved = step.where(nearer).limit(1).count()
        if not moved:
            break
        assigned = step.select(*points.columns, F.when(nearer, F.col("_next")).otherwise(F.col("cluster")).alias("cluster")
                               ).checkpoint(eager=True)
    return assigned.withColumn("cluster", F.col("cluster").cast("int"))


def _gap(centroids: dict[int, list[float]], dims: list[str], cluster: str = "cluster") -> Column:
    """Squared distance to the mean of the cluster named in a column."""
    cases = None
    for j, c in centroids.items():
        d = reduce(lambda a, b: a + b, [(F.col(x) - F.lit(float(c[i]))) ** 2 for i, x in enumerate(dims)])
        cases = (F if cases is None else cases).when(F.col(cluster) == j, d)
    return cases


def customer_rfm_clusters(sales_view: DataFrame, k: int = 4) -> DataFrame:
    feats = standardise(rfm_features(sales_view))
    z = [f"z_{c}" for c in FEATURES]
    clustered = kmeans_fixed_point(feats, z, k)
    return clustered.select("order_customer_id", *FEATURES, "cluster")
