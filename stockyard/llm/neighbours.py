"""Nearest vectors by cosine through learned partitions.

A neighbour graph over a bounded sample is cut into balanced partitions. A
small classifier learns in which partitions a vector's neighbours lie; it
places every vector of the table and routes queries to their most probable
partitions, where all vectors are ranked by the exact measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.samples import sampled
from stockyard.session import checkpoint_root

#: Vectors that the graph and the classifier are built on.
SAMPLE = 8_192
PARTITIONS = 32
#: Neighbours of each vector in the graph.
DEGREE = 10
#: Share of the sample's true neighbours that the probed partitions must hold.
RECALL = 0.95
#: Vectors and queries of a partition that meet in one task.
VECTORS, QUERIES = 16_384, 2_048


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer over partitions, and how many of them a query visits."""

    layers: tuple[np.ndarray, ...]
    probes: int = 1

    def scores(self, unit: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.maximum(unit @ w + b, 0) @ v + c


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that very large or small components don't overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def neighbour_graph(unit: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """For each vector the ``degree`` nearest others."""
    out = np.empty((len(unit), degree), int)  # filled in place: slices of a block's ranking would keep all of it
    for at in range(0, len(unit), 256):
        near = -unit[at : at + 256] @ unit.T
        near[np.arange(len(near)), at + np.arange(len(near))] = np.inf
        out[at : at + 256] = np.argpartition(near, degree, axis=1)[:, :degree]
    return out


def balanced_partitions(unit: np.ndarray, near: np.ndarray, parts: int, draw: np.random.Generator) -> np.ndarray:
    """A partition for each vector: few graph links are cut and none exceeds the mean by over a tenth.

    Starts from nearest centres with room left, then moves vectors to the
    partition of most of their neighbours as long as it has room.
    """
    n, room = len(unit), int(np.ceil(1.1 * len(unit) / parts))
    centres = unit[draw.choice(n, parts, replace=False)]
    for _ in range(8):
        best = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, best, unit)
        empty = np.linalg.norm(sums, axis=1) < 1e-9
        sums[empty] = unit[draw.choice(n, int(empty.sum()))]
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    fit = unit @ centres.T
    part, sizes = np.empty(n, int), np.zeros(parts, int)
    for i in np.argsort(-fit.max(axis=1), kind="stable"):
        part[i] = next(p for p in np.argsort(-fit[i], kind="stable") if sizes[p] < room)
        sizes[part[i]] += 1
    ends = np.concatenate([near.ravel(), np.repeat(np.arange(n), near.shape[1])])
    other = np.concatenate([np.repeat(np.arange(n), near.shape[1]), near.ravel()])[np.argsort(ends, kind="stable")]
    links = np.split(other, np.cumsum(np.bincount(ends, minlength=n))[:-1])
    moved = n
    while moved > n // 100:  # each move cuts fewer links, so this ends
        moved = 0
        for i in draw.permutation(n):
            count = np.bincount(part[links[i]], minlength=parts)
            to = np.where(sizes < room, count, -1).argmax()
            if sizes[to] < room and count[to] > count[part[i]]:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i], moved = to, moved + 1
    return part


def train(unit: np.ndarray, seed: int = 0) -> Router:
    """Partition a sample and fit the classifier to where each vector's neighbours lie."""
    draw, (n, width) = np.random.default_rng(seed), unit.shape
    parts = min(PARTITIONS, n // 256)
    if parts < 2:
        return Router((np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)))
    near = neighbour_graph(unit)
    part = balanced_partitions(unit, near, parts, draw)
    wanted = np.eye(parts)[part] * DEGREE / 2
    for k in range(DEGREE):
        wanted[np.arange(n), part[near[:, k]]] += 1
    wanted /= wanted.sum(axis=1, keepdims=True)
    hidden = 128
    layers = [draw.normal(size=(width, hidden)) * 4 * np.sqrt(2 / width), np.zeros(hidden), draw.normal(size=(hidden, parts)) / np.sqrt(hidden), np.zeros(parts)]
    mean, square = [0 * x for x in layers], [0 * x for x in layers]
    for t in range(1, 1501):
        rows = draw.integers(0, n, 512)
        x = unit[rows]
        h = np.maximum(x @ layers[0] + layers[1], 0)
        z = h @ layers[2] + layers[3]
        e = np.exp(z - z.max(axis=1, keepdims=True))
        g = (e / e.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
        back = (g @ layers[2].T) * (h > 0)
        for k, slope in enumerate((x.T @ back, back.sum(axis=0), h.T @ g, g.sum(axis=0))):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            layers[k] = layers[k] - 3e-3 * mean[k] / (1 - 0.9**t) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
    found = Router(tuple(layers))
    order = np.argsort(-found.scores(unit), axis=1, kind="stable")
    rank = np.argsort(order, axis=1)  # of each partition for each vector
    place = order[:, 0]
    needed = np.sort(rank[np.repeat(np.arange(n), 5), place[near[:, :5]].ravel()])
    return Router(found.layers, int(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1)


def usable(vectors: DataFrame) -> DataFrame:
    """One ``(vec_id, v)`` for each id, without vectors that are null, empty, zero or hold null or non-finite components.

    Of several vectors with one id, the smallest counts; rows without an id are left out.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).groupBy("vec_id").agg(F.min(v).alias("v"))


def nearest(vectors: DataFrame, queries: str, count: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest found for each row that meets the condition ``queries``.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length. Ties go to
    the smaller id, and a vector is no neighbour of itself. Equal vectors are
    searched once; of each such group the ``count + 1`` smallest ids are kept,
    since no more can appear in any answer.
    """
    checkpoint_root(vectors.sparkSession)
    clean = usable(vectors).checkpoint()
    first = clean.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))).where(F.col("n") <= count + 1)
    groups = first.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("rep", F.col("ids")[0]).checkpoint()
    sample = sampled(groups, "rep", SAMPLE).select("rep", "v").toPandas().sort_values("rep")["v"]
    if not len(sample):
        return clean.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    router = train(units(np.stack(sample.to_list())))

    @F.pandas_udf("array<int>")
    def probable(v: pd.Series) -> pd.Series:
        return pd.Series(list(np.argsort(-router.scores(units(np.stack(v.to_list()))), axis=1, kind="stable")[:, : router.probes].astype("int32")))

    placed = groups.withColumn("parts", probable("v")).checkpoint()
    asked = clean.where(queries).join(groups.select("v", "rep"), "v").select(F.col("vec_id").alias("query_id"), "rep").checkpoint()
    wanted = placed.join(asked.select("rep").distinct(), "rep", "left_semi").select("rep", "v", F.explode("parts").alias("part"))
    indexed = placed.select("rep", "v", F.col("parts")[0].alias("part"))
    sizes = indexed.groupBy("part").agg(F.ceil(F.count("*") / VECTORS).alias("chunks"))
    loads = wanted.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).alias("blocks"))
    grid = F.broadcast(sizes.join(loads, "part"))  # a row for each partition

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one of their own side's parts, repeated for each part of the other side."""
        met = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        return rows.join(grid, "part").select("part", "rep", "v", F.pmod(F.xxhash64("rep"), f"{own}s").alias(own), met)

    left = spread(wanted, "block", "chunk")
    right = spread(indexed, "chunk", "block").withColumnsRenamed({"rep": "near", "v": "vector"})
    keys = ["part", "block", "chunk"]

    def ranked(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"rep": [], "near": [], "score": []}), *_nearest(asking, there, count + 1)])

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(ranked, "rep long, near long, score double")
    answers = (
        found.join(groups.select(F.col("rep").alias("near"), "ids"), "near")
        .join(asked, "rep")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id <> query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _nearest(asking: pd.DataFrame, there: pd.DataFrame, count: int) -> Iterator[pd.DataFrame]:
    if not len(asking) or not len(there):
        return
    ids, v = there["near"].to_numpy(), np.stack(there["vector"].to_list())
    norms, unit = np.linalg.norm(v, axis=1), units(v)
    for at in range(0, len(asking), 256):
        own = asking[at : at + 256]
        q = np.stack(own["v"].to_list())
        near = units(q) @ unit.T
        least = np.partition(near, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(q), -np.inf)
        for rep, x, row, low in zip(own["rep"], q, near, least):
            some = np.flatnonzero(row >= low - 1e-12)
            # the product above may round equal vectors differently, so the short list is measured one by one
            score = (v[some] * x).sum(axis=1) / (norms[some] * np.linalg.norm(x))
            best = np.lexsort((ids[some], -score))[:count]
            yield pd.DataFrame({"rep": rep, "near": ids[some][best], "score": score[best]})
