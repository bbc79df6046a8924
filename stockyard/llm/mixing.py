"""Mixing of sources to target weights by balanced (cube-method) sampling.

Every document of a source is wanted equally often, a fractional number of
times. Its whole part is taken as it is; the fractions are inclusion
probabilities that move through the null space of two constraints, the words
and the documents taken, until nearly all are 0 or 1. Blocks of a source do so
on their own and hand the one or two documents they leave open to the next
level, so no source has to fit one task.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.rows import with_row
from stockyard.session import checkpoint_root

#: Documents of a source that one task balances at a time.
BLOCK = 2_000
#: Documents of a source that are left for the landing problem, besides the open ones.
LANDING = 10
#: No document is taken more often.
MOST_COPIES = 3
#: Weights of the sources in code-point order, over and over.
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(units: DataFrame) -> DataFrame:
    """``(source, place, source_size, documents, target)`` of ``units(source, size)``.

    Targets share all words by weight. A target stops at ``MOST_COPIES`` times
    its source's words; the rest is shared again by weight among the others.
    One row for each source, ordered by code point with null last.
    """
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap")) / (
        F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    )
    return (
        totals.withColumn("place", place)
        .withColumns({"weight": weight, "cap": F.col("source_size") * MOST_COPIES})
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(every))  # the words for each unit of weight that use up the total
        .select("source", "place", "source_size", "documents", F.least("cap", F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def balance(size: np.ndarray, chance: np.ndarray, draw: np.random.Generator, land: bool) -> np.ndarray:
    """Inclusion chances moved to 0 or 1 while the expected words and documents stay the same.

    At most two stay open. To ``land``, these and ``LANDING`` documents of all
    sizes, which were kept out of the draw, are closed together at the
    combination whose words and number of documents come nearest.
    """
    chance = chance.copy()
    open_: list[int] = []
    sizes, draws = size.tolist(), draw.random(len(size)).tolist()
    moving = np.flatnonzero((chance > 0) & (chance < 1))
    last = moving[np.unique(np.linspace(0, len(moving) - 1, LANDING).astype(int))] if land and len(moving) else moving[:0]
    for i in np.setdiff1d(moving, last).tolist():
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[k] for k in open_)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        p = [float(chance[k]) for k in open_]
        ahead = min((1 - x) / w if w > 0 else x / -w for x, w in zip(p, way) if w)
        back = min(x / w if w > 0 else (1 - x) / -w for x, w in zip(p, way) if w)
        step = ahead if draws[i] * (ahead + back) < back else -back
        for k, x, w in zip(open_, p, way):
            x += step * w
            chance[k] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        open_ = [k for k in open_ if 0 < chance[k] < 1]
    if closing := [*open_, *last] if land else []:
        ways = np.array(list(itertools.product((0.0, 1.0), repeat=len(closing))))
        off = ways - chance[closing]
        chance[closing] = ways[(np.abs(off @ size[closing]) / max(1.0, size.mean()) + 0.01 * np.abs(off.sum(axis=1))).argmin()]
    return chance


def mix(units: DataFrame) -> DataFrame:
    """``units(row, draw, source, size)`` with ``source_size``, ``target`` and ``copies``, how often each is taken.

    ``row`` identifies a unit, and ``draw`` fixes its part in the draw, so reruns agree. Equal
    units may have equal draws; which of them is taken then hangs on ``row``.
    An empty table stays empty; units without words have no effect on the words
    taken and are taken as often as others of their source.
    """
    checkpoint_root(units.sparkSession)
    units = units.select("row", "draw", "source", "size").checkpoint()
    sources = source_targets(units).checkpoint()
    most = sources.agg(F.max("documents")).first()[0] or 0
    wanted = F.least(F.coalesce(F.col("target") / F.expr("nullif(source_size, 0)"), F.lit(1.0)), F.lit(float(MOST_COPIES)))
    state = (
        units.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("wanted", wanted)
        .select("row.file", "row.at", "draw", "place", "size", F.floor("wanted").cast("double").alias("whole"), (F.col("wanted") - F.floor("wanted")).alias("chance"))
    )
    done, blocks = [], -(-most // BLOCK)
    while True:
        block = F.pmod(F.xxhash64("draw"), F.lit(max(1, blocks)))
        state = state.withColumn("block", block).groupBy("place", "block").applyInPandas(_balanced(blocks <= 1), state.withColumn("block", block).schema).checkpoint()
        if blocks <= 1:
            done.append(state)
            break
        done.append(state.where("chance IN (0, 1)"))
        state = state.where("chance NOT IN (0, 1)").drop("block")
        blocks = -(-2 * blocks // BLOCK)
    taken = done[0]
    for x in done[1:]:
        taken = taken.unionByName(x)
    taken = taken.select(F.struct("file", "at").alias("row"), "place", "size", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))
    return taken.join(sources, "place").select("row", "source", "size", "source_size", "target", "copies")


def _balanced(land: bool):
    def run(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["size", "draw", "file", "at"], ascending=[False, True, True, True])  # so that small documents are open last
        seed = int.from_bytes(hashlib.sha256(repr(tuple(map(int, key))).encode()).digest()[:8], "big")
        own["chance"] = balance(own["size"].to_numpy(), own["chance"].to_numpy(), np.random.default_rng(seed), land)
        return own

    return run


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` packed into a struct ``doc``, with ``row``, ``source``, the words of the whole text as ``size``, and a ``draw`` by id and text."""
    words = F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long")
    return with_row(docs).select("doc", "row", F.xxhash64("doc.doc_id", "doc.text").alias("draw"), "doc.source", words.alias("size"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, columns unchanged."""
    rows = sized(docs)
    taken = mix(rows).where("copies > 0").select("row", "copies")
    return rows.select("row", "doc").join(taken, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
