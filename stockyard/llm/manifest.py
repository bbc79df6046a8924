"""A Merkle tree over the rows of a table, and proofs that a row belongs to it.

Rows of a group are leaves in order of a key. Every ``FAN`` neighbouring nodes
become one, level by level, up to the group's own root; the roots of all groups
form one more such tree. A block of leaves proves all of them together: it
works out the fewest nodes that it lacks, fetches these once, derives the nodes
in between from its own leaves and writes every leaf's proof from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.operators.facts import with_surrogate_key
from stockyard.session import checkpoint_root

#: Nodes that become one on the next level.
FAN = 16
#: Leaves that are proven together.
BLOCK = FAN**3
#: The tree of the groups' roots; groups have trees from 1.
TOP = 0
PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(*columns: str | Column) -> Column:
    """SHA-256 of the values in turn: ``-`` for a null, else its length in bytes, a colon and the value as text."""
    own = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in own]), 256)


def build(rows: DataFrame, group: str, key: str) -> tuple[DataFrame, DataFrame]:
    """The leaves ``(row, tree, place, nodes, trees, leaf)`` and the nodes ``(tree, level, place, digest)`` over them.

    ``rows`` hold their digest in column ``leaf`` and come back whole as ``row``. Groups are in order with null
    first, and so are the keys of each; rows with equal keys are in order of ``leaf``. ``nodes`` counts the leaves
    of a tree and ``trees`` the groups. An empty table has neither leaves nor nodes.
    """
    checkpoint_root(rows.sparkSession)
    own = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), "leaf").checkpoint()  # digests are taken once
    placed = with_surrogate_key(own, ["group", "key", "leaf"], "at").drop("key")
    groups = with_surrogate_key(placed.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("nodes")), ["group"], "tree").checkpoint()
    trees = groups.count()
    leaves = placed.join(groups.withColumnRenamed("group", "own"), F.col("group").eqNullSafe(F.col("own")))
    leaves = leaves.select("row", "tree", (F.col("at") - F.col("first")).alias("place"), "nodes", F.lit(trees).cast("long").alias("trees"), "leaf").checkpoint()
    below = _levels(leaves.select("tree", "place", "nodes", F.col("leaf").alias("digest")))
    roots = below.where("nodes = 1").select(F.lit(TOP).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees).cast("long").alias("nodes"), "digest")
    return leaves, below.unionByName(_levels(roots)).drop("nodes")


def _levels(nodes: DataFrame) -> DataFrame:
    """All nodes ``(tree, level, place, nodes, digest)`` above and including those of level 0."""
    level, out = 0, nodes.withColumn("level", F.lit(0))
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        level, most = level + 1, -(-most // FAN)
        runs = nodes.where("nodes > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("up"), F.ceil(F.col("nodes") / FAN).alias("nodes"))
        joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]), "")
        nodes = runs.agg(F.sha2(joined, 256).alias("digest")).select("tree", F.col("up").alias("place"), "nodes", "digest").checkpoint()
        out = out.unionByName(nodes.withColumn("level", F.lit(level)))
    return out


def root(nodes: DataFrame) -> str | None:
    """The digest that stands for the whole table; none if it is empty."""
    top = nodes.where(F.col("tree") == TOP).orderBy(F.col("level").desc()).first()
    return top and top["digest"]


def missing(places: np.ndarray, nodes: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level of a tree of ``nodes`` leaves, the places of nodes that the leaves at ``places`` need and can't derive."""
    level = 0
    while nodes > 1:
        up = np.unique(places // FAN)
        beside = (up[:, None] * FAN + np.arange(FAN)).ravel()
        yield level, np.setdiff1d(beside[beside < nodes], places)
        level, places, nodes = level + 1, up, -(-nodes // FAN)


def _steps(digests: dict[int, str], nodes: int, fetched: dict[tuple[int, int], str]) -> list[dict[int, tuple[str, str]]]:
    """For each level, the digests on the left and right of every node that leads up from the given leaves."""
    out = []
    while nodes > 1:
        level, steps, above = len(out), {}, {}
        for up in {at // FAN for at in digests}:
            run = range(up * FAN, min(nodes, (up + 1) * FAN))
            own = [digests[at] if at in digests else fetched[level, at] for at in run]
            above[up] = hashlib.sha256("".join(own).encode()).hexdigest()
            steps |= {at: ("".join(own[:k]), "".join(own[k + 1 :])) for k, at in enumerate(run) if at in digests}
        out.append(steps)
        digests, nodes = above, -(-nodes // FAN)
    return [*out, digests]


def proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(row, leaf, subroot, proof)`` for the given leaves, all of a table or some.

    ``subroot`` stands for the row's group. A proof has the digests on the left and right of the row's node on each level, from the leaf up to the root.
    """
    leaves = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))

    def wanted(own: pa.Table) -> pa.Table:
        tree, block, n, trees = (own[c][0].as_py() for c in ("tree", "block", "nodes", "trees"))
        found = [(tree, *x) for x in missing(own["place"].to_numpy(), n)] + [(TOP, *x) for x in missing(np.array([tree - 1]), trees)]
        sizes = [len(places) for *_, places in found]
        return pa.table({
            "for_tree": pa.array([tree] * sum(sizes), pa.int64()), "block": pa.array([block] * sum(sizes), pa.int64()),
            "tree": pa.array(np.repeat([t for t, *_ in found], sizes), pa.int64()), "level": pa.array(np.repeat([l for _, l, _ in found], sizes), pa.int32()),
            "place": pa.array(np.concatenate([np.empty(0, np.int64), *[p for *_, p in found]]), pa.int64()),
        })

    def expanded(own: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, n, trees = (own[c][0].as_py() for c in ("tree", "nodes", "trees"))
        held: dict[bool, dict] = {True: {}, False: {}}
        for t, level, place, digest_ in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest"))):
            held[t == TOP][level, place] = digest_
        places = own["place"].to_pylist()
        *steps, top = _steps(dict(zip(places, own["leaf"].to_pylist())), n, held[False])
        *over, _ = _steps({tree - 1: top[0]}, trees, held[True])
        over = [x[(tree - 1) // FAN**k] for k, x in enumerate(over)]
        lists = [[x[at // FAN**k] for k, x in enumerate(steps)] + over for at in places]
        own = own.select(["row", "leaf"]).append_column("subroot", pa.array([top[0]] * len(own)))
        return own.append_column("proof", pa.array(lists, PROOF))

    needs = leaves.select("tree", "block", "place", "nodes", "trees").groupBy("tree", "block").applyInArrow(wanted, "for_tree long, block long, tree long, level int, place long")
    fetched = needs.join(nodes, ["tree", "level", "place"])
    schema = StructType([*leaves.select("row", "leaf").schema, *StructType.fromDDL("subroot string, proof array<struct<left:string,right:string>>")])
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "block")).applyInArrow(expanded, schema)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest leads to along a proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda x, step: F.sha2(F.concat(step["left"], x, step["right"]), 256))
