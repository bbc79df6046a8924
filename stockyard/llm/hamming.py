"""Links between 64-bit fingerprints that differ in few bits.

Fingerprints are indexed under several bit masks chosen so that any two within
the wanted distance agree under at least one mask. Rows that share a mask and
its bits form a bucket. Inside a large bucket a search outward from one
fingerprint emits links that join each connected group, never all its pairs: a
fingerprint leaves the search as soon as it is reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import checkpoint_root

#: Fingerprints of a bucket that are searched together; larger buckets are first split by more bits.
BUCKET_ROWS = 1 << 18
#: Up to so many rows, a bucket's fingerprints are simply compared with one another.
PAIRED = 16
_ALL = (1 << 64) - 1


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def wildcard_masks(fixed: int = 0, free: int = _ALL) -> list[int]:
    """Masks under which fingerprints that differ in up to three of the ``free`` bits agree.

    The free bits are cut into two segments. Of three differing bits at most one
    falls into one of the two, so leaving out each bit of a segment in turn finds it.
    """
    bits = [i for i in range(64) if free >> i & 1]
    halves = bits[: len(bits) // 2], bits[len(bits) // 2 :]
    return [fixed | sum(1 << i for i in half if i != out) for half in halves for out in half]


def linked(fingerprints: DataFrame, bits: int, masks: list[int]) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints reachable by steps of at most ``bits`` bits.

    ``fingerprints`` has one row per distinct value in a long column ``fp``; at
    most 64 masks, which must suit ``bits`` (up to 3). A bucket of more than
    ``BUCKET_ROWS`` rows is dealt out again under masks that fix more bits,
    which leaves at most 2^20 distinct values in each.
    """
    checkpoint_root(fingerprints.sparkSession)
    index = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(_signed(m)).alias("m")) for i, m in enumerate(masks)])
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # each value becomes many rows, so few bytes are much work: without a number, Spark would join them in few tasks
    keyed = fingerprints.repartition(tasks, "fp").select("fp", F.explode(index).alias("x")).select(
        # the last six bits name the mask; equal hashes of other bits only cost a comparison
        F.xxhash64(F.col("fp").bitwiseAND(F.col("x.m")), "x.i").bitwiseAND(F.lit(-64)).bitwiseOR(F.col("x.i")).alias("key"),
        "fp",
    )
    found = _searched(keyed, bits, BUCKET_ROWS).checkpoint()
    large = found.where("b IS NULL").select("key", F.col("a").alias("fp"))
    links = found.where("b IS NOT NULL").select("a", "b")
    if large.isEmpty():
        return links
    finer = [np.array(wildcard_masks(m, _ALL ^ m), dtype=np.uint64) for m in masks]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for key, own in x.groupby("key"):
                fp = own["fp"].to_numpy()
                for k, m in enumerate(finer[key & 63]):
                    part = (fp.view(np.uint64) & m) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((key ^ k * 0x632BE59BD9B4E019) & _ALL)
                    yield pd.DataFrame({"key": part.view(np.int64), "fp": fp})

    return links.unionByName(_searched(large.mapInPandas(split, "key long, fp long"), bits, None).select("a", "b"))


def _searched(keyed: DataFrame, bits: int, most: int | None) -> DataFrame:
    """``(key, a, b)`` links of each bucket; members ``(key, a, null)`` of those with over ``most`` rows."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, fps, passing = np.empty(0, np.int64), np.empty(0, np.int64), None
        for x in batches:
            keys, fps = np.concatenate([keys, x["key"].to_numpy()]), np.concatenate([fps, x["fp"].to_numpy()])
            last = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
            if most is not None and len(keys) - last > most:
                passing = keys[-1]
            if passing is not None:
                own = keys == passing
                yield pd.DataFrame({"key": keys[own], "a": fps[own], "b": None})
                if keys[-1] != passing:
                    passing = None
                keys, fps = keys[~own], fps[~own]
                last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield _bucket_links(keys[:last], fps[:last], bits)
            keys, fps = keys[last:], fps[last:]
        yield _bucket_links(keys, fps, bits)

    return keyed.repartition("key").sortWithinPartitions("key", "fp").mapInPandas(search, "key long, a long, b long")


def _bucket_links(keys: np.ndarray, fps: np.ndarray, bits: int) -> pd.DataFrame:
    """Links of the buckets in rows sorted by key."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= PAIRED, sizes)
    key, a, b = [keys[:0]], [fps[:0]], [fps[:0]]
    for d in range(1, min(PAIRED, len(keys))):
        left = np.flatnonzero((keys[d:] == keys[:-d]) & small[d:])
        if not len(left):
            break
        left = left[np.bitwise_count(fps[left].view(np.uint64) ^ fps[left + d].view(np.uint64)) <= bits]
        key, a, b = [*key, keys[left]], [*a, fps[left]], [*b, fps[left + d]]
    for at, n in zip(starts[sizes > PAIRED], sizes[sizes > PAIRED]):
        for x, near in reached(fps[at : at + n].view(np.uint64), bits):
            key.append(np.full(len(near), keys[at]))
            a.append(np.full(len(near), x).view(np.int64))
            b.append(near.view(np.int64))
    return pd.DataFrame({"key": np.concatenate(key), "a": np.concatenate(a), "b": np.concatenate(b)}).astype({"b": "Int64"})


def reached(left: np.ndarray, bits: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """For each fingerprint in turn, those within ``bits`` that no earlier one reached."""
    edge: list[np.uint64] = []
    while len(left):
        if not edge:
            edge, left = [left[0]], left[1:]
        x = edge.pop()
        near = np.bitwise_count(left ^ x) <= bits
        if near.any():
            yield x, left[near]
            edge.extend(left[near])
            left = left[~near]
