"""Even and stable placement of rows on shards by a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own;
the shards take turns claiming their best free slot. A row finds its shard by
one hash and one lookup in the broadcast table. When a shard leaves, nearly
only its own slots change hands.
"""

from __future__ import annotations

import hashlib
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime. Shares of shards differ by at most one slot, under 1 % from 100 slots for each shard on.
SLOTS = 65_537


def filled_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("needs distinct shard names, at least one and no more than slots")
    if slots < 3 or any(slots % d == 0 for d in range(2, isqrt(slots) + 1)):
        raise ValueError("the number of slots must be an odd prime, so that every step visits all slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as ``(slot, shard)``."""
    names, owners = (F.lit("\n".join(map(str, x))) for x in (shards, filled_table(shards, slots)))
    owned = spark.range(1).select(F.split(names, "\n").alias("names"), F.posexplode(F.split(owners, "\n")).alias("slot", "owner"))
    return owned.select("slot", F.element_at("names", F.col("owner").cast("int") + 1).alias("shard"))


def place(rows: DataFrame, keys: list[str], spread: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``; equal keys share a shard.

    Rows whose keys are all null are spread by the columns ``spread`` instead
    of meeting in one shard. Existing columns named slot or shard are replaced.
    """
    keyed = F.when(F.greatest(*[F.col(k).isNotNull() for k in keys], F.lit(False)), F.xxhash64(*keys)).otherwise(F.xxhash64(*spread))
    slotted = rows.drop("shard").withColumn("slot", F.pmod(keyed, F.lit(slots)).cast("int"))
    return slotted.join(F.broadcast(lookup_table(rows.sparkSession, shards, slots)), "slot").select(
        *[c for c in slotted.columns if c != "slot"], "slot", "shard"
    )
