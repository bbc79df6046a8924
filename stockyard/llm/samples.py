"""Bounded samples that are the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, never more, chosen by a hash of ``key``; all rows if there are no more than that.

    Rows are dropped where they are read, so only the sample moves.
    """
    n = rows.count()
    share = 1.0 if n <= most else 0.95 * most / n
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_PARTS)) < int(share * _PARTS)).limit(most)
