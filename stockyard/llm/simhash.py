"""SimHash near-duplicate documents, found over one-wildcard segment variants."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import components
from stockyard.llm.hamming import linked, wildcard_masks
from stockyard.llm.rows import with_row
from stockyard.session import checkpoint_root

#: Shingles hashed at once, which bounds the memory of a very long text.
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case. A text with
    fewer words is one shingle; one without any, or null, has fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        rows = zip(*(parts[at + i : at + i + min(CHUNK, n - at)] for i in range(words))) if n > 1 or len(parts) == words else [parts]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(row), seed) for row in rows], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with the SimHash of column ``text`` as a signed long ``fp``."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, words) for x in texts], np.uint64).view(np.int64))

    return docs.withColumn("fp", hashed(text))


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``(doc_id, fp, component_id)`` for each row of ``docs(doc_id, text)``.

    Documents link when their fingerprints differ in at most ``bits`` (up to 3)
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Rows without a ``doc_id`` take part; a component
    of such rows alone has a null id.
    """
    rows, roots = _grouped(docs.select("doc_id", "text"), words, bits)
    least = roots.join(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "fp")
    named = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(roots.join(named, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay when one row of each near-duplicate group is kept.

    The row with the smallest ``doc_id`` stays, rows without one last; of
    repeated rows, one. ``docs`` is read twice; its columns come back unchanged.
    """
    whole = with_row(docs)
    rows, roots = _grouped(whole.select("row", "doc.doc_id", "doc.text"), words, bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.groupBy("fp").agg(F.min(order).alias("first")).join(roots, "fp")
    kept = first.groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return whole.join(kept, "row", "left_semi").select("doc.*")


def _grouped(docs: DataFrame, words: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """The rows with ``fp`` in place of the text, and ``(fp, root)`` for each distinct fingerprint.

    Each distinct fingerprint enters the search once, so exact copies cost nothing there.
    """
    if bits > 3:
        raise ValueError("the segment variants find fingerprints that differ in at most 3 bits")
    checkpoint_root(docs.sparkSession)
    rows = with_fingerprints(docs, words=words).drop("text").checkpoint()
    distinct = rows.select("fp").distinct()
    groups = components(linked(distinct, bits, wildcard_masks())).withColumnRenamed("node", "fp")
    return rows, distinct.join(groups, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))
