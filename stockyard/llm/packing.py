"""Packing of documents into fixed windows by non-negative least squares.

Documents become pieces of at most one window. Only the histogram of piece
lengths reaches the driver: combinations of up to three lengths that fill the
window are enumerated, their repeat counts solved against the histogram and
rounded, and what they leave is packed greedily, still as counts. Each piece
then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import json
from struct import pack as packed
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.session import checkpoint_root

#: Lengths over FINE tokens are planned as if rounded up to a multiple of GRAIN.
GRAIN, FINE = 8, 16
#: White-space separated words whose ids a task remembers.
KNOWN_WORDS = 1_000_000


class WordIds:
    """Token ids of texts as little-endian unsigned 32-bit numbers, remembered word by word.

    For tokenizers that drop white space, ignore case and start a new token
    between a letter and a comma or full stop.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer, self._known = Tokenizer.from_str(definition), {b"": b""}
        self._model = self._tokenizer.model

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        # bytes.lower() changes A-Z only; the tokenizer does the rest
        words = [(text or "").encode("utf-8", "replace").lower().replace(b"\n", b" ").split(b" ") for text in texts]
        if len(self._known) > KNOWN_WORDS:
            self._known = {b"": b""}
        self._learn(set().union(*words).difference(self._known))
        known = self._known
        return [b"".join([known[w] for w in own]) for own in words]

    def _learn(self, words: set[bytes]) -> None:
        known, tokenize = self._known, self._model.tokenize
        marked = {w for w in words if w[-1:] in (b",", b".") and w[-2:-1].isalpha()}
        new = (words - marked | {w[:-1] for w in marked} | {b",", b"."}).difference(known)
        plain = {w for w in new if w.isalpha()}  # only a-z: one word for the model, with nothing to normalise
        for w in plain:
            known[w] = packed(f"<{len(t := tokenize(w.decode()))}I", *[x.id for x in t])
        mixed = list(new - plain)
        text = [w.decode() for w in mixed]
        starts = np.cumsum([0, *(len(w) + 1 for w in text)])
        found = self._tokenizer.encode(" ".join(text), add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        cuts = (4 * np.searchsorted([a for a, _ in found.offsets], starts)).tolist()
        known.update((w, ids[a:b]) for w, a, b in zip(mixed, cuts, cuts[1:]))
        known.update((w, known[w[:-1]] + known[w[-1:]]) for w in marked)


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of every row of ``docs(doc_id, text)``: ``doc_id, start, length, doc_tokens, ids``.

    Whole texts are tokenized and closed by ``end_id``; a null text is empty. A
    document longer than the window is cut after each full window. ``ids`` is
    binary, four little-endian bytes for each id.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(json.dumps(json.load(f)))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_ids = WordIds(definition.value)
        for x in batches:
            for at in range(0, len(x), 128):
                own = x[at : at + 128]
                rows = [
                    (doc, start // 4, len(part := ids[start : start + 4 * window]) // 4, len(ids) // 4, part)
                    for doc, ids in zip(own["doc_id"], (i + end for i in word_ids(own["text"].tolist())))
                    for start in range(0, len(ids), 4 * window)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x without negative values that minimises ``|a x - b|``, by the active-set method."""
    n = a.shape[1]
    x, used = np.zeros(n), np.zeros(n, bool)
    least = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * n):
        pull = np.where(used, -np.inf, a.T @ (b - a @ x))
        if pull.max(initial=-np.inf) <= least:
            break
        used[pull.argmax()] = True
        while True:
            best = np.zeros(n)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (best <= 0)
            if not low.any():
                break
            x += (x[low] / (x[low] - best[low]).clip(1e-300)).min() * (best - x)
            used &= x > 1e-12
            x[~used] = 0
        x = best
    return x


def plan(histogram: dict[int, int], window: int) -> list[tuple[dict[int, int], int]]:
    """Combinations ``({length: times}, repeats)`` that use up ``{length: pieces}`` in windows of ``window``."""
    left, out = {n: c for n, c in histogram.items() if c}, []
    sizes = [n for n in sorted(left) if n % GRAIN == 0 or n == window]
    here = set(sizes)
    combos = [(window,)] if window in here else []
    combos += [(a, window - a) for a in sizes if 2 * a <= window and window - a in here]
    combos += [(a, b, window - a - b) for a in sizes for b in sizes if a <= b <= window - a - b and window - a - b in here]
    if combos:
        row = {n: i for i, n in enumerate(sizes)}
        a = np.zeros((len(sizes), len(combos)))
        for j, combo in enumerate(combos):
            for n in combo:
                a[row[n], j] += 1
        counts = np.array([left[n] for n in sizes], float)
        repeats = nonnegative_least_squares(a, counts / counts.max()) * counts.max()
        for j in np.argsort(-repeats, kind="stable"):
            uses = {n: combos[j].count(n) for n in set(combos[j])}
            if times := min(round(repeats[j]), *(left[n] // k for n, k in uses.items())):
                out.append((uses, times))
                left = {n: c - times * uses.get(n, 0) for n, c in left.items()}
    while left := {n: c for n, c in left.items() if c}:
        uses, space = {}, window
        for n in sorted(left, reverse=True):
            if k := min(left[n], space // n):
                uses[n], space = k, space - k * n
        times = min(left[n] // k for n, k in uses.items())
        out.append((uses, times))
        left = {n: c - times * uses.get(n, 0) for n, c in left.items()}
    return out


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where the windows are filled from 0 without gaps.

    ``pieces`` has a positive ``length`` of at most ``window`` and any other
    columns, which stay; names that start with an underscore are reserved. An
    empty table stays empty.
    """
    checkpoint_root(spark := pieces.sparkSession)
    rounded = F.when(F.col("length") <= FINE, F.col("length")).otherwise(F.least(F.ceil(F.col("length") / GRAIN) * GRAIN, F.lit(window)))
    stored = pieces.withColumn("_size", rounded.cast("int")).checkpoint()
    stored = stored.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    counts = stored.groupBy("_size", "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_size").orderBy("_part")) - F.col("_n")
    histogram = {r._size: r.n for r in counts.groupBy("_size").agg(F.sum("_n").alias("n")).collect()}
    places, sequence, used = [], 0, dict.fromkeys(histogram, 0)
    for uses, times in plan(histogram, window):
        for n, k in uses.items():
            places.append((n, used[n], used[n] + k * times, sequence, times))
            used[n] += k * times
        sequence += times
    table = spark.createDataFrame(places, "_size int, _from long, _to long, _first long, _times long")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_size", "_part").orderBy("_row")) - 1
    placed = (
        stored.join(counts.withColumn("_before", before).drop("_n"), ["_size", "_part"])
        .withColumn("_rank", rank)
        .join(F.broadcast(table.withColumnRenamed("_size", "_s")), F.expr("_size = _s AND _rank >= _from AND _rank < _to"))
        .withColumn("sequence_id", F.expr("_first + (_rank - _from) % _times"))
    )
    order = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank")
    offset = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return placed.withColumn("offset", offset).select(*pieces.columns, "sequence_id", "offset")
