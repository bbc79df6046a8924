"""Passages of a text that repeat one stretch of words over and over.

A run is a maximal stretch of words with a smallest period. Its first word and
the word one period later start a maximal pair: two equal passages that differ
in the words before and behind them. Such pairs stand in the tree of intervals
of the suffix array whose suffixes start alike. The tree is walked bottom-up;
every interval keeps its positions in order, as lists of neighbours with the same
word on their left, and only where two lists meet can a pair be maximal. A pair
whose distance is short enough for its length is a run, which needs no extension.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: A run has at least this many words, and this many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Words of every suffix that are compared first; a run's pair shares at least these.
FIRST = LEAST_WORDS - 1
#: Characters of documents that are searched together. A longer document is searched alone.
CHUNK = 1 << 21
RUNS = "array<struct<start:long,length:long,period:long>>"


def repeated_suffixes(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes whose first words occur again in their document, in lexical order, and how many words each shares with the one before.

    ``words`` are numbers from 1; ``FIRST`` zeros stand behind every document and
    one before the first. ``doc`` numbers the document of each place. Takes memory for each word in
    proportion to the logarithm of the longest repeated passage.
    """
    width, none = FIRST, np.empty(0, np.int64)
    n = len(words) - width + 1
    key = doc[:n].astype(np.uint64)
    for k in range(width):
        key = (key ^ words[k : n + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    # most passages are alone in their slot of a table, so few have to be sorted
    slots = (key >> np.uint64(64 - max(10, n.bit_length() + 2))).astype(np.int64)
    own = np.flatnonzero((np.bincount(slots)[slots] > 1) & (words[:n] > 0) & (words[width - 1 : n + width - 1] > 0))
    own = own[np.argsort(key[own], kind="stable")]
    same = key[own][1:] == key[own][:-1]
    own = own[np.r_[False, same] | np.r_[same, False]] if len(own) else own
    if not len(own):
        return none, none
    # lexical ranks of the first words, also where those behind a repeated passage start
    placed = np.unique(np.r_[own, own + width])
    placed = placed[placed < n]
    parts = [words[placed + k] for k in range(width)]
    order = np.lexsort([*parts[::-1], doc[placed]])
    new = np.r_[True, (doc[placed][order][1:] != doc[placed][order][:-1]) | np.logical_or.reduce([x[order][1:] != x[order][:-1] for x in parts])]
    rank = np.zeros(len(words) + 1, np.int32)
    rank[placed[order]] = np.maximum.accumulate(np.where(new, np.arange(1, len(order) + 1), 0))
    ranks, open_ = [rank], own
    while len(open_):  # double the words compared until every suffix has a rank of its own
        pair = rank[open_].astype(np.int64) << 32 | rank[np.minimum(open_ + width, len(words))]
        order = np.argsort(pair, kind="stable")
        open_, pair = open_[order], pair[order]
        first = np.r_[True, pair[1:] != pair[:-1]]
        group = np.r_[True, pair[1:] >> 32 != pair[:-1] >> 32]
        at = np.arange(len(open_))
        rank = rank.copy()  # equal suffixes share the least of their places, so parts of a group fit in between
        rank[open_] += (np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))).astype(np.int32)
        ranks.append(rank)
        open_, width = open_[~(first & np.r_[first[1:], True])], 2 * width
    own = own[np.argsort(rank[own])]
    a, b = own[:-1].copy(), own[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        size = FIRST << level
        equal = (ranks[level][a] == ranks[level][b]) & (ranks[level][a] > 0)
        shared += equal * size
        a, b = a + equal * size, b + equal * size
    equal = np.ones(len(a), bool)
    for _ in range(FIRST - 1):
        equal &= (words[a] == words[b]) & (words[a] > 0)
        shared += equal
        a, b = a + equal, b + equal
    return own, np.r_[0, shared]


def maximal_pairs(words: np.ndarray, order: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(start, length, distance)`` of the maximal pairs that are runs; a run may come again with a multiple of its period.

    Where suffixes share ``n`` words, occurrences at most ``n / 3`` apart are evenly
    spaced and have the same word on their left, but for the first. So of two lists
    only the ends that meet can be a pair.
    """
    left = dict(zip(order.tolist(), words[order - 1].tolist()))  # of a document's first word: zero
    intervals: list[list[int]] = []  # open ones, from the outermost inwards
    common: list[int] = []  # words that each shares with the next
    for position, n in zip([*order.tolist(), -1], [*shared.tolist(), 0]):
        while common and common[-1] > n:
            words_shared, more, fewer = common.pop(), intervals.pop(), intervals.pop()
            if len(more) < len(fewer):
                more, fewer = fewer, more
            reach = words_shared // (LEAST_REPEATS - 1)
            for x in fewer:
                at = bisect_left(more, x)
                for y in more[max(0, at - 1) : at + 1]:
                    if abs(x - y) <= reach and left[x] != left[y]:
                        yield min(x, y), words_shared + abs(x - y), abs(x - y)
            if 16 * len(fewer) < len(more):
                for x in fewer:
                    insort(more, x)
            else:
                more += fewer
                more.sort()
            intervals.append(more)
        if n < FIRST:
            intervals = []
        else:
            common.append(n)
        intervals.append([position])


def found_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of each text's runs, in order, for texts given as their words."""
    number = defaultdict(count(1).__next__)
    sizes = np.array([len(x) for x in texts], np.int64)
    first = np.r_[0, np.cumsum(sizes + FIRST)] + 1
    words = np.zeros(first[-1], np.int32)
    for own, at in zip(texts, first):
        words[at : at + len(own)] = np.fromiter(map(number.__getitem__, own), np.int32, len(own))
    doc = np.repeat(np.arange(len(texts) + 1, dtype=np.int32), np.r_[1, sizes + FIRST])
    out: list[dict] = [{} for _ in texts]
    for start, length, period in maximal_pairs(words, *repeated_suffixes(words, doc)):
        own = out[doc[start] - 1]
        key = start - int(first[doc[start] - 1]), length
        own[key] = min(period, own.get(key, period))
    return [sorted((*key, period) for key, period in own.items()) for own in out]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run holds after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``runs`` in order of start and period, and the text ``collapsed`` to one period of each.

    Words are what stands between ASCII white space. A null or empty text has no
    runs and collapses to an empty one. Rows are independent of each other, so
    repeated rows and null ids come back as they are. A text has to fit in memory.
    """

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            ends = np.cumsum([len(t or "") for t in x["text"]])
            for _, rows in x.groupby(ends // CHUNK):
                texts = [(t or "").encode("utf-8", "replace").split() for t in rows["text"]]
                found = found_runs(texts)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"], "runs": [[dict(zip(("start", "length", "period"), r)) for r in f] for f in found],
                    "collapsed": [collapsed(t, f).decode() for t, f in zip(texts, found)],
                })

    return docs.select("doc_id", "text").mapInPandas(searched, f"doc_id long, runs {RUNS}, collapsed string")
