"""Severity of abusive language by cumulative-link ordinal regression.

One weight per sparse text feature is shared by all severity thresholds:
``P(grade <= k) = sigmoid(threshold_k - weights . features)``. The model is
fitted on a bounded sample of labelled documents and scores every document
in place, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
#: Letters of the word beginnings that are features besides whole words; inflected forms share them.
STEM = 5
#: Standard errors by which a feature's mean grade must differ to be fitted.
CLEAR = 3.0


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the features that matter and the ascending thresholds between grades."""

    weights: dict[str, float]
    thresholds: list[float]

    def score(self, text: str | None) -> tuple[float, int]:
        """Expected severity and likeliest grade of a text; null counts as empty."""
        at = sum(math.log1p(n) * self.weights[f] for f, n in features(text, self.weights).items())
        above = [1.0, *(1 / (1 + math.exp(min(700.0, t - at))) for t in self.thresholds), 0.0]
        grades = [a - b for a, b in zip(above, above[1:])]
        return sum(above[1:]), max(range(len(grades)), key=grades.__getitem__)


def features(text: str | None, known: dict[str, float] | None = None) -> Counter[str]:
    """Counts of a text's lower-case words and, marked by a final ``*``, of their beginnings."""
    out: Counter[str] = Counter()
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        for f in (word, word[:STEM] + "*"):
            if known is None or f in known:
                out[f] += n
    return out


@dataclass(frozen=True)
class Examples:
    """Feature counts of texts as one entry for each text (``row``) and feature (``col``), and the texts' grades."""

    names: list[str]
    row: np.ndarray
    col: np.ndarray
    count: np.ndarray
    grades: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[tuple[str | None, int]]) -> Examples:
        place: dict[str, int] = {}
        cols, counts, grades = [np.empty(0, np.int32)], [np.empty(0, np.int32)], []
        for text, grade in texts:
            found = features(text)
            cols.append(np.fromiter((place.setdefault(f, len(place)) for f in found), np.int32, len(found)))
            counts.append(np.fromiter(found.values(), np.int32, len(found)))
            grades.append(grade)
        row = np.repeat(np.arange(len(grades), dtype=np.int32), [len(x) for x in cols[1:]])
        return cls(list(place), row, np.concatenate(cols), np.concatenate(counts), np.array(grades, dtype=np.int64))


def fit(examples: Examples, least: int = 4, penalty: float = 2e-4, steps: int = 200) -> SeverityModel:
    """Fit weights and thresholds to examples with grades from 0 without gaps.

    Features in fewer than ``least`` examples, or that lean to no grade by more
    than ``CLEAR`` standard errors, are left out. An L1 penalty sets
    the weights of uninformative features to zero, so long harmless texts don't
    add up small errors. With one grade only, every text gets that grade.
    """
    grades, names = examples.grades, examples.names
    top = int(grades.max(initial=0))
    if top == 0:
        return SeverityModel({}, [])
    share = np.full(len(grades), 1 / len(grades))
    common = (np.bincount(examples.col, minlength=len(names)) >= least)[examples.col]
    rows, cols, values = examples.row[common], examples.col[common], np.log1p(examples.count[common])
    pull = values * (share * (grades - share @ grades))[rows]
    lean, noise = np.bincount(cols, pull, len(names)), np.sqrt(np.bincount(cols, pull**2, len(names)))
    clear = np.flatnonzero(np.abs(lean) > CLEAR * noise)
    kept = np.isin(cols, clear)
    rows, cols, values = rows[kept], np.searchsorted(clear, cols[kept]), values[kept]
    n, m = len(grades), len(clear)
    norms = np.bincount(cols, values**2 * share[rows], m) + 1e-3
    at_most = np.array([(grades <= k).mean() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    cuts, w = np.log(at_most / (1 - at_most)), np.zeros(m)
    w_seen, c_seen, speed = w, cuts, 1.0
    edges = lambda c: np.r_[-np.inf, c, np.inf]
    for _ in range(steps):
        at = np.bincount(rows, values * w_seen[cols], n)
        high = 1 / (1 + np.exp(np.clip(at - edges(c_seen)[grades + 1], -500, 500)))
        low = 1 / (1 + np.exp(np.clip(at - edges(c_seen)[grades], -500, 500)))
        pull = share * (1 - high - low)  # derivative of the log-likelihood by a threshold shift, negated for the text's score
        gap = (high - low).clip(1e-12)
        up = np.bincount(grades, share * high * (1 - high) / gap, top + 1)[:top]
        down = np.bincount(grades, share * low * (1 - low) / gap, top + 1)[1:]
        step = 0.5 / np.sqrt(norms)
        moved = w_seen - step * np.bincount(cols, values * pull[rows], m)
        w_new = np.sign(moved) * (np.abs(moved) - step * penalty).clip(0)
        c_new = np.maximum.accumulate(c_seen + 0.5 * (up - down))
        faster = (1 + math.sqrt(1 + 4 * speed**2)) / 2
        w_seen, c_seen = w_new + (speed - 1) / faster * (w_new - w), np.sort(c_new + (speed - 1) / faster * (c_new - cuts))
        w, cuts, speed = w_new, c_new, faster
    return SeverityModel({names[i]: float(x) for i, x in zip(clear, w) if x}, [float(c) for c in cuts])


def graded(examples: Examples) -> Examples:
    """Split the grade 1 of examples labelled 0 or 1 into mild (1) and severe (2).

    A labelled text counts as severe when it holds more marked words than the
    median of those labelled 1: words that occur at least eight times as often
    in texts labelled 1 as in the others, each text counted once.
    """
    toxic, width = examples.grades == 1, len(examples.names)
    inside = np.bincount(examples.col[toxic[examples.row]], minlength=width)
    outside = np.bincount(examples.col, minlength=width) - inside
    ratio = max(1, (~toxic).sum()) / max(1, toxic.sum())
    words = np.array([not f.endswith("*") for f in examples.names], dtype=bool)
    marked = (words & (inside >= 4) & (inside * ratio >= 8 * (outside + 1)))[examples.col]
    amount = np.bincount(examples.row[marked], examples.count[marked], len(toxic))
    middle = np.median(amount[toxic]) if toxic.any() else 0
    return replace(examples, grades=toxic.astype(np.int64) + (toxic & (amount > middle)))


def learn(docs: DataFrame, labels: DataFrame, most: int = 6_000) -> SeverityModel:
    """Fit severity to ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``.

    At most ``most`` labelled documents are used, chosen by a hash of their id;
    documents labelled more than once count as toxic if any label says so.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    return fit(graded(Examples.of((r.text, int(r.toxic > 0)) for r in texts.toLocalIterator())))


def with_severity(docs: DataFrame, model: SeverityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column: expected ``severity`` and likeliest ``grade``."""

    @F.pandas_udf("severity double, grade int")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(x) for x in texts], columns=["severity", "grade"])

    return docs.withColumn(name, scored("text"))


def without_toxic(docs: DataFrame, labels: DataFrame, most: int = 6_000) -> DataFrame:
    """The rows of ``docs`` whose expected severity is under one half, columns unchanged."""
    scored = with_severity(docs.select(F.struct("*").alias("doc"), "text"), learn(docs, labels, most))
    return scored.where("toxicity.severity < 0.5").select("doc.*")
