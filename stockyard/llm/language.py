"""Language of a text by interpolated Kneser-Ney character models.

Texts are folded to an alphabet of 128 signs, so a language's trigrams fit
2^21 hashes whatever the corpus: the models that tasks receive have a fixed
upper size. Counting runs over all learning texts; only the counts of distinct
trigrams reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.samples import sampled
from stockyard.session import checkpoint_root

SIGNS = 128
#: Excess of cross-entropy over a language's mean, as a share of it, that any text may have.
SLACK = 0.25
#: Short texts vary more: they may exceed that like all but this share of the language's texts, scaled by length.
REJECTED = 0.001


@cache
def _signs() -> np.ndarray:
    """Sign of every code point: 0 for non-letters, own signs for Latin letters, 64 shared ones for other scripts."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    points = np.arange(0x110000)
    signs = 64 + points % 64
    signs[ord("a") : ord("z") + 1] = np.arange(1, 27)
    signs[0xDF:0x100] = np.arange(27, 60)
    return np.where(letters, signs, 0).astype(np.uint8)


def trigrams(text: str | None) -> np.ndarray:
    """Hashes of the trigrams of a text's letters, in lower case, runs of other characters being one sign."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    signs = np.concatenate([np.zeros(1, np.uint8), _signs()[points], np.zeros(1, np.uint8)])
    signs = signs[np.r_[True, (signs[1:] > 0) | (signs[:-1] > 0)]].astype(np.int32)
    signs = np.concatenate([np.zeros(1, np.int32), signs])
    return (signs[:-2] << 14) | (signs[1:-1] << 7) | signs[2:] if len(signs) > 3 else np.empty(0, np.int32)


@dataclass(frozen=True)
class LanguageModels:
    """Log-probabilities by language: ``seen`` trigrams in a sorted array, the rest from shorter ones."""

    languages: list[str]
    seen: np.ndarray
    log_seen: np.ndarray
    log_pair: np.ndarray
    log_left: np.ndarray
    usual: np.ndarray
    spread: np.ndarray
    sharpness: float = 1.0

    def entropies(self, grams: np.ndarray) -> np.ndarray:
        """Cross-entropy for each sign of a text, by language."""
        at = np.searchsorted(self.seen, grams).clip(max=len(self.seen) - 1)
        known = self.seen[at] == grams
        total = self.log_seen[at[known]].sum(axis=0, dtype=np.float64)
        rest = grams[~known]
        total += (self.log_left[rest >> 7] + self.log_pair[rest & 0x3FFF]).sum(axis=0, dtype=np.float64)
        return -total / len(grams)

    def identify(self, text: str | None) -> tuple[str | None, float, float | None, bool]:
        """Language, score from 0 to 1, cross-entropy, and whether the language is accepted."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return None, 0.0, None, False
        h = self.entropies(grams)
        best = int(h.argmin())
        odds = np.exp(-self.sharpness * np.sqrt(len(grams)) * (h - h[best]))
        return self.languages[best], float(1 / odds.sum()), float(h[best]), bool(h[best] <= (1 + SLACK) * self.usual[best] + self.spread[best] / np.sqrt(len(grams)))


def count_trigrams(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over every whole text of ``docs(lang, text)``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for lang, texts in x.groupby("lang")["text"]:
                total = np.bincount(np.concatenate([trigrams(text) for text in texts]), minlength=1)
                own = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "gram": own, "n": total[own]})

    return docs.select("lang", "text").mapInPandas(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discount(counts: np.ndarray) -> float:
    one, two = (counts == 1).sum(), (counts == 2).sum()
    return one / (one + 2 * two) if one and two else 0.5


def kneser_ney(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From trigram counts: probability of each trigram's last sign, of that after one sign, and weight left by context.

    Shorter contexts count in how many longer ones a sign was seen, not how often.
    """
    pairs = np.bincount(gram & 0x3FFF, minlength=SIGNS**2).reshape(SIGNS, SIGNS).astype(float)
    ones = (pairs > 0).sum(axis=0)
    single = (ones + 0.5) / (ones + 0.5).sum()
    d = _discount(pairs[pairs > 0])
    total = pairs.sum(axis=1, keepdims=True)
    kept = np.where(total > 0, d * (pairs > 0).sum(axis=1, keepdims=True) / total.clip(1), 1.0)
    pair = ((pairs - d).clip(0) / total.clip(1) + kept * single).ravel()
    d = _discount(n)
    before = np.bincount(gram >> 7, n, SIGNS**2)
    left = np.where(before > 0, d * np.bincount(gram >> 7, minlength=SIGNS**2) / before.clip(1), 1.0)
    return (n - d).clip(0) / before[gram >> 7] + left[gram >> 7] * pair[gram & 0x3FFF], pair, left


def learn(docs: DataFrame, most: int = 4_000) -> LanguageModels:
    """Models of all languages in ``docs(doc_id, lang, text)``, rows without a language left out.

    Each language's limits of rejection come from all its texts. Scores are
    calibrated on at most ``most`` texts, chosen by a hash of their id.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = count_trigrams(docs).toPandas().sort_values(["lang", "gram"])
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModels([], *[np.empty(0)] * 6)
    seen = np.unique(counts["gram"].to_numpy(np.int64))
    parts = {lang: kneser_ney(x["gram"].to_numpy(np.int64), x["n"].to_numpy(float)) for lang, x in counts.groupby("lang")}
    log_pair, log_left = (np.log([parts[x][i] for x in languages]).T.reshape(-1, len(languages)) for i in (1, 2))
    log_seen = log_left[seen >> 7] + log_pair[seen & 0x3FFF]
    for i, lang in enumerate(languages):
        own = counts["gram"].to_numpy(np.int64)[(counts["lang"] == lang).to_numpy()]
        log_seen[np.searchsorted(seen, own), i] = np.log(parts[lang][0])
    models = LanguageModels(languages, seen.astype(np.int32), log_seen.astype(np.float32), log_pair, log_left, np.full(len(languages), np.inf), np.zeros(len(languages)))
    return _calibrated(_limited(models, docs), sampled(docs, "doc_id", most))


def _limited(models: LanguageModels, docs: DataFrame) -> LanguageModels:
    """``models`` with the mean and spread of the cross-entropy of each language's texts."""
    checkpoint_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = {lang: i for i, lang in enumerate(shared.value.languages)}
        for x in batches:
            grams = [(lang, g) for lang, text in zip(x["lang"], x["text"]) if len(g := trigrams(text))]
            yield pd.DataFrame([(lang, shared.value.entropies(g)[place[lang]], np.sqrt(len(g))) for lang, g in grams], columns=["lang", "h", "root"])

    found = docs.select("lang", "text").mapInPandas(scored, "lang string, h double, root double").checkpoint()
    means = found.groupBy("lang").agg(F.avg("h").alias("usual"))
    excess = F.greatest(F.lit(0.0), F.col("h") - F.col("usual")) * F.col("root")
    limits = found.join(F.broadcast(means), "lang").groupBy("lang").agg(F.first("usual").alias("usual"), F.percentile_approx(excess, 1 - REJECTED, 100_000).alias("spread"))
    limits = limits.toPandas().set_index("lang").loc[models.languages]
    return replace(models, usual=limits["usual"].to_numpy(float), spread=limits["spread"].to_numpy(float))


def _calibrated(models: LanguageModels, docs: DataFrame) -> LanguageModels:
    """``models`` with the sharpness of scores that suits the texts best."""
    margins = []
    for row in docs.select("lang", "text").toLocalIterator():
        if len(grams := trigrams(row.text)):
            h, i = models.entropies(grams), models.languages.index(row.lang)
            margins.append(np.sqrt(len(grams)) * (h - h[i]))
    loss = lambda s: np.mean([np.log(np.exp(np.clip(-s * m, -500, 500)).sum()) for m in margins]) if margins else 0.0
    return replace(models, sharpness=min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss))


def with_language(docs: DataFrame, models: LanguageModels, name: str = "language") -> DataFrame:
    """``docs`` with a struct column: ``lang`` (null without letters), ``score``, ``cross_entropy``, ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, cross_entropy double, accepted boolean")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.identify(x) for x in texts], columns=["lang", "score", "cross_entropy", "accepted"])

    return docs.withColumn(name, identified("text"))
