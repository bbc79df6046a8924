"""Document fingerprints from word chains that follow common words (SpotSigs).

Every common word is an anchor: it and the next content words, common ones
skipped, form a signature. Page furniture has few common words, so signatures
come from the running text. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht und von zu "
    "au aux ce dans des du elle est et il la le les par pour que qui sur un une "
    "con de del el en es las lo los para por se su una y"
).split()
#: Content words in a chain.
CHAIN = 3


def signatures(text: Column, anchors: list[str] | tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted distinct signatures of a whole text, as 32-bit numbers.

    An anchor is a common word right before a content word; its chain is that
    word and the content words after it. A text without a complete chain is
    described by its words, one without words by itself; null counts as empty.
    So equal texts have equal signatures, and there is always at least one.
    """
    # words are 32-bit hashes from here on
    common = lambda x: x.isin(*[F.hash(F.lit(w)) for w in sorted(set(anchors))])
    words = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]++"), lambda x: F.hash(x))
    words = F.filter(words, lambda x: x != F.hash(F.lit("")))

    def chains(w: Column, content: Column) -> Column:
        """``content``: the positions of content words in ``w``."""
        complete = lambda i, k: common(F.get(w, i - 1)) & (k + chain <= F.size(content))
        spot = lambda i, k: F.hash(F.get(w, i - 1), *[F.get(w, F.get(content, k + j)) for j in range(chain)])
        return F.filter(F.transform(content, lambda i, k: F.when(complete(i, k), spot(i, k))), lambda x: x.isNotNull())

    places = lambda w: F.filter(F.transform(w, lambda x, i: F.when(common(x), -1).otherwise(i)), lambda i: i >= 0)
    plain = lambda w: F.when(F.size(w) > 0, w).otherwise(F.array(F.hash(F.coalesce(text, F.lit("")))))
    found = _with(words, lambda w: _with(_with(places(w), lambda c: chains(w, c)), lambda s: F.when(F.size(s) > 0, s).otherwise(plain(w))))
    return F.sort_array(F.array_distinct(found))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, or 0 where their sizes alone keep it under ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return F.when(small < least * large, 0.0).otherwise(both / (F.size(a) + F.size(b) - both))


def matches(queries: DataFrame, corpus: DataFrame, least: float = 0.8) -> DataFrame:
    """``(query, id, likeness)`` for all pairs of ``(id, sigs)`` rows at least ``least`` alike.

    Sets are partitioned by size so that similar ones lie in the same or the
    next partition. In it, similar sets share one of a few rare signatures,
    the first in order of frequency; pairs that do are compared in full. Equal
    sets are compared once on either side, and come back under the smallest id.
    """
    counts = corpus.select(F.explode("sigs").alias("sig")).groupBy("sig").agg(F.count("*").alias("n"))

    def indexed(rows: DataFrame, name: str) -> DataFrame:
        sets = rows.groupBy("sigs").agg(F.min("id").alias(name)).withColumn("band", F.floor(F.log(F.size("sigs").cast("double")) / -log(least)))
        each = sets.select(name, "band", F.size("sigs").alias("size"), F.explode("sigs").alias("sig")).join(counts, "sig", "left")
        order = Window.partitionBy(name).orderBy(F.coalesce("n", F.lit(0)), "sig")
        rare = each.withColumn("at", F.row_number().over(order)).where(F.col("at") <= F.col("size") - F.ceil(F.col("size") * least) + 1)
        return sets, rare.select(name, "band", "sig")

    asked, ask = indexed(queries, "query")
    there, index = indexed(corpus, "near")
    near = ask.withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
    pairs = near.join(index, ["band", "sig"]).select("query", "near").distinct()
    both = pairs.join(asked.select("query", F.col("sigs").alias("a")), "query").join(there.select("near", F.col("sigs").alias("b")), "near")
    return both.select("query", F.col("near").alias("id"), likeness(F.col("a"), F.col("b"), least).alias("likeness")).where(F.col("likeness") >= least)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the ``columns`` of the next row by ascending ``doc_id`` as ``next_<column>``.

    After the last row comes the first. Rows without an id come first, and rows
    with one id follow each other in order of ``columns``. Ranges of ids are
    handled apart; the first rows of each range also go to the range before it.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / ranges) for i in range(ranges)])
    found = docs.select(key.alias("k")).agg(F.min("k"), F.percentile_approx("k", shares, F.lit(10_000))).first()
    if found[0] is None:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    starts = sorted({found[0], *found[1]})
    bounds = F.array(*[F.lit(x).cast("long") for x in starts])
    own = F.size(F.filter(bounds, lambda x: x <= F.col("_key"))) - 1
    before = F.when(F.array_contains(bounds, F.col("_key")), F.array(own, F.pmod(own - 1, F.lit(len(starts))))).otherwise(F.array(own))
    rows = docs.withColumn("_key", key).select("*", F.posexplode(before).alias("_guest", "_range"))
    order = Window.partitionBy("_range").orderBy("_guest", "_key", *columns)
    return rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("_guest = 0").drop("_key", "_guest", "_range")
