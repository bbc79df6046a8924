"""Removal of lines that repeat, exactly or nearly, within and across documents.

Lines are normalised, and linked if at most a tenth of the longer one's words
are edited. Of each connected group of lines one occurrence stays. Short lines repeat by
chance, so their exact repeats go only from documents that keep no longer line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import components
from stockyard.llm.edits import block_keys, signs, similar, word_classes
from stockyard.llm.rows import with_row
from stockyard.session import checkpoint_root, run_folder

#: Shorter lines are compared as a whole only, and stay beside longer ones.
LEAST_WORDS = 5
#: Letters of scripts that are written without spaces, from Thai to Khmer, kana and Han; each counts as a word.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
#: Characters that separate words besides white space; a line break ends the line.
_SPACE = bytes(c if c == 10 or c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: A word's hash is a polynomial in an odd number, with a random coefficient for each byte.
_BASE = np.uint64(0x5851F42D4C957F2D)
_BYTES = np.random.default_rng(0).integers(1 << 64, size=256, dtype=np.uint64)
#: Classes of words that are counted to tell which words are common.
CLASSES = 1 << 18
#: Bytes of text that are fingerprinted at once.
CHUNK = 1 << 20
#: Lines that a task remembers, so that it describes a repeated one once.
SEEN = 1 << 20


def _spaced(text: str | None) -> bytes:
    """A text in lower case without ASCII punctuation, where spaces and line breaks separate words."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return text.encode("utf-8", "replace").translate(_SPACE)


def line_words(text: str | None) -> list[list[bytes]]:
    """The words of each line of a text, in lower case without ASCII punctuation."""
    return [line.split() for line in _spaced(text).split(b"\n")]


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, wherever in ``text`` they stand."""
    powers = np.full(len(text), _BASE).cumprod()
    sums = np.r_[np.uint64(0), (_BYTES[text] * powers).cumsum()]
    inverse = np.full(len(text), pow(int(_BASE), -1, 1 << 64), np.uint64).cumprod()
    words = (sums[ends] - sums[starts]) * inverse[starts]
    for factor in (0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15):
        words = (words ^ (words >> np.uint64(32))) * np.uint64(factor)
    return words ^ (words >> np.uint64(32))


def hashed_words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of lines given as words joined by single spaces; each line's first place among them and its number of words."""
    text = np.frombuffer(b" " + b" ".join(lines) + b" ", np.uint8)
    gaps = np.flatnonzero(text == 32)
    ends = np.searchsorted(gaps, np.cumsum([len(x) + 1 for x in lines]))  # words up to each line's end
    first = np.r_[0, ends[:-1]]
    return word_hashes(text, gaps[:-1] + 1, gaps[1:]), first, ends - first


def sketched(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> list[str]:
    """One character for each word of each line. Different words look equal once in 127 times."""
    text = (1 + (words >> np.uint64(32)) % np.uint64(127)).astype(np.uint8).tobytes().decode()
    return [text[a : a + n] for a, n in zip(first, sizes)]


def word_rarity(rows: DataFrame) -> np.ndarray:
    """How many bits of information a word carries, for each class of words, counted over all texts of ``rows(text)``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(CLASSES, np.int64)
        for x in batches:
            held, size = [], 0
            for text in x["text"]:
                held.append(_spaced(text))
                size += len(held[-1])
                if size > CHUNK:
                    n += _class_counts(held)
                    held, size = [], 0
            n += _class_counts(held)
        found = np.flatnonzero(n)
        yield pd.DataFrame({"class": found, "n": n[found]})

    found = rows.select("text").mapInPandas(counted, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    n = np.ones(CLASSES)
    n[found["class"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return np.log2(max(2.0, found["n"].sum()) / n).clip(max=np.log2(CLASSES))


def _class_counts(texts: list[bytes]) -> np.ndarray:
    """How many words of each class the texts hold."""
    text = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    gaps = np.flatnonzero((text == 32) | (text == 10))
    starts, ends = gaps[:-1] + 1, gaps[1:]
    own = ends > starts
    return np.bincount(word_classes(word_hashes(text, starts[own], ends[own]), CLASSES), minlength=CLASSES)


def line_table(rows: DataFrame) -> DataFrame:
    """``(row, doc_id, line, longs, hash, short, signs, keys, sketch)`` for each line of ``rows(row, doc_id, text)`` that has words.

    ``longs`` counts the long lines of the text. Only long lines have values after ``short``, and of
    equal ones that a task reads mostly the first.
    """
    rarity = rows.sparkSession.sparkContext.broadcast(word_rarity(rows))
    telling = np.log2(1 + rows.count()) + 4  # so that in a table of any size few lines share a key by chance

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for x in batches:
            held, size = [], 0
            for row, doc, text in zip(x["row"], x["doc_id"], x["text"]):
                found = line_words(text)
                longs = sum(len(words) >= LEAST_WORDS for words in found)
                for i, words in enumerate(found):
                    if words:
                        held.append((row, doc, i, longs, len(words) >= LEAST_WORDS, b" ".join(words)))
                        size += len(held[-1][-1])
                        if size > CHUNK:
                            yield _table(held, rarity.value, telling, seen)
                            held, size = [], 0
            if held:
                yield _table(held, rarity.value, telling, seen)

    return rows.mapInPandas(found, "row struct<file:long,at:long>, doc_id long, line int, longs int, hash long, short boolean, signs long, keys array<long>, sketch string")


def _table(held: list[tuple], rarity: np.ndarray, telling: float, seen: set[int]) -> pd.DataFrame:
    out = pd.DataFrame(held, columns=["row", "doc_id", "line", "longs", "long", "text"]).astype({"doc_id": "Int64"})
    text, long = out.pop("text"), out.pop("long").to_numpy()
    hashes = [xxhash.xxh64_intdigest(x) for x in text]
    out["hash"] = np.array(hashes, np.uint64).view(np.int64)
    if len(seen) > SEEN:
        seen.clear()
    new = np.array([x not in seen and not seen.add(x) for x in hashes]) & long
    out = out.assign(short=~long, signs=None, keys=None, sketch=None)
    if new.any():
        words, first, sizes = hashed_words(list(text[new]))
        own = {"signs": signs(words, first, sizes), "keys": block_keys(words, first, sizes, rarity, telling), "sketch": sketched(words, first, sizes)}
        for name, values in own.items():
            column = np.full(len(out), None, object)
            column[new] = pd.Series(list(values), dtype=object).to_numpy()
            out[name] = column
    return out


def repeated_lines(rows: DataFrame) -> DataFrame:
    """``(row, lines)``: for each row of ``rows(row, doc_id, text)`` the positions of lines to remove.

    The occurrence in the document with the smallest ``doc_id`` stays, one
    without an id last, then the first in order of ``row`` and line.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    path = run_folder(spark, "lines")
    line_table(rows).write.parquet(path)
    lines = spark.read.parquet(path)  # later steps read few of its columns
    links = similar(lines.select(F.explode("keys").alias("key"), "hash", "signs"), lines.where("sketch IS NOT NULL").select("hash", "sketch"))
    groups = components(links).withColumnRenamed("node", "hash")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row", "line")
    first = lines.groupBy("hash").agg(F.min(order).alias("first"), F.count("*").alias("times"))
    placed = first.join(groups, "hash", "left").withColumn("root", F.coalesce("root", "hash")).checkpoint()
    kept = placed.groupBy("root").agg(F.min("first").alias("kept"), F.sum("times").alias("times")).where("times > 1")
    again = placed.join(kept.drop("times"), "root").select("hash", "kept")  # other lines stay anyway
    own = lines.select("row", "line", "longs", "hash", "short")
    gone = own.join(again, "hash").where("row <> kept.row OR line <> kept.line").groupBy("row")
    gone = gone.agg(F.expr("collect_list(line) FILTER (WHERE NOT short)").alias("long"), F.expr("collect_list(line) FILTER (WHERE short)").alias("short"), F.first("longs").alias("longs"))
    return gone.select("row", F.when(F.size("long") == F.col("longs"), F.concat("long", "short")).otherwise(F.col("long")).alias("lines")).where("size(lines) > 0")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from ``text`` and ``n_chars`` brought up to date.

    All rows and columns stay; a document that only repeats others is left with
    an empty text, and a null text stays null. ``docs`` is read twice.
    """
    whole = with_row(docs)
    gone = repeated_lines(whole.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), "doc.text"))
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda x, i: ~F.array_contains("lines", i)), "\n")
    doc = F.when(F.col("lines").isNull(), F.col("doc")).otherwise(_changed(docs, left))
    return whole.join(gone, "row", "left").select(doc.alias("doc")).select("doc.*")


def _changed(docs: DataFrame, text):
    new = F.col("doc").withField("text", text)
    return new.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else new
