"""Small made-up tables for the corpus operators."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ra tu ven sor pel dan gri hul bex cor fa zim".split()


def words(seed, n, pool=400):
    """``n`` invented words; the same seed gives the same words."""
    draw = random.Random(seed)
    vocabulary = ["".join(random.Random(i).choices(SYLLABLES, k=2 + i % 2)) for i in range(pool)]
    return [draw.choice(vocabulary) for _ in range(n)]


def documents(spark, texts, lang="en", source="a", first=0):
    rows = [(first + i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def stored(df, scratch, name="docs"):
    """The rows as a stored table, as operators that read twice expect."""
    df.write.parquet(f"{scratch}/{name}")
    return df.sparkSession.read.parquet(f"{scratch}/{name}")


ODD_TEXTS = [None, "", " \n\t ", "one", "ß€𝄞", "long " * 30_000, "\x00 \x1f|", "same text here", "same text here"]


def odd_documents(spark, scratch):
    """Nulls in every column, empty and very long texts, repeated rows, and columns with clashing names."""
    rows = [(i if i % 4 else None, t, "en" if i % 3 else None, "a" if i % 2 else None, None) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows + rows[-2:], DOCUMENTS)
    clashing = ("row", "doc", "fp", "root", "size", "copies", "slot", "language", "toxicity", "lines", "key")
    return stored(df.selectExpr("*", *[f"'x' AS {c}" for c in clashing]), scratch, "odd")
