import re

from pyspark.sql import functions as F
from tables import documents, odd_documents, words

from stockyard.llm import spots

TEXTS = [None, "", "the", "...", "Of the red fox, and a dog by", "the cat sat", "no anchors here now"] + [
    " ".join(w + (" the" if i % 3 == 0 else " of a" if i % 7 == 0 else "") for i, w in enumerate(words(s, 30 + s))) for s in range(12)
]
TEXTS += [TEXTS[-1] + " extra words", TEXTS[-1]]


def chains(text):
    found = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    content = [i for i, w in enumerate(found) if w not in spots.ANCHORS]
    out = {(found[i - 1], *(found[j] for j in content[k : k + 3])) for k, i in enumerate(content) if i and found[i - 1] in spots.ANCHORS and k + 3 <= len(content)}
    return out or set(found) or {text or ""}


def test_signatures_and_likeness(spark):
    df = documents(spark, TEXTS).withColumn("sigs", spots.signatures(F.col("text")))
    sigs = {r.doc_id: r.sigs for r in df.collect()}
    assert all(len(sigs[i]) == len(chains(t)) and sigs[i] == sorted(sigs[i]) for i, t in enumerate(TEXTS))
    pairs = df.select("doc_id", "sigs").crossJoin(df.select(F.col("doc_id").alias("o"), F.col("sigs").alias("t")))
    for r in pairs.select("doc_id", "o", spots.likeness(F.col("sigs"), F.col("t")).alias("x")).collect():
        a, b = chains(TEXTS[r.doc_id]), chains(TEXTS[r.o])
        assert abs(r.x - len(a & b) / len(a | b)) < 1e-9
    found = {(r.query, r.id) for r in spots.matches(*[df.select(F.col("doc_id").alias("id"), "sigs")] * 2, least=0.5).collect()}
    first = {tuple(sigs[i]): min(j for j in sigs if sigs[j] == sigs[i]) for i in sigs}
    want = {(first[tuple(sigs[i])], first[tuple(sigs[j])]) for i in sigs for j in sigs if len(set(sigs[i]) & set(sigs[j])) >= 0.5 * len(set(sigs[i]) | set(sigs[j]))}
    assert found == want


def test_next_row_in_order_of_ids(spark):
    ids = [5, 1, 900, 3, 2**60, -4, *range(2000, 2100)]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r.text: r.next_text for r in spots.with_next(df, ["text"]).collect()}
    order = sorted(ids)
    assert got == {f"t{a}": f"t{b}" for a, b in zip(order, order[1:] + order[:1])}


def test_odd_rows_and_plan(spark, scratch):
    docs = odd_documents(spark, scratch).withColumn("sigs", spots.signatures(F.col("text")))
    out = spots.with_next(docs, ["text", "sigs"])
    assert out.count() == docs.count() and out.where("sigs IS NULL OR next_sigs IS NULL").count() == 0
    assert spots.with_next(docs.limit(0), ["text"]).count() == 0
    assert "Python" not in out._jdf.queryExecution().toString()
