import random

from tables import odd_documents, stored

from stockyard.llm import runs


def slow_runs(words):
    """Brute force: extend every period from every place."""
    out = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                out.setdefault((start, i - start + q), q)
            i += 1
    return sorted((*key, q) for key, q in out.items())


def looped(seed):
    """Words of a small vocabulary, often with a passage that repeats."""
    draw = random.Random(seed)
    words = [draw.choice("abcdé"[: draw.randint(1, 5)]).encode() for _ in range(draw.randint(0, 80))]
    if words and seed % 2:
        at, period = draw.randrange(len(words)), draw.randint(1, 12)
        part = words[at : at + period]
        words = words[:at] + (part * 9)[: draw.randint(1, 60)] + words[: draw.randint(0, 9)]
    return words


def test_runs_match_brute_force():
    texts = [looped(i) for i in range(1500)]
    found = [x for i in range(0, 1500, 50) for x in runs.found_runs(texts[i : i + 50])]
    assert found == [slow_runs(x) for x in texts] and sum(map(len, found)) > 500


def test_long_texts():
    """One word or one passage over and over, and a short run at very many places."""
    assert runs.found_runs([[b"a"] * 200_000]) == [[(0, 200_000, 1)]]
    assert runs.found_runs([[b"%d" % (i % 977) for i in range(100_000)]]) == [[(0, 100_000, 977)]]
    table = [w for i in range(20_000) for w in (b"row%d" % i, *[b"0"] * 7)]
    assert runs.found_runs([table]) == [[(8 * i + 1, 7, 1) for i in range(20_000)]]


def test_collapsed_text_keeps_one_period(spark, scratch, monkeypatch):
    monkeypatch.setattr(runs, "CHUNK", 40)
    texts = ["say " + "no more " * 5 + "now", "a  b\n", "x " * 9, None, "x " * 9]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), scratch)
    out = {r.doc_id: r for r in runs.with_runs(docs).collect()}
    assert [out[i].collapsed for i in range(5)] == ["say no more now", "a b", "x", "", "x"]
    assert [tuple(r) for r in out[0].runs] == [(1, 10, 2)] and out[3].runs == []


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    out = runs.with_runs(docs).collect()
    assert sorted(str(r.doc_id) for r in out) == sorted(str(r.doc_id) for r in docs.collect())
    assert sum(len(r.runs) for r in out) == 1  # the long text
    assert runs.with_runs(docs.limit(0)).count() == 0
