import numpy as np
import pytest
import xxhash
from tables import documents, odd_documents, stored, words

from stockyard.llm import hamming, simhash
from stockyard.llm.components import components


def least_reachable(ids, linked):
    """Brute force: the smallest id that links lead to."""
    out = list(ids)
    while True:
        new = [min(out[j] for j in range(len(ids)) if j == i or linked(i, j)) for i in range(len(ids))]
        if new == out:
            return out
        out = new


def slow_fingerprint(text):
    parts = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    parts = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", parts) if w]
    if not parts:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 3]).encode(), 42) for i in range(max(1, len(parts) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle(monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 7)
    for text in [None, "", "A", "a b", "a b c", "É É x y Z", " ".join(words(1, 50)), "a b c " * 9]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_groups_match_brute_force(spark, scratch):
    base = words(3, 300)
    texts = [" ".join(base), " ".join(base), None, "", "short"]
    for i in range(60):  # near copies: each changes one word
        texts.append(" ".join(base[: 5 * i] + ["changed%d" % i] + base[5 * i + 1 :]))
    texts += [" ".join(words(100 + i, 30)) for i in range(40)]
    docs = stored(documents(spark, texts), scratch)
    rows = sorted(simhash.near_duplicates(docs).collect())
    fps = [simhash.fingerprint(t) for t in texts]
    assert [r.fp % 2**64 for r in rows] == fps
    want = least_reachable(range(len(texts)), lambda i, j: bin(fps[i] ^ fps[j]).count("1") <= 3)
    assert [r.component_id for r in rows] == want
    assert sorted(r.doc_id for r in simhash.keep_one(docs).collect()) == sorted(set(want))


@pytest.mark.parametrize("most", [hamming.BUCKET_ROWS, 20])
def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch, most):
    """Also when buckets are too large and are dealt out again."""
    monkeypatch.setattr(hamming, "BUCKET_ROWS", most)
    draw = np.random.default_rng(5)
    centre = draw.integers(0, 2**63, 12, dtype=np.uint64)
    flips = [int(centre[i % 12]) ^ sum(1 << int(b) for b in draw.choice(64, i % 5, replace=False)) for i in range(400)]
    fps = sorted(set(flips))
    df = spark.createDataFrame([(x - 2**64 if x >> 63 else x,) for x in fps], "fp long")
    links = hamming.linked(df, 3, hamming.wildcard_masks())
    assert all(bin((r.a ^ r.b) % 2**64).count("1") <= 3 for r in links.collect())
    root = {r.node: r.root for r in components(links).collect()}
    want = least_reachable(range(len(fps)), lambda i, j: bin(fps[i] ^ fps[j]).count("1") <= 3)
    signed = [x - 2**64 if x >> 63 else x for x in fps]
    groups = {}
    for i, x in enumerate(signed):
        groups.setdefault(root.get(x, x), set()).add(want[i])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(0, i) for i in range(1, 60)]
    links = spark.createDataFrame(chain + star + [(500, 500), (501, 502), (502, 501), (None, 1)], "a long, b long")
    root = {r.node: r.root for r in components(links).collect()}
    assert len({root[i] for i in range(100, 301)}) == 1 and len({root[i] for i in range(60)}) == 1
    assert len(set(root.values())) == 3 and 500 not in root
    assert components(links.limit(0)).count() == 0


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    assert simhash.near_duplicates(docs).count() == docs.count()
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text[:4] for r in kept.collect() if r.text and r.text.strip()) == ["\x00 \x1f|"[:4], "long", "one", "same", "ß€𝄞"]
    assert simhash.keep_one(docs.limit(0)).count() == 0
