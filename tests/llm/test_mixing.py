from tables import documents, odd_documents, stored, words

from stockyard.llm import mixing


def shared(sizes):
    """Brute force: share by weight, stop at three times the size, share the excess again."""
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_ = {}, set(sizes)
    while open_:
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s] + 1e-9}
        target |= {s: 3 * sizes[s] for s in full} or {s: share[s] for s in open_}
        open_ = open_ - full if full else set()
    return target


def test_targets_and_words_taken(spark, scratch, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 50)
    docs = None
    for k, (source, n) in enumerate([("b", 300), ("a", 4), (None, 120), ("é", 30), ("Z", 200)]):
        own = documents(spark, [" ".join(words(1000 * k + i, 20 + i * 37 % 180)) for i in range(n)], source=source, first=1000 * k)
        docs = own if docs is None else docs.union(own)
    docs = stored(docs, scratch)
    rows = mixing.mix(mixing.sized(docs)).collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = shared(sizes)
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    for source, target in want.items():
        own = [r for r in rows if r.source == source]
        assert abs(own[0].target - target) < 1e-6 * target and own[0].source_size == sizes[source]
        assert abs(sum(r.size * r.copies for r in own) - target) < 0.01 * target
    again = mixing.mix(mixing.sized(docs)).collect()
    assert sorted((r.row, r.copies) for r in rows) == sorted((r.row, r.copies) for r in again)
    out = mixing.mixed(docs)
    assert out.columns == docs.columns and out.count() == sum(r.copies for r in rows)


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mix(mixing.sized(docs)).count() == docs.count()
    assert mixing.mixed(docs.limit(0)).count() == 0
