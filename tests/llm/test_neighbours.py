import numpy as np

from stockyard.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, ids string"


def brute(ids, v, query, count):
    score = (v * v[query]).sum(axis=1) / (np.linalg.norm(v, axis=1) * np.linalg.norm(v[query]))
    order = [i for i in np.lexsort((ids, -score.round(14))) if i != query][:count]
    return [int(ids[i]) for i in order]


def test_recall_and_order(spark):
    draw = np.random.default_rng(2)
    v = (draw.normal(size=(60, 16))[draw.integers(0, 60, 3000)] + 0.5 * draw.normal(size=(3000, 16))).astype("float32").astype(float)
    df = spark.createDataFrame([(i, x.tolist(), "clash") for i, x in enumerate(v)], SCHEMA)
    rows = neighbours.nearest(df, "vec_id % 50 = 0").collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = [len(set(got[q]) & set(brute(np.arange(3000), v, q, 5))) for q in range(0, 3000, 50)]
    assert sum(hits) >= 0.9 * 5 * len(hits) and all(len(x) == 5 for x in got.values())


def test_few_equal_and_unusable_vectors(spark):
    same = [1.0, 2.0, 2.0]
    bad = [None, [], [0.0, 0.0, 0.0], [1.0, None, 1.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0]]
    rows = [(i, same, None) for i in range(0, 400, 10)] + [(1, [2.0, 1.0, 2.0], None), (1, [2.0, 1.0, 2.0], None), (None, same, None)]
    rows += [(50 * i + 1000, x, None) for i, x in enumerate(bad)]
    out = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0").collect()
    got = {q: [r.vec_id for r in sorted(out, key=lambda r: r.rank) if r.query_id == q] for q in {r.query_id for r in out}}
    assert got == {q: [i for i in range(0, 400, 10) if i != q][:5] for q in range(0, 400, 50)}
    none = spark.createDataFrame(rows[-6:], SCHEMA)
    assert neighbours.nearest(none, "vec_id % 50 = 0").count() == 0
