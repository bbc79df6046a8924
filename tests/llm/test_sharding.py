from collections import Counter

import pytest
from tables import odd_documents

from stockyard.llm import sharding


def test_table_is_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    table = sharding.filled_table(names, 4093)
    sizes = Counter(table)
    assert len(sizes) == 20 and max(sizes.values()) - min(sizes.values()) <= 1
    fewer = sharding.filled_table(names[:-1], 4093)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.1 * len(table)


@pytest.mark.parametrize(("names", "slots"), [([], 7), (["a", "a"], 7), (["a"], 9), (list("abcdefgh"), 7)])
def test_bad_tables_are_refused(names, slots):
    with pytest.raises(ValueError):
        sharding.filled_table(names, slots)


def test_rows_follow_the_table(spark, scratch):
    names = ["x", "y", "z"]
    rows = sharding.place(spark.range(5000), ["id"], ["id"], names, 101).collect()
    table = sharding.filled_table(names, 101)
    assert len(rows) == 5000 and all(r.shard == names[table[r.slot]] for r in rows)
    docs = odd_documents(spark, scratch)
    placed = sharding.place(docs, ["doc_id"], ["text"], names, 101)
    assert placed.count() == docs.count()
    assert placed.where("doc_id = 7").select("shard").distinct().count() == 1
    assert sharding.place(docs.limit(0), ["doc_id"], ["text"], names, 101).count() == 0


def test_plan_has_no_python(spark):
    df = sharding.place(spark.range(10), ["id"], ["id"], ["x"], 101)
    plan = df._jdf.queryExecution().toString()
    assert "Python" not in plan and "BroadcastHashJoin" in plan and "ExistingRDD" not in plan
