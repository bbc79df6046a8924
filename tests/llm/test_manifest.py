import hashlib

import numpy as np
import pytest
from tables import documents, odd_documents, stored

from stockyard.llm import manifest


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def slow_tree(leaves):
    """Every leaf's siblings up to the root, and the root."""
    siblings, at = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 16, len(leaves))) for i in range(0, len(leaves), 16)]
        for run in runs:
            for i in run:
                for x in at[i]:
                    siblings[x] += [("".join(leaves[run.start : i]), "".join(leaves[i + 1 : run.stop]))]
        at = [[x for i in run for x in at[i]] for run in runs]
        leaves = [H("".join(leaves[run.start : run.stop])) for run in runs]
    return siblings, leaves[0]


@pytest.mark.parametrize("block", [16, manifest.BLOCK])
def test_proofs_match_brute_force(spark, scratch, monkeypatch, block):
    """Groups of one leaf, of a whole run, of one more than a run, and of several levels."""
    monkeypatch.setattr(manifest, "BLOCK", block)
    rows = [(1000 * k + i, f"{i % 7}", source) for k, (source, n) in enumerate([("b", 1), ("a", 16), (None, 17), ("é", 300), *((f"s{j}", 2) for j in range(15))]) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    leaves, nodes = manifest.build(docs.withColumn("leaf", manifest.digest("doc_id", "text")), "source", "doc_id")
    want, roots = {}, []
    for source in sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = [r for r in rows if r[2] == source]
        hashes = [H(f"{len(str(r[0]))}:{r[0]}1:{r[1]}") for r in own]
        siblings, root = slow_tree(hashes)
        want |= {r[0]: [h, siblings[i], len(roots)] for i, (r, h) in enumerate(zip(own, hashes))}
        roots.append(root)
    over, root = slow_tree(roots)
    assert manifest.root(nodes) == root
    found = manifest.proofs(leaves, nodes).withColumn("up", manifest.folded("leaf", "proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        leaf, siblings, k = want[r.row.doc_id]
        assert (r.leaf, r.subroot, r.up) == (leaf, roots[k], root)
        assert [tuple(x) for x in r.proof] == siblings + over[k]
    some = manifest.proofs(leaves.where("row.doc_id % 5 = 0"), nodes).withColumn("up", manifest.folded("leaf", "proof")).collect()
    assert {r.up for r in some} == {root} and len(some) == sum(r[0] % 5 == 0 for r in rows)


def test_no_needed_node_is_fetched_that_the_leaves_give():
    got = {k: v.tolist() for k, v in manifest.missing(np.arange(32, 64), 300)}
    assert got == {0: [], 1: [0, 1, *range(4, 16)], 2: [1]}


def test_changed_rows_lead_to_another_root(spark):
    docs = documents(spark, [f"text {i}" for i in range(40)]).withColumn("leaf", manifest.digest("text"))
    leaves, nodes = manifest.build(docs, "source", "doc_id")
    changed = manifest.proofs(leaves, nodes).withColumn("up", manifest.folded(manifest.digest("row.n_chars"), "proof"))
    assert changed.where(changed.up == manifest.root(nodes)).count() == 0


def test_odd_rows(spark, scratch):
    """Rows without a key, repeated rows, nulls and columns with clashing names."""
    docs = odd_documents(spark, scratch).selectExpr("*", "'x' AS place", "'x' AS tree", "'x' AS `group`")
    rows = docs.withColumn("leaf", manifest.digest("doc_id", "text", "source"))
    leaves, nodes = manifest.build(rows, "source", "doc_id")
    out = manifest.proofs(leaves, nodes).withColumn("up", manifest.folded("leaf", "proof")).collect()
    assert len(out) == docs.count() and {r.up for r in out} == {manifest.root(nodes)}
    leaves, nodes = manifest.build(rows.limit(0), "source", "doc_id")
    assert manifest.proofs(leaves, nodes).count() == 0 and manifest.root(nodes) is None
