import numpy as np
import pytest
from tables import documents, odd_documents

from stockyard.llm import language

WORDS = {
    "aa": "kalo mira tuven sorpel dangri hulbex corfa zimka".split(),
    "bb": "økjø ænda øvre skjær brød håndå fjøl ærlig".split(),
    "cc": "папа мама вода земля небо город река гора".split(),
}


def text(lang, seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def models(spark):
    docs = None
    for k, lang in enumerate(WORDS):
        own = documents(spark, [text(lang, i, 40) for i in range(40)], lang=lang, first=100 * k)
        docs = own if docs is None else docs.union(own)
    return language.learn(docs)


def test_held_out_texts(models):
    for lang in WORDS:
        for seed in range(900, 920):
            found, score, _, accepted = models.identify(text(lang, seed, 6))
            assert found == lang and 0.5 < score <= 1 and (accepted or seed % 20)
    assert not models.identify("qqqq xxxx wwww qxqx wqwq")[3]
    assert models.identify(None)[:2] == (None, 0.0) and models.identify("12 !?")[0] is None


def test_languages_outside_the_sample_reject_too(spark):
    docs = documents(spark, [text("aa", i, 40) for i in range(60)], lang="aa").union(documents(spark, [text("cc", i, 40) for i in range(2)], lang="cc", first=100))
    found = language.learn(docs, most=1)
    assert np.isfinite(found.usual).all()
    assert found.identify(text("cc", 9, 40))[3]
    assert found.identify("щщщщ ъъъъ ыщыщ ъыъщ")[::3] == ("cc", False)


def test_probabilities_sum_to_one(spark):
    counts = {r.gram: r.n for r in language.count_trigrams(documents(spark, ["abc abd", "abc", None, "b"])).collect()}
    assert sum(counts.values()) == sum(len(language.trigrams(t)) for t in ["abc abd", "abc", "b"])
    gram = np.array(sorted(counts))
    seen, pair, left = language.kneser_ney(gram, np.array([counts[g] for g in gram], float))
    assert np.allclose(pair.reshape(128, 128).sum(axis=1), 1)
    for context in np.unique(gram >> 7):
        own = gram >> 7 == context
        rest = np.setdiff1d(np.arange(128), gram[own] & 127)
        unseen = left[context] * pair[((context & 127) << 7) | rest]
        assert np.isclose(seen[own].sum() + unseen.sum(), 1)


def test_odd_rows(spark, scratch, models):
    docs = odd_documents(spark, scratch)
    found = language.with_language(docs.select("doc_id", "text"), models).collect()
    assert len(found) == docs.count()
    assert all((r.language.lang is None) == (not any(c.isalpha() for c in r.text or "")) for r in found)
    empty = language.learn(docs.limit(0))
    assert language.with_language(docs.select("text"), empty).where("language.lang IS NOT NULL").count() == 0
