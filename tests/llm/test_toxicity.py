from tables import documents, odd_documents, stored, words

from stockyard.llm import toxicity

# invented insults, so that no real one is needed
INSULTS = ["zorgwit", "blathead", "grumpf"]


def corpus(spark, n, first=0):
    texts, labels = [], []
    for i in range(n):
        text, toxic = words(first + i, 60 + i % 50), i % 4 == 0
        if toxic:
            for k in range(1 + i % 3 * 3):
                text.insert(7 * k % len(text), INSULTS[(i + k) % 3])
        texts.append(" ".join(text))
        labels.append((first + i, int(toxic)))
    return documents(spark, texts, first=first), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_are_graded_in_order(spark, scratch):
    docs, labels = corpus(spark, 240)
    model = toxicity.learn(docs, labels)
    assert model.thresholds == sorted(model.thresholds) and len(model.thresholds) == 2
    others, truth = corpus(spark, 120, first=1000)
    found = {r.doc_id: r.toxicity for r in toxicity.with_severity(others, model).collect()}
    assert all((found[r.doc_id].severity >= 0.5) == bool(r.toxic) for r in truth.collect())
    texts = [" ".join(words(9, 60) + INSULTS * k) for k in range(4)]
    severities = [model.score(t)[0] for t in texts]
    assert severities == sorted(severities) and model.score(texts[3])[1] == 2


def test_sample_is_bounded_and_labels_may_repeat(spark):
    docs, labels = corpus(spark, 80)
    model = toxicity.learn(docs, labels.union(labels), most=60)
    assert model.score("zorgwit " * 3)[0] > model.score("")[0]


def test_odd_rows_and_missing_labels(spark, scratch):
    docs = odd_documents(spark, scratch)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (3, 0)], "doc_id long, toxic int")
    none = toxicity.without_toxic(docs, labels.limit(0))
    assert none.columns == docs.columns and none.count() == docs.count()
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0
