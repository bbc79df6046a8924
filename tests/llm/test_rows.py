"""Operators that read a table twice, where Spark cuts its files differently at the second read."""

from collections import Counter

import pytest
from tables import documents, words

from stockyard.llm import lines, mixing, simhash, warc
from stockyard.llm.rows import with_row


@pytest.fixture
def docs(spark, scratch):
    base = [" ".join(words(i, 40)) for i in range(120)]
    texts = [f"{base[i % 120]}\n{' '.join(words(1000 + i, 30))}" if i % 3 else base[i % 120] for i in range(600)]
    documents(spark, texts).repartition(5).write.parquet(f"{scratch}/docs")
    return lambda: spark.read.parquet(f"{scratch}/docs")


@pytest.fixture
def split(spark):
    """Sets the least number of partitions that files are cut into, as more or fewer cores would."""
    spark.conf.set("spark.sql.files.openCostInBytes", "1")

    def cut(n):
        spark.conf.set("spark.sql.files.minPartitionNum", str(n))

    yield cut
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("operator", [simhash.keep_one, lines.without_repeated_lines, mixing.mixed])
def test_results_do_not_hang_on_the_split(docs, split, operator, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 50)
    split(2)
    want = Counter(map(tuple, operator(docs()).collect()))
    out = operator(docs())  # the first read is done, as far as its result is checkpointed
    split(12)
    assert docs().rdd.getNumPartitions() > 5
    assert Counter(map(tuple, out.collect())) == want
    assert Counter(map(tuple, operator(docs()).collect())) == want


def test_archives_do_not_hang_on_the_split(docs, split, scratch):
    pages = lambda: docs().selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    found = []
    for n in (2, 12):
        split(n)
        rows = warc.read_archives(warc.write_archives(pages(), f"{scratch}/archives{n}")).drop("payload").collect()
        found.append(Counter(map(tuple, rows)))
    assert found[0] == found[1]


def test_archives_are_read_by_several_tasks(spark, docs, scratch):
    pages = docs().selectExpr("doc_id AS page_id", "'u' AS url", "text AS html").repartition(12)
    written = warc.write_archives(pages, f"{scratch}/archives")
    assert written.count() > 6
    tasks = warc.read_archives(written).selectExpr("spark_partition_id() AS task").distinct().count()
    assert tasks > 3


def test_rows_that_are_not_read_from_files(spark):
    df = spark.range(100).selectExpr("id", "'x' AS _metadata").repartition(7)
    found = with_row(df)
    assert found.select("row").distinct().count() == 100 and found.select("doc.*").columns == df.columns
