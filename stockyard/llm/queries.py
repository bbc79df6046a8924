"""The corpus operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import language, lines, mixing, neighbours, packing, sharding, simhash, spots, toxicity, warc
from stockyard.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash as hexadecimal digits and the least id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected severity of abusive language, likeliest grade, and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn(docs, _table(spark, folder, "labels"))
    found = toxicity.with_severity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", "toxicity.*", (F.col("toxicity.severity") >= 0.5).alias("toxic"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a fifth of the documents is held out of learning."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    )
    models = language.learn(docs.where("NOT held_out"))
    found = language.with_language(docs.select("doc_id", "held_out", "text"), models)
    return found.select(
        "doc_id", "held_out", F.coalesce("language.lang", F.lit("und")).alias("lang_pred"), "language.score",
        "language.cross_entropy", "language.accepted",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 512, that each document belongs to."""
    shards = [f"shard-{i:03d}" for i in range(512)]
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sharding.place(docs, ["doc_id"], ["text"], shards).select("doc_id", "slot", "shard")


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names, or another file.
    """
    return packed_pieces(_table(spark, folder, "documents"), tokenizer_file)


def packed_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``packed_documents`` for a table of documents."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer_file, window=2048, end_id=1)
    light = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(light, window=2048)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, against its source's words and target."""
    rows = mixing.sized(_table(spark, folder, "documents")).select("row", "draw", "doc.doc_id", "source", "size").checkpoint()
    taken = mixing.mix(rows).drop("source", "size")
    return rows.join(taken, "row").select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as read back from newly written archives, by type of record."""
    written = warc.write_archives(_table(spark, folder, "pages"), run_folder(spark, "archives"), least_bytes=0)
    found = warc.read_archives(written)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth id."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), "vec_id % 50 = 0", count=5)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, where of each group of equal or similar lines one occurrence is left."""
    return lines.without_repeated_lines(_table(spark, folder, "documents"))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How alike a document's fingerprint is to that of an edited version and to that of the next document.

    The edit replaces the last quarter of the characters by the first of the next document.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = spots.with_next(docs.withColumn("sigs", spots.signatures(F.col("text"))), ["text", "sigs"])
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_sigs", spots.signatures(F.col("edited")))
    digits = lambda sigs: F.array_join(F.transform(sigs, lambda x: F.lower(F.right(F.lpad(F.hex(x), 16, "0"), F.lit(8)))), "")
    return pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        digits("sigs").alias("fingerprint"),
        digits("edited_sigs").alias("edited_fingerprint"),
        spots.likeness(F.col("sigs"), F.col("edited_sigs")).alias("near_edited"),
        spots.likeness(F.col("sigs"), F.col("next_sigs")).alias("near_next"),
    )
