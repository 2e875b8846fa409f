"""The operators over a folder of tables: each function takes a session and the folder.

Tables: documents (doc_id, text, lang, source), labels (doc_id, quality, toxic),
pages (page_id, url, html), embeddings (vec_id, embedding), benchmark (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import (
    bpe,
    byte_model,
    exact_dedup,
    grading,
    lexical_search,
    mixing,
    ngram_join,
    phrases,
    projection_forest,
    shards,
    simhash,
    warc,
)

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
SHINGLE_WORDS = 4
NEAR_BITS = 4
#: A document stays if it reaches the top grade with at least this probability.
LEAST_TAIL = 0.6
GOOD = 2
CAPTURE_DATE = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_grade() -> Column:
    """Grades of the labels: 0 toxic, 1 clean but of low quality, 2 good; null without labels."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both."""
    encode, decode = bpe.bpe_columns(spark, rank_file())
    docs = _table(spark, folder, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents equal without blanks, and which one of each group stays."""
    docs = _table(spark, folder, "documents")
    return exact_dedup.copies(exact_dedup.halves(docs, "doc_id"), "doc_id", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mix = mixing.mix(docs, "doc_id", "text", "source", SOURCE_WEIGHTS)
    return mix.select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken", "copies"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    found = projection_forest.nearest(
        _table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0
    )
    return found.withColumnRenamed("id", "vec_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    dealt = shards.deal(_table(spark, folder, "documents"), "doc_id", "text", 24)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and return what reading them back gives."""
    pages = _table(spark, folder, "pages")
    read = warc.archive_pages(pages, "page_id", "url", "html", CAPTURE_DATE)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a byte model learnt from nine tenths of them."""
    bucket = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10))
    docs = _table(spark, folder, "documents")
    return byte_model.score_texts(docs, "doc_id", "text", bucket != 0)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    return graded(spark, docs, folder).select(
        "row.doc_id",
        "grade.expected_grade",
        "grade.tail_probability",
        good_enough().alias("kept"),
    )


def good_enough() -> Column:
    """Whether a graded document stays; all do where the labels hold no good or no other documents."""
    return F.coalesce(F.col("grade.tail_probability") >= LEAST_TAIL, F.lit(True))


def graded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as column row with their grade, by a model trained on the folder's labels."""
    labels = _table(spark, folder, "labels")
    model = grading.train(docs, labels, "doc_id", "text", document_grade(), GOOD)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    return rows.withColumn("grade", grading.grade_texts(model, F.col("row.text"), GOOD))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near ones it belongs to."""
    docs = _table(spark, folder, "documents")
    groups = simhash.near_groups(docs, "doc_id", "text", SHINGLE_WORDS, NEAR_BITS)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), "doc_id", "text")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark passage best, to find passages that leaked into them."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    found = lexical_search.best_documents(docs, "doc_id", "text", items, "item_id", "text")
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that hold together best in each language's documents."""
    return phrases.collocations(_table(spark, folder, "documents"), "text", "lang")
