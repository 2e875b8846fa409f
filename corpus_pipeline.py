"""Turn raw documents into token ids for training, stage by stage.

Each stage works on all documents that the one before it kept. Its result is
written to the shared work folder and read again, so a stage can be repeated
without the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import bpe, exact_dedup, mixing, queries, simhash
from hirelens.llm.stored import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the ordinal quality model grades as toxic or as junk."""
    graded = queries.graded(spark, docs, sf_dir)
    return graded.where(queries.good_enough()).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are equal without blanks, keep one."""
    return exact_dedup.drop_copies(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents with near fingerprints, keep one."""
    return simhash.drop_near_copies(
        docs, "doc_id", "text", queries.SHINGLE_WORDS, queries.NEAR_BITS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that each source has its share of the words."""
    return mixing.mixed(docs, "doc_id", "text", "source", queries.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    to_ids, _ = bpe.bpe_columns(spark, queries.rank_file())
    ids = docs.select("doc_id", "source", to_ids(F.col("text")).alias("token_ids"))
    return ids.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality grades", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
