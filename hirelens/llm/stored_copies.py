"""Check new documents against snapshots of earlier ones that outlast the run.

A snapshot holds the groups of equal texts of one batch, their filters and one text
of each group. It is written once and never changed, so a daily load can
check its documents against all earlier days without reading those again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.exact_dedup import Snapshot, _same_bytes, screen, snapshot, without_blanks
from hirelens.llm.stored import saved


def _digested(batch: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return batch.select(
        F.col(id_column).alias("id"), text.alias("text"), F.sha2(without_blanks(text), 256).alias("digest")
    )


def _groups(rows: DataFrame) -> DataFrame:
    """One row per digest of a batch: of its texts the longest stays, then the smallest id."""
    points = (-F.char_length("text")).alias("points")
    return rows.groupBy("digest").agg(
        F.min(F.struct(points, F.col("id").isNull().alias("no_id"), "id")).alias("keep"),
        F.count("*").alias("rows"),
        F.lit(0).alias("variant"),
        F.lit(0).alias("batch"),
    )


def store(batch: DataFrame, id_column: str, text_column: str, path: str) -> None:
    """Write a batch's snapshot to a new folder; an existing snapshot is never replaced."""
    rows = _digested(batch, id_column, text_column)
    _groups(rows).write.parquet(f"{path}/groups")
    groups = batch.sparkSession.read.parquet(f"{path}/groups")
    stays = groups.select(F.col("digest").alias("stays"), "keep.id")
    kept = (rows["digest"] == stays["stays"]) & rows["id"].eqNullSafe(stays["id"])
    rows.join(stays, kept, "left_semi").select("id", "text").write.parquet(f"{path}/texts")
    made = snapshot(groups)
    made.filters.withColumn("buckets", F.lit(made.buckets)).write.parquet(f"{path}/filters")


def load(spark: SparkSession, path: str) -> tuple[Snapshot, DataFrame]:
    """A stored snapshot and the texts of its groups."""
    filters = spark.read.parquet(f"{path}/filters")
    buckets = filters.agg(F.max("buckets")).first()[0] or 1
    groups = spark.read.parquet(f"{path}/groups")
    return Snapshot(groups, filters.drop("buckets"), buckets), spark.read.parquet(f"{path}/texts")


def check(batch: DataFrame, id_column: str, text_column: str, snapshots: list[str]) -> DataFrame:
    """One row per document of a new batch: the id, keep_id, known_in, kept and text_sha256.

    A text that a snapshot holds is not kept; known_in names the first such snapshot's folder and
    keep_id the document there. Of equal texts that are new, the one with the
    most code points stays, then the smallest id. A null text counts as empty.
    Ids need to be unique within their batch only; repeated rows are marked alike. Without snapshots all texts are new.
    """
    rows = saved(_digested(batch, id_column, text_column), "digests")
    groups = saved(_groups(rows), "groups")
    known = []
    for place, path in enumerate(snapshots):
        stored, texts = load(batch.sparkSession, path)
        same = _same_bytes(screen(groups, stored), groups, stored, rows.select("id", "text").union(texts))
        there = stored.groups.select("digest", F.col("keep.id").alias("there"))
        at = F.struct(F.lit(place).alias("place"), F.lit(path).alias("path"), "there")
        known.append(same.join(there, "digest").select("digest", at.alias("at")))
    found = groups.select("digest", "keep")
    if known:
        first = reduce(DataFrame.union, known).groupBy("digest").agg(F.min("at").alias("at"))
        found = found.join(first, "digest", "left")
    else:
        at = F.struct(F.lit(0).alias("place"), F.lit("").alias("path"), F.col("keep.id").alias("there"))
        found = found.withColumn("at", F.when(F.lit(False), at))
    is_new = F.col("at").isNull()
    return rows.join(found, "digest").select(
        F.col("id").alias(id_column),
        F.when(is_new, F.col("keep.id")).otherwise(F.col("at.there")).alias("keep_id"),
        F.col("at.path").alias("known_in"),
        (is_new & F.col("id").eqNullSafe(F.col("keep.id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
