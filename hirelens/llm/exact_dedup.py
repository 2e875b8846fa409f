"""Exact duplicates of texts, found batch by batch against immutable snapshots.

Texts are equal when they are identical without ASCII blanks. A batch's own
copies are grouped by digest. The groups' digests are screened by the static
filters of each earlier snapshot; only digests that pass look for their group in
the snapshot's buckets, and only texts that agree byte for byte are joined. The
batch's groups then become the next snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.fuse_filter import FuseFilter
from hirelens.llm.stored import BLANKS, saved, whole_rows

#: Digests a filter holds on average; a task builds or asks one filter at a time.
KEYS_PER_FILTER = 200_000


def without_blanks(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


@dataclass(frozen=True)
class Snapshot:
    """Groups of equal texts of one batch, and one filter for each bucket of their digests.

    groups: digest, variant, keep (points: negative code points; id), rows, batch. The variant
    tells texts apart that share a digest: it is the batch in which the text was first seen.
    filters: bucket and the filter's fields. buckets: how many there are.
    """

    groups: DataFrame
    filters: DataFrame
    buckets: int


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _key() -> Column:
    """The digest's first eight bytes as a long, the filters' key."""
    high = F.conv(F.substring("digest", 1, 8), 16, 10).cast("long")
    low = F.conv(F.substring("digest", 9, 8), 16, 10).cast("long")
    return F.shiftleft(high, 32).bitwiseOR(low).alias("key")


def snapshot(groups: DataFrame) -> Snapshot:
    """Build the filters of a batch's groups; the snapshot never changes afterwards."""
    buckets = groups.count() // KEYS_PER_FILTER + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(np.unique(rows["key"].to_numpy()).view(np.uint64))
        return pd.DataFrame([{"bucket": rows["bucket"].iloc[0], **vars(made)}])

    keys = groups.select(_bucket(buckets), _key()).repartition(buckets, "bucket")
    schema = "bucket int, seed int, segments int, bits int, marks binary"
    filters = saved(keys.groupBy("bucket").applyInPandas(build, schema), "filters")
    return Snapshot(groups, filters, buckets)


def screen(groups: DataFrame, known: Snapshot) -> DataFrame:
    """Digests of the groups that the snapshot may hold: all it holds, and a few more."""

    def ask(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if filters.empty or rows.empty:
            return rows.iloc[:0][["digest"]]
        made = FuseFilter(**filters.drop(columns="bucket").to_dict("records")[0])
        return rows.loc[made.may_hold(rows["key"].to_numpy().view(np.uint64)), ["digest"]]

    asked = groups.select(_bucket(known.buckets), _key(), "digest").groupBy("bucket")
    return asked.cogroup(known.filters.groupBy("bucket")).applyInPandas(ask, "digest string")


def _same_bytes(positives: DataFrame, groups: DataFrame, known: Snapshot, texts: DataFrame) -> DataFrame:
    """Digest and variant of the positives whose text equals the snapshot's, byte for byte."""
    ours = groups.select("digest", F.col("keep.id").alias("ours"))
    theirs = known.groups.select("digest", "variant", F.col("keep.id").alias("theirs"))
    found = saved(positives.join(ours, "digest").join(theirs, "digest"), "positives")
    wanted = found.select(F.explode(F.array("ours", "theirs")).alias("wanted")).distinct()
    held = (
        texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
        .select("id", without_blanks(F.col("text")).alias("bytes"))
        .withColumn("held", F.sha2("bytes", 256))
    )
    for side in ("ours", "theirs"):
        text = held.select(
            F.col("id").alias("held_id"), "held", F.col("bytes").alias(f"{side}_bytes")
        )
        same_row = F.col(side).eqNullSafe(F.col("held_id")) & (F.col("digest") == F.col("held"))
        found = found.join(text, same_row).drop("held_id", "held")
    same = found.where("ours_bytes = theirs_bytes")
    return same.groupBy("digest").agg(F.min("variant").alias("earlier"))


def copies(batches: list[DataFrame], id_column: str, text_column: str) -> DataFrame:
    """One row per document of all batches, which arrive one after another.

    Columns: the id, keep_id (of the equal texts, the id of the row with the
    most code points, then the smallest id), group_size, kept, text_sha256 (of
    the text without blanks). A null text counts as empty. Ids are unique, as a
    key is; should a row repeat with its id, each repeat counts in group_size
    and is marked alike. A null id stays only where no equal text has an id. An
    empty batch adds nothing.
    """
    text = F.col(text_column)
    texts = [batch.select(F.col(id_column).alias("id"), text.alias("text")) for batch in batches]
    rows: list[DataFrame] = []
    groups: list[DataFrame] = []
    snapshots: list[Snapshot] = []
    for number, batch in enumerate(texts):
        if groups:
            snapshots.append(snapshot(groups[-1]))
        digests = batch.select(
            "id",
            F.sha2(without_blanks(F.col("text")), 256).alias("digest"),
            (-F.coalesce(F.char_length("text"), F.lit(0))).alias("points"),
            F.lit(number).alias("batch"),
        )
        rows.append(saved(digests, "digests"))
        own = rows[-1].groupBy("digest").agg(
            F.min(F.struct("points", F.col("id").isNull().alias("no_id"), "id")).alias("keep"),
            F.count("*").alias("rows"),
            F.lit(number).alias("variant"),
            F.lit(number).alias("batch"),
        )
        so_far = reduce(DataFrame.union, texts[: number + 1])
        for known in snapshots:
            own = saved(own, "groups")
            same = _same_bytes(screen(own, known), own, known, so_far)
            variant = F.least("variant", "earlier").alias("variant")
            own = own.join(same, "digest", "left").select(
                "digest", "keep", "rows", variant, "batch"
            )
        groups.append(saved(own, "groups"))
    return _resolve(reduce(DataFrame.union, rows), reduce(DataFrame.union, groups), id_column)


def _resolve(rows: DataFrame, groups: DataFrame, id_column: str) -> DataFrame:
    """Bring the groups of equal texts of all batches together and tell every row its group."""
    whole = groups.groupBy("digest", "variant").agg(
        F.min("keep").alias("keep"),
        F.sum("rows").alias("group_size"),
        F.collect_set("batch").alias("batches"),
    )
    named = whole.select(
        "digest", F.explode("batches").alias("batch"), F.col("keep.id").alias("keep_id"), "group_size"
    )
    return rows.join(named, ["digest", "batch"]).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def halves(docs: DataFrame, id_column: str) -> list[DataFrame]:
    """A table dealt into two batches by the hash of its id, to run over stored documents at once."""
    half = F.pmod(F.xxhash64(F.col(id_column)), F.lit(2))
    return [docs.where(half == 0), docs.where(half == 1)]


def drop_copies(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The documents without exact copies, all columns kept; of rows that repeat with their id, one stays."""
    marked = copies(halves(docs, id_column), id_column, text_column)
    stays = marked.where("kept").select(F.col(id_column).alias("stays"), "text_sha256").distinct()
    rows = docs.select(
        F.col(id_column).alias("stays"),
        F.sha2(without_blanks(F.col(text_column)), 256).alias("text_sha256"),
        whole_rows(docs).alias("row"),
    )
    match = rows["stays"].eqNullSafe(stays["stays"]) & (rows["text_sha256"] == stays["text_sha256"])
    kept = rows.join(stays, match, "left_semi")
    return kept.groupBy("stays", "text_sha256").agg(F.first("row").alias("row")).select("row.*")
