"""Consecutive surrogate keys in a global order, without a single-task sort.

An unpartitioned ``row_number`` window would move every row into one task.
Instead the rows are range-partitioned on the order, sorted inside each
partition and checkpointed (so every later read sees the same partitions);
each row's position is its partition's offset -- a running total over one
count per partition, broadcast with a size bounded by the partition count --
plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.funnel import CLEAN_LAYER_CTE
from hirelens.sources.workspace import checkpoint_root

_LOCAL_BITS = 33


def assign_ids(
    df: DataFrame, id_col: str, order_by: list[Column], start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ``order_by`` order, with no gaps.

    ``order_by`` must be a total order (end it with a unique column).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint()
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid).select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        (F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.select(
        *df.columns, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long").alias(id_col)
    )


def assign_surrogate_ids(candidates: DataFrame) -> DataFrame:
    """seq_id 1..n over clean candidates by application date (NULL last), then id."""
    order = [F.col("application_date").asc_nulls_last(), F.col("candidate_id").asc_nulls_last()]
    return assign_ids(candidates.select("candidate_id", "application_date"), "seq_id", order).select(
        "candidate_id", "seq_id"
    )


ASSIGN_SURROGATE_IDS_SQL = f"""{CLEAN_LAYER_CTE}
SELECT candidate_id, row_number() OVER (ORDER BY application_date NULLS LAST, candidate_id)::BIGINT AS seq_id
FROM clean_candidates
"""
