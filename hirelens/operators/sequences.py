"""Previous and next row of each row within its group, safe under hot groups.

A window partitioned by the group key moves each whole group into one task,
which is fine while groups are small (a candidate's few stage events) but not
when one key holds a large share of the rows. ``with_neighbours`` therefore:

1. finds the hot keys from a sample of about ``HOT_SAMPLES / hot_rows`` of
   the rows, counted per key: a key of ``hot_rows`` rows shows up about
   ``HOT_SAMPLES`` times. At most ``2 * total / hot_rows`` keys pass; the
   planner broadcasts them while they are few. Without any, one plain window per key is
   all there is to do. Both paths are exact, so a key the
   sample misses is still right, only not split;
2. runs one window over all rows, partitioned by (key, chunk): the chunk is
   NULL for ordinary keys, so each stays whole, and the first order value
   (an event day) for hot keys, so each is cut into contiguous runs spread
   over many tasks;
3. stitches the chunk edges of hot keys: the last row of a chunk takes the
   first row of the key's next chunk as its next row, and the first row
   takes the previous chunk's last row. The edge rows (hot keys times days)
   come from an aggregate over the hot keys' rows.

Everything stays in the JVM; no group is ever collected into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A group above this many rows is split into chunks.
HOT_ROWS = 1_000_000
# Expected sampled rows of a group of exactly HOT_ROWS rows; a key is treated
# as hot when its sampled rows exceed half of this.
HOT_SAMPLES = 100
# Rows that one task sorts or keeps apart at a time, however long the table is.
ROWS_PER_TASK = 500_000


def _sampled_sizes(source: DataFrame, key: str, hot_rows: int) -> tuple[DataFrame, float]:
    """Sampled rows per key (column ``_seen``), and the share of the rows that was sampled."""
    fraction = min(1.0, HOT_SAMPLES / float(hot_rows))
    sampled = source.select(key).where(F.col(key).isNotNull()).sample(False, fraction, seed=11)
    return sampled.groupBy(key).agg(F.count("*").alias("_seen")), fraction


def distinct_by(
    df: DataFrame,
    key: str,
    hot_rows: int = HOT_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
    ranges: bool = False,
) -> DataFrame:
    """Each row with a key once, the rows of a key together, in tasks of about ``rows_per_task`` rows.

    Windows, groups and joins by the key then need no further shuffle, and a task's memory does
    not grow with the table. With ``ranges``, a task holds neighbouring keys. Where a key is hot,
    rows are spread by all their columns instead.
    """
    known = df.where(F.col(key).isNotNull())
    sizes, fraction = _sampled_sizes(known, key, hot_rows)
    seen, largest = sizes.agg(F.sum("_seen"), F.max("_seen")).first()
    if (largest or 0) > fraction * hot_rows / 2:
        return known.distinct()
    tasks = max(math.ceil((seen or 0) / fraction / rows_per_task), df.sparkSession.sparkContext.defaultParallelism)
    deal = known.repartitionByRange if ranges else known.repartition
    return deal(tasks, key).distinct()


def _neighbour_cols(carry: list[str], w: Window) -> list:
    return [F.lag(c).over(w).alias(f"prev_{c}") for c in carry] + [
        F.lead(c).over(w).alias(f"next_{c}") for c in carry
    ]


def with_neighbours(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    hot_rows: int = HOT_ROWS,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each ``c`` in ``carry``.

    Rows are ordered within ``key`` by ``order``, which must be a total order
    (end it with a unique column). NULL keys form no group: their neighbours
    are NULL. A hot key is cut into chunks of equal first order value, so
    the first order column should have many values per key (an event day).
    ``sample_from`` (default ``df``) is where hot keys are sampled: any frame
    with the key column whose per-key rows bound those of ``df``, such as the
    raw rows before deduplication, which is cheaper to read.
    """
    cols = df.columns
    sizes, fraction = _sampled_sizes(df if sample_from is None else sample_from, key, hot_rows)
    hot = sizes.where(F.col("_seen") > fraction * hot_rows / 2).select(
        key, F.lit(True).alias("_hot")
    )
    if hot.isEmpty():
        together = Window.partitionBy(key).orderBy(*order)
        beside = df.select(*cols, *_neighbour_cols(carry, together))
        names = [f"{side}_{c}" for side in ("prev", "next") for c in carry]
        return beside.select(*cols, *[F.when(F.col(key).isNotNull(), F.col(n)).alias(n) for n in names])
    tagged = df.join(hot, key, "left")
    # Cold keys keep one window partition per key (chunk NULL); hot keys get
    # one per key and first order value.
    chunked = tagged.withColumn("_chunk", F.when(F.col("_hot"), F.col(order[0])))
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    local = chunked.select(
        *cols,
        "_hot",
        "_chunk",
        *_neighbour_cols(carry, w),
        F.lag(F.lit(1)).over(w).isNull().alias("_is_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
    )
    # Chunk edges of hot keys: the first and last row per key and chunk, by aggregation.
    row = F.struct(*order, *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    ends = (
        df.join(hot, key)
        .groupBy(key, F.col(order[0]).alias("_chunk"))
        .agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    )
    link = Window.partitionBy(key).orderBy("_chunk")
    edges = ends.select(
        key,
        "_chunk",
        F.lead("_first").over(link).alias("_after"),
        F.lag("_last").over(link).alias("_before"),
    )
    j = local.join(edges, [key, "_chunk"], "left")
    hot_first = F.coalesce(F.col("_hot") & F.col("_is_first"), F.lit(False))
    hot_last = F.coalesce(F.col("_hot") & F.col("_is_last"), F.lit(False))
    out = [F.col(c) for c in cols]
    for i, c in enumerate(carry):
        prev = F.when(F.col(key).isNotNull(), F.col(f"prev_{c}"))
        out.append(F.when(hot_first, F.col(f"_before._c{i}")).otherwise(prev).alias(f"prev_{c}"))
    for i, c in enumerate(carry):
        nxt = F.when(F.col(key).isNotNull(), F.col(f"next_{c}"))
        out.append(F.when(hot_last, F.col(f"_after._c{i}")).otherwise(nxt).alias(f"next_{c}"))
    return j.select(*out)
