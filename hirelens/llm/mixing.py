"""Mix sources of documents to target weights.

Targets share a number of words among the sources by weight. A source gives its
words a limited number of times; what it cannot give goes to the others by their
weight, until no target is above its limit. Each source then repeats all its
documents a whole number of times and once more those that come first in a
seeded order, up to the words still due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.stored import WORD_PATTERN, saved, whole_rows

#: Parts that the seeded order of a source is cut into; only the part where its words run out is sorted.
ORDER_PARTS = 65536


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add each source's target.

    sources: source and source_size, one row each. In order of their names, by
    code point and null last, they take the weights in turn. Targets share
    share times all words; none exceeds most times its source's words. Sources
    fill up in order of words per weight, so the level at which the rest is
    reached follows from running sums over the (few) sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
    )
    capped = sources.select("*", weight.alias("weight")).withColumn(
        "cap", F.col("source_size") * F.lit(float(most))
    )
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share))
        - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(fuller)
    full = F.col("cap") <= F.col("level") * F.col("weight")
    # Sources before the first that is not full are full; all others stand at its level.
    first = F.min(F.when(~full, F.struct("place", "level"))).over(everything)
    return (
        capped.select("*", level.alias("level"), F.row_number().over(order).alias("place"))
        .withColumn("open", first)
        .select(
            "source",
            "source_size",
            F.when(
                F.col("open").isNull() | (F.col("place") < F.col("open.place")), F.col("cap")
            )
            .otherwise(F.col("open.level") * F.col("weight"))
            .alias("target"),
        )
    )


def mix(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: one row per document.

    Columns: row (the document), size (its words), source_size, target (its
    source's), copies and taken (copies times size). A source's taken words miss
    its target by at most the size of one document. Reruns agree. Documents
    without words take part in the order and weigh nothing; a source without
    words has target 0. Repeated rows are counted and taken each for itself. An
    empty table gives no rows.
    """
    drawn = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    rows = docs.select(
        whole_rows(docs).alias("row"),
        F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"),
        drawn.alias("drawn"),
    ).withColumn("part", F.shiftrightunsigned("drawn", 48).cast("int"))
    sizes = saved(rows.drop("row"), "sizes")
    parts = saved(sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "parts")
    sources = saved(
        targets(
            parts.groupBy("source").agg(F.sum("part_size").alias("source_size")),
            weights,
            share,
            most,
        ),
        "targets",
    )
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = sources.select(
        F.col("source").alias("of_source"),
        "source_size",
        "target",
        whole.alias("whole"),
        (F.col("target") - whole * F.col("source_size")).alias("due"),
    )
    of_plan = F.col("source").eqNullSafe(F.col("of_source"))
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.sum("part_size").over(running) - F.col("part_size")
    cut = (
        parts.withColumn("begins", begins)
        .join(plan, of_plan)
        .where("begins < due and begins + part_size >= due")
        .select("of_source", F.col("part").alias("cut_part"), "begins", "due")
    )
    in_cut = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("cut_part"))
    inside = Window.partitionBy("source").orderBy("drawn").rangeBetween(Window.unboundedPreceding, 0)
    # In the part where the words run out, take documents while at least half of the next fits.
    last = (
        sizes.join(cut, in_cut)
        .withColumn("ends", F.col("begins") + F.sum("size").over(inside))
        .where(F.col("ends") - F.col("size") / 2 <= F.col("due"))
        .groupBy("source")
        .agg(F.max("drawn").alias("last_drawn"))
    )
    limits = saved(
        plan.join(cut.select(F.col("of_source").alias("cut_source"), "cut_part"),
                  F.col("of_source").eqNullSafe(F.col("cut_source")), "left")
        .join(last, F.col("of_source").eqNullSafe(F.col("source")), "left")
        .select("of_source", "source_size", "target", "whole", "cut_part", "last_drawn"),
        "limits",
    )
    again = (F.col("part") < F.col("cut_part")) | (
        (F.col("part") == F.col("cut_part")) & (F.col("drawn") <= F.col("last_drawn"))
    )
    copies = (F.col("whole") + F.coalesce(again, F.lit(False)).cast("int")).cast("int")
    return (
        rows.join(limits, of_plan)
        .withColumn("copies", copies)
        .select(
            "row", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each document's row as often as the mix takes it, all columns kept."""
    chosen = mix(docs, id_column, text_column, source_column, weights, share, most, seed)
    return chosen.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_")
    ).select("row.*")
