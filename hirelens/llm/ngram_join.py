"""Link documents that share most of their word shingles, exactly.

Every text becomes the set of its distinct shingles, as 64-bit hashes. Two sets that
are similar enough share several of their least hashes, which rules out most
texts after one shuffle. What remains is cut into areas that no link can leave,
and each area is searched through its inverted lists (see overlap_search).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.components import components
from hirelens.llm.marks import gather_marks, mark_of, may_be_among
from hirelens.llm.overlap_search import groups_of_similar
from hirelens.llm.stored import saved
from hirelens.llm.word_hashes import run_hashes, word_batches

#: Least hashes compared beyond the ones that any two similar sets must have in common, in percent of a set.
EXTRA_PERCENT = 10
#: Shared shingles that one task searches at a time.
ELEMENTS_AT_ONCE = 500_000
#: Times a crowded area is searched in random parts before all pairs of its parts are.
RANDOM_ROUNDS = 2
SET_TYPE = "struct<content:long,size:long,hashes:array<long>>"


def shingle_sets(text: Column, words: int, percent: int | None) -> Column:
    """A text's distinct shingles: content (a hash of them all), size, and hashes in ascending order.

    With a percent, only as many of the least hashes as comparisons at that
    similarity need. A text of fewer words is one shingle; one without words has size 0.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        contents, sizes, kept = [], [], []
        for hashes, counts in word_batches(text.as_py() for text in texts):
            runs = run_hashes(hashes, words)
            start = 0
            for count in counts.tolist():
                if count >= words:
                    found = np.unique(runs[start : start + count - words + 1])
                else:
                    found = run_hashes(hashes[start : start + count], count)[: min(count, 1)]
                start += count
                size = len(found)
                contents.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                sizes.append(size)
                if percent is not None:
                    found = found[: size - _least_common(size, percent) + size * EXTRA_PERCENT // 100 + 1]
                kept.append(found)
        offsets = np.concatenate([[0], np.cumsum([len(found) for found in kept])]).astype(np.int32)
        hashes = np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.array(contents, np.uint64).view(np.int64)),
                pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(offsets, hashes),
            ],
            ["content", "size", "hashes"],
        )

    return F.arrow_udf(of_batch, SET_TYPE)(text)


def _least_common(size: int | Column, percent: int) -> int | Column:
    """Elements that a set must have in common with any set that is similar to it."""
    if isinstance(size, Column):
        return F.expr(f"(size * {percent} + 99) div 100")
    return -(-size * percent // 100)


def _among_shared(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """Rows joined with shared on hash; a filter of fixed size keeps most others out of the shuffle."""
    shared = saved(shared, "shared_hashes")
    marks = gather_marks(shared.select(mark_of(F.col("hash")).alias("bit")))
    return rows.where(may_be_among(F.col("hash"), marks)).join(shared, "hash")


def _possible(sketches: DataFrame, percent: int) -> DataFrame:
    """Contents whose least hashes occur often enough in other sets to leave a link possible.

    Copies of one text count as other sets here, which costs less than telling them apart.
    """
    least = sketches.where("size > 0").select("content", F.explode("hashes").alias("hash"))
    shared = least.groupBy("hash").count().where("count > 1")
    hits = _among_shared(least, shared.select("hash")).distinct().groupBy("content").count()
    hits = hits.join(sketches.select("content", "size").distinct(), "content")
    wanted = F.expr(f"((size * {percent} + 99) div 100) * {EXTRA_PERCENT} div 100 + 1")
    return hits.where(F.col("count") >= wanted).select("content")


def _shared_elements(sets: DataFrame, percent: int) -> DataFrame:
    """Per set its node, size, and the elements that other sets have too, rarest first; hopeless sets go."""
    held = sets.select(F.col("content").alias("node"), F.explode("hashes").alias("hash"))
    common = held.groupBy("hash").agg(F.count("*").alias("sets")).where("sets > 1")
    gathered = _among_shared(held, common).groupBy("node").agg(
        F.sort_array(F.collect_set(F.struct("sets", "hash")))["hash"].alias("elements")
    )
    sizes = sets.select(F.col("content").alias("node"), "size").distinct()
    return gathered.join(sizes, "node").where(F.size("elements") >= _least_common(F.col("size"), percent))


def _areas(sets: DataFrame, percent: int) -> DataFrame:
    """Add the area of each set: sets of different areas, or without one, cannot give a new link.

    Similar sets share one of their rarest elements. An element whose sets are all
    connected already (by their label) leads to nothing new.
    """
    rarest = F.slice("elements", F.lit(1), F.size("elements") - _least_common(F.col("size"), percent).cast("int") + 1)
    routes = sets.select("node", "label", F.explode(rarest).alias("hash"))
    hubs = routes.groupBy("hash").agg(
        F.min("node").alias("hub"), F.min("label").alias("a"), F.max("label").alias("b")
    )
    spokes = saved(
        routes.join(hubs.where("a != b"), "hash").select("node", "hub").distinct(), "spokes"
    )
    area = components(spokes.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    reached = spokes.select("node").distinct().join(area, "node", "left")
    return sets.join(reached.select("node", F.coalesce("component", "node").alias("area")), "node")


def _search(parts: DataFrame, percent: int, tasks: int) -> DataFrame:
    """Links a, b that connect the similar sets of each part (columns area, low and high)."""

    def search(part: pd.DataFrame) -> pd.DataFrame:
        nodes = part["node"].to_numpy()
        held = part["elements"].map(len).to_numpy()
        group = groups_of_similar(
            part["size"].to_numpy(),
            np.repeat(np.arange(len(part)), held),
            np.concatenate(part["elements"].tolist()),
            percent,
        )
        moved = np.flatnonzero(group != np.arange(len(group)))
        return pd.DataFrame({"a": nodes[moved], "b": nodes[group[moved]]})

    # Searching takes long for its few bytes, so the parts must not be put together by their size.
    key = ["area", "low", "high"]
    return parts.repartition(tasks, *key).groupBy(*key).applyInPandas(search, "a long, b long")


def similar_sets(sets: DataFrame, percent: int, at_once: int = ELEMENTS_AT_ONCE) -> DataFrame:
    """Links a, b that connect all sets with percent of their elements in common.

    sets: distinct sets with node, size and elements (see _shared_elements). Small
    areas are searched together, at_once elements a task. An area of more is first
    searched in random parts, which connects a large group of copies quickly; what
    that leaves open is searched in all pairs of parts, so that no link is lost.
    """
    found = []
    left = sets.withColumn("label", F.col("node"))
    for step in range(RANDOM_ROUNDS + 1):
        placed = saved(_areas(left, percent), "areas")
        sizes = placed.groupBy("area").agg(F.sum(F.size("elements")).alias("held"))
        sizes = sizes.withColumn("parts", F.ceil(F.col("held") / at_once))
        total, most = sizes.agg(F.sum("held"), F.max("parts")).first()
        if total is None:
            break
        parts = placed.join(sizes, "area")
        packs = total // at_once + 1
        small = parts.where("parts = 1").withColumn("area", F.expr(f"pmod(xxhash64(area), {packs})"))
        small = small.withColumns({"low": F.lit(-1), "high": F.lit(-1)})
        own = F.pmod(F.xxhash64("node", F.lit(step)), F.col("parts"))
        crowded = parts.where("parts > 1").withColumn("low", own).withColumn("high", own)
        if step == RANDOM_ROUNDS:
            crowded = crowded.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
            crowded = crowded.withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")})
        columns = ["area", "low", "high", "node", "size", "elements"]
        every = small.select(columns).union(crowded.select(columns))
        found.append(saved(_search(every, percent, 2 * packs), "links"))
        if most == 1 or step == RANDOM_ROUNDS:
            break
        known = components(reduce(DataFrame.union, found))
        left = parts.where("parts > 1").select("node", "size", "elements").join(known, "node", "left")
        left = left.select("node", "size", "elements", F.coalesce("component", "node").alias("label"))
    return reduce(DataFrame.union, found, sets.limit(0).select(F.col("node").alias("a"), F.col("node").alias("b")))


def similar_documents(
    docs: DataFrame, id_column: str, text_column: str, words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, n_shingles and component_id.

    A document's set holds its distinct shingles of so many words (A-Z as lower
    case); with fewer words, all of them as one shingle. Documents are linked when
    100 * common shingles >= percent * shingles of both together; component_id is
    the smallest id reachable through links, the document's own included. Null and
    blank texts have an empty set and are linked with nothing. Repeated rows give
    repeated results; a null id names no component that has another id. Equal sets
    are compared once.
    """
    sketches = saved(
        docs.select(
            F.col(id_column).alias("id"), shingle_sets(F.col(text_column), words, percent).alias("set")
        ).select("id", "set.*"),
        "sketches",
    )
    possible = sketches.join(_possible(sketches, percent), "content").groupBy("content").agg(F.min("id").alias("id"))
    marks = gather_marks(possible.select(mark_of(F.col("id")).alias("bit")))
    chosen = docs.where(may_be_among(F.col(id_column), marks))
    sets = saved(chosen.select(shingle_sets(F.col(text_column), words, None).alias("set")).select("set.*"), "sets")
    shared = saved(_shared_elements(sets, percent), "shared")
    linked = components(similar_sets(shared, percent)).withColumnRenamed("node", "content")
    contents = sketches.groupBy("content").agg(F.min("id").alias("least")).join(linked, "content", "left")
    rooted = contents.withColumn("root", F.coalesce("component", "content"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    of_content = rooted.join(named, "root").select("content", "component_id")
    return sketches.join(of_content, "content").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
