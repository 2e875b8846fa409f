"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree splits space by hyperplanes between two random members of a bounded
sample, down to small leaves; every vector is then dropped into one leaf of each
tree. A query walks all trees through one shared priority queue, nearest leaves
first, and the vectors in the leaves it reaches are ranked exactly.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.stored import saved

#: Vectors that shape the trees; all others are only dropped into the leaves.
SAMPLE = 50_000
TREES = 12
#: Vectors of the whole table in a leaf, as far as the sample can split that finely.
LEAF_ROWS = 400
#: Share of the exactly nearest that a search is to find, measured on so many sampled queries.
FOUND = 0.93
TRIALS = 500
BLOCK_ROWS = 4096
#: The part of its leaves, nearest first, in which a query looks for the least score of its results.
FIRST_LEAVES = 1 / 8


@dataclass
class Tree:
    """Inner nodes by number: hyperplane, offset and two children; a negative child is leaf -child - 1."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    @staticmethod
    def grow(points: np.ndarray, leaf: int, random: np.random.Generator) -> Tree:
        normals, offsets, children, leaves = [], [], [], 0
        open_nodes = [(np.arange(len(points)), None, 0)]
        while open_nodes:
            members, parent, side = open_nodes.pop()
            if len(members) > leaf:
                a, b = points[random.choice(members, 2, replace=False)]
                normal = a - b if np.any(a != b) else random.standard_normal(points.shape[1])
                heights = points[members] @ normal
                offset = np.median(heights)
                above = heights > offset
                split = 0 < above.sum() < len(members)
            if len(members) <= leaf or not split:
                leaves += 1
                name = -leaves
            else:
                name = len(normals)
                normals.append(normal / np.linalg.norm(normal))
                offsets.append(offset / np.linalg.norm(normal))
                children.append([0, 0])
                open_nodes += [(members[~above], name, 0), (members[above], name, 1)]
            if parent is not None:
                children[parent][side] = name
        width = points.shape[1]
        return Tree(
            np.array(normals).reshape(-1, width), np.array(offsets), np.array(children).reshape(-1, 2)
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Leaf number of each point."""
        at = np.zeros(len(points), np.int64) if len(self.normals) else np.full(len(points), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            above = np.einsum("ij,ij->i", points[inner], self.normals[node]) > self.offsets[node]
            at[inner] = self.children[node, above.astype(int)]
        return -at - 1


def search_leaves(forest: list[Tree], query: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs that one query reaches first, over all trees together.

    The queue holds nodes by the squared distances to the hyperplanes that the way
    to them has crossed, so the most promising tree goes on first.
    """
    margins = [tree.normals @ query - tree.offsets for tree in forest]
    queue = [(0.0, number, 0 if len(tree.normals) else -1) for number, tree in enumerate(forest)]
    found = []
    while queue and len(found) < leaves:
        cost, number, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[number][node]
            near, far = forest[number].children[node][:: -1 if margin > 0 else 1]
            heapq.heappush(queue, (cost + margin * margin, number, int(far)))
            node = int(near)
        found.append((number, -node - 1))
    return found


class KnownScores:
    """The sample's vectors by leaf, which tell what score a query's nearest must at least have."""

    def __init__(self, forest: list[Tree], sample: np.ndarray, norm: float):
        self.sample, self.norm = sample, norm
        points = _lengthened(sample, norm) if forest else sample
        homes = [tree.leaf_of(points) for tree in forest]
        self.members = [np.argsort(home, kind="stable") for home in homes]
        self.ends = [
            np.cumsum(np.bincount(home, minlength=len(tree.normals) + 1))
            for home, tree in zip(homes, forest, strict=True)
        ]

    def least(self, query: np.ndarray, leaves: list[tuple[int, int]], count: int) -> float:
        """A score that at least so many different vectors in the first of these leaves reach."""
        first = leaves[: math.ceil(len(leaves) * FIRST_LEAVES)]
        inside = [
            self.members[tree][self.ends[tree][leaf - 1] if leaf else 0 : self.ends[tree][leaf]]
            for tree, leaf in first
        ]
        scores = self.sample[np.unique(np.concatenate(inside))] @ query
        if len(scores) < count:
            return -np.inf
        # Sums in another order may differ in their last digits.
        return np.partition(scores, -count)[-count] - 1e-9 * self.norm * np.linalg.norm(query)


def leaves_to_search(forest: list[Tree], sample: np.ndarray, norm: float, near: int, share: float) -> int:
    """How many leaves a query must search to find this share of the vectors nearest to it.

    Members of the sample ask for their nearest others, which are known from comparing
    them all. Where vectors form clusters a few leaves are enough; where they have no order, most are needed.
    """
    total = sum(len(tree.normals) + 1 for tree in forest)
    near = min(near, len(sample) - 1)
    if near < 1:
        return total
    points = _lengthened(sample, norm)
    homes = np.stack([tree.leaf_of(points) for tree in forest], axis=1)
    asking = sample[:TRIALS]
    nearest_to = []
    for place, query in enumerate(asking):
        scores = sample @ query
        scores[place] = -np.inf
        nearest_to.append(np.argpartition(scores, -near)[-near:])
    searched = 16
    while searched < total:
        reached_at = []
        for query, others in zip(_directions(asking, norm), nearest_to, strict=True):
            order = {leaf: place for place, leaf in enumerate(search_leaves(forest, query, searched), 1)}
            reached_at += [min(order.get(leaf, np.inf) for leaf in enumerate(home)) for home in homes[others].tolist()]
        needed = np.quantile(reached_at, share, method="higher")
        if needed <= searched:
            return int(needed)
        searched *= 2
    return total


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Columns id and vector, without vectors that are null, zero or not finite throughout."""
    vector = F.col(vector_column)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_column).alias("id"), vector.alias("vector"))
        .where("id is not null and vector is not null")
        .where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    )


def _sample(classes: DataFrame, seed: int) -> tuple[np.ndarray, float]:
    """SAMPLE vectors in random order, and the length of the longest of all."""
    longest = classes.agg(F.sqrt(F.max("square"))).first()[0] or 1.0
    drawn = classes.orderBy(F.xxhash64(F.lit(seed), "vector"), "vector").limit(SAMPLE)
    return np.array([row.vector for row in drawn.select("vector").toLocalIterator()]), longest


def grow_forest(sample: np.ndarray, norm: float, rows: int, seed: int) -> list[Tree]:
    """Trees for a table of so many rows over a sample of its vectors.

    The vectors are lengthened by one coordinate to a common norm, so that the
    nearest are those of the largest inner product.
    """
    if not len(sample):
        return []
    leaf = max(8, LEAF_ROWS * len(sample) // max(rows, len(sample)))
    random = np.random.default_rng(seed)
    points = _lengthened(sample, norm)
    return [Tree.grow(points, leaf, random) for _ in range(TREES)]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _lengthened(vectors: np.ndarray, norm: float) -> np.ndarray:
    rest = np.maximum(0, norm**2 - (vectors**2).sum(axis=1))
    return np.column_stack([vectors, np.sqrt(rest)])


def _directions(queries: np.ndarray, norm: float) -> np.ndarray:
    """Queries at the common norm: their direction decides their side, and their nearest stay the same."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    scaled *= norm / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.column_stack([scaled, np.zeros(len(queries))])


def nearest(
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    is_query: Column,
    count: int = 20,
    seed: int = 0,
    found: float = FOUND,
) -> DataFrame:
    """The nearest other vectors of each query, by the largest inner product in double precision.

    Columns: query_id, rank from 1, id and score; ties go to the smaller id.
    Queries are the rows that meet is_query, candidates all rows but the
    query's own. Vectors that are null, zero or hold null or non-finite numbers
    take no part. All vectors must have one length. Equal vectors are searched
    as one and keep their count + 1 smallest ids, which is all a result can show.
    The search finds about the share found of the nearest; with 1 it compares each query with every row.
    """
    rows = usable(vectors, id_column, vector_column)
    order = Window.partitionBy("vector").orderBy("id")
    firsts = (
        rows.distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= count + 1)
    )
    classes = saved(
        firsts.groupBy("vector")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .withColumn("class", F.col("ids")[0])
        .withColumn("square", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)),
        "vectors",
    )
    asking = saved(
        usable(vectors.where(is_query), id_column, vector_column).distinct(), "queries"
    )
    total = classes.count()
    sample, norm = _sample(classes, seed)
    forest = grow_forest(sample, norm, total, seed)
    # The sample's nearest stand for as many of the whole table's as it is smaller.
    near = math.ceil(count * len(sample) / max(total, 1))
    searched = leaves_to_search(forest, sample, norm, near, found) if found < 1 else total
    if forest and searched > len(forest[0].normals):
        # All leaves of one tree hold every vector once, and cost no more than so many leaves of several.
        forest = forest[:1]
    shared = vectors.sparkSession.sparkContext.broadcast(forest)
    known = vectors.sparkSession.sparkContext.broadcast(KnownScores(forest, sample, norm))

    @F.pandas_udf("array<long>")
    def leaves_of(batch: pd.Series) -> pd.Series:
        points = _lengthened(_matrix(batch), norm)
        found = [tree.leaf_of(points) * TREES + number for number, tree in enumerate(shared.value)]
        return pd.Series(list(np.stack(found, axis=1)))

    @F.pandas_udf("leaves array<long>, least double")
    def leaves_for(batch: pd.Series) -> pd.DataFrame:
        queries = _matrix(batch)
        reached = [search_leaves(shared.value, query, searched) for query in _directions(queries, norm)]
        least = [known.value.least(query, some, count + 1) for query, some in zip(queries, reached, strict=True)]
        names = [[leaf * TREES + tree for tree, leaf in some] for some in reached]
        return pd.DataFrame({"leaves": names, "least": least})

    held = saved(
        classes.select(F.explode(leaves_of("vector")).alias("leaf"), "class", "vector"), "leaves"
    )
    # A full leaf is cut into blocks, and a query asks each block of its leaves.
    blocks = held.groupBy("leaf").agg((F.count("*") / BLOCK_ROWS).cast("int").alias("last"))
    dealt = held.join(blocks, "leaf").select(
        "leaf",
        F.pmod(F.xxhash64("class"), F.col("last") + 1).alias("block"),
        F.col("class").alias("id"),
        "vector",
    )
    queries = asking.select("vector").distinct().join(classes.select("vector", "class"), "vector")
    asked = (
        queries.select(leaves_for("vector").alias("way"), "class", "vector")
        .select(F.explode("way.leaves").alias("leaf"), "way.least", "class", "vector")
        .join(blocks, "leaf")
        .select(
            "leaf",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("last").cast("long"))).alias("block"),
            F.col("class").alias("id"),
            "vector",
            "least",
        )
    )

    def rank(asks: pd.DataFrame, holds: pd.DataFrame) -> pd.DataFrame:
        if asks.empty or holds.empty:
            return pd.DataFrame({"query": [], "class": [], "score": []})
        holds = holds.sort_values("id")
        there, points = holds["id"].to_numpy(), _matrix(holds["vector"])
        out = []
        for start in range(0, len(asks), 1024):
            some = asks.iloc[start : start + 1024]
            scores = _matrix(some["vector"]) @ points.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, : count + 1]
            near = np.take_along_axis(scores, best, 1)
            # What scores less than enough others of the query's leaves cannot be in its result.
            asker, place = np.nonzero(~(near < some["least"].to_numpy()[:, None]))
            out.append(
                pd.DataFrame(
                    {
                        "query": some["id"].to_numpy()[asker],
                        "class": there[best[asker, place]],
                        "score": near[asker, place],
                    }
                )
            )
        return pd.concat(out)

    ranked = (
        asked.groupBy("leaf", "block")
        .cogroup(dealt.groupBy("leaf", "block"))
        .applyInPandas(rank, "query long, class long, score double")
    )
    return _best(ranked, classes, asking, count)


def _best(found: DataFrame, classes: DataFrame, asking: DataFrame, count: int) -> DataFrame:
    """Merge what the leaves gave, score it exactly, and name the members of equal vectors."""
    distinct = found.groupBy("query", "class").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    near = distinct.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    to = classes.select("class", F.col("vector").alias("other"), "ids")
    of = classes.select(F.col("class").alias("query"), "vector")
    product = F.aggregate(
        F.zip_with("vector", "other", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x
    )
    exact = near.join(to, "class").join(of, "query").select(
        "vector", F.explode("ids").alias("id"), product.alias("score")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asking.withColumnRenamed("id", "query_id")
        .join(exact, "vector")
        .where("id != query_id")
        .select("query_id", F.row_number().over(ranked).alias("rank"), "id", "score")
        .where(F.col("rank") <= count)
    )
