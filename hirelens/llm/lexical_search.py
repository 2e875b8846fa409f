"""Find the documents whose words match a query best, scored exactly in whole numbers.

Every document is a vector of its terms' impacts, and a score is an inner product
with the query's vector. Documents are handled in buckets of falling vector length.
A bucket too short to reach a query's tenth-best score is passed over; inside a
bucket, the query's heaviest coordinates bound what a document can reach, and only
documents that may still enter the ranking are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.stored import saved

QUERIES_AT_ONCE = 1_000
BUCKET_DOCUMENTS = 1_000
#: Share of a query's squared length that its focus coordinates hold.
FOCUS = 0.8
#: Weight of a document's length against the average, in percent.
LENGTH_WEIGHT = 75
#: Bytes of a term as they are, all others as blanks: digits, letters in lower case, and everything beyond ASCII.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
COUNTS_TYPE = "struct<n:long,terms:array<int>,counts:array<int>>"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def count_terms(text: Column, places: dict[bytes, int]) -> Column:
    """Terms of a text in all (n), and how often each term with a known place occurs."""

    def of_batch(texts: pa.Array) -> pa.Array:
        sizes, held, terms, counts = [], [0], [], []
        for text in texts:
            words = terms_of(text.as_py())
            found = np.fromiter(map(places.get, words, repeat(-1)), np.int32, len(words))
            found, often = np.unique(found[found >= 0], return_counts=True)
            sizes.append(len(words))
            held.append(held[-1] + len(found))
            terms.append(found)
            counts.append(often)
        offsets = pa.array(held, pa.int32())
        lists = [
            pa.ListArray.from_arrays(offsets, np.concatenate([*values, np.zeros(0)]).astype(np.int32))
            for values in (terms, counts)
        ]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "counts"])

    return F.arrow_udf(of_batch, COUNTS_TYPE)(text)


class Ranking:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, most: int):
        """queries: places and counts of each query's terms; weights: one whole number a place."""
        self.weights, self.most = weights, most
        self.roots = np.sqrt(weights)
        self.gains = [counts * weights[places] for places, counts in queries]
        self.places = [places for places, _ in queries]
        vectors = [counts * self.roots[places] for places, counts in queries]
        self.lengths = np.array([math.sqrt(vector @ vector) for vector in vectors])
        self.focus = []
        for places, vector, length in zip(self.places, vectors, self.lengths, strict=True):
            unit = vector / max(length, 1e-300)
            order = np.argsort(-unit, kind="stable")
            order = order[: np.searchsorted(np.cumsum(unit[order] ** 2), FOCUS) + 1]
            self.focus.append((places[order], unit[order]))
        none = np.zeros(0, np.int64)
        self.best = [(none, none)] * len(queries)

    def least(self, query: int) -> int:
        """The score that a document must reach to enter a query's ranking."""
        scores, _ = self.best[query]
        return int(scores[-1]) if len(scores) == self.most else 1

    def add(self, ids: np.ndarray, held: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """See one bucket: ids, the number of terms each document holds, and those terms with impacts."""
        starts = np.concatenate([[0], np.cumsum(held)])
        owners = np.repeat(np.arange(len(ids)), held)
        values = self.roots[terms] * impacts
        lengths = np.sqrt(np.bincount(owners, values**2, len(ids)))
        units = values / np.maximum(lengths[owners], 1e-300)
        by_term = np.argsort(terms, kind="stable")
        listed = np.searchsorted(terms[by_term], np.arange(len(self.weights) + 1))
        gain = np.zeros(len(self.weights), np.int64)
        # Bounds are widened by far more than doubles can err.
        reach = self.lengths * 1.000001
        for query in np.flatnonzero(reach * lengths.max(initial=0) >= 1):
            least = self.least(query)
            if reach[query] * lengths.max() < least:
                continue
            places, unit = self.focus[query]
            entries = np.concatenate([by_term[listed[place] : listed[place + 1]] for place in places])
            share = np.repeat(unit, listed[places + 1] - listed[places])
            known = np.bincount(owners[entries], share * units[entries], len(ids))
            seen = np.bincount(owners[entries], units[entries] ** 2, len(ids))
            rest = np.sqrt(max(0.0, 1 - unit @ unit) * np.maximum(0, 1 - seen) + 1e-12)
            near = np.flatnonzero(reach[query] * lengths * (known + rest) >= least)
            if len(near):
                gain[self.places[query]] = self.gains[query]
                wide = held[near]
                ends = np.cumsum(wide)
                entries = np.repeat(starts[near] - ends + wide, wide) + np.arange(ends[-1])
                sums = np.concatenate([[0], np.cumsum(gain[terms[entries]] * impacts[entries])])
                self._enter(query, sums[ends] - sums[ends - wide], ids[near])
                gain[self.places[query]] = 0

    def _enter(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = scores >= self.least(query)
        scores = np.concatenate([self.best[query][0], scores[fit]])
        ids = np.concatenate([self.best[query][1], ids[fit]])
        order = np.lexsort((ids, -scores))[: self.most]
        self.best[query] = scores[order], ids[order]


def impacts(n: np.ndarray, counts: np.ndarray, held: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """Impact of each term on its document's score, by its count and the document's length n."""
    size = 100 - LENGTH_WEIGHT + (LENGTH_WEIGHT * n * documents) // terms
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(size, held))


def _rank_block(
    docs: DataFrame, queries: list[tuple[int, str | None]], first: int, most: int
) -> DataFrame:
    """Each task's best documents for some queries, numbered from first."""
    places = {term: i for i, term in enumerate(sorted(set(chain(*(terms_of(text) for _, text in queries)))))}
    vectors = [
        np.unique([places[term] for term in terms_of(text)] or np.zeros(0, np.int64), return_counts=True)
        for _, text in queries
    ]
    names = [name for name, _ in queries]
    counted = saved(
        docs.select("id", count_terms(F.col("text"), places).alias("found")).select("id", "found.*"), "terms"
    )
    documents, terms = counted.agg(
        F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    holders = np.zeros(len(places), np.int64)
    for place, often in counted.select(F.explode("terms").alias("place")).groupBy("place").count().collect():
        holders[place] = often
    weights = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64
    )

    def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        held = batch["terms"].value_lengths().to_numpy(zero_copy_only=False)
        found = batch["terms"].flatten().to_numpy()
        counts = batch["counts"].flatten().to_numpy()
        return held, found, impacts(batch["n"].to_numpy(), counts, held, documents, terms)

    def measure(n: pa.Array, found: pa.Array, counts: pa.Array) -> pa.Array:
        held, found, values = unpack(pa.RecordBatch.from_arrays([n, found, counts], ["n", "terms", "counts"]))
        owners = np.repeat(np.arange(len(held)), held)
        return pa.array(np.sqrt(np.bincount(owners, weights[found] * values.astype(float) ** 2, len(held))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(vectors, weights, most)
        for batch in batches:
            for start in range(0, len(batch), BUCKET_DOCUMENTS):
                bucket = batch.slice(start, BUCKET_DOCUMENTS)
                ranking.add(bucket["id"].to_numpy(), *unpack(bucket))
        for i, (scores, ids) in enumerate(ranking.best):
            columns = [np.full(len(ids), first + i), pa.array([names[i]] * len(ids), pa.int64()), ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "item_id", "id", "score"])

    length = F.arrow_udf(measure, "double")("n", "terms", "counts")
    matching = counted.where("id is not null and size(terms) > 0").withColumn("length", length)
    ordered = matching.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
    return ordered.mapInArrow(search, "query long, item_id long, id long, score long")


def best_documents(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    queries: DataFrame,
    query_id: str,
    query_text: str,
    most: int = 10,
) -> DataFrame:
    """The documents with the highest scores above 0 for each query: item_id, rank, id and score.

    A term's weight falls with the number of documents that hold it; a term's
    repeats count less and less, and more in a short document. Equal scores are
    ordered by id. Null and blank texts match nothing. Queries are taken in blocks
    of bounded size, each with one scan of the documents. Equal rows of queries count once;
    rows with one id and different texts are ranked apart. Documents without an id
    count in the statistics but are never returned; repeated rows are ranked each.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id).cast("long"), F.col(query_text)).distinct()
    blocks = batched(map(tuple, asked.toLocalIterator()), QUERIES_AT_ONCE)
    found = [_rank_block(texts, list(block), i * QUERIES_AT_ONCE, most) for i, block in enumerate(blocks)]
    if not found:
        found = [_rank_block(texts.limit(0), [], 0, most)]
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", place).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "id", "score")
