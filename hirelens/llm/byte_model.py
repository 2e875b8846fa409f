"""Prediction by partial matching over bytes, trained on all given texts.

A byte is predicted from the four before it. Where that context never came
before the byte, the model pays for an escape and asks the next shorter context,
without the symbols that the longer one has ruled out. Counts are kept by
context, in tables that grow with the corpus: texts are dealt into parts, each
part asks for the prices of the contexts that it holds, and no task or driver
ever holds the whole model.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.stored import saved

ORDER = 4
#: No byte of UTF-8 text; it stands before each text, and once after it as its end.
EDGE = b"\xff"
PART_BYTES = 16 << 20
CHUNK_BYTES = 2 << 20
SMOOTHING = 0.1
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _ends(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal sorted keys."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys[:0]


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = _ends(keys)
    return keys[starts].astype(np.int64), np.add.reduceat(counts, starts) if len(keys) else counts


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted key among sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def prices(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each gram after the bytes before it.

    grams: distinct numbers of ORDER + 1 bytes, all with the trained grams that
    share their last two context bytes. counts: how often each was seen in
    training, 0 for others. pairs and pair_counts: sorted numbers of two bytes
    and their counts, over the whole training text.
    """
    trained = counts > 0
    levels = {}
    for order in range(ORDER, 1, -1):
        inside = (1 << 8 * (order + 1)) - 1
        levels[order] = _sums(grams[trained] & inside, counts[trained])
    levels[1], levels[0] = (pairs, pair_counts), _sums(pairs & 255, pair_counts)
    out, is_open = np.zeros(len(grams)), np.ones(len(grams), bool)
    ruled_out, ruled_kinds = np.zeros((2, len(grams)))
    for order in range(ORDER, -1, -1):
        keys, seen = levels[order]
        starts = _ends(keys >> 8)
        if not len(keys):
            continue
        contexts, totals = keys[starts] >> 8, np.add.reduceat(seen, starts)
        kinds = np.diff(np.append(starts, len(keys)))
        shorter = np.zeros(len(keys))
        if order:
            at, _ = _find(levels[order - 1][0], keys & ((1 << 8 * order) - 1))
            shorter = levels[order - 1][1][at]
        at, known = _find(contexts, (grams >> 8) & ((1 << 8 * order) - 1))
        left, left_kinds = totals[at] - ruled_out, kinds[at] - ruled_kinds
        place, there = _find(keys, grams & ((1 << 8 * (order + 1)) - 1))
        hit = is_open & known & there
        out[hit] += np.log10(seen[place[hit]] / (left + left_kinds)[hit])
        escape = is_open & known & ~there & (left_kinds > 0)
        out[escape] += np.log10(left_kinds[escape] / (left + left_kinds)[escape])
        is_open &= ~hit
        ruled_out = np.where(known, np.add.reduceat(shorter, starts)[at], ruled_out)
        ruled_kinds = np.where(known, kinds[at], ruled_kinds)
    out[is_open] -= np.log10(256 - len(levels[0][0]))
    return out


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends in each byte of each text and in its end, and where each text's grams start."""
    edge = EDGE * ORDER
    stream = np.frombuffer(edge + b"".join([text + edge for text in texts]), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    grams = np.zeros(len(stream) - ORDER, np.int64)
    for i in range(ORDER + 1):
        grams = grams << 8 | stream[i : len(stream) - ORDER + i]
    starts = np.cumsum(lengths) - lengths
    wanted = np.arange(lengths.sum()) + np.repeat((ORDER - 1) * np.arange(len(texts)), lengths)
    return grams[wanted], starts


def _chunks(texts: list[bytes]) -> list[slice]:
    """Runs of texts of a few megabytes; a longer text stands alone."""
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) // CHUNK_BYTES
    bounds = [*_ends(ends), len(texts)]
    return [slice(a, b) for a, b in zip(bounds, bounds[1:], strict=False)]


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each distinct token, the token numbers of all texts in a row, and where each text starts.

    A text's tokens are its words and one end, the empty word.
    """
    known: dict[bytes, int] = defaultdict(count().__next__)
    codes, starts = array("q"), []
    for text in texts:
        starts.append(len(codes))
        codes.extend(map(known.__getitem__, text.split()))
        codes.append(known[b""])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
    return hashes.view(np.int64), np.frombuffer(codes, np.int64), np.array(starts, np.int64)


def _plain(texts: pd.Series) -> list[bytes]:
    return [(text or "").encode().lower() for text in texts]


def count_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Every word and gram that a part's texts hold, with its count in the training texts."""
    texts, trains = _plain(rows["text"]), rows["trains"].to_numpy(bool)
    hashes, codes, starts = _words(texts)
    sizes = np.diff(np.append(starts, len(codes)))
    words = np.bincount(codes, np.repeat(trains, sizes), len(hashes)).astype(np.int64)
    found = [np.zeros(0, np.int64)] * 2
    for chunk in _chunks(texts):
        grams, _ = text_grams(texts[chunk])
        lengths = np.fromiter(map(len, texts[chunk]), np.int64) + 1
        # The training mark rides in the lowest bit, so one plain sort does for both.
        marked = np.sort(grams << 1 | np.repeat(trains[chunk], lengths))
        heads = _ends(marked >> 1)
        sums = np.add.reduceat(marked & 1, heads)
        found = _sums(np.concatenate([found[0], marked[heads] >> 1]), np.concatenate([found[1], sums]))
    return pd.DataFrame(
        {
            "part": rows["part"].iloc[0],
            "is_word": np.repeat([True, False], [len(words), len(found[0])]),
            "key": np.concatenate([hashes, found[0]]),
            "seen": np.concatenate([words, found[1]]),
        }
    )


class Lookup:
    """Values by key, found through a table of hashed slots; keys that share a slot are searched."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = max(4, (4 * len(keys)).bit_length())
        self.shift, self.slots = np.uint64(64 - bits), np.zeros(1 << bits, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * HASH_FACTOR) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def score_part(rows: pd.DataFrame, known: pd.DataFrame, tokens: int, kinds: int) -> pd.DataFrame:
    """Scores of a part's texts from the counts of its words and the prices of its grams."""
    texts = _plain(rows["text"])
    is_word = known["is_word"].to_numpy(bool)
    keys, values = known["key"].to_numpy(), known["value"].to_numpy()
    hashes, codes, starts = _words(texts)
    seen = Lookup(keys[is_word], values[is_word])(hashes)
    base = np.log10((seen + SMOOTHING) / (tokens + SMOOTHING * (kinds + 1)))
    price, scores = Lookup(keys[~is_word], values[~is_word]), []
    for chunk in _chunks(texts):
        grams, begins = text_grams(texts[chunk])
        scores.append(np.add.reduceat(price(grams), begins))
    return pd.DataFrame(
        {
            "id": rows["id"],
            "held_out": ~rows["trains"].to_numpy(bool),
            "n_tokens": np.diff(np.append(starts, len(codes))),
            "n_known": np.add.reduceat((seen > 0)[codes].astype(np.int64), starts),
            "train_tokens": tokens,
            "base_score": np.add.reduceat(base[codes], starts),
            "score": np.concatenate(scores),
        }
    )


def score_texts(docs: DataFrame, id_column: str, text_column: str, trains: Column) -> DataFrame:
    """log10 probability of every text, learnt from the texts for which trains holds.

    Columns: the id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (of single words with additive smoothing)
    and score (of the byte model, the end included), all in lower case (A-Z). A
    null text is empty and has its end alone. Repeated rows are learnt and
    scored each for itself. Without training texts all bytes are equally likely.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // PART_BYTES + 1
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(id_column), text), F.lit(parts)).alias("part"),
        F.col(id_column).alias("id"),
        text.alias("text"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
    )
    counted = rows.groupBy("part").applyInPandas(
        count_part, "part long, is_word boolean, key long, seen long"
    )
    asked = saved(counted, "part_counts")
    of_word = Window.partitionBy("key")
    words = asked.where("is_word").select(
        "part", "is_word", "key", F.sum("seen").over(of_word).cast("double").alias("value")
    )
    grams = saved(
        asked.where("not is_word").groupBy("key").agg(F.sum("seen").alias("seen")), "gram_counts"
    )
    last_two = F.col("key").bitwiseAND(0xFFFF)
    # At most 65,536 rows, however long the texts are.
    pairs = (
        grams.where("seen > 0").groupBy(last_two.alias("pair")).agg(F.sum("seen").alias("seen"))
    ).toPandas().sort_values("pair")
    pair_keys, pair_counts = pairs["pair"].to_numpy(np.int64), pairs["seen"].to_numpy(np.int64)

    def price(group: pd.DataFrame) -> pd.DataFrame:
        keys, seen = group["key"].to_numpy(), group["seen"].to_numpy()
        return pd.DataFrame({"key": keys, "value": prices(keys, seen, pair_keys, pair_counts)})

    context = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    priced = grams.groupBy(F.pmod(F.hash(context), F.lit(256)).alias("bucket")).applyInPandas(
        price, "key long, value double"
    )
    gram_prices = (
        asked.where("not is_word").join(priced, "key").select("part", "is_word", "key", "value")
    )
    tokens, kinds = _training_size(asked)

    def score(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return score_part(group, known, tokens, kinds)

    scored = (
        rows.groupBy("part")
        .cogroup(words.union(gram_prices).groupBy("part"))
        .applyInPandas(
            score,
            f"id {docs.schema[id_column].dataType.simpleString()}, held_out boolean, n_tokens long, "
            "n_known long, train_tokens long, base_score double, score double",
        )
    )
    return scored.withColumnRenamed("id", id_column)


def _training_size(asked: DataFrame) -> tuple[int, int]:
    """Tokens of the training texts, and how many distinct ones."""
    words = asked.where("is_word and seen > 0").groupBy("key").agg(F.sum("seen").alias("seen"))
    total = words.agg(F.sum("seen"), F.count("*")).first()
    return total[0] or 0, total[1]
