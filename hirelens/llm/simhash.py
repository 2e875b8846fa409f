"""SimHash fingerprints of word shingles, and the exact links between near ones.

A fingerprint differs from another by at least the difference of their
population counts, in the whole and summed over its four quarters. Fingerprints
with equal counts in all quarters form a tile; only pairs of tiles whose counts
differ by no more than the radius are compared, whole tiles at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.llm.components import components, local_stars
from hirelens.llm.stored import saved, whole_rows

SEED = 42
#: Bits set in each byte value, most significant bit first.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
SHINGLES_AT_ONCE = 1_000_000
PAIRS_AT_ONCE = 4_000_000
#: Fingerprints of a home tile, and of all tiles in reach, that one group compares.
BLOCK = 50_000


def shingle_hashes(text: str | None, words: int) -> Iterator[int]:
    """XXH64 of every run of so many words; of all words if there are fewer."""
    found = (text or "").encode().lower().split()
    runs = zip(*(found[i:] for i in range(words)), strict=False)
    if 0 < len(found) < words:
        runs = iter([found])
    return map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED))


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits set in over half of them; no hashes give zero."""
    owner = np.repeat(np.arange(len(counts)), counts) * 256
    out = np.zeros((len(counts), 8), np.uint8)
    for byte in range(8):
        values = (hashes >> np.uint64(56 - 8 * byte)).astype(np.uint8)
        seen = np.bincount(owner + values, minlength=256 * len(counts)).reshape(-1, 256)
        out[:, byte] = np.packbits(2 * (seen @ BITS_OF_BYTE) > counts[:, None], axis=1)[:, 0]
    return out.view(">u8").ravel().astype(np.uint64)


def fingerprint(text: Column, words: int) -> Column:
    """The 64-bit fingerprint of a text's word shingles, as a signed long; zero without words."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        done, hashes, counts = [], [], []
        for text in texts:
            hashes.append(np.fromiter(shingle_hashes(text.as_py(), words), np.uint64))
            counts.append(len(hashes[-1]))
            if sum(counts[-256:]) > SHINGLES_AT_ONCE or len(counts) == 256:
                done.append(majority_bits(np.concatenate(hashes), np.array(counts)))
                hashes, counts = [], []
        if counts:
            done.append(majority_bits(np.concatenate(hashes), np.array(counts)))
        return pa.array(np.concatenate(done or [np.zeros(0, np.uint64)]).view(np.int64))

    return F.arrow_udf(hash_batch, T.LongType())(text)


def _quarter_counts(print_column: str) -> list[Column]:
    quarters = [F.shiftrightunsigned(print_column, 16 * i).bitwiseAND(65535) for i in range(4)]
    return [F.bit_count(quarter) for quarter in quarters]


def tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Tiles to compare: columns home and tile, every near pair once, each tile with itself.

    There are at most 17**4 tiles, however many fingerprints there are.
    """
    steps = [
        step
        for step in product(range(-radius, radius + 1), repeat=4)
        if sum(map(abs, step)) <= radius and step >= (0, 0, 0, 0)
    ]
    near = F.transform(
        F.array(*[F.array(*map(F.lit, step)) for step in steps]),
        lambda step: F.transform(
            F.arrays_zip(F.col("counts").alias("c"), step.alias("s")), lambda x: x["c"] + x["s"]
        ),
    )
    reached = tiles.select(F.col("counts").alias("home"), F.explode(near).alias("counts"))
    return reached.join(tiles, "counts").select("home", F.col("counts").alias("tile"))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b that connect all fingerprints at most radius bits apart, directly or by others.

    prints: distinct fingerprints in column print. Each comparison of tiles
    returns one link a linked fingerprint, not all pairs.
    """
    tiled = prints.select("print", F.array(*_quarter_counts("print")).alias("counts"))
    sizes = tiled.groupBy("counts").count()
    pairs = tile_pairs(sizes.select("counts"), radius).withColumnRenamed("tile", "counts")
    # A crowded home tile, and what it is compared with, are cut into blocks; each two of them meet once.
    at_home = F.col("home") == F.col("counts")
    blocks = pairs.join(sizes, "counts").groupBy("home").agg(
        F.ceil(F.sum(F.when(at_home, F.col("count"))) / BLOCK).alias("homes"),
        F.ceil(F.sum("count") / BLOCK).alias("others"),
    )
    place = F.xxhash64("print")
    home_side = tiled.withColumnRenamed("counts", "home").join(blocks, "home").select(
        "home", "print", F.lit(True).alias("at_home"),
        F.pmod(place, "homes").alias("block"), F.explode(F.expr("sequence(0, others - 1)")).alias("other"),
    )
    other_side = tiled.join(pairs.join(blocks, "home"), "counts").select(
        "home", "print", F.lit(False).alias("at_home"),
        F.explode(F.expr("sequence(0, homes - 1)")).alias("block"), F.pmod(place, "others").alias("other"),
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        home, everyone = (
            group.loc[group["at_home"] == side, "print"].to_numpy().view(np.uint64) for side in (True, False)
        )
        a, b = np.zeros((2, 0), np.uint64)
        rows = max(1, PAIRS_AT_ONCE // max(1, len(everyone)))
        for start in range(0, len(home), rows):
            block = home[start : start + rows]
            for other in range(0, len(everyone), PAIRS_AT_ONCE):
                tile = everyone[other : other + PAIRS_AT_ONCE]
                near = np.bitwise_count(block[:, None] ^ tile) <= radius
                i, j = np.divmod(np.flatnonzero(near), len(tile))
                linked = block[i] != tile[j]
                if linked.any():
                    a = np.concatenate([a, block[i[linked]]])
                    b = np.concatenate([b, tile[j[linked]]])
                    a, b = local_stars(a, b)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return home_side.union(other_side).groupBy("home", "block", "other").applyInPandas(compare, "a long, b long")


def near_groups(
    docs: DataFrame, id_column: str, text_column: str, words: int, radius: int
) -> DataFrame:
    """One row per document: its id, fingerprint (long) and component_id.

    Documents are linked when their fingerprints differ in at most radius bits;
    component_id is the smallest id reachable through links, the document's own
    included. Null and blank texts have fingerprint zero and are linked like any
    other; repeated rows give repeated results; a null id never names a
    component that has another id. Equal fingerprints are compared once.
    """
    prints = saved(
        docs.select(
            F.col(id_column).alias("id"), fingerprint(F.col(text_column), words).alias("print")
        ),
        "fingerprints",
    )
    classes = prints.groupBy("print").agg(F.min("id").alias("least"))
    linked = components(near_links(classes.select("print"), radius)).withColumnRenamed(
        "node", "print"
    )
    rooted = classes.join(linked, "print", "left").withColumn(
        "root", F.coalesce("component", "print")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = rooted.join(named, "root").select("print", "component_id")
    return prints.join(of_print, "print").select(
        F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, id_column: str, text_column: str, words: int, radius: int
) -> DataFrame:
    """The documents without near copies: the smallest id of each component stays, all columns kept.

    Of rows that repeat the id that stays, one is kept. Rows without an id are
    never the smallest of a component that has one; where no row has an id, one stays.
    """
    groups = near_groups(docs, id_column, text_column, words, radius)
    stays = (
        groups.where(F.col(id_column).eqNullSafe(F.col("component_id")))
        .select(F.col(id_column).alias("stays"))
        .distinct()
    )
    rows = docs.select(F.col(id_column).alias("stays"), whole_rows(docs).alias("row"))
    kept = rows.join(stays, rows["stays"].eqNullSafe(stays["stays"]), "left_semi")
    return kept.groupBy("stays").agg(F.first("row").alias("row")).select("row.*")
