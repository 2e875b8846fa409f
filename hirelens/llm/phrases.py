"""Find the phrases whose words occur together far more often than apart.

Frequent word runs come from Misra-Gries summaries: runs are dealt by hash, and each
share has a summary with more counters than its mass divided by the least frequency,
so no frequent run is lost. A second pass counts exactly the runs that survived.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.marks import MARK_BITS, Marks, gather_marks
from hirelens.llm.stored import saved
from hirelens.llm.word_hashes import PLACE, scrambled

LONGEST = 4
WORDS_AT_ONCE = 500_000
#: Counters of a summary for each that the guarantee needs; more leave fewer rare runs among the survivors.
SPARE = 4
COUNTERS_AT_ONCE = 500_000
BREAKS = b".,;:!?\n\x0b\x0c\r"
NORMAL = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
NO_LANGUAGE = "und"


class Words:
    """Words of several texts: each word's number, its language's, and the words left in its piece."""

    def __init__(self) -> None:
        self.words: list[bytes] = []
        self.pieces: list[int] = []
        self.languages: list[str] = []
        self.held: list[int] = []

    def add(self, language: str, text: str | None) -> None:
        before = len(self.words)
        for piece in (text or "").encode().lower().translate(NORMAL).split(b"\n"):
            found = piece.split(b" ") if b"  " not in piece else piece.split()
            found = [word for word in found if word] if b"" in found else found
            if found:
                self.words += found
                self.pieces.append(len(found))
        self.languages.append(language)
        self.held.append(len(self.words) - before)

    def numbered(self) -> None:
        """Work out the arrays: known, ids, left, names and language."""
        known: dict[bytes, int] = {}
        self.ids = np.fromiter((known.setdefault(w, len(known)) for w in self.words), np.int64, len(self.words))
        self.known = list(known)
        sizes = np.array(self.pieces, np.int64)
        self.left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(self.words))
        self.names, of_text = np.unique(np.array(self.languages, object), return_inverse=True)
        self.language = np.repeat(of_text, self.held)

    def run_numbers(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the places where a run of so many words starts, and the runs' 64-bit numbers."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.known), np.uint64, len(self.known))[self.ids]
        salts = np.array([xxhash.xxh64_intdigest(name.encode()) for name in self.names], np.uint64)
        runs = salts[self.language]
        for length in range(1, LONGEST + 1):
            runs = runs[: len(runs) - (length > 1)] * np.uint64(PLACE) + hashes[length - 1 :]
            places = np.flatnonzero(self.left[: len(runs)] >= length)
            yield length, places, scrambled(runs[places] + np.uint64(length))


def batches_of_words(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    """Columns language and text as batches of WORDS_AT_ONCE words, or a little more."""
    held = Words()
    for batch in batches:
        for language, text in zip(batch["language"], batch["text"], strict=True):
            held.add(language.as_py(), text.as_py())
            if len(held.words) >= WORDS_AT_ONCE:
                held.numbered()
                yield held
                held = Words()
    if held.words:
        held.numbered()
        yield held


class Summary:
    """A Misra-Gries summary: counters that fall short of true counts by at most lost."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take in the counters of another part."""
        self.waiting.append((keys, counts))
        self.held += len(keys)
        if self.held > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Add up what waits; if there are too many counters, lower all by the first that has no room."""
        keys, places = np.unique(
            np.concatenate([self.keys, *(k for k, _ in self.waiting)]), return_inverse=True
        )
        counts = np.bincount(places, np.concatenate([self.counts, *(c for _, c in self.waiting)])).astype(np.int64)
        self.waiting, self.held = [], 0
        if len(counts) > self.capacity:
            cut = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.lost += int(cut)
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts

    def may_reach(self, least: int) -> np.ndarray:
        """Every key whose true count can be at least this."""
        self.settle()
        return self.keys[self.counts + self.lost >= least]


def mark(share: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    """The bit that stands for a key of a share."""
    share = np.asarray(share, np.uint64) << np.uint64(32)
    return (scrambled(share | keys.astype(np.uint64)) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def dealt_summaries(dealt: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row with the counters of each share; dealt is share and key in one number."""
    share = (dealt >> np.uint64(32)).astype(np.int64)
    keys, counts = dealt.astype(np.uint32), counts.astype(np.uint32)
    present, starts = np.unique(share, return_index=True)
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(share)], strict=True))
    return pa.RecordBatch.from_pydict(
        {
            "share": present,
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        }
    )


def frequent_marks(texts: DataFrame, least: int, shares: int) -> Marks:
    """Bits of all word runs that may occur at least so many times in their language."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in batches_of_words(batches):
            for _, _, numbers in words.run_numbers():
                dealt = (numbers % np.uint64(shares)) << np.uint64(32) | numbers >> np.uint64(32)
                yield dealt_summaries(*np.unique(dealt, return_counts=True))

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, parts = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if parts and row["share"] != share:
                    yield _marked(share, parts, least)
                    parts = []
                share = row["share"]
                parts.append((np.frombuffer(row["keys"], np.uint32), np.frombuffer(row["counts"], np.uint32)))
        if parts:
            yield _marked(share, parts, least)

    summaries = texts.mapInArrow(summarise, "share long, keys binary, counts binary")
    # A task holds the counters of one share at a time, whose mass does not depend on the size of the corpus.
    by_share = summaries.repartition(shares, "share").sortWithinPartitions("share")
    bits = by_share.mapInArrow(survivors, "bit long")
    return gather_marks(bits)


def _marked(share: int, parts: list[tuple[np.ndarray, np.ndarray]], least: int) -> pa.RecordBatch:
    mass = sum(int(counts.sum()) for _, counts in parts)
    summary = Summary(SPARE * mass // least + 1)
    for keys, counts in parts:
        summary.merge(keys, counts)
    bits = np.unique(mark(share, summary.may_reach(least)))
    return pa.RecordBatch.from_arrays([pa.array(bits)], ["bit"])


def run_counts(texts: DataFrame, least: int) -> DataFrame:
    """Exact counts of all runs of one to LONGEST words that occur at least so many times.

    Columns language, length, phrase and count. The row of length 0 counts all of a language's words.
    """
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # A word takes two bytes at least, and starts one run of each length.
    shares = size // 2 * LONGEST * SPARE // least // COUNTERS_AT_ONCE + 1
    marks = frequent_marks(texts, least, shares)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in batches_of_words(batches):
            totals = np.bincount(words.language, minlength=len(words.names))
            rows = [(words.names, np.zeros(len(totals), np.int32), [b""] * len(totals), totals)]
            number = np.full(len(words.ids), -1)
            for length, places, runs in words.run_numbers():
                bits = mark(runs % np.uint64(shares), runs >> np.uint64(32))
                # A frequent run starts with a frequent shorter one, whose number tells its words.
                start = words.language if length == 1 else number
                places = places[marks.has(bits) & (start[places] >= 0)]
                codes = start[places] * len(words.known) + words.ids[places + length - 1]
                _, first, of_place, counts = np.unique(
                    codes, return_index=True, return_inverse=True, return_counts=True
                )
                number = np.full(len(words.ids), -1)
                number[places] = of_place
                at = places[first]
                phrases = [b" ".join(words.words[i : i + length]) for i in at.tolist()]
                rows.append((words.names[words.language[at]], np.full(len(at), length, np.int32), phrases, counts))
            for language, lengths, phrases, counts in rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(language, pa.string()),
                        pa.array(lengths),
                        pa.array(phrases, pa.binary()).cast(pa.string()),
                        pa.array(counts.astype(np.int64)),
                    ],
                    ["language", "length", "phrase", "count"],
                )

    found = texts.mapInArrow(count, "language string, length int, phrase string, count long")
    summed = found.groupBy("language", "length", "phrase").agg(F.sum("count").alias("count"))
    return summed.where((F.col("count") >= least) | (F.col("length") == 0))


def _part(start: Column | int, length: Column | int) -> Column:
    start, length = (F.lit(x) if isinstance(x, int) else x for x in (start, length))
    return F.array_join(F.slice("words", start, length), " ")


def collocations(
    docs: DataFrame,
    text_column: str,
    language_column: str,
    least: int = 30,
    covered: int = 80,
    most: int = 2_000,
) -> DataFrame:
    """The best phrases of two to LONGEST words per language: lang, rank, phrase, a, l, r, n and score.

    Texts (A-Z as lower case) are parted at sentence marks and line breaks, and phrases
    never reach across. a counts the phrase, which must occur least times, and n all words of the
    language. The phrase is cut in two where its score 2,000,000 * a / (l + r) is
    lowest; l and r count the two parts. Phrases that occur in a longer frequent
    one in covered percent of their places are left out. A null text has no
    words; a null language is "und". Repeated rows count each time.
    """
    language = F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(language.alias("language"), F.col(text_column).alias("text"))
    counts = saved(run_counts(texts, least), "phrase_counts")
    runs = counts.where("length > 0").select("language", "phrase", "count")
    phrases = counts.where("length > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, length - 1)"))).select(
        "language", "phrase", F.col("count").alias("a"), "cut",
        _part(1, F.col("cut")).alias("first"), _part(F.col("cut") + 1, F.col("length")).alias("rest"),
    )
    firsts = runs.select("language", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rests = runs.select("language", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    score = F.expr("cast(2000000 as decimal(20,0)) * cast(a as decimal(18,0)) div (l + r)")
    scored = cuts.join(firsts, ["language", "first"]).join(rests, ["language", "rest"])
    lowest = scored.groupBy("language", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at")
    )
    inner = phrases.where("length > 2").select(
        "language",
        F.col("count").alias("longer"),
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, length - 1), size -> transform("
                "sequence(1, length - size + 1), start -> array_join(slice(words, start, size), ' '))))"
            )
        ).alias("phrase"),
    )
    covers = inner.groupBy("language", "phrase").agg(F.max("longer").alias("longer"))
    free = lowest.join(covers, ["language", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    )
    order = Window.partitionBy("language").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    totals = counts.where("length = 0").select("language", F.col("count").alias("n"))
    return ranked.join(totals, "language").select(
        F.col("language").alias("lang"), "rank", "phrase", "a", "at.l", "at.r", "n", "at.score"
    )
