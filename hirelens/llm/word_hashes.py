"""Words and word runs of many texts as 64-bit numbers, a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import xxhash

#: Odd multiplier that gives each place in a run its own weight.
PLACE = 0x9E3779B97F4A7C15
WORDS_AT_ONCE = 1_000_000


class HashOfWord(dict):
    """XXH64 of each word asked for, worked out once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A number for every run of so many neighbouring words; words are their hashes."""
    runs = np.full(max(0, len(words) - length + 1), length, np.uint64)
    for place in range(length):
        runs = runs * np.uint64(PLACE) + words[place : place + len(runs)]
    return scrambled(runs)


def word_batches(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of texts, and the number of words of each text, in batches of bounded size.

    Words are parted by the six ASCII blanks; A-Z count as lower case. A null
    text has no words. A batch holds WORDS_AT_ONCE words or a single text.
    """
    waiting: list[list[bytes]] = []
    held = 0
    for text in texts:
        words = (text or "").encode().lower().split()
        if waiting and held + len(words) > WORDS_AT_ONCE:
            yield _hashed(waiting)
            waiting, held = [], 0
        waiting.append(words)
        held += len(words)
    if waiting:
        yield _hashed(waiting)


def _hashed(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = map(HashOfWord().__getitem__, chain.from_iterable(texts))
    return np.fromiter(hashes, np.uint64, int(counts.sum())), counts
