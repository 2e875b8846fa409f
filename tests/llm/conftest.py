"""Texts with the oddities every operator must bear.

All texts are made up for the tests.
"""

from __future__ import annotations

import pytest

LONG = " ".join(f"word{i % 977} of{i % 13}" for i in range(20_000))
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "a"),
    (2, "The quick brown fox  jumps over the lazy dog\tnear the old river bank today", "a"),
    (3, "the quick brown fox jumps over the lazy dog near the old river bank today!", None),
    (4, None, "b"),
    (5, "", "b"),
    (6, " \n\t ", "c"),
    (7, "Héllo wörld 日本語 don't 123    x", "c"),
    (8, LONG, "a"),
    (9, LONG, "a"),
    (10, "one", "b"),
    (11, "a" * 5000, "b"),
]


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with further columns whose names operators use inside."""
    rows = [(*row, 0, "x", 1.5) for row in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size int, digest string, row double"
    ).repartition(3)
