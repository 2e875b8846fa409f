"""Intermediate tables in the shared work folder, and text expressions several operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.sources.workspace import new_run_dir

#: The six ASCII blanks that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps start from the written files, so a lost executor costs the
    current step only, and nothing is computed twice.
    """
    path = new_run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def whole_rows(frame: DataFrame) -> Column:
    """All columns of a row as one struct, so that no added column can clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in frame.columns])


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is; null stays null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())
