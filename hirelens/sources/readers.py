"""Readers for the raw hiring feeds.

Feeds arrive as Parquet or as headed CSV (ISO dates, ``True``/``False``
booleans, an empty field for NULL). Every reader returns the declared schema,
so later plans never re-cast; Catalyst removes the identity casts and pushes
filters and column pruning to the Parquet scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources import schemas

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# CSV dialect shared by the writer and the reader: RFC 4180 quote doubling and
# no trimming, so leading and trailing blanks and tabs survive. The writer
# leaves NULL as an empty field and writes the empty string as a quoted "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_read_options(multi_line: bool) -> dict[str, str]:
    """Options under which only an unquoted empty field is NULL.

    Spark gives such a field its NULL token and then takes every equal text for
    NULL too. The token is made anew for each read, so no text can equal it.
    """
    return CSV_READ_OPTIONS | {"nullValue": uuid.uuid4().hex, "multiLine": str(multi_line).lower()}


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of a feed inside a folder of feeds: ``<dir>/<table>.<fmt>``."""
    return os.path.join(source_dir, f"{table}.{fmt}")


def with_cast_failures(feed: DataFrame, table: str) -> DataFrame:
    """The declared columns of ``table`` in their declared types, and ``_cast_failures``.

    A non-empty value that its type cannot take becomes NULL and is counted in
    its row's ``_cast_failures``. A missing ``headcount_target`` is supplied as
    1, the declared default. Other missing columns are an error: a feed without
    them is not that table.
    """
    kinds = {field.name: field.dataType for field in feed.schema.fields}
    columns, failures = [], F.lit(0)
    for field in schemas.TABLES[table].fields:
        if field.name in kinds:
            raw, value = F.col(field.name), F.col(field.name)
            if kinds[field.name] != field.dataType:
                value = raw.try_cast(field.dataType)
                filled = F.coalesce(raw.cast("string") != "", F.lit(False))
                failures += F.when(filled & value.isNull(), 1).otherwise(0)
            columns.append(value.alias(field.name))
        elif table == "job_roles" and field.name == "headcount_target":
            columns.append(F.lit(1).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"{table} feed has no column {field.name!r}")
    return feed.select(*columns, failures.alias("_cast_failures"))


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in their declared types; what does not fit is NULL."""
    return with_cast_failures(df, table).drop("_cast_failures")


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet feed under the declared schema of ``table``."""
    return conform_schema(spark.read.parquet(path), table)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV feed with every column as text.

    Quoted fields may hold line breaks. A feed known to have none can be read
    with ``multi_line`` off, which lets Spark split large files.
    """
    return spark.read.options(**csv_read_options(multi_line)).csv(path)


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    table: str,
    multi_line: bool = True,
    null_tokens: tuple[str, ...] = (),
) -> tuple[DataFrame, Column]:
    """Read a headed CSV feed and cast it to the declared schema of ``table``.

    Returns the typed frame and an aggregate column that counts cast failures:
    non-empty fields that do not parse as their declared type (they become
    NULL). Evaluate it in the same pass as the row count to avoid a second scan.
    Fields equal to one of ``null_tokens`` (such as ``NA``) read as NULL.
    """
    text = read_csv_text(spark, path, multi_line)
    if null_tokens:
        text = text.select(
            *[
                F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c)
                for c in text.columns
            ]
        )
    return with_cast_failures(text, table), F.sum("_cast_failures").cast("long")


def csv_scan_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV feed with column types inferred from the data.

    Quoted fields may hold line breaks; ``multi_line`` is as in ``read_csv_text``.

    Inference scans the file once more before the read, so it is meant for
    exploring an unknown feed, not for production loads (use the typed scan).
    """
    return (
        spark.read.options(**csv_read_options(multi_line))
        .option("inferSchema", "true")
        .option("preferDate", "true")
        .csv(path)
    )


def read_raw_tables(
    spark: SparkSession, source_dir: str, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """The five raw tables of a folder of feeds, under their declared schemas."""
    out = {}
    for table in schemas.TABLES:
        path = table_path(source_dir, table, fmt)
        if fmt == "csv":
            out[table] = csv_scan_typed(spark, path, table)[0].drop("_cast_failures")
        else:
            out[table] = read_parquet_table(spark, path, table)
    return out


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table of a folder of Parquet feeds."""
    return read_parquet_table(spark, table_path(source_dir, table), table)
