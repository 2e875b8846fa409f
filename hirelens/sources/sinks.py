"""Writers: Parquet and CSV folders, and catalog or JDBC table replacement."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.sources import schemas
from hirelens.sources.readers import CSV_WRITE_OPTIONS, read_csv_text


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet folder, replacing what was there."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Booleans as ``True``/``False`` text; every other column as it is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            c = F.col(f.name)
            cols.append(
                F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(f.name)
            )
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing earlier output.

    ISO dates and timestamps, booleans as True/False, NULL as an unquoted
    empty field and the empty string as a quoted one. Text is written as it
    is: blanks, tabs, commas, quotes and non-ASCII characters survive.
    """
    csv_text_columns(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``csv_sink`` back under ``schema``."""
    text = read_csv_text(spark, path, multi_line=True)
    return text.select(
        *[
            (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


#: What the names of tables end with while they are loaded over JDBC.
STAGING = "_loading"


@dataclass
class JdbcTarget:
    """A database reached over JDBC. Credentials come from the caller, never from code."""

    url: str
    properties: dict = field(default_factory=dict)


@dataclass
class CatalogTarget:
    """A database of the session catalog; data lives in versioned folders under ``root``."""

    database: str = "hiring"
    root: str | None = None


def _catalog_replace(
    spark: SparkSession, tables: dict[str, DataFrame], target: CatalogTarget
) -> dict[str, int]:
    db = target.database
    root = target.root or os.path.join(
        spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"), f"{db}.db"
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    version = uuid.uuid4().hex[:12]
    order = [t for t in schemas.LOAD_ORDER if t in tables]
    # 1. Write every new version in load order; readers still see the old tables.
    locations, rows = {}, {}
    for t in order:
        loc = os.path.join(root, t, f"v-{version}")
        write_parquet(tables[t], loc)
        locations[t] = loc
        rows[t] = spark.read.parquet(loc).count()
    # 2. Point each name at its new version, parents first. Replacing a view is one
    #    catalog change, also when the columns differ.
    for t in reversed(order):
        if spark.catalog.tableExists(f"{db}.{t}") and spark.catalog.getTable(f"{db}.{t}").tableType != "VIEW":
            spark.sql(f"DROP TABLE `{db}`.`{t}`")
    for t in order:
        spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{t}` AS SELECT * FROM parquet.`{locations[t]}`")
    return rows


def swap_statements(order: list[str]) -> list[str]:
    """SQL that puts loaded staging tables in place of the live ones: children go first, parents come first."""
    drops = [f"DROP TABLE IF EXISTS {t} CASCADE" for t in reversed(order)]
    return drops + [f"ALTER TABLE {t}{STAGING} RENAME TO {t}" for t in order]


def _jdbc_replace(
    spark: SparkSession, tables: dict[str, DataFrame], target: JdbcTarget
) -> dict[str, int]:
    order = [t for t in schemas.LOAD_ORDER if t in tables]
    options = dict(target.properties)
    for t in order:
        tables[t].write.mode("overwrite").jdbc(target.url, t + STAGING, properties=options)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in swap_statements(order):
            stmt.executeUpdate(sql)
        conn.commit()
    finally:
        # Closing without a commit leaves the live tables as they were.
        conn.close()
    return {t: spark.read.jdbc(target.url, t, properties=options).count() for t in order}


def replace_tables(
    spark: SparkSession, tables: dict[str, DataFrame], target: CatalogTarget | JdbcTarget
) -> DataFrame:
    """Replace the target's tables in dependency order; rows loaded per table.

    Catalog: each load writes a fresh versioned folder per table. The name is a view
    of the newest version and is moved to it in one catalog change, so readers see
    either the old or the new rows and the name never goes missing, whether or
    not columns changed. A plain table of that name is dropped at the first load.
    JDBC: rows are loaded into staging tables, which then take the place of the
    live ones in one transaction; databases that commit at each change of a table
    (such as MySQL) leave a short gap. Rows are counted in the target.
    """
    if isinstance(target, JdbcTarget):
        rows = _jdbc_replace(spark, tables, target)
    else:
        rows = _catalog_replace(spark, tables, target)
    data = [
        (t, schemas.LOAD_ORDER.index(t) + 1, rows[t]) for t in schemas.LOAD_ORDER if t in rows
    ]
    return spark.createDataFrame(data, "table_name string, load_order int, rows_loaded bigint")
