"""A table kept current in batches, each of which rewrites only the ids' neighbourhoods it touches.

Rows lie in buckets of neighbouring ids. Since new candidates get new ids, a batch
mostly touches the newest buckets, however long the table is. Touched buckets are written
anew beside their older versions, and a small list then names the newest version of each.
A merge that fails before its line in that list changes nothing for readers.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IDS_PER_BUCKET = 1_000_000
PLACE = T.StructType([T.StructField("_version", T.StringType()), T.StructField("_bucket", T.LongType())])
NEWEST = T.StructType([*PLACE.fields, T.StructField("step", T.LongType())])


def _place() -> Column:
    return F.concat_ws("/", "_version", F.col("_bucket").cast("string"))


class BatchedTable:
    """The table under a folder; rows without an id have a bucket of their own.

    Merges must follow one another: two at a time could lose each other's rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, key: str, ids_per_bucket: int = IDS_PER_BUCKET
    ):
        self.spark, self.schema, self.key, self.ids_per_bucket = spark, schema, key, ids_per_bucket
        self.rows_dir, self.newest_dir = os.path.join(root, "rows"), os.path.join(root, "newest")
        # Both folders exist from the start, and what is there stays.
        spark.createDataFrame([], self._stored()).write.mode("ignore").parquet(self.rows_dir)
        spark.createDataFrame([], NEWEST).write.mode("ignore").parquet(self.newest_dir)

    def _stored(self) -> T.StructType:
        return T.StructType([*self.schema.fields, *PLACE.fields])

    def _bucket(self) -> Column:
        return F.coalesce(F.floor(F.col(self.key) / self.ids_per_bucket), F.lit(-1)).cast("long").alias("_bucket")

    def _steps(self) -> DataFrame:
        return self.spark.read.schema(NEWEST).parquet(self.newest_dir)

    def _current(self, touched: DataFrame | None = None) -> DataFrame:
        """The newest rows of all buckets, or of the touched ones; no other files are read.

        Only the names of the buckets' versions pass through the driver.
        """
        steps = self._steps() if touched is None else self._steps().join(touched, "_bucket", "left_semi")
        newest = steps.groupBy("_bucket").agg(F.max_by("_version", "step").alias("_version")).select(_place())
        places = [row[0] for row in newest.collect()]
        stored = self.spark.read.schema(self._stored()).parquet(self.rows_dir)
        return stored.where(_place().isin(places)).select(self.schema.names)

    def read(self) -> DataFrame:
        """The rows after the last merge."""
        return self._current()

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Replace each bucket that the batch touches by what combine makes of its old and new rows.

        batch: the table's columns. combine must treat every id by itself and keep its column.
        """
        touched = batch.select(self._bucket()).distinct()
        old = self._current(touched)
        version = uuid.uuid4().hex
        merged = combine(old.unionByName(batch.select(self.schema.names))).select(*self.schema.names, self._bucket())
        merged.withColumn("_version", F.lit(version)).write.mode("append").partitionBy("_version", "_bucket").parquet(
            self.rows_dir
        )
        step = self._steps().agg(F.coalesce(F.max("step"), F.lit(0)) + 1).first()[0]
        line = touched.select(F.lit(version).alias("_version"), "_bucket", F.lit(step).cast("long").alias("step"))
        # One file, so that readers see all of the merge or nothing; it has a row for each touched bucket.
        line.coalesce(1).write.mode("append").parquet(self.newest_dir)
