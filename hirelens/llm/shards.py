"""Deal records into shards by fixed virtual slots.

A record's hash puts it into one of a fixed number of slots for good. Shards own
slots, by a small versioned map. To rebalance, the bytes of each slot are summed
and the map is edited: a shard that holds more than its part gives away its
smallest slots, and no record outside those moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.stored import saved

SLOTS = 4096


def slot_of(*key: str) -> Column:
    """The virtual slot of a record, by the hash of its key columns."""
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")


def first_map(spark: SparkSession, shards: int) -> DataFrame:
    """Version 0 of the map: every shard owns every so-manieth slot."""
    slots = spark.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    return slots.select(
        F.lit(0).alias("version"), "virtual_slot", (F.col("virtual_slot") % shards).alias("shard")
    )


def rebalance(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The next version of the map, for the slots' present bytes and number of shards.

    slot_bytes: virtual_slot and bytes; a slot that is missing has none. Each
    shard keeps its largest slots up to an equal part of all bytes. The others,
    in order of size, go one by one to the shard that then holds least. The map has
    as many rows as there are slots, whatever the data.
    """
    part = F.sum("bytes").over(Window.partitionBy()) / shards
    own = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    held = F.sum("bytes").over(own.rowsBetween(Window.unboundedPreceding, 0))
    sized = slot_map.join(slot_bytes, "virtual_slot", "left").withColumn(
        "bytes", F.coalesce("bytes", F.lit(0)).cast("long")
    )
    stays = (held <= part) & (F.col("shard") < shards)
    placed = sized.withColumn("stays", stays)
    slot = F.struct((-F.col("bytes")).alias("size"), "virtual_slot", "shard")
    state = placed.agg(
        F.max("version").alias("version"),
        F.array_sort(F.collect_list(F.when(~F.col("stays"), slot))).alias("moving"),
        F.collect_list(F.when(F.col("stays"), slot)).alias("staying"),
        *[
            F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == i), F.col("bytes"))), F.lit(0))
            .cast("long")
            .alias(f"load_{i}")
            for i in range(shards)
        ],
    )
    loads = F.array(*[F.struct(F.col(f"load_{i}").alias("load"), F.lit(i).alias("shard")) for i in range(shards)])
    none = F.array().cast("array<struct<virtual_slot:int,shard:int>>")

    def give(done: Column, slot: Column) -> Column:
        least = F.array_min(done["loads"])
        heavier = F.transform(
            done["loads"],
            lambda x: F.struct(
                (x["load"] - F.when(x["shard"] == least["shard"], slot["size"]).otherwise(0)).alias("load"),
                x["shard"].alias("shard"),
            ),
        )
        given = F.struct(slot["virtual_slot"].alias("virtual_slot"), least["shard"].alias("shard"))
        return F.struct(
            heavier.alias("loads"), F.concat(done["given"], F.array(given)).alias("given")
        )

    given = F.aggregate(
        "moving", F.struct(loads.alias("loads"), none.alias("given")), give, lambda done: done["given"]
    )
    kept = F.transform(
        "staying", lambda x: F.struct(x["virtual_slot"].alias("virtual_slot"), x["shard"].alias("shard"))
    )
    return state.select(
        (F.col("version") + 1).alias("version"), F.inline(F.concat(kept, given))
    )


def deal(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shards: int,
    slot_map: DataFrame | None = None,
    map_path: str | None = None,
) -> DataFrame:
    """One row per document with its shard, the shards' sizes nearly equal.

    Columns: the id, size (UTF-8 bytes of the text and 8 more), text_crc32,
    shard, slot (the record's place in its shard, without gaps from 0),
    virtual_slot and map_version. A null text has no bytes. Repeated rows get
    places of their own. The places are counted slot by slot, never over a whole shard.

    slot_map is the map of an earlier run, whose records then stay where they are but
    for the slots that must move. The map's next version is written to map_path, a new folder.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    records = saved(
        docs.select(
            F.col(id_column).alias("id"),
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ).withColumn("virtual_slot", slot_of("id", "text_crc32")),
        "records",
    )
    slots = records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("records")
    )
    slots = saved(slots, "slots")
    old_map = first_map(docs.sparkSession, shards) if slot_map is None else slot_map
    new_map = saved(rebalance(old_map, slots.drop("records"), shards), "slot_map")
    if map_path:
        new_map.write.parquet(map_path)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    owners = saved(
        slots.join(new_map, "virtual_slot").select(
            "virtual_slot",
            "shard",
            "version",
            F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first_place"),
        ),
        "slot_owners",
    )
    inside = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")
    placed = records.withColumn("place", F.row_number().over(inside) - 1)
    return placed.join(owners, "virtual_slot").select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        "shard",
        (F.col("first_place") + F.col("place")).alias("slot"),
        "virtual_slot",
        F.col("version").alias("map_version"),
    )
