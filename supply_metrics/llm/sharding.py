"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

Records hash into thousands of slots, which never change. Only the small map from
slots to shards is edited to balance bytes or to add shards, so a rebalance moves
whole slots and leaves all others where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supply_metrics.llm.storing import stored, table
from supply_metrics.session import fresh_dir
from supply_metrics.sources.storage import exists

SLOTS = 8192
#: Bytes of a stored record besides its text.
RECORD_BYTES = 16


def slot_of(key: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot``, ``shard``: the slots dealt out in turn."""
    return spark.range(slots).select(
        F.col("id").cast("int").alias("virtual_slot"), F.pmod("id", F.lit(shards)).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The map edited so that shards 0 to ``shards`` - 1 hold nearly equal bytes.

    ``slot_bytes`` has ``virtual_slot`` and ``size``; slots that it lacks are empty. From
    the largest slot down, each stays in its shard while that is within an equal share,
    and otherwise goes to the emptiest shard. The fold runs over one row that holds the
    slots, whose number is fixed, whatever the number of records.
    """
    known = slot_map.join(slot_bytes, "virtual_slot", "left").select(F.struct(
        F.coalesce("size", F.lit(0)).cast("long").alias("size"), "virtual_slot", "shard").alias("slot"))
    place = """
        aggregate(slots, struct(array_repeat(0L, {n}) AS loads, cast(array() AS array<int>) AS placed), (seen, slot) ->
            transform(array(if(slot.shard < {n} AND coalesce(get(seen.loads, slot.shard), 0) + slot.size <= share,
                               slot.shard, cast(array_position(seen.loads, array_min(seen.loads)) - 1 AS int))),
                      target -> struct(transform(seen.loads, (load, i) -> if(i = target, load + slot.size, load)) AS loads,
                                       concat(seen.placed, array(target)) AS placed))[0],
            seen -> seen.placed)""".format(n=int(shards))
    return (
        known.agg(F.sort_array(F.collect_list("slot"), asc=False).alias("slots"), (F.sum("slot.size") / shards).alias("share"))
        .select("slots", F.expr(place).alias("placed"))
        .select(F.explode(F.arrays_zip("slots", "placed")).alias("s"))
        .select("s.slots.virtual_slot", F.col("s.placed").alias("shard"))
    )


def store_version(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Add the map to the versions in ``path``; returns it as stored."""
    at = f"{path}/version={version}"
    slot_map.coalesce(1).write.parquet(at)
    return slot_map.sparkSession.read.schema("virtual_slot int, shard int").parquet(at)


def newest_map(spark: SparkSession, path: str) -> tuple[int, DataFrame] | None:
    """The last stored version and its map, if ``path`` has any."""
    if not exists(spark, path):
        return None
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    last = versions.agg(F.max("version")).first()[0]
    return None if last is None else (last, versions.where(F.col("version") == last).drop("version"))


def assign_shards(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """One row per row of ``docs``: its shard among ``shards`` of nearly equal bytes, and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and ``RECORD_BYTES``; none for
    NULL), ``text_crc32``, ``law`` ("bytes"), ``shard``, ``slot`` (place in the shard,
    without gaps from 0), ``grown_shard`` (NULL: sizes decide, not the key alone) and
    ``virtual_slot``. Edits the newest map in ``map_path``, or a first one that deals out
    ``slots`` slots in turn, and stores it as the next version. Rows of one id share a virtual slot.
    """
    spark = docs.sparkSession
    version, known = newest_map(spark, map_path) or (1, store_version(first_map(spark, shards, slots), map_path, 1))
    slots = known.count()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), slot_of("doc_id", slots).alias("virtual_slot"),
    ), "record-sizes")
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    current = store_version(rebalance(known, totals, shards), map_path, version + 1)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = current.join(totals.select("virtual_slot", "n"), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    return rows.withColumn("place", place).join(starts, "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """In which of 40 shards of equal size does each document lie, and at which place?"""
    return assign_shards(table(spark, folder, "documents"), 40, fresh_dir(spark, "slot-map"))
