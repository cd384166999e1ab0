"""Keep the current (surviving) row per key as rows stream in, late ones included.

The survivor of a key is the maximum of its (extracted_at, columns...) struct,
so a streaming aggregation keeps exactly one struct per key in the state
store and emits, in update mode, the new survivor of every key a micro-batch
touched. No watermark is set: a row arriving however late still competes, so
state holds one row per key ever seen (use the RocksDB state store provider
at scale).

Each micro-batch only adds a folder with the survivors it found and rewrites nothing
stored before; a replayed one replaces its own folder. Readers choose the
survivor among a key's few stored rows, which is always the last one emitted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics import schemas
from supply_metrics.operators.conform import SHIPMENT_DAY_COLUMNS
from supply_metrics.operators.survivor import survivors
from supply_metrics.session import fresh_dir, shared_dir
from supply_metrics.sources import storage
from supply_metrics.streaming.sources import extract_stream, streaming_session, survivor_struct

BATCH = "batch_id"


def current_rows_stream(stream: DataFrame, key: str, nan_columns: list[str] = ()) -> DataFrame:
    """Streaming aggregation: the survivor struct per key."""
    return stream.groupBy(key).agg(F.max(survivor_struct(stream, key, nan_columns)).alias("s"))


def add_survivors(table_dir: str, name: str, key: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores a micro-batch's survivors in a folder of their own."""
    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(key, "s.*").select(*schemas.EXTRACTS[name].fieldNames())
        rows.write.mode("overwrite").parquet(f"{storage.table_dir(table_dir, name)}/{BATCH}={batch_id}")

    return add


def keep_current_rows(spark: SparkSession, source_dir: str, name: str, table_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every arrived file of an extract into its current-row table, then stop.

    The table belongs to its checkpoint: with a new one, begin a new table.
    """
    shared_dir(spark)
    key = schemas.EXTRACT_KEYS[name]
    if not storage.exists(spark, storage.table_dir(table_dir, name)):
        storage.create_empty(spark, table_dir, name, schemas.EXTRACTS[name])
    nan = SHIPMENT_DAY_COLUMNS if name == "shipments" else []
    stream = extract_stream(spark, source_dir, name, max_files_per_trigger)
    q = (current_rows_stream(stream, key, nan).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint_dir)
         .foreachBatch(add_survivors(table_dir, name, key))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_current(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The current row of each key."""
    stored = (spark.read.schema(schemas.EXTRACTS[name]).option("recursiveFileLookup", "true")
              .parquet(storage.table_dir(table_dir, name)))
    return survivors(stored, schemas.EXTRACT_KEYS[name])


def stream_dedupe_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The current shipment row per order line, maintained from the shipment stream."""
    table_dir, ck = fresh_dir(spark, "current-rows"), fresh_dir(spark, "dedupe-checkpoint")
    keep_current_rows(streaming_session(spark, raw_dir, ["shipments"]), raw_dir, "shipments", table_dir, ck)
    return read_current(spark, table_dir, "shipments")


STREAM_DEDUPE_SHIPMENTS_SQL = """
SELECT order_id, ship_date_day, delivery_date_day, qty_shipped, extracted_at FROM (
    SELECT order_id,
        CASE WHEN isnan(ship_date_day) THEN NULL ELSE ship_date_day END AS ship_date_day,
        CASE WHEN isnan(delivery_date_day) THEN NULL ELSE delivery_date_day END AS delivery_date_day,
        qty_shipped, extracted_at FROM shipments)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC,
    ship_date_day DESC NULLS LAST, delivery_date_day DESC NULLS LAST, qty_shipped DESC NULLS LAST) = 1
"""
