"""Continuous landing of extract files into bronze.

Each extract is its own stream into Spark's file sink with its own
checkpoint. The file sink records committed files in a metadata log, so after
a stop or crash the stream resumes from its last committed offsets and a
reader of the bronze folder sees every source row exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics import schemas
from supply_metrics.plans.pipeline import BRONZE_PARTITIONS, as_landed
from supply_metrics.session import fresh_dir
from supply_metrics.sources import storage
from supply_metrics.streaming.sources import extract_stream


def land_extracts(spark: SparkSession, source_dir: str, bronze_dir: str, checkpoint_dir: str,
                  run_id: str, max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived for the five extracts, then stop.

    Uses the available-now trigger; schedule it, or run it with a processing
    time trigger instead, to land continuously.
    """
    queries = []
    for name in schemas.EXTRACTS:
        stream = extract_stream(spark, source_dir, name, max_files_per_trigger)
        w = (as_landed(stream, name, run_id).writeStream.format("parquet")
             .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
             .trigger(availableNow=True))
        if name in BRONZE_PARTITIONS:
            w = w.partitionBy(BRONZE_PARTITIONS[name])
        queries.append(w.start(storage.table_dir(bronze_dir, name)))
    for q in queries:
        q.awaitTermination()


def landed_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        storage.read_stored(spark, bronze_dir, name, schemas.with_run_id(schema))
        .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        for name, schema in schemas.EXTRACTS.items()])


def stream_land_extracts(spark: SparkSession, raw_dir: str, run_id: str = "stream-1") -> DataFrame:
    """Land the extracts as streams into a fresh bronze folder; landed rows per extract."""
    bronze, checkpoints = fresh_dir(spark, "bronze-stream"), fresh_dir(spark, "landing-checkpoints")
    land_extracts(spark, raw_dir, bronze, checkpoints, run_id)
    return landed_counts(spark, bronze)


STREAM_LAND_EXTRACTS_SQL = """
SELECT 'customer_accounts' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM customer_accounts
UNION ALL SELECT 'batch_records', count(*) FROM batch_records
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'order_batch_links', count(*) FROM order_batch_links
"""
