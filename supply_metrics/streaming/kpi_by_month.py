"""Delivery measures per order month, maintained as order, shipment and link rows stream in.

One stateful aggregation keeps, per order id, the survivor of each of the
three streams (the maximum of its survivor struct), so late and superseded
rows are resolved in the state store. Every micro-batch then

1. rebuilds the conformed, flagged line of each touched order id from its
   three survivors and the static master data, customers and batches,
2. merges those lines into a stored line table partitioned by month (a line
   whose evidence now fails a check is deleted; a line whose order day moved
   leaves its old month),
3. recomputes the measures of only the months it touched and replaces those
   months of the stored measure table.

Replaying a micro-batch after a failure recomputes the same rows, so the
stored tables match the whole-table result once every row has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supply_metrics import schemas
from supply_metrics.functions.measures import ORDER_LINE, measures_by
from supply_metrics.operators import conform, flags
from supply_metrics.operators.skew import HotKeys
from supply_metrics.operators.survivor import EXTRACTED_AT
from supply_metrics.session import fresh_dir, shared_dir
from supply_metrics.sources import storage
from supply_metrics.sources.extracts import Sources
from supply_metrics.sources.storage import MONTH
from supply_metrics.streaming.sources import extract_stream, streaming_session, survivor_struct

LINES = "lines_current"
KPIS = "kpi_lines_by_month"
KPI_SCHEMA = T.StructType(
    [T.StructField(MONTH, T.IntegerType())]
    + [T.StructField(n, T.DoubleType()) for n in schemas.LINE_MEASURE_NAMES]
    + [T.StructField("n_order_lines", T.LongType())])
KPI_COLUMNS = [MONTH, *schemas.LINE_MEASURE_NAMES, "n_order_lines"]

STREAMS = {  # extract -> (struct column, NaN day columns)
    "order_lines": ("o", conform.ORDER_DAY_COLUMNS),
    "shipments": ("s", conform.SHIPMENT_DAY_COLUMNS),
    "order_batch_links": ("l", []),
}


def order_state_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming aggregation: per order id, the survivor struct of each of the three extracts."""
    tagged = []
    for name, (alias, nan) in STREAMS.items():
        s = extract_stream(spark, source_dir, name, max_files_per_trigger)
        cols = {a: F.lit(None) for a, _ in STREAMS.values()}
        cols[alias] = survivor_struct(s, "order_id", nan)
        tagged.append(s.select("order_id", *[c.alias(a) for a, c in cols.items()]))
    # one schema for the three tagged streams: each carries NULL for the others' structs
    typed = []
    struct_types = {a: t.schema[a].dataType for t, a in zip(tagged, ["o", "s", "l"])}
    for t in tagged:
        typed.append(t.select("order_id", *[F.col(a).cast(struct_types[a]).alias(a)
                                            for a in ("o", "s", "l")]))
    union = typed[0].unionByName(typed[1]).unionByName(typed[2])
    return union.groupBy("order_id").agg(*[F.max(a).alias(a) for a in ("o", "s", "l")])


def lines_from_state(state: DataFrame, customers: DataFrame, batches: DataFrame,
                     plants: DataFrame, products: DataFrame) -> DataFrame:
    """Conformed, flagged lines of the order ids whose three survivors are all known."""
    present = state.where(F.col("o").isNotNull() & F.col("s").isNotNull() & F.col("l").isNotNull())
    matched = present.select("order_id", *[
        F.col(f"{survivor}.{field}") for survivor in ("o", "s", "l")
        for field in state.schema[survivor].dataType.fieldNames() if field != EXTRACTED_AT])
    valid = conform.validate_lines(matched, customers, batches, plants, products, with_business_unit=True,
                                   hot_customers=HotKeys.of(matched, "customer_id"),
                                   hot_batches=HotKeys.of(matched, "batch_id"))
    return flags.flag_lines(valid)


def process_batch(spark: SparkSession, table_dir: str, customers: DataFrame, batches: DataFrame,
                  plants: DataFrame, products: DataFrame):
    line_schema = schemas.FACT_ORDER_LINE_GOLD

    def run(batch: DataFrame, batch_id: int) -> None:
        state = batch.checkpoint()
        fresh = lines_from_state(state, customers, batches, plants, products)
        storage.merge_by_key(spark, table_dir, LINES, line_schema, "order_id", MONTH,
                             state.select("order_id"), fresh, then=update_measures)

    def update_measures(merged: storage.Merged) -> None:
        # The merge holds every line of the rewritten months, so their measures come from
        # it directly. It stays open until they are written: a replay updates them too.
        kpis = measures_by(merged.content, ORDER_LINE, [MONTH]).select(*KPI_COLUMNS)
        storage.overwrite_partitions(kpis, table_dir, KPIS, MONTH, merged.values, merged.present)

    return run


def maintain_kpis_by_month(spark: SparkSession, source_dir: str, static: Sources, table_dir: str,
                           checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every arrived order, shipment and link file, then stop.

    Customers and batches are conformed once from the static extracts and
    checkpointed, so micro-batches join against stored tables.
    """
    shared_dir(spark)
    for name, schema, part in ((LINES, schemas.FACT_ORDER_LINE_GOLD, MONTH), (KPIS, KPI_SCHEMA, MONTH)):
        if not storage.exists(spark, storage.table_dir(table_dir, name)):
            storage.create_empty(spark, table_dir, name, schema, part)
    customers = conform.dim_customer(static.customer_accounts).checkpoint()
    batches = conform.silver_batch(static.batch_records, static.plants, static.products).checkpoint()
    q = (order_state_stream(spark, source_dir, max_files_per_trigger).writeStream
         .outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(process_batch(spark, table_dir, customers, batches, static.plants,
                                     static.products))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    return storage.read_stored(spark, table_dir, KPIS, KPI_SCHEMA).select(*KPI_COLUMNS)


def stream_kpi_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly delivery measures maintained from the order, shipment and link streams."""
    table_dir, ck = fresh_dir(spark, "stream-kpis"), fresh_dir(spark, "stream-kpis-checkpoint")
    stream = streaming_session(spark, raw_dir, STREAMS)
    maintain_kpis_by_month(stream, raw_dir, Sources.read(stream, raw_dir), table_dir, ck)
    return read_kpis(spark, table_dir)
