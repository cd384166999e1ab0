"""Layer builds: raw extracts -> bronze -> silver -> gold -> measures and exports.

Library functions take explicit folders. The ``(spark, raw_dir)`` query
functions run a build into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supply_metrics import schemas
from supply_metrics.functions.columns import MONTH_DAYS
from supply_metrics.operators import conform, flags, quality, skew
from supply_metrics.plans.kpis import KPI_ALL_SQL, snapshot
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES
from supply_metrics.session import fresh_dir
from supply_metrics.sources import exports, storage
from supply_metrics.sources.extracts import Sources, read_table

RUN_ID = "run_id"
BRONZE_PARTITIONS = {"batch_records": "plant_id", "order_lines": "plant_id"}
PLANT_TEXT = "plant_text"  # a folder name cannot tell an empty plant id from NULL


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---- bronze ------------------------------------------------------------------

def as_landed(df: DataFrame, name: str, run_id: str) -> DataFrame:
    """An extract with its run id and, where plants become folders, the exact plant id."""
    df = df.withColumn(RUN_ID, F.lit(run_id))
    return df.withColumn(PLANT_TEXT, F.col("plant_id")) if name in BRONZE_PARTITIONS else df


def ingest_bronze(spark: SparkSession, raw_dir: str, bronze_dir: str, run_id: str) -> dict[str, str]:
    """Land the five extracts as they are, plus the run id, replacing the previous landing."""
    def land(name, schema):
        df = as_landed(read_table(spark, raw_dir, name, schema), name, run_id)
        return lambda: storage.write_table(df, bronze_dir, name, BRONZE_PARTITIONS.get(name))

    return storage.run_concurrently({n: land(n, s) for n, s in schemas.EXTRACTS.items()})


def read_bronze(spark: SparkSession, bronze_dir: str, with_run_id: bool = False) -> dict[str, DataFrame]:
    """The bronze tables by name, read with their declared schemas."""
    out = {}
    for name, schema in schemas.EXTRACTS.items():
        schema = schemas.with_run_id(schema)
        if name in BRONZE_PARTITIONS:
            stored = T.StructType([*schema.fields, T.StructField(PLANT_TEXT, T.StringType())])
            df = storage.read_stored(spark, bronze_dir, name, stored).withColumn(
                "plant_id", F.coalesce(PLANT_TEXT, "plant_id")).drop(PLANT_TEXT)
        else:
            df = storage.read_stored(spark, bronze_dir, name, schema)
        out[name] = df if with_run_id else df.drop(RUN_ID)
    return out


def bronze_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows and distinct plants of each landed table."""
    frames = []
    for name, df in read_bronze(spark, bronze_dir).items():
        plants = (F.count_distinct("plant_id") if "plant_id" in df.columns
                  else F.lit(None).cast("bigint"))
        frames.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                             plants.alias("n_distinct_plants")))
    return _union(frames)


def bronze_ingest(spark: SparkSession, raw_dir: str, run_id: str = "run-1") -> DataFrame:
    """Land the extracts into a fresh bronze folder; row and plant counts read back."""
    bronze = fresh_dir(spark, "bronze")
    ingest_bronze(spark, raw_dir, bronze, run_id)
    return bronze_summary(spark, bronze)


# ---- silver ------------------------------------------------------------------

HOT_CUSTOMERS = "hot_customers"


def build_silver(spark: SparkSession, bronze_dir: str, silver_dir: str, plants: DataFrame,
                 products: DataFrame, months: int | None = 24, month_days: int = MONTH_DAYS) -> None:
    """Conform bronze into five dimensions and two month-partitioned facts."""
    build_silver_from(spark, read_bronze(spark, bronze_dir), silver_dir, plants, products,
                      months, month_days)


def build_silver_from(spark: SparkSession, extracts: dict[str, DataFrame], silver_dir: str,
                      plants: DataFrame, products: DataFrame, months: int | None = 24,
                      month_days: int = MONTH_DAYS) -> None:
    """Conform extracts (name -> DataFrame) into the stored silver layer.

    The batch fact is stored first and the line fact checks batches against the
    stored table, so the batch dedupe runs once. The date dimension has ``months``
    months from day 0 on; with None it spans all months of both facts. Customers with very many
    lines are stored too if they matter, so no later job counts them again.
    """
    b = extracts
    storage.run_concurrently({
        "dim_plant": lambda: storage.write_table(
            plants.select(*schemas.PLANTS.fieldNames()), silver_dir, "dim_plant"),
        "dim_product": lambda: storage.write_table(
            products.select(*schemas.PRODUCTS.fieldNames()), silver_dir, "dim_product"),
        "dim_customer": lambda: storage.write_table(
            conform.dim_customer(b["customer_accounts"]), silver_dir, "dim_customer"),
        "fact_batch_silver": lambda: storage.write_fact(
            conform.silver_batch(b["batch_records"], plants, products, month_days),
            silver_dir, "fact_batch_silver"),
    })
    stored_customers = storage.read_stored(spark, silver_dir, "dim_customer", schemas.DIM_CUSTOMER)
    stored_batches = storage.read_stored(spark, silver_dir, "fact_batch_silver",
                                         schemas.FACT_BATCH_SILVER)
    hot_customers = skew.HotKeys.of(b["order_lines"], "customer_id")
    if skew.pieces_for(hot_customers, stored_customers):
        rows = spark.createDataFrame(list(hot_customers.pieces.items()), "customer_id string, pieces int")
        storage.write_table(rows.coalesce(1), silver_dir, HOT_CUSTOMERS)
    lines = conform.silver_order_line(
        b["order_lines"], b["shipments"], b["order_batch_links"], stored_customers,
        stored_batches, plants, products, month_days,
        hot_customers=hot_customers, hot_batches=skew.HotKeys.of(b["order_batch_links"], "batch_id"))
    storage.run_concurrently({
        "dim_business_unit": lambda: storage.write_table(
            conform.dim_business_unit(stored_customers), silver_dir, "dim_business_unit"),
        "fact_order_line_silver": lambda: storage.write_fact(
            lines, silver_dir, "fact_order_line_silver"),
    })
    first, last = (0, months - 1) if months is not None else fact_months(spark, silver_dir)
    storage.write_table(conform.dim_date(spark, first, last, month_days), silver_dir, "dim_date")


def fact_months(spark: SparkSession, silver_dir: str) -> tuple[int, int]:
    """The first and last month of both stored facts, by their folders; (0, -1) without any."""
    months = [m for name in schemas.SILVER_FACTS for m in storage.partition_values(spark, silver_dir, name)]
    return min(months, default=0), max(months, default=-1)


def stored_hot_customers(spark: SparkSession, silver_dir: str) -> skew.HotKeys:
    """Customers with very many lines, as the silver build found them."""
    def read() -> dict:
        at = storage.table_dir(silver_dir, HOT_CUSTOMERS)
        return {r[0]: r[1] for r in spark.read.schema("customer_id string, pieces int").parquet(at).collect()} if storage.exists(spark, at) else {}
    return skew.HotKeys(read)


def read_silver(spark: SparkSession, silver_dir: str) -> dict[str, DataFrame]:
    tables = {**schemas.DIMENSIONS, **schemas.SILVER_FACTS}
    return {n: storage.read_stored(spark, silver_dir, n, s) for n, s in tables.items()}


def layer_counts(spark: SparkSession, layer_dir: str, tables: dict) -> DataFrame:
    return _union([storage.read_stored(spark, layer_dir, n, s).agg(
        F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for n, s in tables.items()])


def silver_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land and conform into fresh folders; stored silver table row counts."""
    src = Sources.read(spark, raw_dir)
    bronze, silver = fresh_dir(spark, "bronze"), fresh_dir(spark, "silver")
    ingest_bronze(spark, raw_dir, bronze, "silver-build")
    build_silver(spark, bronze, silver, src.plants, src.products)
    return layer_counts(spark, silver, {**schemas.DIMENSIONS, **schemas.SILVER_FACTS})


# ---- gold --------------------------------------------------------------------

def gold_facts(silver_lines: DataFrame, silver_batches: DataFrame, customers: DataFrame,
               hot: skew.HotKeys) -> tuple[DataFrame, DataFrame]:
    """Both gold facts from silver; the customer lookup is broadcast or salted (see skew)."""
    return flags.gold_order_line(silver_lines, customers, hot), flags.gold_batch(silver_batches)


def scattered(customers: DataFrame) -> bool:
    """Whether looking up customers shuffles the lines, so that every task holds lines of every month."""
    return not skew.fits_broadcast(customers.select("customer_id", "business_unit"))


def build_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> None:
    """Flag both facts by month and copy the five dimensions, so gold stands alone."""
    s = read_silver(spark, silver_dir)
    lines, batches = gold_facts(s["fact_order_line_silver"], s["fact_batch_silver"],
                                s["dim_customer"], stored_hot_customers(spark, silver_dir))
    jobs = {
        "fact_order_line_gold": lambda: storage.write_fact(lines, gold_dir, "fact_order_line_gold", scattered(s["dim_customer"])),
        "fact_batch_gold": lambda: storage.write_fact(batches, gold_dir, "fact_batch_gold", rebalance=False),
        "dimensions": lambda: copy_dimensions(spark, silver_dir, gold_dir),
    }
    storage.run_concurrently(jobs)


def copy_dimensions(spark: SparkSession, from_dir: str, to_dir: str) -> None:
    """Replace the five dimensions of one layer by those of another."""
    copy = lambda name, schema: lambda: storage.write_table(storage.read_stored(spark, from_dir, name, schema), to_dir, name)
    storage.run_concurrently({name: copy(name, schema) for name, schema in schemas.DIMENSIONS.items()})


def read_gold(spark: SparkSession, gold_dir: str) -> dict[str, DataFrame]:
    tables = {**schemas.DIMENSIONS, **schemas.GOLD_FACTS}
    return {n: storage.read_stored(spark, gold_dir, n, s) for n, s in tables.items()}


@dataclass(frozen=True)
class Layers:
    bronze: str
    silver: str
    gold: str


def build_layers(spark: SparkSession, raw_dir: str, run_id: str = "run-1", layers: Layers | None = None,
                 months: int | None = 24) -> Layers:
    """Raw -> bronze -> silver -> gold, into fresh folders under the shared folder unless ``layers`` are given."""
    src = Sources.read(spark, raw_dir)
    layers = layers or Layers(fresh_dir(spark, "bronze"), fresh_dir(spark, "silver"), fresh_dir(spark, "gold"))
    ingest_bronze(spark, raw_dir, layers.bronze, run_id)
    build_silver(spark, layers.bronze, layers.silver, src.plants, src.products, months)
    build_gold(spark, layers.silver, layers.gold)
    return layers


def gold_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build all layers; stored gold table row counts."""
    layers = build_layers(spark, raw_dir)
    return layer_counts(spark, layers.gold, {**schemas.GOLD_FACTS, **schemas.DIMENSIONS})


def stored_snapshot(spark: SparkSession, gold_dir: str) -> DataFrame:
    g = read_gold(spark, gold_dir)
    return snapshot(g["fact_order_line_gold"], g["fact_batch_gold"])


# ---- end to end --------------------------------------------------------------

def run_pipeline(spark: SparkSession, raw_dir: str, export_dir: str, run_id: str = "run-1",
                 layers: Layers | None = None, months: int | None = 24) -> Layers:
    """Raw extracts through every layer to the measure snapshot, row accounting and exports."""
    layers = build_layers(spark, raw_dir, run_id, layers, months)
    g = read_gold(spark, layers.gold)
    b = read_bronze(spark, layers.bronze)
    src = Sources.read(spark, raw_dir)
    s = read_silver(spark, layers.silver)
    accounting = quality.row_accounting(b["order_lines"], b["shipments"], b["order_batch_links"],
                                        s["dim_customer"], s["fact_batch_silver"], src.plants,
                                        src.products, skew.HotKeys.of(b["order_lines"], "customer_id"),
                                        skew.HotKeys.of(b["order_batch_links"], "batch_id"))
    exports.write_csv(accounting, export_dir, "row_accounting")
    exports.write_breakdowns(g, export_dir)
    exports.write_snapshot_json(snapshot(g["fact_order_line_gold"], g["fact_batch_gold"]),
                                export_dir)
    return layers


def end_to_end_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full pipeline; the measure snapshot read back from its JSON export."""
    export_dir = fresh_dir(spark, "exports")
    run_pipeline(spark, raw_dir, export_dir)
    return exports.read_snapshot_json(spark, export_dir)


def build_report(spark: SparkSession, raw_dir: str, months: int = 24) -> DataFrame:
    """Run the whole pipeline for a calendar of ``months``; rows of each stored table, and those dropped on the way.

    Why rows were dropped stands in the row accounting that is stored with the exports.
    """
    layers = run_pipeline(spark, raw_dir, fresh_dir(spark, "exports"), months=months)
    raw = Sources.read(spark, raw_dir).extracts()
    tables = {
        "raw": raw, "bronze": read_bronze(spark, layers.bronze),
        "silver": read_silver(spark, layers.silver), "gold": read_gold(spark, layers.gold),
    }
    counts = _union([df.agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
                     for layer, frames in tables.items() for name, df in frames.items()])
    came_in = lambda name: raw[name].agg(F.count(F.lit(1)).alias("n_raw"))
    dropped = came_in("order_lines").withColumn("table_name", F.lit("fact_order_line_silver")).unionByName(
        came_in("batch_records").withColumn("table_name", F.lit("fact_batch_silver")))
    return counts.join(dropped, "table_name", "left").select(
        "layer", "table_name", "n_rows", (F.col("n_raw") - F.col("n_rows")).alias("n_dropped"))


BRONZE_INGEST_SQL = """
SELECT 'customer_accounts' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(NULL AS BIGINT) AS n_distinct_plants FROM customer_accounts
UNION ALL SELECT 'batch_records', count(*), count(DISTINCT plant_id) FROM batch_records
UNION ALL SELECT 'order_lines', count(*), count(DISTINCT plant_id) FROM order_lines
UNION ALL SELECT 'shipments', count(*), NULL FROM shipments
UNION ALL SELECT 'order_batch_links', count(*), NULL FROM order_batch_links
"""
SILVER_BUILD_SQL = CONFORMED_STAR_CTES + """
SELECT 'dim_plant' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM plants
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_business_unit', count(DISTINCT business_unit) FROM dim_customer
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_date', 720
UNION ALL SELECT 'fact_batch_silver', count(*) FROM silver_batch
UNION ALL SELECT 'fact_order_line_silver', count(*) FROM silver_order_line
"""
GOLD_BUILD_SQL = SILVER_BUILD_SQL.replace("'fact_batch_silver'", "'fact_batch_gold'").replace(
    "'fact_order_line_silver'", "'fact_order_line_gold'")
END_TO_END_REFRESH_SQL = KPI_ALL_SQL
BUILD_REPORT_SQL = CONFORMED_STAR_CTES + """
, raw AS (
    SELECT 'customer_accounts' AS table_name, count(*) AS n_rows FROM customer_accounts
    UNION ALL SELECT 'batch_records', count(*) FROM batch_records
    UNION ALL SELECT 'order_lines', count(*) FROM order_lines
    UNION ALL SELECT 'shipments', count(*) FROM shipments
    UNION ALL SELECT 'order_batch_links', count(*) FROM order_batch_links
), dims AS (
    SELECT 'dim_plant' AS table_name, count(*) AS n_rows FROM plants
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'dim_business_unit', count(DISTINCT business_unit) FROM dim_customer
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_date', 720
)
SELECT layer, table_name, n_rows, CAST(NULL AS BIGINT) AS n_dropped FROM raw, (VALUES ('raw'), ('bronze')) AS l(layer)
UNION ALL SELECT layer, table_name, n_rows, NULL FROM dims, (VALUES ('silver'), ('gold')) AS l(layer)
UNION ALL SELECT 'silver', 'fact_batch_silver', count(*), (SELECT count(*) FROM batch_records) - count(*) FROM silver_batch
UNION ALL SELECT 'silver', 'fact_order_line_silver', count(*), (SELECT count(*) FROM order_lines) - count(*) FROM silver_order_line
UNION ALL SELECT 'gold', 'fact_batch_gold', count(*), NULL FROM gold_batch
UNION ALL SELECT 'gold', 'fact_order_line_gold', count(*), NULL FROM gold_order_line
"""
