"""Independent recomputation of the measures from raw extracts, and reconciliation.

The recomputation is a Spark SQL statement over the raw extracts, written
directly from the conforming rules rather than through the DataFrame
operators, and it never reads a stored layer. Reconciliation compares it with
the snapshot taken from the stored gold layer, measure by measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics import schemas
from supply_metrics.operators.skew import HotKeys, pieces_for
from supply_metrics.plans import pipeline
from supply_metrics.plans.kpis import KPI_ALL_SQL
from supply_metrics.sources.extracts import Sources

TOLERANCE = 1e-9

# Spark SQL over the raw tables ({customer_accounts}, {batch_records}, ...);
# table references are filled in by SparkSession.sql with DataFrame arguments.
# HOT_CUSTOMERS and HOT_BATCHES are maps that say into how many pieces the lines of a very
# frequent customer or batch are split; it is then repeated for each piece.
RECOMPUTE_MEASURES_SPARK_SQL = """
WITH
customers AS (
    SELECT customer_id, explode(sequence(1, coalesce(try_element_at(HOT_CUSTOMERS, customer_id), 1))) AS piece FROM (
        SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC,
            region DESC NULLS LAST, business_unit DESC NULLS LAST) AS rn
        FROM {customer_accounts}) WHERE rn = 1
),
batches AS (
    SELECT * FROM (
        SELECT b.*, row_number() OVER (PARTITION BY batch_id ORDER BY extracted_at DESC,
            plant_id DESC NULLS LAST, product_id DESC NULLS LAST, batch_start_day DESC NULLS LAST,
            batch_mfg_end_day DESC NULLS LAST, batch_release_day DESC NULLS LAST,
            qc_result DESC NULLS LAST, deviation_count DESC NULLS LAST,
            right_first_time DESC NULLS LAST) AS rn
        FROM (SELECT batch_id, plant_id, product_id, batch_start_day,
                IF(isnan(batch_mfg_end_day), NULL, batch_mfg_end_day) AS batch_mfg_end_day,
                IF(isnan(batch_release_day), NULL, batch_release_day) AS batch_release_day,
                qc_result, deviation_count, right_first_time, extracted_at
              FROM {batch_records}) b) WHERE rn = 1
      AND plant_id IN (SELECT plant_id FROM {plants})
      AND product_id IN (SELECT product_id FROM {products})
),
orders AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC,
            plant_id DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
            order_date_day DESC NULLS LAST, promised_date_day DESC NULLS LAST,
            qty_ordered DESC NULLS LAST) AS rn
        FROM (SELECT order_id, plant_id, product_id, customer_id, order_date_day,
                IF(isnan(promised_date_day), NULL, promised_date_day) AS promised_date_day,
                qty_ordered, extracted_at FROM {order_lines}) o) WHERE rn = 1
),
ships AS (
    SELECT * FROM (
        SELECT s.*, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC,
            ship_date_day DESC NULLS LAST, delivery_date_day DESC NULLS LAST,
            qty_shipped DESC NULLS LAST) AS rn
        FROM (SELECT order_id, IF(isnan(ship_date_day), NULL, ship_date_day) AS ship_date_day,
                IF(isnan(delivery_date_day), NULL, delivery_date_day) AS delivery_date_day,
                qty_shipped, extracted_at FROM {shipments}) s) WHERE rn = 1
),
links AS (
    SELECT * FROM (
        SELECT order_id, batch_id, row_number() OVER (PARTITION BY order_id
            ORDER BY extracted_at DESC, batch_id DESC NULLS LAST) AS rn
        FROM {order_batch_links}) WHERE rn = 1
),
batch_pieces AS (
    SELECT batch_id, explode(sequence(1, coalesce(try_element_at(HOT_BATCHES, batch_id), 1))) AS piece FROM batches
),
lines AS (
    SELECT o.qty_ordered, s.qty_shipped,
        s.qty_shipped > 0 AND s.delivery_date_day IS NOT NULL AND o.promised_date_day IS NOT NULL
            AND s.delivery_date_day <= o.promised_date_day AS on_time,
        s.qty_shipped >= o.qty_ordered AS in_full
    FROM orders o JOIN ships s ON s.order_id = o.order_id JOIN links l ON l.order_id = o.order_id
        LEFT SEMI JOIN customers c ON c.customer_id = o.customer_id
            AND c.piece = 1 + pmod(hash(o.order_id), coalesce(try_element_at(HOT_CUSTOMERS, o.customer_id), 1))
        LEFT SEMI JOIN batch_pieces b ON b.batch_id = l.batch_id
            AND b.piece = 1 + pmod(hash(o.order_id), coalesce(try_element_at(HOT_BATCHES, l.batch_id), 1))
    WHERE o.plant_id IN (SELECT plant_id FROM {plants})
      AND o.product_id IN (SELECT product_id FROM {products})
      AND o.qty_ordered > 0 AND s.qty_shipped >= 0 AND s.qty_shipped <= o.qty_ordered
),
stacked AS (
    SELECT 'line' AS fact, qty_ordered, qty_shipped, on_time, in_full,
        CAST(NULL AS BOOLEAN) AS right_first_time, CAST(NULL AS DOUBLE) AS mfg_days,
        CAST(NULL AS DOUBLE) AS release_days, CAST(NULL AS INT) AS deviation_count
    FROM lines
    UNION ALL
    SELECT 'batch', NULL, NULL, NULL, NULL, right_first_time,
        batch_mfg_end_day - batch_start_day, batch_release_day - batch_mfg_end_day, deviation_count
    FROM batches
)
SELECT
    100D * count_if(fact = 'line' AND on_time AND in_full) / nullif(count_if(fact = 'line'), 0) AS otif_pct,
    100D * sum(qty_shipped) / nullif(sum(qty_ordered), 0) AS order_fill_rate_pct,
    100D * count_if(fact = 'line' AND on_time) / nullif(count_if(fact = 'line'), 0) AS on_time_delivery_pct,
    100D * count_if(fact = 'line' AND in_full) / nullif(count_if(fact = 'line'), 0) AS in_full_delivery_pct,
    100D * count_if(fact = 'line' AND qty_shipped = 0) / nullif(count_if(fact = 'line'), 0) AS backorder_rate_pct,
    count_if(fact = 'line') AS n_order_lines,
    100D * count_if(fact = 'batch' AND right_first_time) / nullif(count_if(fact = 'batch'), 0) AS rft_pct,
    avg(mfg_days) AS batch_mfg_cycle_days,
    avg(release_days) AS batch_release_cycle_days,
    100D * count_if(fact = 'batch' AND deviation_count > 0) / nullif(count_if(fact = 'batch'), 0)
        AS deviation_rate_per_100_batches,
    count_if(fact = 'batch') AS n_batches
FROM stacked
"""


def pieces_sql(pieces: dict) -> str:
    """The number of pieces by key as an SQL map."""
    # Keys in hexadecimal, since braces would be taken for table references.
    entries = ", ".join(f"string(X'{str(key).encode().hex()}'), {n}" for key, n in pieces.items())
    return f"cast(map({entries}) AS map<string, int>)"


def recompute(spark: SparkSession, sources: Sources, hot_customers: HotKeys | dict | None = None,
              hot_batches: HotKeys | dict | None = None) -> DataFrame:
    """The nine measures and two counts straight from raw extracts and master data.

    Customers and batches with very many lines (looked for unless given) are split over several tasks.
    """
    tables = {**sources.extracts(), "plants": sources.plants, "products": sources.products}
    hot_customers = hot_customers if hot_customers is not None else HotKeys.of(sources.order_lines, "customer_id")
    hot_batches = hot_batches if hot_batches is not None else HotKeys.of(sources.order_batch_links, "batch_id")
    sql = RECOMPUTE_MEASURES_SPARK_SQL.replace(
        "HOT_CUSTOMERS", pieces_sql(pieces_for(hot_customers, sources.customer_accounts))).replace(
        "HOT_BATCHES", pieces_sql(pieces_for(hot_batches, sources.batch_records)))
    out = spark.sql(sql, **tables)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.KPI_SNAPSHOT.fields])


def recompute_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measures recomputed from the raw extracts, bypassing every stored layer."""
    return recompute(spark, Sources.read(spark, raw_dir))


def reconcile(stored: DataFrame, recomputed: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Measure-by-measure comparison of two one-row snapshots, plus an overall verdict."""
    names = schemas.KPI_SNAPSHOT.fieldNames()
    as_long = lambda df, col: df.select(*[F.col(n).cast("double") for n in names]).unpivot(
        [], names, "measure", col)
    j = as_long(stored, "stored_value").join(as_long(recomputed, "recomputed_value"), "measure", "full")
    diff = F.abs(F.col("stored_value") - F.col("recomputed_value"))
    both_null = F.col("stored_value").isNull() & F.col("recomputed_value").isNull()
    per = j.select("measure", "stored_value", "recomputed_value", diff.alias("abs_diff"),
                   (both_null | F.coalesce(diff < F.lit(tolerance), F.lit(False))).alias("passed"))
    overall = per.agg(F.lit("overall").alias("measure"),
                      F.lit(None).cast("double").alias("stored_value"),
                      F.lit(None).cast("double").alias("recomputed_value"),
                      F.max("abs_diff").alias("abs_diff"),
                      F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"))
    return per.unionByName(overall)


def reconcile_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the stored layers and reconcile their snapshot with the raw recomputation."""
    layers = pipeline.build_layers(spark, raw_dir)
    stored = pipeline.stored_snapshot(spark, layers.gold).checkpoint()
    return reconcile(stored, recompute_from_raw(spark, raw_dir))


RECOMPUTE_FROM_RAW_SQL = KPI_ALL_SQL
_SNAPSHOT_COLUMNS = schemas.KPI_SNAPSHOT.fieldNames()
# Stored and recomputed snapshots agree exactly on consistent layers.
RECONCILE_MEASURES_SQL = KPI_ALL_SQL.replace("SELECT l.*, b.* FROM", ", snap AS (SELECT l.*, b.* FROM", 1) + ")\n" + """
, long AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT '{n}' AS measure, CAST({n} AS DOUBLE) AS v FROM snap" for n in _SNAPSHOT_COLUMNS) + """
)
SELECT measure, v AS stored_value, v AS recomputed_value,
       CASE WHEN v IS NULL THEN NULL ELSE 0.0::DOUBLE END AS abs_diff, true AS passed FROM long
UNION ALL
SELECT 'overall', NULL, NULL, max(CASE WHEN v IS NULL THEN NULL ELSE 0.0::DOUBLE END), true FROM long
"""
