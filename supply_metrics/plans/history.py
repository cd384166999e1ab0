"""What was true when: customer history, recalls, and months outside the date spine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.functions.columns import with_nan_as_null
from supply_metrics.functions.measures import BATCH, ORDER_LINE
from supply_metrics.operators.conform import (
    SHIPMENT_DAY_COLUMNS, batch_survivors, link_survivors, order_survivors,
)
from supply_metrics.operators.skew import salted_join
from supply_metrics.operators.star import Star
from supply_metrics.operators.survivor import survivors
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES


def _changes(states: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose region or business unit differs from the row before, and first rows."""
    before = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY extracted_at)"
    return (states.selectExpr(
        "*", f"row_number() {before} = 1 OR NOT (region <=> lag(region) {before} "
             f"AND business_unit <=> lag(business_unit) {before}) AS _changed")
        .where("_changed").drop("_changed"))


def customer_history(customer_accounts: DataFrame) -> DataFrame:
    """One row per customer and unbroken period with the same region and business unit.

    Repeats are removed per customer and calendar month first, so a customer
    that is re-sent without end leaves only its changes, and one row a month,
    to the window over its whole history.
    """
    states = survivors(customer_accounts, ["customer_id", "extracted_at"]).withColumn(
        "_month", F.trunc("extracted_at", "month"))
    periods = _changes(_changes(states, ["customer_id", "_month"]), ["customer_id"])
    return periods.selectExpr(
        "customer_id", "region", "business_unit", "extracted_at AS valid_from",
        "lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to",
    ).selectExpr("*", "valid_to IS NULL AS is_current")


def dim_customer_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension with the periods in which each region and unit held."""
    return customer_history(Star.read(spark, raw_dir).sources.customer_accounts)


def trace_failed_batches(star: Star) -> DataFrame:
    """Order lines that were sent units and were ever linked to a batch that failed QC.

    Superseded links count, because units may have left under them. Exact
    repeats of a shipment count once; split consignments add up.
    """
    s = star.sources
    failed = batch_survivors(s.batch_records).where(
        "translate(trim(qc_result), 'FAIL', 'fail') = 'fail'").select("batch_id")
    reached = salted_join(s.order_batch_links.select("batch_id", "order_id").distinct(), failed,
                          "batch_id", "left_semi", star.hot_batches, "order_id")
    sent = (with_nan_as_null(s.shipments, SHIPMENT_DAY_COLUMNS).where("qty_shipped > 0")
            .join(reached.select("order_id"), "order_id", "left_semi").distinct()
            .groupBy("order_id").agg(
                F.count(F.lit(1)).alias("n_consignments"), F.sum("qty_shipped").alias("qty_shipped"),
                F.min("ship_date_day").alias("first_ship_day")))
    current = link_survivors(s.order_batch_links).select(
        "order_id", F.col("batch_id").alias("current_batch"))
    customers = order_survivors(s.order_lines).select("order_id", "customer_id")
    return (reached.join(sent, "order_id").join(current, "order_id").join(customers, "order_id", "left")
            .select("batch_id", "order_id", F.expr("batch_id <=> current_batch").alias("current_link"),
                    "customer_id", "n_consignments", "qty_shipped", "first_ship_day"))


def recall_trace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines and customers that were sent units of batches that failed QC."""
    return trace_failed_batches(Star.read(spark, raw_dir))


def months_outside(lines: DataFrame, batches: DataFrame, months: int = 24) -> DataFrame:
    """Fact months before month 0 or from ``months`` on, with their rows and day range."""
    days = lines.selectExpr(f"'{ORDER_LINE}' AS fact", "month_index", "order_date_day AS day").unionByName(
        batches.selectExpr(f"'{BATCH}' AS fact", "month_index", "batch_start_day AS day"))
    return (days.where((F.col("month_index") < 0) | (F.col("month_index") >= months))
            .groupBy("fact", "month_index").agg(
                F.expr("CASE WHEN month_index < 0 THEN 'before' ELSE 'after' END AS side"),
                F.count(F.lit(1)).alias("n_rows"), F.min("day").alias("first_day"),
                F.max("day").alias("last_day")))


def dim_date_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months of both facts that a date dimension of 24 months does not cover."""
    star = Star.read(spark, raw_dir)
    return months_outside(star.gold_order_line, star.gold_batch)


DIM_CUSTOMER_HISTORY_SQL = """
WITH states AS (
    SELECT * FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at
        ORDER BY region DESC NULLS LAST, business_unit DESC NULLS LAST) = 1
), periods AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR region IS DISTINCT FROM lag(region) OVER w
        OR business_unit IS DISTINCT FROM lag(business_unit) OVER w
)
SELECT customer_id, region, business_unit, extracted_at AS valid_from,
    lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current
FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
"""
RECALL_TRACE_SQL = CONFORMED_STAR_CTES + """
, sent AS (
    SELECT order_id, count(*) AS n_consignments, CAST(sum(qty_shipped) AS BIGINT) AS qty_shipped,
        min(ship_date_day) AS first_ship_day
    FROM (SELECT DISTINCT order_id,
            CASE WHEN isnan(ship_date_day) THEN NULL ELSE ship_date_day END AS ship_date_day,
            CASE WHEN isnan(delivery_date_day) THEN NULL ELSE delivery_date_day END AS delivery_date_day,
            qty_shipped, extracted_at
          FROM shipments WHERE qty_shipped > 0)
    GROUP BY order_id
)
SELECT r.batch_id, r.order_id, r.batch_id = l.batch_id AS current_link, o.customer_id,
    s.n_consignments, s.qty_shipped, s.first_ship_day
FROM (SELECT DISTINCT batch_id, order_id FROM order_batch_links) r
JOIN batch_survivors b ON b.batch_id = r.batch_id AND lower(trim(b.qc_result)) = 'fail'
JOIN sent s ON s.order_id = r.order_id
JOIN link_survivors l ON l.order_id = r.order_id
LEFT JOIN order_survivors o ON o.order_id = r.order_id
"""
DIM_DATE_COVERAGE_SQL = CONFORMED_STAR_CTES + """
SELECT fact, month_index, CASE WHEN month_index < 0 THEN 'before' ELSE 'after' END AS side,
    count(*) AS n_rows, min(day) AS first_day, max(day) AS last_day
FROM (SELECT 'order_line' AS fact, month_index, order_date_day AS day FROM gold_order_line
      UNION ALL SELECT 'batch', month_index, batch_start_day FROM gold_batch)
WHERE month_index NOT BETWEEN 0 AND 23
GROUP BY fact, month_index
"""
