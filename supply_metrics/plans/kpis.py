"""KPI queries: the nine measures globally and at the standard groupings.

Every query aggregates a fact once through the measure registry; Spark plans
a partial aggregate in each map task, so a hot group (one plant holding a
quarter of the lines, one customer a tenth) is pre-aggregated before the
shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supply_metrics.functions.measures import (
    BATCH, ORDER_LINE, both_facts, measures_by, snapshot_columns,
)
from supply_metrics.operators.star import Star, attach
from supply_metrics.plans.star_sql import BATCH_MEASURES_SQL, CONFORMED_STAR_CTES, LINE_MEASURES_SQL


def snapshot(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """All nine measures and both counts in one row, from one pass over both facts."""
    return both_facts(lines, batches).agg(*snapshot_columns())


def kpi_order_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five delivery measures and the line count over all order lines."""
    return measures_by(Star.read(spark, raw_dir).gold_order_line, ORDER_LINE)


def kpi_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The four manufacturing quality measures and the batch count."""
    return measures_by(Star.read(spark, raw_dir).gold_batch, BATCH)


def kpi_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The measure snapshot: all nine measures and both counts in one record."""
    star = Star.read(spark, raw_dir)
    return snapshot(star.gold_order_line, star.gold_batch)


def kpi_lines_by_plant(spark: SparkSession, raw_dir: str) -> DataFrame:
    """OTIF, fill rate and the other delivery measures per plant of the line."""
    return measures_by(Star.read(spark, raw_dir).gold_order_line, ORDER_LINE, ["plant_id"])


def kpi_lines_by_business_unit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery measures per customer business unit (NULL unit is its own group)."""
    return measures_by(Star.read(spark, raw_dir).gold_order_line, ORDER_LINE, ["business_unit"])


def kpi_lines_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery measures per order month, from the fact's own month column."""
    return measures_by(Star.read(spark, raw_dir).gold_order_line, ORDER_LINE, ["month_index"])


def kpi_batch_by_plant(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch quality measures per manufacturing plant."""
    return measures_by(Star.read(spark, raw_dir).gold_batch, BATCH, ["plant_id"])


def kpi_batch_by_family_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch quality measures per product family and batch start month."""
    star = Star.read(spark, raw_dir)
    batches = attach(star.gold_batch, BATCH, ["family"], {"product": star.sources.products})
    return measures_by(batches, BATCH, ["family", "month_index"])


def kpi_lines_by_region_family(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery measures by customer region and product family via the star."""
    star = Star.read(spark, raw_dir)
    lines = attach(star.gold_order_line, ORDER_LINE, ["customer_region", "family"],
                   {"customer": star.dim_customer, "product": star.sources.products},
                   hot={"customer_id": star.hot_customers})
    return measures_by(lines.withColumnRenamed("customer_region", "region"), ORDER_LINE,
                       ["region", "family"])


def kpi_lines_by_plant_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery measures per plant and order month: the trend behind the plant page."""
    return measures_by(Star.read(spark, raw_dir).gold_order_line, ORDER_LINE,
                       ["plant_id", "month_index"])


def kpi_batch_by_plant_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch quality measures per plant and batch start month."""
    return measures_by(Star.read(spark, raw_dir).gold_batch, BATCH, ["plant_id", "month_index"])


def top_customers(lines: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with most lines (ties by id), ranked, with their measures.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its own best n
    and only those are merged, so no customer group is gathered anywhere.
    """
    per_customer = measures_by(lines, ORDER_LINE, ["customer_id"])
    top = per_customer.orderBy(F.desc("n_order_lines"), F.asc("customer_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_order_lines"), F.asc("customer_id")))
    return top.select(
        rank.alias("rank"), "customer_id", "n_order_lines", "otif_pct", "order_fill_rate_pct",
        "on_time_delivery_pct", "in_full_delivery_pct", "backorder_rate_pct")


def top_customers_by_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 customers with the most conformed lines, with their delivery measures."""
    return top_customers(Star.read(spark, raw_dir).gold_order_line, 20)


def latest_months(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """The greatest month of each fact (NULL when empty): the default month to refresh."""
    return (lines.agg(F.lit(ORDER_LINE).alias("fact"), F.max("month_index").alias("latest_month"))
            .unionByName(batches.agg(F.lit(BATCH).alias("fact"),
                                     F.max("month_index").alias("latest_month"))))


def latest_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest month present in each gold fact."""
    star = Star.read(spark, raw_dir)
    return latest_months(star.gold_order_line, star.gold_batch)


def approx_cycle_time_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of cycle days per plant.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    partial aggregate runs map-side and only sketches cross the shuffle.
    """
    b = Star.read(spark, raw_dir).gold_batch
    q = F.array(F.lit(0.5), F.lit(0.9))
    agg = b.groupBy("plant_id").agg(
        F.percentile_approx("batch_mfg_cycle_days", q, 10000).alias("mfg"),
        F.percentile_approx("batch_release_cycle_days", q, 10000).alias("rel"),
        F.count(F.lit(1)).alias("n_batches"))
    return agg.select(
        "plant_id",
        F.col("mfg")[0].alias("mfg_p50"), F.col("mfg")[1].alias("mfg_p90"),
        F.col("rel")[0].alias("release_p50"), F.col("rel")[1].alias("release_p90"),
        "n_batches")


def approx_distinct_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per order month (HyperLogLog++)."""
    lines = Star.read(spark, raw_dir).gold_order_line
    return lines.groupBy("month_index").agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("n_customers_estimate"),
        F.count(F.lit(1)).alias("n_order_lines"))


KPI_ORDER_LINE_SQL = CONFORMED_STAR_CTES + f"SELECT {LINE_MEASURES_SQL} FROM gold_order_line"
KPI_BATCH_SQL = CONFORMED_STAR_CTES + f"SELECT {BATCH_MEASURES_SQL} FROM gold_batch"
KPI_ALL_SQL = CONFORMED_STAR_CTES + f"""
SELECT l.*, b.* FROM (SELECT {LINE_MEASURES_SQL} FROM gold_order_line) l,
                     (SELECT {BATCH_MEASURES_SQL} FROM gold_batch) b
"""
KPI_LINES_BY_PLANT_SQL = CONFORMED_STAR_CTES + f"""
SELECT plant_id, {LINE_MEASURES_SQL} FROM gold_order_line GROUP BY plant_id
"""
KPI_LINES_BY_BUSINESS_UNIT_SQL = CONFORMED_STAR_CTES + f"""
SELECT business_unit, {LINE_MEASURES_SQL} FROM gold_order_line GROUP BY business_unit
"""
KPI_LINES_BY_MONTH_SQL = CONFORMED_STAR_CTES + f"""
SELECT month_index, {LINE_MEASURES_SQL} FROM gold_order_line GROUP BY month_index
"""
KPI_BATCH_BY_PLANT_SQL = CONFORMED_STAR_CTES + f"""
SELECT plant_id, {BATCH_MEASURES_SQL} FROM gold_batch GROUP BY plant_id
"""
KPI_BATCH_BY_FAMILY_MONTH_SQL = CONFORMED_STAR_CTES + f"""
SELECT p.family, b.month_index, {BATCH_MEASURES_SQL}
FROM gold_batch b LEFT JOIN products p ON p.product_id = b.product_id
GROUP BY p.family, b.month_index
"""
KPI_LINES_BY_REGION_FAMILY_SQL = CONFORMED_STAR_CTES + f"""
SELECT c.region, p.family, {LINE_MEASURES_SQL}
FROM gold_order_line f
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN products p ON p.product_id = f.product_id
GROUP BY c.region, p.family
"""
TOP_CUSTOMERS_BY_LINES_SQL = CONFORMED_STAR_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY n_order_lines DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, n_order_lines, otif_pct, order_fill_rate_pct, on_time_delivery_pct,
       in_full_delivery_pct, backorder_rate_pct
FROM (SELECT customer_id, {LINE_MEASURES_SQL} FROM gold_order_line GROUP BY customer_id)
ORDER BY n_order_lines DESC, customer_id ASC
LIMIT 20
"""
LATEST_MONTH_SQL = CONFORMED_STAR_CTES + """
SELECT 'order_line' AS fact, max(month_index) AS latest_month FROM gold_order_line
UNION ALL
SELECT 'batch' AS fact, max(month_index) AS latest_month FROM gold_batch
"""
KPI_LINES_BY_PLANT_MONTH_SQL = CONFORMED_STAR_CTES + f"""
SELECT plant_id, month_index, {LINE_MEASURES_SQL} FROM gold_order_line GROUP BY plant_id, month_index
"""
KPI_BATCH_BY_PLANT_MONTH_SQL = CONFORMED_STAR_CTES + f"""
SELECT plant_id, month_index, {BATCH_MEASURES_SQL} FROM gold_batch GROUP BY plant_id, month_index
"""
