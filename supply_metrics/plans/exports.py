"""Export queries: CSV breakdowns for reporting tools and the JSON measure snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supply_metrics.operators import conform
from supply_metrics.operators.star import Star
from supply_metrics.plans.kpis import KPI_ALL_SQL, snapshot
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES
from supply_metrics.session import fresh_dir
from supply_metrics.sources import exports


def fact_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 500 gold order lines with the smallest order ids, for hand inspection."""
    return exports.sample_lines(Star.read(spark, raw_dir).gold_order_line, 500)


def export_breakdowns_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write by-plant breakdowns, the line sample and dimensions as CSV; rows read back."""
    star = Star.read(spark, raw_dir)
    dims = {"dim_plant": star.sources.plants, "dim_product": star.sources.products,
            "dim_customer": star.dim_customer,
            "dim_business_unit": conform.dim_business_unit(star.dim_customer)}
    export_dir = fresh_dir(spark, "exports")
    lines = star.gold_order_line.checkpoint()  # read by several exports
    for name, df in exports.breakdowns(lines, star.gold_batch, dims).items():
        exports.write_csv(df, export_dir, name)
    return exports.breakdown_counts(spark, export_dir)


def export_measures_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the nine-measure snapshot as JSON and read it back with its schema."""
    star = Star.read(spark, raw_dir)
    export_dir = fresh_dir(spark, "exports")
    exports.write_snapshot_json(snapshot(star.gold_order_line, star.gold_batch), export_dir)
    return exports.read_snapshot_json(spark, export_dir)


FACT_SAMPLE_SQL = CONFORMED_STAR_CTES + "SELECT * FROM gold_order_line ORDER BY order_id LIMIT 500"
EXPORT_BREAKDOWNS_CSV_SQL = CONFORMED_STAR_CTES + """
SELECT 'kpi_lines_by_plant' AS export_name, CAST(count(DISTINCT plant_id) AS BIGINT) AS n_rows FROM gold_order_line
UNION ALL SELECT 'kpi_batch_by_plant', count(DISTINCT plant_id) FROM gold_batch
UNION ALL SELECT 'fact_sample', least(count(*), 500) FROM gold_order_line
UNION ALL SELECT 'dim_plant', count(*) FROM plants
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_business_unit', count(DISTINCT business_unit) FROM dim_customer
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
"""
EXPORT_MEASURES_JSON_SQL = KPI_ALL_SQL
