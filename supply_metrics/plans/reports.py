"""The result tables behind the report pages.

Pages only change filters and grouping; every number comes from the measure
registry, so no page can redefine a measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.functions.measures import (
    BATCH, MEASURES, ORDER_LINE, both_facts, measure_columns, measures_by, measures_of_sums,
    snapshot_columns, sums_by,
)
from supply_metrics.operators import security
from supply_metrics.operators.star import Star, attach
from supply_metrics.plans.star_sql import BATCH_MEASURES_SQL, CONFORMED_STAR_CTES, LINE_MEASURES_SQL

SCORECARD_MEASURES = ["otif_pct", "order_fill_rate_pct", "on_time_delivery_pct",
                      "in_full_delivery_pct"]


def scorecard(lines: DataFrame) -> DataFrame:
    """Scorecard measures per order month plus a total row.

    The lines are summed up once per month; the total comes from these few rows. An
    empty fact has a total row too, with n_order_lines 0 and NULL measures.
    """
    months = sums_by(lines, ORDER_LINE, ["month_index"], SCORECARD_MEASURES)
    placeholder = lines.sparkSession.range(1).select(F.lit(0).cast("long").alias("n_order_lines"))
    out = months.unionByName(placeholder, allowMissingColumns=True).rollup("month_index").agg(
        (F.grouping("month_index") == 1).alias("is_total"), *measures_of_sums(ORDER_LINE, SCORECARD_MEASURES))
    return out.where(F.col("is_total") | (F.col("n_order_lines") > 0)).select(
        "month_index", "is_total", *SCORECARD_MEASURES, "n_order_lines")


def report_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Executive scorecard: OTIF, fill rate, on-time, in-full overall and per month."""
    return scorecard(Star.read(spark, raw_dir).gold_order_line)


def plant_scorecard(lines: DataFrame, batches: DataFrame, targets: DataFrame,
                    by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """All nine measures per plant, long format, against the plant's target.

    ``by`` may add further columns of both facts to the plant, such as the month.
    Both facts are stacked and aggregated per group in one pass; each measure
    sees only its own fact's rows, so a plant with no batches gets NULL batch
    measures. Targets (master data) are joined on (plant, measure).
    """
    wide = both_facts(lines, batches, keep=by).groupBy(*by).agg(*snapshot_columns())
    long = wide.unpivot(list(by), list(MEASURES), "measure", "value")
    t = targets.select("plant_id", "measure", "target_value")
    return long.join(t, ["plant_id", "measure"], "left").select(
        *by, "measure", "value", "target_value",
        (F.col("value") - F.col("target_value")).alias("gap"))


def report_plant(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Plant performance: nine measures per plant with target and gap."""
    star = Star.read(spark, raw_dir)
    return plant_scorecard(star.gold_order_line, star.gold_batch, star.sources.kpi_targets)


def report_plant_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Plant performance by month: nine measures per plant and month with target and gap."""
    star = Star.read(spark, raw_dir)
    return plant_scorecard(star.gold_order_line, star.gold_batch, star.sources.kpi_targets,
                           by=["plant_id", "month_index"])


def report_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Right-first-time and deviation rate by plant and product family."""
    star = Star.read(spark, raw_dir)
    b = attach(star.gold_batch, BATCH, ["family"], {"product": star.sources.products})
    return measures_by(b, BATCH, ["plant_id", "family"],
                       ["rft_pct", "deviation_rate_per_100_batches"])


def report_qc_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch counts by QC result (exactly as recorded) within each plant."""
    b = Star.read(spark, raw_dir).gold_batch
    return b.groupBy("plant_id", "qc_result").agg(F.count(F.lit(1)).alias("n_batches"))


def report_cycle_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean manufacturing and release days by batch start month and plant."""
    b = Star.read(spark, raw_dir).gold_batch
    return measures_by(b, BATCH, ["month_index", "plant_id"],
                       ["batch_mfg_cycle_days", "batch_release_cycle_days"])


def report_fill_backorder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fill rate and backorder rate by plant and product, with the quantities behind them."""
    lines = Star.read(spark, raw_dir).gold_order_line
    return lines.groupBy("plant_id", "product_id").agg(
        F.sum("qty_ordered").alias("qty_ordered_total"),
        F.sum("qty_shipped").alias("qty_shipped_total"),
        *measure_columns(ORDER_LINE, ["order_fill_rate_pct", "backorder_rate_pct"]))


def drill_through(star: Star, plant: str, family: str | None = None,
                  month: int | None = None) -> DataFrame:
    """Every gold line under a plant, optional product family and optional month filter."""
    lines = star.gold_order_line
    out = lines.where(F.col("plant_id") == F.lit(plant))
    if month is not None:
        out = out.where(F.col("month_index") == F.lit(month))
    if family is not None:
        fam = star.sources.products.where(F.col("family") == F.lit(family)).select("product_id")
        out = out.join(fam, "product_id", "left_semi")
    return out.select(*lines.columns)


def report_drill_through(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines of plant 007 behind the fill-rate page (any family, any month)."""
    return drill_through(Star.read(spark, raw_dir), "007")


def business_unit_page(star: Star, role: str) -> DataFrame:
    """The role's unit's delivery measures beside the global batch measures, one row."""
    unit = security.role_unit(star.sources.access_grants, role)
    lines = security.lines_for_unit(star.gold_order_line, unit)
    row = both_facts(lines, star.gold_batch).agg(*snapshot_columns())
    return row.select(F.lit(unit).alias("business_unit"), *row.columns)


def report_business_unit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Business-unit drilldown for the EMEA analyst role."""
    return business_unit_page(Star.read(spark, raw_dir), "analyst_emea")


REPORT_SCORECARD_SQL = CONFORMED_STAR_CTES + """
SELECT month_index, false AS is_total,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE otif) / count(*) AS otif_pct,
    CAST(100.0 AS DOUBLE) * CAST(sum(qty_shipped) AS DOUBLE) / CAST(sum(qty_ordered) AS DOUBLE) AS order_fill_rate_pct,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE on_time_delivery) / count(*) AS on_time_delivery_pct,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE in_full_delivery) / count(*) AS in_full_delivery_pct,
    CAST(count(*) AS BIGINT) AS n_order_lines
FROM gold_order_line GROUP BY month_index
UNION ALL
SELECT NULL AS month_index, true AS is_total,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE otif) / nullif(count(*), 0),
    CAST(100.0 AS DOUBLE) * CAST(sum(qty_shipped) AS DOUBLE) / nullif(CAST(sum(qty_ordered) AS DOUBLE), 0),
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE on_time_delivery) / nullif(count(*), 0),
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE in_full_delivery) / nullif(count(*), 0),
    CAST(count(*) AS BIGINT)
FROM gold_order_line
"""
REPORT_PLANT_SQL = CONFORMED_STAR_CTES + f"""
, plant_ids AS (SELECT plant_id FROM gold_order_line UNION SELECT plant_id FROM gold_batch)
, lm AS (SELECT plant_id, {LINE_MEASURES_SQL} FROM gold_order_line GROUP BY plant_id)
, bm AS (SELECT plant_id, {BATCH_MEASURES_SQL} FROM gold_batch GROUP BY plant_id)
, wide AS (
    SELECT p.plant_id, lm.otif_pct, lm.order_fill_rate_pct, lm.on_time_delivery_pct,
           lm.in_full_delivery_pct, lm.backorder_rate_pct, bm.rft_pct, bm.batch_mfg_cycle_days,
           bm.batch_release_cycle_days, bm.deviation_rate_per_100_batches
    FROM plant_ids p LEFT JOIN lm ON lm.plant_id = p.plant_id LEFT JOIN bm ON bm.plant_id = p.plant_id
)
, long AS (
    SELECT plant_id, 'otif_pct' AS measure, otif_pct AS value FROM wide
    UNION ALL SELECT plant_id, 'order_fill_rate_pct', order_fill_rate_pct FROM wide
    UNION ALL SELECT plant_id, 'on_time_delivery_pct', on_time_delivery_pct FROM wide
    UNION ALL SELECT plant_id, 'in_full_delivery_pct', in_full_delivery_pct FROM wide
    UNION ALL SELECT plant_id, 'backorder_rate_pct', backorder_rate_pct FROM wide
    UNION ALL SELECT plant_id, 'rft_pct', rft_pct FROM wide
    UNION ALL SELECT plant_id, 'batch_mfg_cycle_days', batch_mfg_cycle_days FROM wide
    UNION ALL SELECT plant_id, 'batch_release_cycle_days', batch_release_cycle_days FROM wide
    UNION ALL SELECT plant_id, 'deviation_rate_per_100_batches', deviation_rate_per_100_batches FROM wide
)
SELECT l.plant_id, l.measure, l.value, t.target_value, l.value - t.target_value AS gap
FROM long l LEFT JOIN kpi_targets t ON t.plant_id = l.plant_id AND t.measure = l.measure
"""
REPORT_PLANT_TREND_SQL = CONFORMED_STAR_CTES + f"""
, lm AS (SELECT plant_id, month_index, {LINE_MEASURES_SQL} FROM gold_order_line GROUP BY plant_id, month_index)
, bm AS (SELECT plant_id, month_index, {BATCH_MEASURES_SQL} FROM gold_batch GROUP BY plant_id, month_index)
, wide AS (SELECT * FROM lm FULL JOIN bm USING (plant_id, month_index))
, long AS (
    SELECT plant_id, month_index, measure, value FROM wide UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(MEASURES)}))
)
SELECT l.plant_id, l.month_index, l.measure, l.value, t.target_value, l.value - t.target_value AS gap
FROM long l LEFT JOIN kpi_targets t ON t.plant_id = l.plant_id AND t.measure = l.measure
"""
REPORT_QUALITY_SQL = CONFORMED_STAR_CTES + """
SELECT b.plant_id, p.family,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE right_first_time) / count(*) AS rft_pct,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE deviation_flag) / count(*) AS deviation_rate_per_100_batches,
    CAST(count(*) AS BIGINT) AS n_batches
FROM gold_batch b LEFT JOIN products p ON p.product_id = b.product_id
GROUP BY b.plant_id, p.family
"""
REPORT_QC_BREAKDOWN_SQL = CONFORMED_STAR_CTES + """
SELECT plant_id, qc_result, CAST(count(*) AS BIGINT) AS n_batches
FROM gold_batch GROUP BY plant_id, qc_result
"""
REPORT_CYCLE_TREND_SQL = CONFORMED_STAR_CTES + """
SELECT month_index, plant_id, avg(batch_mfg_cycle_days) AS batch_mfg_cycle_days,
       avg(batch_release_cycle_days) AS batch_release_cycle_days, CAST(count(*) AS BIGINT) AS n_batches
FROM gold_batch GROUP BY month_index, plant_id
"""
REPORT_FILL_BACKORDER_SQL = CONFORMED_STAR_CTES + """
SELECT plant_id, product_id, CAST(sum(qty_ordered) AS BIGINT) AS qty_ordered_total,
    CAST(sum(qty_shipped) AS BIGINT) AS qty_shipped_total,
    CAST(100.0 AS DOUBLE) * CAST(sum(qty_shipped) AS DOUBLE) / CAST(sum(qty_ordered) AS DOUBLE) AS order_fill_rate_pct,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE backorder) / count(*) AS backorder_rate_pct,
    CAST(count(*) AS BIGINT) AS n_order_lines
FROM gold_order_line GROUP BY plant_id, product_id
"""
REPORT_DRILL_THROUGH_SQL = CONFORMED_STAR_CTES + """
SELECT * FROM gold_order_line WHERE plant_id = '007'
"""
REPORT_BUSINESS_UNIT_SQL = CONFORMED_STAR_CTES + f"""
, unit AS (SELECT DISTINCT business_unit FROM access_grants WHERE role = 'analyst_emea')
SELECT (SELECT business_unit FROM unit) AS business_unit, l.*, b.*
FROM (SELECT {LINE_MEASURES_SQL} FROM gold_order_line
      WHERE business_unit = (SELECT business_unit FROM unit)) l,
     (SELECT {BATCH_MEASURES_SQL} FROM gold_batch) b
"""
