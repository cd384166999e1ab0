"""Business-rule queries: derived values against recorded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supply_metrics.operators import rules
from supply_metrics.operators.star import Star
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES


def rule_qc_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected QC result and right-first-time per conformed batch, and agreement."""
    return rules.qc_outcome(Star.read(spark, raw_dir).silver_batch)


def rule_business_unit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Business unit derived from each customer's region, flagging disagreements."""
    return rules.business_unit_check(Star.read(spark, raw_dir).dim_customer)


def rule_promise_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lead-time promise per conformed line and its departure from the recorded promise."""
    star = Star.read(spark, raw_dir)
    return rules.promise_check(star.gold_order_line, star.sources.products,
                               star.sources.family_lead_times)


def rule_lane_transit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected delivery day of shipped lines from lane transit times, against actual."""
    star = Star.read(spark, raw_dir)
    return rules.lane_check(star.gold_order_line, star.sources.plants, star.dim_customer,
                            star.sources.lanes, star.hot_customers)


RULE_QC_OUTCOME_SQL = CONFORMED_STAR_CTES + """
SELECT batch_id, deviation_count, qc_result, expected_qc_result, right_first_time,
       expected_right_first_time,
       (qc_result IS NOT DISTINCT FROM expected_qc_result)
         AND (right_first_time IS NOT DISTINCT FROM expected_right_first_time) AS qc_consistent
FROM (SELECT *,
        CASE WHEN deviation_count = 0 THEN 'Pass'
             WHEN deviation_count IN (1, 2) THEN 'Conditional Pass'
             WHEN deviation_count >= 3 THEN 'Fail' END AS expected_qc_result,
        CASE WHEN deviation_count = 0 THEN true
             WHEN deviation_count >= 1 THEN false END AS expected_right_first_time
      FROM silver_batch)
"""
RULE_BUSINESS_UNIT_SQL = CONFORMED_STAR_CTES + """
SELECT customer_id, region, business_unit, derived_business_unit,
       coalesce(business_unit = derived_business_unit, false) AS agrees
FROM (SELECT *,
        CASE lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g'))
             WHEN 'emea' THEN 'BU-EMEA' WHEN 'apac' THEN 'BU-APAC'
             WHEN 'americas' THEN 'BU-AMER' END AS derived_business_unit
      FROM dim_customer)
"""
RULE_PROMISE_DATE_SQL = CONFORMED_STAR_CTES + """
SELECT f.order_id, p.family, t.lead_days, f.order_date_day, f.promised_date_day,
       CAST(f.order_date_day + t.lead_days AS DOUBLE) AS expected_promised_day,
       f.promised_date_day - (f.order_date_day + t.lead_days) AS promise_gap,
       coalesce(f.promised_date_day - (f.order_date_day + t.lead_days) = 0, false) AS matches_lead_time
FROM gold_order_line f
LEFT JOIN products p ON p.product_id = f.product_id
LEFT JOIN family_lead_times t ON t.family = p.family
"""
RULE_LANE_TRANSIT_SQL = CONFORMED_STAR_CTES + """
, lane_regions AS (
    SELECT lower(regexp_replace(customer_region, '^\\s+|\\s+$', '', 'g')) AS region_key,
           min(customer_region) AS customer_region
    FROM lanes GROUP BY 1
)
SELECT f.order_id, pl.region AS plant_region, lr.customer_region, ln.transit_days,
       f.ship_date_day, f.ship_date_day + ln.transit_days AS expected_delivery_day,
       f.delivery_date_day, f.delivery_date_day - (f.ship_date_day + ln.transit_days) AS delivery_gap
FROM gold_order_line f
LEFT JOIN plants pl ON pl.plant_id = f.plant_id
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN lane_regions lr ON lr.region_key = lower(regexp_replace(c.region, '^\\s+|\\s+$', '', 'g'))
LEFT JOIN lanes ln ON ln.plant_region = pl.region AND ln.customer_region = lr.customer_region
WHERE f.shipped
"""
