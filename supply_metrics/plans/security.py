"""Row-level security queries and their audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supply_metrics.functions.measures import ORDER_LINE, measures_by
from supply_metrics.operators import security
from supply_metrics.operators.star import Star
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES, LINE_MEASURES_SQL


def rls_role(spark: SparkSession, raw_dir: str, role: str = "analyst_apac") -> DataFrame:
    """The gold order lines the APAC analyst role may see, before any measure."""
    star = Star.read(spark, raw_dir)
    return security.lines_for_role(star.gold_order_line, star.sources.access_grants, role)


def rls_user(spark: SparkSession, raw_dir: str, user: str = "u1037@corp.example") -> DataFrame:
    """Line measures per business unit over the lines a signed-in user's grants allow."""
    star = Star.read(spark, raw_dir)
    visible = security.lines_for_user(star.gold_order_line, star.sources.access_grants, user)
    return measures_by(visible, ORDER_LINE, ["business_unit"])


def dq_rls_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Security audit: per role, lines visible and foreign; totals and unreachable lines."""
    star = Star.read(spark, raw_dir)
    return security.coverage(star.gold_order_line, star.sources.access_grants)


RLS_ROLE_SQL = CONFORMED_STAR_CTES + """
SELECT * FROM gold_order_line
WHERE business_unit = (SELECT DISTINCT business_unit FROM access_grants WHERE role = 'analyst_apac')
"""
RLS_USER_SQL = CONFORMED_STAR_CTES + f"""
SELECT business_unit, {LINE_MEASURES_SQL} FROM gold_order_line
WHERE business_unit IN (SELECT business_unit FROM access_grants
                        WHERE user_name = 'u1037@corp.example' AND business_unit IS NOT NULL)
GROUP BY business_unit
"""
DQ_RLS_COVERAGE_SQL = CONFORMED_STAR_CTES + """
, roles AS (
    SELECT role, min(business_unit) AS business_unit FROM access_grants GROUP BY role
    HAVING count(*) FILTER (WHERE business_unit IS NULL) = 0 AND count(DISTINCT business_unit) = 1
)
SELECT r.role, r.business_unit,
    CAST((SELECT count(*) FROM gold_order_line g WHERE g.business_unit = r.business_unit) AS BIGINT) AS n_visible_lines,
    CAST(0 AS BIGINT) AS n_foreign_lines,
    CAST((SELECT count(*) FROM gold_order_line) AS BIGINT) AS n_total_lines,
    CAST((SELECT count(*) FROM gold_order_line g WHERE g.business_unit IS NULL
          OR g.business_unit NOT IN (SELECT business_unit FROM roles)) AS BIGINT) AS n_unreachable_lines
FROM roles r
"""
