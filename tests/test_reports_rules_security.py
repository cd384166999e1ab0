"""Report pages, business rules and row-level security against plain SQL."""

from __future__ import annotations

import pytest

from supply_metrics.functions.measures import LINE_MEASURES
from supply_metrics.operators.security import UnknownRole
from supply_metrics.operators.star import Star, UnreachableAttribute
from supply_metrics.plans import kpis, query, reports, rules, security
from tests.conftest import assert_matches_sql

CASES = [
    (reports.report_scorecard, reports.REPORT_SCORECARD_SQL),
    (reports.report_plant, reports.REPORT_PLANT_SQL),
    (reports.report_quality, reports.REPORT_QUALITY_SQL),
    (reports.report_qc_breakdown, reports.REPORT_QC_BREAKDOWN_SQL),
    (reports.report_cycle_trend, reports.REPORT_CYCLE_TREND_SQL),
    (reports.report_fill_backorder, reports.REPORT_FILL_BACKORDER_SQL),
    (reports.report_drill_through, reports.REPORT_DRILL_THROUGH_SQL),
    (reports.report_business_unit, reports.REPORT_BUSINESS_UNIT_SQL),
    (rules.rule_qc_outcome, rules.RULE_QC_OUTCOME_SQL),
    (rules.rule_business_unit, rules.RULE_BUSINESS_UNIT_SQL),
    (rules.rule_promise_date, rules.RULE_PROMISE_DATE_SQL),
    (rules.rule_lane_transit, rules.RULE_LANE_TRANSIT_SQL),
    (security.rls_role, security.RLS_ROLE_SQL),
    (security.rls_user, security.RLS_USER_SQL),
    (security.dq_rls_coverage, security.DQ_RLS_COVERAGE_SQL),
]


@pytest.mark.parametrize("query_fn,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, raw_dir, query_fn, sql):
    assert_matches_sql(query_fn(spark, raw_dir), sql, raw_dir)


def test_unknown_and_ambiguous_roles_fail(spark, odd_dir):
    star = Star.read(spark, odd_dir)
    with pytest.raises(UnknownRole):
        reports.business_unit_page(star, "no_such_role")
    # The legacy role's grant carries a NULL unit.
    with pytest.raises(UnknownRole):
        security.rls_role(spark, odd_dir, role="analyst_legacy")


def test_user_without_grant_sees_nothing(spark, odd_dir):
    # The user names below are made up for the test.
    assert security.rls_user(spark, odd_dir, user="nobody@example.invalid").count() == 0
    # User names are case-sensitive.
    assert security.rls_user(spark, odd_dir, user="U1037@CORP.EXAMPLE").count() == 0


def test_coverage_law(spark, odd_dir):
    rows = security.dq_rls_coverage(spark, odd_dir).collect()
    assert all(r["n_foreign_lines"] == 0 for r in rows)
    per_unit = {r["business_unit"]: r["n_visible_lines"] for r in rows}
    assert sum(per_unit.values()) + rows[0]["n_unreachable_lines"] == rows[0]["n_total_lines"]


def test_general_query_equals_fixed_queries(spark, small_dir):
    star = Star.read(spark, small_dir)
    by_plant = query.measure_query(star, LINE_MEASURES,
                                   by=["plant_id"]).toPandas().sort_values("plant_id")
    fixed = kpis.kpi_lines_by_plant(spark, small_dir).toPandas().sort_values("plant_id")
    assert by_plant.reset_index(drop=True).equals(fixed.reset_index(drop=True))
    with pytest.raises(UnreachableAttribute):
        query.measure_query(star, ["rft_pct"], by=["business_unit"])


def test_general_query_filters_and_both_facts(spark, small_dir):
    star = Star.read(spark, small_dir)
    out = query.measure_query(star, by=["plant_id"], filters={"family": "oral_solid"}).toPandas()
    assert set(out.columns) >= {"plant_id", "otif_pct", "rft_pct", "n_order_lines", "n_batches"}
    lines = star.gold_order_line.toPandas()
    products = star.sources.products.toPandas()
    oral = set(products[products.family == "oral_solid"].product_id)
    expect = lines[lines.product_id.isin(oral)].groupby("plant_id").size().to_dict()
    got = {r.plant_id: r.n_order_lines for r in out.itertuples() if r.n_order_lines}
    assert got == expect


def test_drill_through_filters(spark, small_dir):
    star = Star.read(spark, small_dir)
    lines = star.gold_order_line.toPandas()
    products = star.sources.products.toPandas()
    family_of = dict(zip(products.product_id, products.family))
    got = reports.drill_through(star, "007", family="oral_solid", month=23).toPandas()
    want = lines[(lines.plant_id == "007") & (lines.month_index == 23)
                 & (lines.product_id.map(family_of) == "oral_solid")]
    assert sorted(got.order_id) == sorted(want.order_id) and len(got) > 0
    assert list(got.columns) == list(lines.columns)


def test_audit_reports_what_a_faulty_filter_lets_through(spark):
    from pyspark.sql import functions as F
    from supply_metrics.operators.security import coverage, lines_for_user
    lines = spark.createDataFrame([(f"unit{i}",) for i in range(1001)], "business_unit string")
    grants = spark.createDataFrame([("u", "r", f"unit{i}") for i in range(1)], "user_name string, role string, business_unit string")
    assert coverage(lines, grants).first()["n_foreign_lines"] == 0
    assert coverage(lines, grants, rule=lambda unit, granted: F.lit(True)).first()["n_foreign_lines"] == 1000
    many = lines.selectExpr("'u' user_name", "'r' role", "business_unit")
    assert lines_for_user(lines, many, "u").count() == 1001
