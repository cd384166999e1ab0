"""Service reviews, customer history, recalls and plant trends.

Besides the comparison with plain SQL, hand-worked rows (made up for the
tests) pin the cases that are easy to get wrong.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from supply_metrics.plans import conformed, history, kpis, reports, service
from tests.conftest import assert_matches_sql

CASES = [
    (service.customer_service_level, service.CUSTOMER_SERVICE_LEVEL_SQL),
    (service.order_backlog_by_month, service.ORDER_BACKLOG_BY_MONTH_SQL),
    (service.lead_time_review, service.LEAD_TIME_REVIEW_SQL),
    (service.kpi_change_drivers, service.KPI_CHANGE_DRIVERS_SQL),
    (history.dim_customer_history, history.DIM_CUSTOMER_HISTORY_SQL),
    (history.recall_trace, history.RECALL_TRACE_SQL),
    (history.dim_date_coverage, history.DIM_DATE_COVERAGE_SQL),
    (reports.report_plant_trend, reports.REPORT_PLANT_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, raw_dir, query, sql):
    assert_matches_sql(query(spark, raw_dir), sql, raw_dir)


def test_customer_lines_add_up_to_the_months(spark, odd_dir):
    by_customer = service.customer_service_level(spark, odd_dir).groupBy("month_index").sum("n_order_lines")
    by_month = kpis.kpi_lines_by_month(spark, odd_dir).select("month_index", "n_order_lines")
    assert sorted(map(tuple, by_customer.collect())) == sorted(map(tuple, by_month.collect()))


def test_current_periods_are_the_customer_dimension(spark, odd_dir):
    current = history.dim_customer_history(spark, odd_dir).where("is_current").select(
        "customer_id", "region", "business_unit")
    dimension = conformed.dim_customer(spark, odd_dir)
    assert sorted(map(repr, current.collect())) == sorted(map(repr, dimension.collect()))


def test_a_state_that_returns_begins_a_new_period(spark):
    def at(month):
        return datetime(2026, month, 1)
    rows = [("c", "EMEA", "A", at(1)), ("c", "EMEA", "A", at(1)), ("c", "EMEA", "A", at(2)),
            ("c", "EMEA", None, at(3)), ("c", "EMEA", None, at(4)), ("c", "EMEA", "A", at(5))]
    accounts = spark.createDataFrame(
        rows, "customer_id string, region string, business_unit string, extracted_at timestamp")
    got = history.customer_history(accounts).orderBy("valid_from").collect()
    assert [(r.business_unit, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        ("A", at(1), at(3), False), (None, at(3), at(5), False), ("A", at(5), None, True)]


def test_backlog_of_late_partial_and_missing_deliveries(spark):
    lines = spark.createDataFrame([
        # ordered in month 0, delivered in full in month 2, promised for month 1
        ("p", 0, 10, 10, 65.0, 40.0),
        # half delivered within its month; the rest stays open; no promise
        ("p", 0, 4, 2, 10.0, None),
        # never delivered, ordered and due in month 2
        ("q", 2, 5, 0, None, 89.75),
        # month 3 has an order, delivered on the spot
        ("q", 3, 1, 1, 90.0, 90.0),
    ], "plant_id string, month_index int, qty_ordered long, qty_shipped long, "
       "delivery_date_day double, promised_date_day double")
    got = {(r.plant_id, r.month_index): tuple(r)[2:] for r in service.order_backlog(lines).collect()}
    assert got == {
        ("p", 0): (2, 12, 0, 0), ("p", 2): (1, 2, 0, 0), ("p", 3): (1, 2, 0, 0),
        ("q", 2): (1, 5, 1, 5), ("q", 3): (1, 5, 1, 5)}


def test_lead_time_that_most_lines_keep(spark):
    lines = spark.createDataFrame(
        [("o", "x", True, 0, d) for d in (-3.0, 1.25, 4.0)] + [("o", "x", False, 0, None)],
        "order_id string, product_id string, shipped boolean, order_date_day int, delivery_date_day double")
    products = spark.createDataFrame([("x", "gears")], "product_id string, family string")
    leads = spark.createDataFrame([("gears", 1)], "family string, lead_days int")

    def needed(percent):
        return service.lead_times(lines, products, leads, percent).first()
    assert (needed(50).n_delivered, needed(50).within_lead_pct) == (3, 25.0)
    assert [needed(p).needed_lead_days for p in (25, 50, 75, 80)] == [0, 2, 4, None]


def test_change_drivers_add_up_to_the_change(spark, small_dir):
    effects = service.kpi_change_drivers(spark, small_dir).groupBy("month_index").agg({"performance_effect": "sum", "mix_effect": "sum"}).collect()
    otif = {r.month_index: r.otif_pct for r in kpis.kpi_lines_by_month(spark, small_dir).collect()}
    assert {r[0] for r in effects} == {m for m in otif if m - 1 in otif}
    assert all(r[1] + r[2] == pytest.approx(otif[r[0]] - otif[r[0] - 1]) for r in effects)
