"""Conformed tables and KPI queries against their plain-SQL statements."""

from __future__ import annotations

import pytest

from supply_metrics.plans import conformed, kpis
from tests.conftest import assert_matches_sql

CASES = [
    (conformed.dim_customer, conformed.DIM_CUSTOMER_SQL),
    (conformed.silver_batch, conformed.SILVER_BATCH_SQL),
    (conformed.silver_order_line, conformed.SILVER_ORDER_LINE_SQL),
    (conformed.gold_order_line, conformed.GOLD_ORDER_LINE_SQL),
    (conformed.gold_batch, conformed.GOLD_BATCH_SQL),
    (kpis.kpi_order_line, kpis.KPI_ORDER_LINE_SQL),
    (kpis.kpi_batch, kpis.KPI_BATCH_SQL),
    (kpis.kpi_all, kpis.KPI_ALL_SQL),
    (kpis.kpi_lines_by_plant, kpis.KPI_LINES_BY_PLANT_SQL),
    (kpis.kpi_lines_by_business_unit, kpis.KPI_LINES_BY_BUSINESS_UNIT_SQL),
    (kpis.kpi_lines_by_month, kpis.KPI_LINES_BY_MONTH_SQL),
    (kpis.kpi_batch_by_plant, kpis.KPI_BATCH_BY_PLANT_SQL),
    (kpis.kpi_batch_by_family_month, kpis.KPI_BATCH_BY_FAMILY_MONTH_SQL),
    (kpis.kpi_lines_by_region_family, kpis.KPI_LINES_BY_REGION_FAMILY_SQL),
    (kpis.top_customers_by_lines, kpis.TOP_CUSTOMERS_BY_LINES_SQL),
    (kpis.latest_month, kpis.LATEST_MONTH_SQL),
    (kpis.kpi_lines_by_plant_month, kpis.KPI_LINES_BY_PLANT_MONTH_SQL),
    (kpis.kpi_batch_by_plant_month, kpis.KPI_BATCH_BY_PLANT_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, raw_dir, query, sql):
    assert_matches_sql(query(spark, raw_dir), sql, raw_dir)


def test_counts_add_up(spark, odd_dir):
    total = kpis.kpi_order_line(spark, odd_dir).first()["n_order_lines"]
    for q in (kpis.kpi_lines_by_plant, kpis.kpi_lines_by_business_unit, kpis.kpi_lines_by_month):
        assert sum(r["n_order_lines"] for r in q(spark, odd_dir).collect()) == total
    batches = kpis.kpi_batch(spark, odd_dir).first()["n_batches"]
    assert sum(r["n_batches"] for r in kpis.kpi_batch_by_plant(spark, odd_dir).collect()) == batches


def test_approx_quantiles_close_to_exact(spark, odd_dir):
    import math
    gold = conformed.gold_batch(spark, odd_dir).toPandas()
    approx = {r["plant_id"]: r for r in kpis.approx_cycle_time_quantiles(spark, odd_dir).collect()}
    for plant, g in gold.groupby("plant_id"):
        row = approx[plant]
        assert row["n_batches"] == len(g)
        for col, prefix in (("batch_mfg_cycle_days", "mfg"), ("batch_release_cycle_days", "release")):
            vals = sorted(v for v in g[col] if v == v and v is not None)
            for q, suffix in ((0.5, "p50"), (0.9, "p90")):
                got = row[f"{prefix}_{suffix}"]
                if not vals:
                    assert got is None
                    continue
                exact = vals[max(math.ceil(q * len(vals)), 1) - 1]
                assert abs(got - exact) <= 0.05 * abs(exact) + 1e-12, (plant, col, q, got, exact)


def test_approx_distinct_customers_close_to_exact(spark, odd_dir):
    gold = conformed.gold_order_line(spark, odd_dir).toPandas()
    exact = gold.groupby("month_index")["customer_id"].nunique().to_dict()
    counts = gold.groupby("month_index").size().to_dict()
    got = kpis.approx_distinct_customers_by_month(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["month_index"]]
        assert abs(r["n_customers_estimate"] - e) <= 0.05 * e
        assert r["n_order_lines"] == counts[r["month_index"]]
