"""Restated figures, causes and risk of lateness, allocation of leftover units, rejected rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from supply_metrics.operators.star import Star
from supply_metrics.plans import conformed, kpis, lateness, rejects
from tests.conftest import data_dir


def test_causes_explain_all_that_otif_lacks(spark, small_dir):
    missed = {tuple(r)[:2]: r[2] for r in lateness.otif_miss_causes(spark, small_dir).groupBy(
        "plant_id", "month_index").sum("miss_pct").collect()}
    for r in kpis.kpi_lines_by_plant_month(spark, small_dir).collect():
        assert missed.get((r.plant_id, r.month_index), 0) == pytest.approx(100 - r.otif_pct)


def test_risk_beats_the_share_of_late_lines(spark):
    base = data_dir("sf0.01")
    day = 600
    rows = lateness.late_order_risk(spark, base, day).toPandas()
    lines = conformed.gold_order_line(spark, base).where(F.col("promised_date_day") < day)
    usual = lines.agg(F.avg((~F.col("on_time_delivery")).cast("int"))).first()[0]
    assert len(rows) >= 500 and rows.late_risk.between(0, 1).all()
    assert ((rows.late_risk - rows.late) ** 2).mean() <= 0.95 * ((usual - rows.late) ** 2).mean()


def test_risk_uses_nothing_from_later_days(spark, small_dir):
    day = 600
    star = Star.read(spark, small_dir)
    s = star.sources

    def later(column):
        """Another day, made up for the test, where the recorded one lay ahead."""
        return F.when(F.col(column) >= day, F.col(column) + 7).otherwise(F.col(column))

    other = Star(s.replace(
        shipments=s.shipments.withColumns({"delivery_date_day": later("delivery_date_day"), "ship_date_day": later("ship_date_day")}),
        batch_records=s.batch_records.withColumns({"batch_release_day": later("batch_release_day"), "batch_mfg_end_day": later("batch_mfg_end_day")})))

    def risks(star):
        lines = lateness.with_milestones(star, star.gold_order_line)
        return {r.order_id: r.late_risk for r in lateness.late_risk(lines, day).collect()}
    assert risks(other) == risks(star) != {}


def test_risk_without_history(spark, small_dir):
    star = Star.read(spark, small_dir)
    lines = lateness.with_milestones(star, star.gold_order_line)
    rows = lateness.late_risk(lines, 20).collect()
    assert rows and {r.late_risk for r in rows} == {0.5}


def test_rejected_rows_are_found_without_gathering_a_plants_lines(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    plan = rejects.rejected(Star.read(session, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan
    assert "hashpartitioning(plant_id" not in plan and "hashpartitioning(product_id" not in plan


def test_meant_ids_are_unique_matches(spark):
    used = spark.createDataFrame([("A1",), (" a1",), ("b2",), ("B2 ",), ("c",), (None,), ("a1 ",)], "k string")
    master = spark.createDataFrame([("A1",), ("B2",), ("b2",)], "k string")
    assert {tuple(r) for r in rejects.meant_ids(used, master, "k").collect()} == {
        ("A1", "A1"), (" a1", "A1"), ("a1 ", "A1"), ("b2", "b2")}
