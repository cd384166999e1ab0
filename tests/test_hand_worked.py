"""A hand-worked supply chain small enough to check every number by hand.

All rows are made up for the test. Plants P1 and P2 and product X are known;
customers C1 (unit U1) and C2 (unit U2) exist; C9, B5 and P9 do not.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from supply_metrics import schemas
from supply_metrics.operators.star import Star
from supply_metrics.plans.kpis import snapshot
from supply_metrics.sources.extracts import Sources
from supply_metrics.operators import quality, security

T0 = datetime(2025, 1, 6, tzinfo=timezone.utc)
NAN = float("nan")


def at(days: float) -> datetime:
    return T0 + timedelta(days=days)


def _sources(spark, lines=None, extra_batches=(), extra_customers=()):
    plants = [("P1", "Plant one", "EMEA"), ("P2", "Plant two", "APAC"), ("007", "Seven", "EMEA")]
    products = [("X", "core", "units", 1000)]
    customers = [("C1", "EMEA", "U1", at(0)), ("C2", "APAC", "U2", at(0)), *extra_customers]
    batches = [
        ("B1", "P1", "X", 0, 10.0, 15.0, "Pass", 0, True, at(20)),
        ("B2", "P1", "X", 30, 42.0, 50.0, "Conditional Pass", 2, False, at(60)),
        ("B3", "P2", "X", 59, 67.0, 78.0, "Fail", 3, False, at(80)),
        ("B4", "P2", "X", 60, 70.0, 74.0, "Pass", 0, True, at(80)),
        ("B5", "P9", "X", 0, 10.0, 15.0, "Pass", 0, True, at(20)),
        *extra_batches,
    ]
    if lines is None:
        lines = [
            # order, customer, batch, plant, order day, promised, ordered, shipped, delivered
            ("O1", "C1", "B1", "P1", 0, 35.0, 10, 10, 35.0),
            ("O1", "C1", "B1", "P1", 0, 35.0, 10, 10, 35.0),
            ("O2", "C1", "B1", "P1", 29, 64.0, 10, 10, 64.5),
            ("O3", "C2", "B2", "P1", 30, 65.0, 10, 4, 60.0),
            ("O4", "C2", "B2", "P1", 30, 65.0, 10, 0, None),
            ("O5", "C1", "B3", "P2", 59, 94.0, 10, 10, None),
            ("O6", "C9", "B1", "P1", 0, 35.0, 10, 10, 30.0),
            ("O7", "C1", "B5", "P1", 0, 35.0, 10, 10, 30.0),
            ("O8", "C1", "B1", "P1", 0, 35.0, 10, 11, 30.0),
            ("O9", "C1", "B1", "P1", 0, 35.0, 0, 0, None),
            ("O10", "C1", "B1", "P1", 0, 35.0, 10, "no row", None),
            ("O11", "C1", "no row", "P1", 0, 35.0, 10, 10, 30.0),
            ("O12", "C1", "B1", "P9", 0, 35.0, 10, 10, 30.0),
        ]
    order_rows, ship_rows, link_rows = [], [], []
    for o, c, b, p, day, promised, ordered, shipped, delivered in lines:
        order_rows.append((o, p, "X", c, day, promised, ordered, at(day)))
        if shipped != "no row":
            ship_day = None if shipped == 0 else (delivered - 2 if delivered else day + 5.0)
            ship_rows.append((o, ship_day, delivered, shipped, at(day + 1)))
        if b != "no row":
            link_rows.append((o, b, at(day)))
    df = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = {
        "plants": df(plants, schemas.PLANTS), "products": df(products, schemas.PRODUCTS),
        "customer_accounts": df(customers, schemas.CUSTOMER_ACCOUNTS),
        "batch_records": df(batches, schemas.BATCH_RECORDS),
        "order_lines": df(order_rows, schemas.ORDER_LINES),
        "shipments": df(ship_rows, schemas.SHIPMENTS),
        "order_batch_links": df(link_rows, schemas.ORDER_BATCH_LINKS),
        "access_grants": df([("u1", "r1", "U1"), ("u2", "r2", "U2")], schemas.ACCESS_GRANTS),
    }
    return Sources(spark, "unused", tables)


def test_line_and_batch_measures(spark):
    star = Star(_sources(spark))
    row = snapshot(star.gold_order_line, star.gold_batch).first()
    assert row["n_order_lines"] == 5
    assert row["otif_pct"] == pytest.approx(20)
    assert row["on_time_delivery_pct"] == pytest.approx(40)
    assert row["in_full_delivery_pct"] == pytest.approx(60)
    assert row["backorder_rate_pct"] == pytest.approx(20)
    assert row["order_fill_rate_pct"] == pytest.approx(68)
    assert row["n_batches"] == 4
    assert row["rft_pct"] == pytest.approx(50)
    assert row["batch_mfg_cycle_days"] == pytest.approx(10)
    assert row["batch_release_cycle_days"] == pytest.approx(7)
    assert row["deviation_rate_per_100_batches"] == pytest.approx(50)


def test_every_drop_reason(spark):
    s = _sources(spark)
    star = Star(s)
    got = {r["reason"]: r["n_rows"] for r in quality.row_accounting(
        s.order_lines, s.shipments, s.order_batch_links, star.dim_customer, star.silver_batch,
        s.plants, s.products).collect()}
    assert got == {"duplicate": 1, "no_shipment": 1, "no_link": 1, "customer": 1, "batch": 1,
                   "domain": 1, "quantity": 2, "kept": 5}


def test_units_see_their_lines(spark):
    s = _sources(spark)
    lines = Star(s).gold_order_line
    assert security.lines_for_role(lines, s.access_grants, "r1").count() == 3
    assert security.lines_for_role(lines, s.access_grants, "r2").count() == 2
    with pytest.raises(security.UnknownRole):
        security.lines_for_role(lines, s.access_grants, "r3")


def test_nan_promise_negative_day_and_conflicting_resend(spark):
    lines = [
        ("N1", "C1", "B1", "P1", 0, NAN, 10, 10, 5.0),      # NaN promise: never on time
        ("N2", "C1", "B1", "P1", -3, 30.0, 10, 10, 20.0),   # day before the window: month -1
        ("N3", "C1", "B1", "007", 0, 35.0, 10, 10, 30.0),   # plant 007 is known
        ("N4", "C1", "B1", " 007", 0, 35.0, 10, 10, 30.0),  # ' 007' is not
    ]
    s = _sources(spark, lines)
    # a later re-send of N1 with a different quantity wins over the first one
    resend = spark.createDataFrame([("N1", "P1", "X", "C1", 0, NAN, 20, at(9))], schemas.ORDER_LINES)
    s = s.replace(order_lines=s.order_lines.unionByName(resend))
    rows = {r["order_id"]: r for r in Star(s).gold_order_line.collect()}
    assert set(rows) == {"N1", "N2", "N3"}
    assert rows["N1"]["qty_ordered"] == 20 and rows["N1"]["promised_date_day"] is None
    assert not rows["N1"]["on_time_delivery"] and not rows["N1"]["in_full_delivery"]
    assert rows["N2"]["month_index"] == -1 and rows["N2"]["on_time_delivery"]


def test_empty_input_gives_counts_zero_and_null_measures(spark):
    s = _sources(spark, lines=[])
    s = s.replace(batch_records=s.batch_records.limit(0))
    star = Star(s)
    row = snapshot(star.gold_order_line, star.gold_batch).first()
    assert row["n_order_lines"] == 0 and row["n_batches"] == 0
    assert all(row[m] is None for m in schemas.LINE_MEASURE_NAMES + schemas.BATCH_MEASURE_NAMES)
    from supply_metrics.plans.reports import scorecard
    total = scorecard(star.gold_order_line).collect()
    assert len(total) == 1 and total[0]["is_total"] and total[0]["n_order_lines"] == 0
