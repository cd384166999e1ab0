"""The survivor rule against a brute-force implementation on generated rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supply_metrics import schemas
from supply_metrics.operators import conform
from supply_metrics.operators.star import Star
from supply_metrics.plans import query
from supply_metrics.sources.extracts import Sources

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)

row = st.tuples(
    st.sampled_from(["S1", "S2", "S3"]),                                  # few keys: many ties
    st.one_of(st.none(), st.sampled_from([1.0, 2.5, float("nan")])),      # ship day
    st.one_of(st.none(), st.sampled_from([3.0, 4.25, float("nan")])),     # delivery day
    st.one_of(st.none(), st.integers(min_value=-1, max_value=3)),         # quantity
    st.integers(min_value=0, max_value=2),                                # extraction hour
)


def brute_force(rows):
    """Latest extraction wins; ties go to the greatest remaining columns, NULL (and NaN) lowest."""
    def clean(v):
        return None if isinstance(v, float) and math.isnan(v) else v

    def sort_key(r):
        return (r[4], *[(0, 0) if clean(v) is None else (1, clean(v)) for v in r[1:4]])

    best = {}
    for r in rows:
        if r[0] not in best or sort_key(r) > sort_key(best[r[0]]):
            best[r[0]] = r
    return {k: tuple(clean(v) for v in r[1:4]) + (r[4],) for k, r in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=12))
def test_shipment_survivors_match_brute_force(spark, rows):
    data = [(k, s, d, q, T0 + timedelta(hours=h)) for k, s, d, q, h in rows]
    df = spark.createDataFrame(data, schemas.SHIPMENTS)
    got = {r["order_id"]: (r["ship_date_day"], r["delivery_date_day"], r["qty_shipped"],
                           int((r["extracted_at"].replace(tzinfo=timezone.utc) - T0).total_seconds() // 3600))
           for r in conform.shipment_survivors(df).collect()}
    assert got == brute_force(rows)


def test_role_secured_query_sees_only_its_unit(spark, small_dir):
    star = Star.read(spark, small_dir)
    out = query.measure_query(star, ["otif_pct"], by=["business_unit"], role="analyst_emea").collect()
    assert [r["business_unit"] for r in out] == ["BU-EMEA"]
    lines = star.gold_order_line
    assert out[0]["n_order_lines"] == lines.where("business_unit = 'BU-EMEA'").count()
    assert isinstance(Sources.read(spark, small_dir).plants.count(), int)


def test_user_secured_query_and_null_filter(spark, small_dir):
    star = Star.read(spark, small_dir)
    # u1037 holds two roles (AMER and EMEA) in the grants table
    by_unit = query.measure_query(star, ["otif_pct"], by=["business_unit"],
                                  user="u1037@corp.example").collect()
    assert sorted(r["business_unit"] for r in by_unit) == ["BU-AMER", "BU-EMEA"]
    no_unit = query.measure_query(star, ["otif_pct"], filters={"business_unit": None}).first()
    expected = star.gold_order_line.where("business_unit IS NULL").count()
    assert no_unit["n_order_lines"] == expected
