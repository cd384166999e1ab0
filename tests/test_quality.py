"""Data-quality checks against plain SQL, plus the accounting law."""

from __future__ import annotations

import pytest

from supply_metrics.plans import conformed, quality
from tests.conftest import assert_matches_sql

CASES = [
    (quality.dq_row_accounting, quality.DQ_ROW_ACCOUNTING_SQL),
    (quality.dq_unique_keys, quality.DQ_UNIQUE_KEYS_SQL),
    (quality.dq_orphans, quality.DQ_ORPHANS_SQL),
    (quality.dq_row_rules, quality.DQ_ROW_RULES_SQL),
    (quality.dq_flag_rules, quality.DQ_FLAG_RULES_SQL),
    (quality.dq_measure_ranges, quality.DQ_MEASURE_RANGES_SQL),
    (quality.dq_duplicate_profile, quality.DQ_DUPLICATE_PROFILE_SQL),
    (quality.dq_line_batch_mismatch, quality.DQ_LINE_BATCH_MISMATCH_SQL),
    (quality.customer_unit_changes, quality.CUSTOMER_UNIT_CHANGES_SQL),
    (quality.months_to_refresh, quality.MONTHS_TO_REFRESH_SQL),
]


@pytest.mark.parametrize("query_fn,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, raw_dir, query_fn, sql):
    assert_matches_sql(query_fn(spark, raw_dir), sql, raw_dir)


def test_accounting_adds_up(spark, odd_dir):
    rows = {r["reason"]: r["n_rows"] for r in quality.dq_row_accounting(spark, odd_dir).collect()}
    assert len(rows) == 8
    raw = spark.read.parquet(f"{odd_dir}/order_lines.parquet").count()
    assert sum(rows.values()) == raw
    assert rows["kept"] == conformed.silver_order_line(spark, odd_dir).count()
    assert rows["duplicate"] > 0


def test_gold_keys_unique_and_flags_consistent(spark, odd_dir):
    keys = {r["table_name"]: r for r in quality.dq_unique_keys(spark, odd_dir).collect()}
    assert keys["fact_order_line_gold"]["n_repeated_keys"] == 0
    assert keys["fact_batch_gold"]["n_repeated_keys"] == 0
    flags = {r["rule"]: r["n_violations"] for r in quality.dq_flag_rules(spark, odd_dir).collect()}
    for rule in ("otif_consistent", "backorder_consistent", "on_time_needs_shipment",
                 "deviation_flag_consistent"):
        assert flags[rule] == 0
