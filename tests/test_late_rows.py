"""What a merge of late rows may touch, and what must follow it."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from supply_metrics import schemas
from supply_metrics.operators.skew import fits_broadcast, pieces_for, HotKeys
from supply_metrics.operators.star import Star
from supply_metrics.plans import pipeline, reconcile, refresh
from supply_metrics.sources import storage
from supply_metrics.sources.extracts import Sources
from tests.conftest import assert_matches_sql, assert_same_rows

SINCE = datetime(2030, 1, 1, tzinfo=timezone.utc)
LATE = datetime(2030, 2, 1, tzinfo=timezone.utc)


def month_files(layer: str, table: str) -> dict[str, set[str]]:
    root = storage.table_dir(layer, table).removeprefix("file:")
    return {m: {f for f in os.listdir(f"{root}/{m}") if f.endswith(".parquet")} for m in os.listdir(root) if m.startswith("month_index")}


@pytest.fixture(scope="module")
def built(spark, small_dir):
    return pipeline.build_layers(spark, small_dir)


def merge(spark, layers, sources):
    refresh.merge_late_rows(spark, sources.extracts(), sources.plants, sources.products, layers.silver, SINCE, gold_dir=layers.gold)


def test_only_months_with_changed_rows_get_new_files(spark, small_dir, built):
    src = Sources.read(spark, small_dir)
    line = pipeline.read_silver(spark, built.silver)["fact_order_line_silver"].where("month_index = 5 and qty_ordered > 1").orderBy("order_id").first()
    # The first line comes again with one more unit; another one of month 7 comes again as it was.
    same = pipeline.read_silver(spark, built.silver)["fact_order_line_silver"].where("month_index = 7").orderBy("order_id").first()
    latest = refresh.conform.order_survivors(src.order_lines)
    again = latest.where(F.col("order_id").isin(line.order_id, same.order_id)).withColumns({
        "extracted_at": F.lit(LATE), "qty_ordered": F.when(F.col("order_id") == line.order_id, F.col("qty_ordered") + 1).otherwise(F.col("qty_ordered"))})
    src = src.replace(order_lines=src.order_lines.unionByName(again))
    before = {t: month_files(built.gold, t) for t in refresh.FACTS.values()}
    merge(spark, built, src)
    after = {t: month_files(built.gold, t) for t in refresh.FACTS.values()}
    assert after["fact_batch_gold"] == before["fact_batch_gold"]
    changed = {m for m, files in after["fact_order_line_gold"].items() if files != before["fact_order_line_gold"][m]}
    assert changed == {"month_index=5"}
    stored = pipeline.read_gold(spark, built.gold)["fact_order_line_gold"]
    assert_same_rows(stored.orderBy("order_id").toPandas(), Star(src).gold_order_line.select(*stored.columns).orderBy("order_id").toPandas())


def test_gold_follows_a_customer_to_another_unit(spark, small_dir):
    layers, src = pipeline.build_layers(spark, small_dir), Sources.read(spark, small_dir)
    customer = pipeline.read_gold(spark, layers.gold)["fact_order_line_gold"].where("business_unit = 'BU-EMEA'").first().customer_id
    moved = src.customer_accounts.where(F.col("customer_id") == customer).limit(1).withColumns(
        {"extracted_at": F.lit(LATE), "business_unit": F.lit("BU-NEW")})
    src = src.replace(customer_accounts=src.customer_accounts.unionByName(moved))
    for _ in range(2):  # merging again changes nothing
        merge(spark, layers, src)
        gold = pipeline.read_gold(spark, layers.gold)
        units = {r[0] for r in gold["fact_order_line_gold"].where(F.col("customer_id") == customer).select("business_unit").distinct().collect()}
        assert units == {"BU-NEW"}
        assert gold["dim_customer"].where(F.col("customer_id") == customer).first().business_unit == "BU-NEW"
        assert "BU-NEW" in {r[0] for r in gold["dim_business_unit"].collect()}


def test_a_month_is_refreshed_once_for_new_lines_and_new_units(spark, small_dir, monkeypatch):
    layers, src = pipeline.build_layers(spark, small_dir), Sources.read(spark, small_dir)
    line = pipeline.read_gold(spark, layers.gold)["fact_order_line_gold"].where("business_unit = 'BU-EMEA' and qty_ordered > 1").orderBy("order_id").first()
    moved = src.customer_accounts.where(F.col("customer_id") == line.customer_id).limit(1).withColumns(
        {"extracted_at": F.lit(LATE), "business_unit": F.lit("BU-NEW")})
    again = refresh.conform.order_survivors(src.order_lines).where(F.col("order_id") == line.order_id).withColumns(
        {"extracted_at": F.lit(LATE), "qty_ordered": F.col("qty_ordered") + 1})
    src = src.replace(customer_accounts=src.customer_accounts.unionByName(moved), order_lines=src.order_lines.unionByName(again))
    months, refreshing = [], refresh.refresh_months
    monkeypatch.setattr(refresh, "refresh_months", lambda *a: months.extend(a[3]) or refreshing(*a))
    merge(spark, layers, src)
    assert line.month_index in months and len(months) == len(set(months))
    stored = pipeline.read_gold(spark, layers.gold)["fact_order_line_gold"]
    assert_same_rows(stored.orderBy("order_id").toPandas(), Star(src).gold_order_line.select(*stored.columns).orderBy("order_id").toPandas())


def test_rows_without_an_order_day_can_be_merged(spark, tmp_path):
    schema = "k string, v long, month_index int"
    frame = lambda rows: spark.createDataFrame(rows, schema)
    layer = str(tmp_path)
    table = frame([]).schema
    storage.write_fact(frame([("a", 1, None), ("b", 1, 0), ("c", 1, 1)]), layer, "t")
    merge = lambda fresh: storage.merge_by_key(spark, layer, "t", table, "k", "month_index", frame(fresh).select("k"), frame(fresh))
    assert set(merge([("b", 2, None), ("d", 1, 1)]).values) == {None, 0, 1}
    assert set(merge([("a", 5, 0)]).values) == {None, 0}
    rows = storage.read_stored(spark, layer, "t", table).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("a", 5, 0), ("b", 2, None), ("c", 1, 1), ("d", 1, 1)], key=str)
    assert storage.partition_values(spark, layer, "t") == [0, 1]


def test_reports_on_builds(spark, small_dir):
    assert_matches_sql(pipeline.build_report(spark, small_dir), pipeline.BUILD_REPORT_SQL, small_dir)
    dims = {r.table_name: r for r in refresh.gold_star_refresh(spark, small_dir).collect()}
    assert set(dims) == set(schemas.DIMENSIONS)
    assert dims["dim_customer"].n_after == Star.read(spark, small_dir).dim_customer.count()
    assert all(r.n_before - r.n_removed + r.n_added == r.n_after for r in dims.values())


def test_date_dimension_can_span_the_facts(spark, odd_dir, tmp_path):
    src = Sources.read(spark, odd_dir)
    silver = str(tmp_path)
    pipeline.build_silver_from(spark, src.extracts(), silver, src.plants, src.products, months=None)
    s = pipeline.read_silver(spark, silver)
    covered = {r[0] for r in s["dim_date"].select("month_index").distinct().collect()}
    months = {r[0] for n in schemas.SILVER_FACTS for r in s[n].select("month_index").distinct().collect()}
    assert months <= covered == set(range(min(months), max(months) + 1))


def test_hot_keys_are_not_counted_for_a_broadcast(spark, small_dir):
    def counted():
        raise AssertionError("counted")

    customers = Sources.read(spark, small_dir).customer_accounts
    assert fits_broadcast(customers) and pieces_for(HotKeys(counted), customers) == {}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert pieces_for(HotKeys(lambda: {"a": 3}), customers) == {"a": 3}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_recomputation_splits_hot_keys_over_tasks(spark, odd_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = reconcile.recompute(spark, Sources.read(spark, odd_dir), {"C00000017": 5, "it's {odd}": 3}, {"B000000001": 4})
        assert_matches_sql(got, reconcile.RECOMPUTE_FROM_RAW_SQL, odd_dir)
        plan = got._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
        assert sum("pmod(hash(order_id" in line and "piece" in line for line in joins) >= 2
    finally:
        for k in settings:
            spark.conf.unset(k)
