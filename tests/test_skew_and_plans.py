"""Hot-key salting and the physical plans the jobs rely on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supply_metrics import schemas
from supply_metrics.functions.measures import ORDER_LINE, measures_by
from supply_metrics.operators import skew, survivor
from supply_metrics.operators.star import Star
from supply_metrics.plans import kpis, pipeline
from supply_metrics.sources import storage
from tests.conftest import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_equals_plain_join(spark, how):
    # Small rows built for the test: one hot key, a NULL key, a key missing from the dimension.
    fact = spark.createDataFrame(
        [(f"o{i}", "hot" if i % 3 else f"k{i % 7}") for i in range(300)]
        + [("o-null", None), ("o-miss", "missing")], "order_id string, customer_id string")
    dim = spark.createDataFrame([("hot", "U1"), ("k0", "U2"), ("k1", None), ("k3", "U3")],
                                "customer_id string, business_unit string")
    plain = fact.join(dim, "customer_id", how)
    salted = skew.salted_join(fact, dim, "customer_id", how, ["hot"], "order_id", salts=8)
    key = lambda r: tuple("" if v is None else v for v in r)
    assert sorted(salted.collect(), key=key) == sorted(plain.select(*salted.columns).collect(), key=key)


def test_hot_rows_spread_over_tasks_without_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        fact = spark.range(20000).select(F.col("id").cast("string").alias("order_id"),
                                         F.lit("hot").alias("customer_id"))
        dim = spark.createDataFrame([("hot", "U1")], "customer_id string, business_unit string")
        joined = skew.salted_join(fact, dim, "customer_id", "inner", ["hot"], "order_id", salts=8)
        per_task = joined.groupBy(F.spark_partition_id()).count().collect()
        assert len(per_task) > 1 and max(r["count"] for r in per_task) < 20000
        assert "SortMergeJoin" in _plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_hot_keys_are_bounded_and_found(spark, odd_dir):
    lines = Star.read(spark, odd_dir).sources.order_lines.select("customer_id")
    hot = skew.hot_keys(lines, "customer_id", share=0.05, min_rows=100)
    assert "C00000017" in hot and len(hot) <= 20
    assert hot["C00000017"] >= 2
    assert skew.hot_keys(lines, "customer_id") == {}  # nothing is hot at this size


def test_salts_scale_with_key_size(spark):
    assert skew.salts_for(2_500_000) == 3
    assert skew.salts_for(10) == 2
    assert skew.salts_for(10**13) == 10**7
    # Mixed piece counts per key give the same rows as a plain join.
    fact = spark.range(3000).select(F.col("id").cast("string").alias("order_id"),
                                    F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b")
                                    .otherwise("c").alias("customer_id"))
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "customer_id string, v int")
    for how in ("inner", "left", "left_semi"):
        plain = sorted(fact.join(dim, "customer_id", how).select("order_id").collect())
        salted = skew.salted_join(fact, dim, "customer_id", how, {"a": 7, "b": 3}, "order_id")
        assert sorted(salted.select("order_id").collect()) == plain


def test_star_with_salted_hot_keys_is_unchanged(spark, odd_dir):
    plain = Star.read(spark, odd_dir)
    salted = Star.read(spark, odd_dir)
    salted.__dict__["hot_customers"] = skew.hot_keys(
        salted.sources.order_lines.select("customer_id"), "customer_id", share=0.01, min_rows=10)
    salted.__dict__["hot_batches"] = skew.hot_keys(
        salted.sources.order_batch_links.select("batch_id"), "batch_id", share=0.001, min_rows=10)
    assert salted.hot_customers and salted.hot_batches
    a = salted.gold_order_line.orderBy("order_id").toPandas()
    b = plain.gold_order_line.orderBy("order_id").toPandas()
    assert_same_rows(a, b)


def test_dedupe_limits_each_key_before_the_shuffle(spark, small_dir):
    df = survivor.survivors(Star.read(spark, small_dir).sources.order_lines, "order_id")
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_evaluation_in_query_plans(spark, small_dir):
    from supply_metrics.plans import quality, reports, rules
    for q in (kpis.kpi_all, kpis.kpi_lines_by_region_family, reports.report_plant,
              reports.report_scorecard, rules.rule_lane_transit, quality.dq_row_accounting,
              quality.dq_orphans):
        df = q(spark, small_dir)
        df.collect()
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, q.__name__


def test_month_refresh_prunes_partitions_and_columns(spark, small_dir):
    layers = pipeline.build_layers(spark, small_dir)
    silver = pipeline.read_silver(spark, layers.silver)["fact_order_line_silver"]
    one_month = silver.where(F.col("month_index").isin([23])).select("order_id", "qty_shipped")
    text = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_index" in text and "month_index#" in text
    assert "ReadSchema: struct<order_id:string,qty_shipped:bigint>" in text
    gold = storage.read_stored(spark, layers.gold, "fact_order_line_gold", schemas.FACT_ORDER_LINE_GOLD)
    text = measures_by(gold, ORDER_LINE, ["plant_id"])._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_no_broadcast_beyond_the_byte_threshold(spark, odd_dir):
    assert "BroadcastHashJoin" in _plan(Star.read(spark, odd_dir).gold_order_line)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(Star.read(spark, odd_dir).gold_order_line)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
