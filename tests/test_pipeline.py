"""Stored layers, refresh, merge of late rows, exports and reconciliation."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from supply_metrics import schemas
from supply_metrics.operators.star import Star
from supply_metrics.plans import exports as export_plans
from supply_metrics.plans import kpis, pipeline, reconcile, refresh
from supply_metrics.session import fresh_dir
from supply_metrics.sources import storage
from supply_metrics.sources.extracts import Sources, read_table
from supply_metrics.streaming import landing
from tests.conftest import assert_matches_sql, assert_same_rows

CASES = [
    (pipeline.bronze_ingest, pipeline.BRONZE_INGEST_SQL),
    (pipeline.silver_build, pipeline.SILVER_BUILD_SQL),
    (pipeline.gold_build, pipeline.GOLD_BUILD_SQL),
    (pipeline.end_to_end_refresh, pipeline.END_TO_END_REFRESH_SQL),
    (refresh.gold_full_rebuild, refresh.GOLD_FULL_REBUILD_SQL),
    (refresh.gold_month_refresh, refresh.GOLD_MONTH_REFRESH_SQL),
    (refresh.dq_partition_diff, refresh.DQ_PARTITION_DIFF_SQL),
    (export_plans.fact_sample, export_plans.FACT_SAMPLE_SQL),
    (export_plans.export_breakdowns_csv, export_plans.EXPORT_BREAKDOWNS_CSV_SQL),
    (export_plans.export_measures_json, export_plans.EXPORT_MEASURES_JSON_SQL),
    (reconcile.recompute_from_raw, reconcile.RECOMPUTE_FROM_RAW_SQL),
    (reconcile.reconcile_measures, reconcile.RECONCILE_MEASURES_SQL),
]


@pytest.mark.parametrize("query_fn,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, odd_dir, query_fn, sql):
    assert_matches_sql(query_fn(spark, odd_dir), sql, odd_dir)


def _rows(df, key):
    return df.orderBy(key).toPandas()


def test_stored_layers_equal_in_memory_star(spark, odd_dir):
    layers = pipeline.build_layers(spark, odd_dir)
    star = Star.read(spark, odd_dir)
    g = pipeline.read_gold(spark, layers.gold)
    assert_same_rows(_rows(g["fact_order_line_gold"], "order_id"), _rows(star.gold_order_line, "order_id"))
    assert_same_rows(_rows(g["fact_batch_gold"], "batch_id"), _rows(star.gold_batch, "batch_id"))
    assert_same_rows(_rows(g["dim_customer"], "customer_id"), _rows(star.dim_customer, "customer_id"))
    # plant ids keep their exact text through the partition folders of bronze
    bronze = pipeline.read_bronze(spark, layers.bronze)
    raw_plants = {r[0] for r in star.sources.order_lines.select("plant_id").distinct().collect()}
    landed = {r[0] for r in bronze["order_lines"].select("plant_id").distinct().collect()}
    assert landed == raw_plants and "007" in landed


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_month_refresh_matches_full_rebuild_and_leaves_other_months(spark, odd_dir):
    layers = pipeline.build_layers(spark, odd_dir)
    silver = pipeline.read_silver(spark, layers.silver)
    lines = silver["fact_order_line_silver"]
    latest = refresh.latest_silver_month(spark, layers.silver)
    changed, emptied = latest - 1, latest - 2
    # Change one month (halve shipped quantities) and empty another, in silver only.
    edited = (lines.where(~F.col("month_index").isin(changed, emptied))
              .unionByName(lines.where(F.col("month_index") == changed)
                           .withColumn("qty_shipped", (F.col("qty_shipped") / 2).cast("bigint"))))
    edited = edited.checkpoint()
    storage.write_fact(edited, layers.silver, "fact_order_line_silver")
    gold_table = _local(storage.table_dir(layers.gold, "fact_order_line_gold"))
    before = _files(gold_table)

    refresh.refresh_months(spark, layers.silver, layers.gold, [changed, emptied])
    after = _files(gold_table)
    untouched = [p for p in before if f"month_index={changed}" not in p
                 and f"month_index={emptied}" not in p and not p.endswith("_SUCCESS")
                 and not p.endswith(".crc")]
    assert untouched and all(after.get(p) == before[p] for p in untouched)

    refreshed = pipeline.read_gold(spark, layers.gold)["fact_order_line_gold"]
    assert refreshed.where(F.col("month_index") == emptied).count() == 0
    other = pipeline.build_layers(spark, odd_dir)
    storage.write_fact(edited, other.silver, "fact_order_line_silver")
    refresh.full_rebuild(spark, other.silver, other.gold)
    rebuilt = pipeline.read_gold(spark, other.gold)["fact_order_line_gold"]
    assert_same_rows(_rows(refreshed, "order_id"), _rows(rebuilt, "order_id"))

    # rerunning the refresh changes nothing
    refresh.refresh_months(spark, layers.silver, layers.gold, [changed, emptied])
    again = pipeline.read_gold(spark, layers.gold)["fact_order_line_gold"]
    assert_same_rows(_rows(again, "order_id"), _rows(rebuilt, "order_id"))


def test_partition_diff_sees_a_changed_month(spark, odd_dir):
    layers = pipeline.build_layers(spark, odd_dir)
    lines = pipeline.read_silver(spark, layers.silver)["fact_order_line_silver"]
    latest = refresh.latest_silver_month(spark, layers.silver)
    edited = lines.where(~((F.col("month_index") == latest) & (F.col("qty_ordered") > 100))).checkpoint()
    storage.write_fact(edited, layers.silver, "fact_order_line_silver")
    diff = {r["month_index"]: r for r in refresh.audited_refresh(spark, layers.silver, layers.gold).collect()}
    assert diff[latest]["content_changed"] and diff[latest]["n_after"] < diff[latest]["n_before"]
    assert not any(r["content_changed"] for m, r in diff.items() if m != latest)


CUTOFF = datetime(2026, 9, 1, tzinfo=timezone.utc)


def test_merging_late_rows_equals_rebuild(spark, odd_dir):
    src = Sources.read(spark, odd_dir)
    early = {n: df.where(F.col("extracted_at") <= F.lit(CUTOFF)) for n, df in src.extracts().items()}
    silver_dir = fresh_dir(spark, "silver-merge")
    pipeline.build_silver_from(spark, early, silver_dir, src.plants, src.products)
    refresh.merge_late_rows(spark, src.extracts(), src.plants, src.products, silver_dir, CUTOFF)
    merged = storage.read_stored(spark, silver_dir, "fact_order_line_silver",
                                 schemas.FACT_ORDER_LINE_SILVER)
    expected = Star.read(spark, odd_dir).silver_order_line
    assert_same_rows(_rows(merged, "order_id"), _rows(expected, "order_id"))
    batches = storage.read_stored(spark, silver_dir, "fact_batch_silver", schemas.FACT_BATCH_SILVER)
    assert_same_rows(_rows(batches, "batch_id"), _rows(Star.read(spark, odd_dir).silver_batch, "batch_id"))
    refresh.merge_late_rows(spark, src.extracts(), src.plants, src.products, silver_dir, CUTOFF)
    again = storage.read_stored(spark, silver_dir, "fact_order_line_silver",
                                schemas.FACT_ORDER_LINE_SILVER)
    assert_same_rows(_rows(again, "order_id"), _rows(expected, "order_id"))


def test_reconciliation_passes(spark, small_dir):
    rows = {r["measure"]: r for r in reconcile.reconcile_measures(spark, small_dir).collect()}
    assert len(rows) == 12 and rows["overall"]["passed"]
    assert rows["overall"]["abs_diff"] < 1e-9


def test_reconciliation_detects_a_difference(spark, small_dir):
    stored = kpis.kpi_all(spark, small_dir)
    off = stored.withColumn("otif_pct", F.col("otif_pct") + 0.5)
    rows = {r["measure"]: r for r in reconcile.reconcile(off, stored).collect()}
    assert not rows["otif_pct"]["passed"] and not rows["overall"]["passed"]
    assert rows["n_batches"]["passed"]


def test_json_snapshot_keeps_nulls(spark, small_dir, tmp_path):
    from supply_metrics.sources import exports
    spark_empty = kpis.snapshot(Star.read(spark, small_dir).gold_order_line.limit(0),
                                Star.read(spark, small_dir).gold_batch.limit(0))
    d = str(tmp_path / "exp")
    exports.write_snapshot_json(spark_empty, d)
    back = exports.read_snapshot_json(spark, d).first()
    assert back["n_order_lines"] == 0 and back["otif_pct"] is None and back["n_batches"] == 0


def test_plant_ids_land_exactly(spark, small_dir, tmp_path):
    # Plant ids made up for the test: they differ only in white space, or are empty.
    plants = ["", " 007", "007"]
    for name, schema in schemas.EXTRACTS.items():
        df = read_table(spark, small_dir, name, schema).limit(3)
        if name == "order_lines":
            df = df.limit(1).drop("plant_id").withColumn(
                "plant_id", F.explode(F.array(*map(F.lit, plants)))).select(*schema.fieldNames())
        df.write.parquet(f"{tmp_path}/raw/{name}.parquet")
    pipeline.ingest_bronze(spark, f"{tmp_path}/raw", f"{tmp_path}/bronze", "r")
    landing.land_extracts(spark, f"{tmp_path}/raw", f"{tmp_path}/streamed", f"{tmp_path}/offsets", "r")
    for folder in ("bronze", "streamed"):
        lines = pipeline.read_bronze(spark, f"{tmp_path}/{folder}")["order_lines"]
        assert sorted(r.plant_id for r in lines.collect()) == plants
