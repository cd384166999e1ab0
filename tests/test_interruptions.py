"""Jobs stopped halfway and run again end exactly where an uninterrupted run ends."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from supply_metrics import schemas
from supply_metrics.plans import kpis, pipeline, refresh
from supply_metrics.session import fresh_dir
from supply_metrics.sources import storage
from supply_metrics.sources.extracts import Sources
from supply_metrics.streaming import kpi_by_month
from tests.conftest import assert_same_rows


class Stop(RuntimeError):
    """Raised by the test to interrupt a job."""


def _fail_once_on(monkeypatch, table_name: str):
    original = storage.overwrite_partitions
    state = {"failed": False}

    def flaky(df, layer_dir, name, *args, **kwargs):
        if name == table_name and not state["failed"]:
            state["failed"] = True
            raise Stop(f"stopped before writing {name}")
        return original(df, layer_dir, name, *args, **kwargs)

    monkeypatch.setattr(storage, "overwrite_partitions", flaky)
    return state


def test_stream_restart_after_a_failed_micro_batch(spark, odd_dir, monkeypatch):
    table, ck = fresh_dir(spark, "kpis"), fresh_dir(spark, "ck")
    static = Sources.read(spark, odd_dir)
    state = _fail_once_on(monkeypatch, kpi_by_month.KPIS)
    with pytest.raises(Exception):
        kpi_by_month.maintain_kpis_by_month(spark, odd_dir, static, table, ck)
    assert state["failed"]
    kpi_by_month.maintain_kpis_by_month(spark, odd_dir, static, table, ck)
    got = kpi_by_month.read_kpis(spark, table).toPandas()
    assert_same_rows(got, kpis.kpi_lines_by_month(spark, odd_dir).toPandas())


def test_month_refresh_rerun_after_a_stop(spark, small_dir, monkeypatch):
    layers = pipeline.build_layers(spark, small_dir)
    expected = pipeline.read_gold(spark, layers.gold)["fact_batch_gold"].orderBy("batch_id").toPandas()
    months = [22, 23]
    _fail_once_on(monkeypatch, refresh.FACTS["batch"])
    with pytest.raises(Stop):
        refresh.refresh_months(spark, layers.silver, layers.gold, months)
    refresh.refresh_months(spark, layers.silver, layers.gold, months)
    got = storage.read_stored(spark, layers.gold, refresh.FACTS["batch"], schemas.FACT_BATCH_GOLD)
    assert_same_rows(got.orderBy("batch_id").toPandas(), expected)


def test_stopped_merge_is_completed_with_what_follows_it(spark, tmp_path):
    """A merge that stops after overwriting the table, before its months are reported, reports them again."""
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()), T.StructField("month_index", T.IntegerType())])
    layer = str(tmp_path)
    frame = lambda rows: spark.createDataFrame(rows, schema)
    storage.write_fact(frame([("a", 1, 0), ("b", 1, 0), ("c", 1, 1)]), layer, "t")
    merge = lambda then: storage.merge_by_key(spark, layer, "t", schema, "k", "month_index", frame([("a", 0, 0)]).select("k"), frame([("a", 2, 1)]), then)

    def stop(merged):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        merge(stop)
    seen = []
    merge(lambda merged: seen.append(sorted(merged.values)))
    assert seen[0] == [0, 1]
    rows = storage.read_stored(spark, layer, "t", schema).collect()
    assert sorted(map(tuple, rows)) == [("a", 2, 1), ("b", 1, 0), ("c", 1, 1)]


def test_digest_sees_a_value_move_between_nullable_columns(spark):
    schema = "a double, b double, month_index int"
    digest = lambda row: storage.month_digest(spark.createDataFrame([row], schema)).first()
    assert digest((1.0, None, 0)) != digest((None, 1.0, 0))


def test_late_rows_reach_gold_like_a_rebuild(spark, small_dir):
    changes = refresh.late_rows_to_gold(spark, small_dir).collect()
    want = {(r["fact"], r["month_index"]): r["n_rows"] for r in refresh.gold_full_rebuild(spark, small_dir).collect()}
    assert {(r["fact"], r["month_index"]): r["n_after"] for r in changes if r["n_after"]} == want
    assert sum(r["n_added"] for r in changes) > 0
    assert all(r["n_before"] - r["n_removed"] + r["n_added"] == r["n_after"] for r in changes)
