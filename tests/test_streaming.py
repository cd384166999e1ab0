"""Streaming jobs: arrival in several files and phases, restarts, late rows first."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from supply_metrics import schemas
from supply_metrics.operators.star import Star
from supply_metrics.plans import kpis
from supply_metrics.session import fresh_dir
from supply_metrics.sources.extracts import Sources
from supply_metrics.streaming import current_rows, kpi_by_month, landing, sources
from tests.conftest import assert_matches_sql, assert_same_rows, duck

N_FILES = 4


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _arrivals(raw_dir: str, names) -> list[dict]:
    """Split each extract into N_FILES parts, newest rows first, so late rows arrive early."""
    parts = []
    for name in names:
        t = pq.read_table(f"{raw_dir}/{name}.parquet")
        t = t.take(pc.sort_indices(t, sort_keys=[("extracted_at", "descending")]))
        size = -(-t.num_rows // N_FILES)
        parts.append({i: t.slice(i * size, size) for i in range(N_FILES)})
    return [dict(zip(names, p)) for p in zip(*[[d[i] for i in range(N_FILES)] for d in parts])]


def _land(landing_dir: str, arrivals: list[dict], first: int, last: int) -> None:
    for i in range(first, last):
        for name, table in arrivals[i].items():
            d = os.path.join(landing_dir, f"{name}.parquet")
            os.makedirs(d, exist_ok=True)
            pq.write_table(table, os.path.join(d, f"part-{i:03d}.parquet"))


def _files(folder: str) -> set[str]:
    return {os.path.join(at, f) for at, _, files in os.walk(_local(folder)) for f in files if f.endswith(".parquet")}


@pytest.fixture()
def landing_dir(spark):
    d = _local(fresh_dir(spark, "landing"))
    os.makedirs(d)
    return d


def test_state_partitions_grow_with_the_arrived_files(spark, small_dir, monkeypatch):
    partitions = lambda: int(sources.streaming_session(spark, small_dir, ["shipments"]).conf.get("spark.sql.shuffle.partitions"))
    assert partitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sources, "STATE_BYTES", os.path.getsize(f"{small_dir}/shipments.parquet") // 1000)
    assert partitions() >= 1000


def test_landing_survives_restarts(spark, odd_dir, landing_dir):
    arrivals = _arrivals(odd_dir, list(schemas.EXTRACTS))
    bronze, ck = fresh_dir(spark, "bronze"), fresh_dir(spark, "ck")
    _land(landing_dir, arrivals, 0, 2)
    landing.land_extracts(spark, landing_dir, bronze, ck, "r1", max_files_per_trigger=1)
    landing.land_extracts(spark, landing_dir, bronze, ck, "r1")  # restart, nothing new
    _land(landing_dir, arrivals, 2, N_FILES)
    landing.land_extracts(spark, landing_dir, bronze, ck, "r1", max_files_per_trigger=1)
    assert_matches_sql(landing.landed_counts(spark, bronze), landing.STREAM_LAND_EXTRACTS_SQL, odd_dir)
    # landed rows equal the source rows as a multiset
    landed = Sources.read(spark, odd_dir).order_lines
    from supply_metrics.plans.pipeline import read_bronze
    got = read_bronze(spark, bronze)["order_lines"]
    assert got.exceptAll(landed).count() == 0 and landed.exceptAll(got).count() == 0


def test_current_shipments_with_restart(spark, odd_dir, landing_dir):
    arrivals = _arrivals(odd_dir, ["shipments"])
    table, ck = fresh_dir(spark, "current"), fresh_dir(spark, "ck")
    _land(landing_dir, arrivals, 0, 3)
    current_rows.keep_current_rows(spark, landing_dir, "shipments", table, ck, max_files_per_trigger=1)
    before = _files(table)
    _land(landing_dir, arrivals, 3, N_FILES)
    current_rows.keep_current_rows(spark, landing_dir, "shipments", table, ck)
    assert before < _files(table)  # new rows only add files
    got = current_rows.read_current(spark, table, "shipments").toPandas()
    assert_same_rows(got, duck(current_rows.STREAM_DEDUPE_SHIPMENTS_SQL, odd_dir))


def test_a_replayed_micro_batch_replaces_itself(spark, small_dir):
    table = fresh_dir(spark, "current")
    rows = current_rows.current_rows_stream(Sources.read(spark, small_dir).shipments, "order_id", ["ship_date_day", "delivery_date_day"])
    add = current_rows.add_survivors(table, "shipments", "order_id")
    for batch in (0, 1, 1):
        add(rows, batch)
    stored = spark.read.parquet(f"{table}/shipments")
    assert stored.count() == 2 * rows.count()
    assert_same_rows(current_rows.read_current(spark, table, "shipments").toPandas(),
                     duck(current_rows.STREAM_DEDUPE_SHIPMENTS_SQL, small_dir))


def test_stream_dedupe_query(spark, small_dir):
    assert_matches_sql(current_rows.stream_dedupe_shipments(spark, small_dir),
                       current_rows.STREAM_DEDUPE_SHIPMENTS_SQL, small_dir)


def test_single_files_in_another_store_are_streamed(spark, small_dir):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.extracts.link./in", f"file://{small_dir}")
    assert_matches_sql(current_rows.stream_dedupe_shipments(spark, "viewfs://extracts/in"),
                       current_rows.STREAM_DEDUPE_SHIPMENTS_SQL, small_dir)


def test_monthly_kpis_with_restart_and_late_rows(spark, odd_dir, landing_dir):
    names = list(kpi_by_month.STREAMS)
    arrivals = _arrivals(odd_dir, names)
    table, ck = fresh_dir(spark, "kpis"), fresh_dir(spark, "ck")
    static = Sources.read(spark, odd_dir)
    _land(landing_dir, arrivals, 0, 2)
    kpi_by_month.maintain_kpis_by_month(spark, landing_dir, static, table, ck, max_files_per_trigger=1)
    _land(landing_dir, arrivals, 2, N_FILES)
    kpi_by_month.maintain_kpis_by_month(spark, landing_dir, static, table, ck, max_files_per_trigger=1)
    kpi_by_month.maintain_kpis_by_month(spark, landing_dir, static, table, ck)
    got = kpi_by_month.read_kpis(spark, table).toPandas()
    expected = kpis.kpi_lines_by_month(spark, odd_dir).toPandas()
    assert_same_rows(got, expected)
    lines = kpi_by_month.storage.read_stored(spark, table, kpi_by_month.LINES,
                                             schemas.FACT_ORDER_LINE_GOLD)
    gold = Star.read(spark, odd_dir).gold_order_line
    assert lines.exceptAll(gold).count() == 0 and gold.exceptAll(lines).count() == 0
