"""The command line runs a build, a refresh and a reconciliation end to end."""

from __future__ import annotations

from supply_metrics.__main__ import main
from supply_metrics.session import fresh_dir
from supply_metrics.sources import exports


def test_build_refresh_reconcile(spark, small_dir):
    out = fresh_dir(spark, "cli")
    assert main(["build", "--raw", small_dir, "--out", out]) == 0
    snap = exports.read_snapshot_json(spark, f"{out}/exports").first()
    assert snap["n_order_lines"] > 0
    assert main(["refresh", "--out", out, "--months", "22", "23"]) == 0
    assert main(["reconcile", "--raw", small_dir, "--out", out]) == 0
    assert main(["merge", "--raw", small_dir, "--out", out, "--since", "2026-09-01T00:00:00+00:00"]) == 0
    assert main(["rejected", "--raw", small_dir, "--out", out]) == 0
    assert spark.read.parquet(f"{out}/rejected/rejected_rows").where("source = 'batch'").count() > 0
