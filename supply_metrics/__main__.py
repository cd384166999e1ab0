"""Command line for scheduled runs (``spark-submit supply_metrics/__main__.py build ...``).

    python -m supply_metrics build     --raw RAW --out OUT [--run-id ID] [--months N]
    python -m supply_metrics refresh   --out OUT [--months 22 23]
    python -m supply_metrics merge     --raw RAW --out OUT --since 2026-09-01T00:00:00+00:00
    python -m supply_metrics rejected  --raw RAW --out OUT
    python -m supply_metrics reconcile --raw RAW --out OUT

``build`` lands the extracts under OUT/bronze, conforms them into OUT/silver,
builds OUT/gold and writes the exports, with the reasons of all dropped rows, to
OUT/exports. The date dimension covers all months of the facts, or the first N. ``refresh`` recomputes
months of gold from silver (default: the latest month). ``merge`` merges rows
extracted after a point in time into stored silver. ``rejected`` stores the rows
that reach no report, with their faults, under OUT/rejected. ``reconcile`` prints the
stored snapshot against a recomputation from raw and exits non-zero on a
mismatch. The session comes from the environment (spark-submit settings).
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from supply_metrics.operators.star import Star
from supply_metrics.plans import pipeline, reconcile, refresh, rejects
from supply_metrics.sources.extracts import Sources
from supply_metrics.sources.exports import export_path


def _layers(out: str) -> pipeline.Layers:
    return pipeline.Layers(export_path(out, "bronze"), export_path(out, "silver"),
                           export_path(out, "gold"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="supply_metrics")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("--raw", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--run-id", default="run-1")
    b.add_argument("--months", type=int)
    r = sub.add_parser("refresh")
    r.add_argument("--out", required=True)
    r.add_argument("--months", type=int, nargs="*")
    m = sub.add_parser("merge")
    m.add_argument("--raw", required=True)
    m.add_argument("--out", required=True)
    m.add_argument("--since", required=True, type=datetime.fromisoformat)
    x = sub.add_parser("rejected")
    x.add_argument("--raw", required=True)
    x.add_argument("--out", required=True)
    c = sub.add_parser("reconcile")
    c.add_argument("--raw", required=True)
    c.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"supply-metrics-{args.command}").getOrCreate()
    layers = _layers(args.out)
    if args.command == "build":
        pipeline.run_pipeline(spark, args.raw, export_path(args.out, "exports"), args.run_id, layers, args.months)
    elif args.command == "refresh":
        done = refresh.refresh_months(spark, layers.silver, layers.gold, args.months or None)
        print(f"refreshed months {done}")
    elif args.command == "merge":
        src = Sources.read(spark, args.raw)
        done = refresh.merge_late_rows(spark, src.extracts(), src.plants, src.products, layers.silver,
                                       args.since, gold_dir=layers.gold)
        print(f"merged late rows into months {done}")
    elif args.command == "rejected":
        rows = rejects.store_rejected(Star.read(spark, args.raw), export_path(args.out, "rejected"))
        print(f"stored {rows.count()} rejected rows")
    elif args.command == "reconcile":
        stored = pipeline.stored_snapshot(spark, layers.gold)
        result = reconcile.reconcile(stored, reconcile.recompute_from_raw(spark, args.raw))
        rows = result.collect()
        for row in rows:
            print(row["measure"], row["stored_value"], row["recomputed_value"], row["abs_diff"],
                  row["passed"])
        return 0 if all(r["passed"] for r in rows) else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
