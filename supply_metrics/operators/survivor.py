"""Keep one row per key: the survivor rule shared by every conformed table.

Among rows sharing a key the survivor is the row with the latest
``extracted_at``; among rows tied on it, the row whose remaining columns,
compared left to right, are greatest, NULL lowest, strings by code point.
Exact repeats therefore collapse to one row, and the choice never depends on
file order or task scheduling.

The plan is ``row_number() = 1`` over a window partitioned by the key. Spark
turns that into a *WindowGroupLimit*: a partial limit runs in every map task
before the shuffle, so a key repeated millions of times (a hot key) ships at
most one row per map task across the network instead of all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXTRACTED_AT = "extracted_at"


def survivor_order(columns: Sequence[str], key: Sequence[str], latest: str = EXTRACTED_AT) -> str:
    """SQL ordering that puts the survivor of each key first."""
    rest = [c for c in columns if c not in set(key) | {latest}]
    return ", ".join(f"`{c}` DESC NULLS LAST" for c in [latest, *rest])


def survivor_rank(columns: Sequence[str], key: Sequence[str], latest: str = EXTRACTED_AT) -> Column:
    """row_number() over the key, survivor first."""
    keys = ", ".join(f"`{k}`" for k in key)
    return F.expr(f"row_number() OVER (PARTITION BY {keys} "
                  f"ORDER BY {survivor_order(columns, key, latest)})")


def survivors(df: DataFrame, key: str | Sequence[str], latest: str = EXTRACTED_AT) -> DataFrame:
    """One row per key value under the survivor rule; all columns kept."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.withColumn("_survivor_rank", survivor_rank(df.columns, keys, latest))
              .where("_survivor_rank = 1")
              .drop("_survivor_rank"))
