"""Joins that stay balanced when one key holds a large share of the fact.

A customer may own a tenth of all order lines, or a third. A plain shuffled
join sends all of that key's rows to one task. Spark's adaptive skew join
splits such partitions only when both join sides arrive through their own
shuffle, which is not the case when the dimension was deduplicated in the
same plan (it is already partitioned by the key). So hot keys are split
explicitly:

1. :func:`hot_keys` finds keys holding more than ``share`` of the rows and more
   than ``min_rows`` rows, from a cheap partial aggregate of one column. There
   can be at most ``1 / share`` of them, so the list is small by construction.
2. :func:`salted_join` gives each fact row of a hot key a salt derived from a
   hash of another column (deterministic, so a retried task sees the same
   salts), replicates only the hot dimension rows once per salt, and joins on
   (key, salt). A hot key's rows spread over as many tasks as its size needs
   (about a million rows each); other keys join as before.

Whether a dimension is broadcast is left to Spark, which compares its size in bytes
with the session's threshold. A broadcast join has no hot keys, so :class:`HotKeys`
only looks for them where a dimension is too large for it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001          # a key above 0.1% of the rows may be hot (at most 1000 keys)
HOT_MIN_ROWS = 1_000_000   # ...and only if it has more rows than one task should handle
ROWS_PER_SALT = 1_000_000  # a hot key is split into pieces of about this many rows
SALTS = 64                 # pieces per hot key when only the keys (not their sizes) are known
SALT = "_salt"


def salts_for(n_rows: int, rows_per_salt: int = ROWS_PER_SALT) -> int:
    return max(2, -(-n_rows // rows_per_salt))


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE,
             min_rows: int = HOT_MIN_ROWS, rows_per_salt: int = ROWS_PER_SALT) -> dict:
    """Keys with more than ``share`` of the rows and more than ``min_rows`` rows.

    Returns each hot key with the number of pieces to split it into (about
    ``rows_per_salt`` rows each). Only the key column is read; the per-key
    counts are a partial aggregate, so the hot keys themselves are collapsed
    map-side. At most ``1 / share`` keys come back to the driver.
    """
    total = df.count()
    threshold = max(share * total, min_rows)
    if total <= threshold:
        return {}
    limit = int(1 / share) + 1
    rows = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > F.lit(threshold)).limit(limit).collect())
    return {r[key]: salts_for(r["n"], rows_per_salt) for r in rows}


class HotKeys:
    """Hot keys that are looked for when a join needs them, and at most once."""

    def __init__(self, find: Callable[[], dict]):
        self._find = find

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        return cls(lambda: hot_keys(df, key))

    @cached_property
    def pieces(self) -> dict:
        return self._find()


def fits_broadcast(dim: DataFrame) -> bool:
    """Whether Spark would broadcast ``dim`` in a join, by its estimate of the size in bytes."""
    limit = dim.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    size = dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= limit


def pieces_for(hot: HotKeys | Sequence | Mapping, dim: DataFrame, salts: int = SALTS) -> dict:
    """Into how many pieces to split each hot key in a join with ``dim``; empty if ``dim`` is broadcast."""
    if isinstance(hot, HotKeys):
        return {} if fits_broadcast(dim) else hot.pieces
    return dict(hot) if isinstance(hot, Mapping) else {k: salts for k in hot}


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str,
                hot: HotKeys | Sequence | Mapping, salt_from: str, salts: int = SALTS) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of hot keys spread over several tasks.

    ``hot`` is either the hot keys (each split into ``salts`` pieces), a
    mapping from hot key to its number of pieces, as :func:`hot_keys` returns, or
    :class:`HotKeys`, which count only if ``dim`` is too large to be broadcast.
    ``dim`` must hold at most one row per key (a dimension), so every fact row
    matches exactly the one copy carrying its salt and the result equals the
    plain join. Supported for inner, left and left-semi joins.
    """
    pieces = pieces_for(hot, dim, salts)
    if not pieces:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(list(pieces))
    if len(set(pieces.values())) == 1:
        n = F.lit(next(iter(pieces.values())))
    else:
        n = F.element_at(F.create_map(*[F.lit(x) for kv in pieces.items() for x in kv]),
                         F.col(key))
    fact_salted = fact.withColumn(
        SALT, F.when(is_hot, F.pmod(F.xxhash64(F.col(salt_from)), n).cast("int"))
        .otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(F.array(F.lit(0)))
    dim_salted = dim.withColumn(SALT, F.explode(copies))
    return fact_salted.join(dim_salted, [key, SALT], how).drop(SALT)
