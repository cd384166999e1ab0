"""Comparing all rows that share a key, however many rows a key has.

:func:`in_blocks` splits the rows of a large key into pieces and brings every two
pieces together in a block of bounded size; :func:`runs` hands one block after
another to Python; :func:`spanning_links` finds the links inside a block that
connect it, which are fewer than its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, keys: list[str], member: str, piece_rows: int) -> DataFrame:
    """Deal the rows of each key out to blocks in which every two rows meet.

    Keys with up to ``piece_rows`` rows make one block. Others are cut into pieces of
    about that size by a hash of ``member``, and each pair of pieces makes a block, so
    no task ever holds a whole large key. Adds ``piece``, ``low`` and ``high``: a block
    is ``(keys, low, high)``, and rows of one piece also meet alone where low = high.
    Sorted by block within partitions. Keys must not be NULL.
    """
    large = (
        rows.groupBy(*keys).count().where(F.col("count") > piece_rows)
        .select(*keys, F.ceil(F.col("count") / piece_rows).cast("int").alias("pieces"))
    )
    pieces = F.coalesce("pieces", F.lit(1))
    return (
        rows.join(large, keys, "left")
        .withColumn("piece", F.pmod(F.xxhash64(member), pieces).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
        .withColumn("low", F.least("piece", "other"))
        .withColumn("high", F.greatest("piece", "other"))
        .drop("pieces", "other")
        .repartition(*keys, "low", "high")
        .sortWithinPartitions(*keys, "low", "high")
    )


def runs(batches: Iterable[pa.RecordBatch], keys: list[str], least: int = 2) -> Iterator[pa.Table]:
    """The rows of one key after another, from batches sorted by integer ``keys``.

    Keys with fewer than ``least`` rows are skipped.
    """
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows]).combine_chunks()
        changed = np.zeros(len(rows) - 1, bool)
        for key in keys:
            values = rows[key].to_numpy()
            changed |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
        sizes = np.diff(starts)
        for k in np.flatnonzero(sizes >= least):
            yield rows.slice(starts[k], sizes[k])
        held = rows.slice(starts[-1])
    if held is not None and len(held) >= least:
        yield held


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``n`` items exactly as all their links would, at most n - 1.

    ``near(i, others)`` says which of ``others`` link with ``i``. An item that has been
    reached is not compared again, so a dense group takes few comparisons.
    """
    left, starts, ends = np.arange(n), [], []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            linked = near(i, left)
            found = left[linked]
            if len(found):
                starts.append(np.full(len(found), i))
                ends.append(found)
                reached.extend(found)
                left = left[~linked]
    none = np.empty(0, int)
    return (np.concatenate(starts), np.concatenate(ends)) if starts else (none, none)
