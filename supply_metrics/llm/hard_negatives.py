"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

The rows are dealt out to shards of bounded size. Each task indexes its shard and lets
all anchors pass through; what they find in the shards is then merged. So neither the
table nor the anchors need to fit anywhere, and no pair of rows is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supply_metrics.llm.multi_index import MultiIndex
from supply_metrics.llm.storing import stored

#: Rows that one task indexes; 64 dimensions of them take 128 MB.
SHARD_ROWS = 250_000
#: Scores of longer vectors, once scaled, are not exact in double precision.
LONGEST = 2.0**26


class Shard:
    """The indexed rows of a shard, with what a search returns of them."""

    def __init__(self, rows: pa.Table, scale: int):
        self.ids, self.rows, self.labels = (rows[c].to_numpy() for c in ("vec_id", "row", "label"))
        self.index = MultiIndex(scaled(rows["embedding"].combine_chunks(), scale))

    def best(self, found: np.ndarray, scores: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``limit`` of the found rows: by falling score, then by id."""
        first = np.lexsort((self.rows[found], self.ids[found], -scores))[:limit]
        return found[first], scores[first]


def scaled(vectors: pa.Array, scale: int) -> np.ndarray:
    return np.floor(scale * vectors.flatten().to_numpy().astype(np.float64)).reshape(len(vectors), len(vectors[0]))


def nearest_of_label(shard: Shard, query: np.ndarray, anchor: dict, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first ``limit`` other rows of the anchor's label."""
    found, scores = np.empty(0, int), np.empty(0)
    for rows, new, bound in shard.index.search(query):
        fits = (shard.labels[rows] == anchor["label"]) & (shard.rows[rows] != anchor["row"])
        found, scores = shard.best(np.concatenate([found, rows[fits]]), np.concatenate([scores, new[fits]]), limit)
        if len(found) == limit and scores[-1] > bound:
            break
    yield 0, found, scores


def in_windows(shard: Shard, query: np.ndarray, anchor: dict, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the anchor's windows of scores, the first ``limit`` rows of other labels within it."""
    none = np.empty(0, int), np.empty(0)
    open_windows = {w["place"]: (w["low"], w["high"], *none) for w in anchor["windows"]}
    for rows, new, bound in shard.index.search(query):
        other = (shard.labels[rows] != anchor["label"]) & (new <= max(high for _, high, *_ in open_windows.values()))
        rows, new = rows[other], new[other]
        for place, (low, high, found, scores) in list(open_windows.items()):
            fits = (new >= low) & (new <= high)
            if fits.any():
                found, scores = shard.best(np.concatenate([found, rows[fits]]), np.concatenate([scores, new[fits]]), limit)
                open_windows[place] = low, high, found, scores
            if bound < low or (len(found) == limit and scores[-1] > bound):
                yield place, found, scores
                del open_windows[place]
        if not open_windows:
            return


def search_shards(rows: DataFrame, anchors: DataFrame, shards: int, scale: int, limit: int, search: Callable) -> DataFrame:
    """What ``search`` finds for each anchor in each shard: ``anchor``, ``place``, ``vec_id``, ``row``, ``score``."""
    everywhere = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    both = rows.withColumn("shard", F.pmod("row", F.lit(shards)).cast("int"))
    both = both.withColumn("is_anchor", F.lit(False)).unionByName(everywhere.withColumn("is_anchor", F.lit(True)), allowMissingColumns=True)
    both = both.withColumn("length", F.size("embedding"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("length", "shard", "is_anchor")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                *key, is_anchor = keys[:, start]
                if key != current:
                    current, waiting, shard = key, [], None
                if not is_anchor:
                    waiting.append(part)
                    continue
                if waiting:
                    shard, waiting = Shard(pa.Table.from_batches(waiting), scale), []
                if shard is None:
                    continue
                queries = scaled(part["embedding"], scale)
                for query, anchor in zip(queries, part.drop_columns(["embedding"]).to_pylist()):
                    for place, found, scores in search(shard, query, anchor, limit):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), anchor["row"])), pa.array(np.full(len(found), place, np.int32)), pa.array(shard.ids[found]),
                             pa.array(shard.rows[found]), pa.array(scores.astype(np.int64))], ["anchor", "place", "vec_id", "row", "score"])

    found = both.repartition(shards, "length", "shard").sortWithinPartitions("length", "shard", "is_anchor").mapInArrow(
        run, "anchor long, place int, vec_id long, row long, score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                        high_percent: int = 90, scale: int = 256, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner product of
    two vectors whose components were multiplied by ``scale`` and rounded down. The positives
    of an anchor are the first rows of its label by falling score, then by id. The
    negatives of each are the first rows of other labels that score ``low_percent`` to
    ``high_percent`` of it. All results are exact.

    Rows take no part if their label or vector is NULL, if a component is NULL or not
    finite, or if the scaled vector is longer than 2**26. Vectors meet only those of
    their own length. A repeated row is a row of its own. A positive without negatives
    returns nothing.
    """
    usable = F.expr(f"""coalesce(vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x))
        AND sqrt(aggregate(embedding, 0D, (s, x) -> s + double(x) * x)) < {LONGEST} / {scale}, false)""")
    rows = stored(vectors.where(usable).select(
        F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), "embedding", F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.monotonically_increasing_id().alias("row")), "vectors")
    shards = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // shard_rows))
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    near = stored(search_shards(rows, anchors, shards, scale, positives, nearest_of_label).select(
        "anchor", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Whole scores within the percentages of a positive's score; a negative score has none.
    windows = near.where("positive_score >= 0").selectExpr(
        "anchor AS row", "place", f"({low_percent} * positive_score + 99) div 100 AS low", f"{high_percent} * positive_score div 100 AS high",
    ).groupBy("row").agg(F.collect_list(F.struct("place", "low", "high")).alias("windows"))
    hard = search_shards(rows, anchors.join(windows, "row"), shards, scale, negatives, in_windows)
    ids = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return hard.join(near, ["anchor", "place"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
