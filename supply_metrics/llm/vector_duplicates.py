"""Near-duplicate vectors by lattice hashing.

Random projections take each unit vector to points of eight dimensions, which are
decoded to the nearest points of the E8 lattice. Vectors of a small angle fall into
the same cell or a neighbouring one in at least one of several tables; each vector is
also entered in the cells whose borders are nearest. Cosines are then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.llm.blocks import in_blocks, runs, spanning_links
from supply_metrics.llm.components import connected_components
from supply_metrics.llm.storing import stored, table

TABLES = 8
#: E8 points that together name a cell, at least.
POINTS = 2
#: Vectors of a cell on average, at most, and by how much one more point divides the cells.
CELL_ROWS, FINER = 1000, 160
#: Neighbouring cells in which a vector is entered besides its own.
PROBES = 6
#: Lattice steps for a unit of distance: a pair at the threshold moves by about a quarter of a cell.
SCALE = 0.45
PIECE_ROWS = 1024


@lru_cache(maxsize=1)
def shortest_vectors() -> np.ndarray:
    """The 240 lattice vectors nearest to the origin, which lead to the neighbouring cells."""
    pairs = []
    for (i, j), (a, b) in product(combinations(range(8), 2), product((-1, 1), repeat=2)):
        v = np.zeros(8)
        v[[i, j]] = a, b
        pairs.append(v)
    halves = [np.array(s) / 2 for s in product((-1, 1), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates have an even sum."""
    out = np.rint(x)
    off = x - out
    odd = np.flatnonzero(out.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    out[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return out


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """E8 is those points and the same points moved by a half; the nearer of the two wins."""
    a, b = nearest_even(x), nearest_even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def unit_vectors(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    v = values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)  # squares of very small or large values stay finite
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def lattice_cells(unit: np.ndarray, tables: int = TABLES, points: int = POINTS, probes: int = PROBES,
                  scale: float = SCALE) -> np.ndarray:
    """Hashes of the cells of each vector: (rows, tables, 1 + probes), its own cell first."""
    n, d = unit.shape
    random = np.random.default_rng(d)
    x = (unit @ random.normal(0, scale, (d, tables * points * 8)) + random.uniform(0, 2, tables * points * 8)).reshape(-1, 8)
    home = nearest_lattice_point(x)
    # A cell's number is a sum over its coordinates, so a step to a neighbour adds a number of the step.
    weight = random.integers(1 << 62, size=(tables, points, 8), dtype=np.int64)
    number = lambda p, w: ((2 * p).astype(np.int64) * w).sum(axis=-1)
    own = number(home.reshape(n, tables, points, 8), weight).sum(axis=2) + np.arange(tables)
    steps = shortest_vectors()
    border = ((x - home) @ steps.T).reshape(n, tables, points * len(steps))  # the larger, the nearer
    nearest = np.argpartition(-border, probes, axis=2)[:, :, :probes]
    moved = number(steps[None, None], weight[:, :, None]).reshape(tables, points * len(steps))
    return np.concatenate([own[:, :, None], own[:, :, None] + moved[np.arange(tables)[None, :, None], nearest]], axis=2)


def points_for(vectors: int) -> int:
    """Points that keep cells small however many vectors there are. Each further point comes with ``TABLES`` more tables."""
    points = POINTS
    while vectors > CELL_ROWS * FINER ** points:
        points += 1
    return points


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors with equal labels link at a cosine of ``threshold`` or more. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest ``vec_id`` that
    links lead to, and ``kept`` marks the vector that has it. Without links are vectors
    with a NULL label and those that are NULL, empty, all zero or hold NULL or
    non-finite components. Vectors of different lengths don't link. Equal vectors are
    compared once; a repeated row counts as another vector, and so does one of the same id under another label. Links are counted exactly
    within each group that the lattice has connected.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>"))
    usable = F.expr("""coalesce(label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')), false)""")
    classes = stored(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"kind": F.xxhash64("label", F.size("embedding")), "node": F.monotonically_increasing_id()}), "vector-classes")
    points = points_for(classes.count())

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            lengths = rows["embedding"].combine_chunks().value_lengths().to_numpy()
            for length in np.unique(lengths):
                same = rows.filter(pa.array(lengths == length))
                for part in (same.slice(i, 1000) for i in range(0, len(same), 1000)):
                    cells = lattice_cells(unit_vectors(part["embedding"], len(part)), TABLES * (points - 1), points)
                    each = cells.shape[1] * cells.shape[2]
                    own = np.zeros(cells.shape, np.int8)
                    own[:, :, 0] = 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(part["node"].to_numpy(), each)), pa.array(np.repeat(part["kind"].to_numpy(), each)),
                         pa.array(cells.ravel()), pa.array(own.ravel())], ["node", "kind", "cell", "own"])

    cells = stored(classes.select("node", "kind", "embedding").mapInArrow(enter, "node long, kind long, cell long, own byte"), "lattice-cells")
    shared = cells.groupBy("kind", "cell").agg(F.count("*").alias("n"), F.max("own").alias("own")).where("n > 1 AND own = 1")
    meeting = cells.join(shared.select("kind", "cell"), ["kind", "cell"]).select("kind", "cell", "node").join(
        classes.select("node", "embedding"), "node")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["kind", "cell", "low", "high"]):
            unit, node = unit_vectors(run["embedding"], len(run)), run["node"].to_numpy()
            a, b = spanning_links(len(run), lambda i, left: unit[left] @ unit[i] >= threshold)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["component", "low", "high"]):
            unit, node, copies = unit_vectors(run["embedding"], len(run)), run["node"].to_numpy(), run["copies"].to_numpy()
            piece = run["piece"].to_numpy()
            linked = unit @ unit.T >= threshold
            # A block of two pieces counts links between them only; each piece has a block of its own.
            linked &= (piece[:, None] != piece[None, :]) if run["low"][0].as_py() != run["high"][0].as_py() else ~np.eye(len(run), dtype=bool)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(linked @ copies)], ["node", "n"])

    links = in_blocks(meeting, ["kind", "cell"], "node", piece_rows).mapInArrow(connect, "a long, b long")
    grouped = stored(connected_components(links, "a", "b"), "vector-groups")
    smallest = grouped.join(classes.select("node", "first_id"), "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = stored(grouped.join(smallest, "component"), "vector-components")
    members = classes.select("node", "embedding", "copies").join(components, "node")
    counts = in_blocks(members, ["component"], "node", piece_rows).mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    found = classes.select("label", "embedding", "node", "first_id", "copies").join(components, "node", "left").join(counts, "node", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component_id", "first_id").alias("component"))
    return rows.withColumn("usable", usable).join(found.withColumn("usable", F.lit(True)), ["usable", "label", "embedding"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings repeat others of their label, and which one of each group stays?"""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
