"""Packing documents into training sequences of several lengths.

A document goes to the tier of the shortest window that holds it. Each tier is packed
from its own documents; what a long window has left is filled from the tiers below,
and a document is cut only where nothing fits whole. Every window is full, and all
window sizes are powers of two, so nothing is padded. The windows are dealt to step
groups of equal size, which so hold a like mix of lengths.

Packing runs within a partition as it is read, with a bounded number of waiting
documents: it needs no shuffle, and a lost task packs the same rows again. ``docs``
should therefore be a stored table, whose partitions keep their rows.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.llm.storing import table
from supply_metrics.llm.vocabulary import encode, vocabulary_path

#: Tokens that wait in a partition before its tiers are packed.
WAITING_TOKENS = 1 << 20


class Piece(NamedTuple):
    """Ids of a document from ``start`` on."""
    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


class Tiers:
    """Waiting pieces by window size, and the full windows packed from them."""

    def __init__(self, windows: list[int]):
        self.windows = sorted(windows, reverse=True)
        self.waiting: dict[int, deque[Piece]] = {w: deque() for w in self.windows}
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        size = len(piece.ids)
        if size:
            fitting = [w for w in self.windows if w >= size]
            self.waiting[fitting[-1] if fitting else self.windows[0]].append(piece)
            self.tokens += size

    def take(self, tier: int) -> Piece:
        piece = self.waiting[tier].popleft()
        self.tokens -= len(piece.ids)
        return piece

    def fill(self, window: int) -> list[Piece]:
        """A window's pieces: first its own tier's, then whole ones from below, last a cut one."""
        out, gap = [], window
        for tier in (w for w in self.windows if w <= window):
            while gap and self.waiting[tier] and (not out or len(self.waiting[tier][0].ids) <= gap):
                piece, rest = self.take(tier).cut(gap)
                self.add(rest)  # only of a document longer than the longest window
                out.append(piece)
                gap -= len(piece.ids)
        for tier in reversed(self.windows):
            while gap and self.waiting[tier]:
                piece, rest = self.take(tier).cut(gap)
                self.add(rest)
                out.append(piece)
                gap -= len(piece.ids)
        return out

    def pack(self, last: bool) -> Iterator[tuple[int, list[Piece]]]:
        """Full windows, longest tier first. At the last call the remainder too, in windows of powers of two."""
        for window in self.windows:
            while self.waiting[window] and self.tokens >= window:
                yield window, self.fill(window)
        while last and self.tokens:
            window = min(self.windows[0], 1 << (self.tokens.bit_length() - 1))
            out, gap = [], window
            while gap:
                piece, rest = self.take(next(w for w in self.windows if self.waiting[w])).cut(gap)
                self.add(rest)
                out.append(piece)
                gap -= len(piece.ids)
            yield window, out


Window = tuple[int, list[Piece]]


def step_groups(windows: list[Window], step_tokens: int) -> tuple[list[list[Window]], list[Window]]:
    """Groups of exactly ``step_tokens``, and the windows left over, which hold a like mix of lengths.

    From the longest on, each window goes to the group that is least full for its size. As sizes are
    powers of two, a group that isn't full has room for it.
    """
    full, rest = divmod(sum(w for w, _ in windows), step_tokens)
    sizes = [step_tokens] * full + [rest]
    groups: list[list[Window]] = [[] for _ in sizes]
    filled = [0] * len(sizes)
    for window in sorted(windows, key=lambda w: -w[0]):
        i = min((i for i, size in enumerate(sizes) if filled[i] + window[0] <= size), key=lambda i: filled[i] / sizes[i])
        groups[i].append(window)
        filled[i] += window[0]
    return groups[:-1], groups[-1]


SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "window int, step_group long")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, windows: tuple[int, ...] = (2048, 1024, 512, 256),
                   step_tokens: int = 1 << 17, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document: where it lies in its document and in which sequence.

    A document is the ids of its whole text (none for NULL) and ``end_id``; each id lies in
    exactly one piece. Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``window`` (the sequence's length), ``step_group``, and with ``with_ids`` the ids
    themselves. Each step group has ``step_tokens`` ids, a partition's last one maybe fewer. The last windows of a partition may be shorter than the shortest tier.
    Repeated rows are packed as often as they come.
    """
    if any(w & (w - 1) for w in windows):
        raise ValueError("window sizes must be powers of two")
    if step_tokens < 1 or step_tokens % max(windows):
        raise ValueError("step_tokens must be a multiple of the longest window")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        tiers, sequences, n_groups = Tiers(list(windows)), 0, 0
        waiting: list[Window] = []

        def packed(last: bool = False) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, n_groups, waiting
            rows = []
            groups, waiting = step_groups(waiting + list(tiers.pack(last)), step_tokens)
            if last and waiting:
                groups.append(waiting)
            for group, (window, pieces) in ((n_groups + i, w) for i, g in enumerate(groups) for w in g):
                offset = 0
                for p in pieces:
                    ids = p.ids.astype("<u4")
                    rows.append((p.doc_id, p.start, len(ids), zlib.crc32(ids.tobytes()), p.doc_tokens,
                                 (partition << 40) + sequences, offset, window, (partition << 40) + group) + ((ids.tolist(),) if with_ids else ()))
                    offset += len(ids)
                sequences += 1
            n_groups += len(groups)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(vocabulary, text.as_py() or ""), np.uint32(end_id))
                tiers.add(Piece(doc_id, 0, ids, len(ids)))
                if tiers.tokens >= WAITING_TOKENS:
                    yield from packed()
        yield from packed(last=True)

    schema = SCHEMA + ", ids array<long>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32()}.get(c.split()[1], pa.list_(pa.int64())) for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, schema)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each part of each document lie in training sequences of up to 2,048 tokens?"""
    return pack_documents(table(spark, folder, "documents"), vocabulary_path())
