"""Removes passages that also stand elsewhere in the corpus, byte for byte.

All strings of ``length`` bytes are dealt out by the smallest hash of their inner runs of
bytes, so equal strings always meet, together with what stands around them. Of the pieces
that meet, each different one enters a run-length index once, and its matches with the
others are read from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from supply_metrics.llm.run_length_index import MOST_POSITIONS, match_ends
from supply_metrics.llm.storing import stored, table

LENGTH = 200
CHUNK = 1 << 22
REPEATS = "array<struct<start: bigint, end: bigint>>"


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two runs of bytes that follow each other, from theirs."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + b
    return h ^ (h >> np.uint64(29))


def run_hashes(data: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of every run of ``size`` bytes, from those of runs of 1, 2, 4... bytes."""
    level, width, whole, done = joined(np.uint64(seed), data.astype(np.uint64) + np.uint64(1)), 1, None, 0
    while True:
        if size & width:
            whole = level if whole is None else joined(whole[:len(level) - done], level[done:])
            done += width
        if 2 * width > size:
            return whole * np.uint64(0xD6E8FEB86659FD93)
        level = joined(level[:-width], level[width:])
        width *= 2


def smallest_within(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


def pieces_of(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts, numbers of strings and keys of the pieces: neighbouring strings of ``length`` bytes with one smallest hash."""
    inner = max(1, 1 << (length // 3).bit_length() - 1)
    most = length - inner + 1
    for begin in range(0, len(text) - length + 1, CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - begin), begin)
        key = smallest_within(run_hashes(data, inner), most)
        starts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1])
        sizes = np.diff(np.append(starts, len(key)))
        parts = -(-sizes // most)  # more than one only where bytes recur at short intervals
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(starts, parts) + number * most
        yield begin + at, np.minimum(most, np.repeat(starts + sizes, parts) - at), key[at].view(np.int64)


def cut(docs: DataFrame, length: int) -> DataFrame:
    """The pieces of all texts: ``holder`` and ``content`` of the text, ``start``, ``size``, ``key`` and ``piece``, a hash of its bytes.

    ``recurs`` says that a piece may hold one of its strings twice, as where bytes recur at
    short intervals. Then the bytes that all its strings share also stand before their place.
    """
    names = ["holder", "content", "start", "size", "key", "piece", "recurs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(i, 1000) for batch in batches for i in range(0, batch.num_rows, 1000)):
            found = []
            for row, value in enumerate(batch["text"]):
                text = value.as_py()
                view = memoryview(text)
                for starts, counts, keys in pieces_of(text, length):
                    sizes = counts + length - 1
                    hashes = [xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), (starts + sizes).tolist())]
                    recurs = [text.find(text[a + n - 1:a + length], a, a + length - 1) >= 0 for a, n in zip(starts.tolist(), counts.tolist())]
                    found.append((np.full(len(starts), row), starts.astype(np.int32), sizes.astype(np.int32), keys, np.array(hashes, np.uint64).view(np.int64),
                                  np.array(recurs)))
            if found:
                owner, *columns = (pa.array(np.concatenate(c)) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([batch["holder"].take(owner), batch["content"].take(owner), *columns], names)

    return docs.mapInArrow(run, "holder long, content long, start int, size int, key long, piece long, recurs boolean")


def indexed_matches(pieces: DataFrame, length: int) -> DataFrame:
    """``key``, ``piece``, ``first``, ``last``: strings of a piece that also start elsewhere, by the places where they start."""
    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, piece, copies = (rows[c].to_numpy() for c in ("key", "piece", "copies"))
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (piece[1:] != piece[:-1])])  # a repeated row brings its pieces again
        rows, key, piece, copies = rows.filter(pa.array(fresh)), key[fresh], piece[fresh], copies[fresh]
        texts = rows["bytes"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        matched, left = match_ends(np.frombuffer(b"".join(texts), np.uint8), sizes, copies > 1)
        owner, begins = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        starts = np.flatnonzero(matched >= length)
        if len(starts):
            breaks = np.flatnonzero((np.diff(starts) > 1) | np.diff(owner[starts]).astype(bool))
            first, last = starts[np.concatenate([[0], breaks + 1])], starts[np.append(breaks, len(starts) - 1)]
            of = owner[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[of]), pa.array(piece[of]), pa.array((first - begins[of]).astype(np.int32)), pa.array((last - begins[of]).astype(np.int32))],
                ["key", "piece", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Whole keys are gathered until they fill a part of an index; the last key may still grow.
        waiting, size, step = [], 0, max(1, MOST_POSITIONS // (8 * length))
        for batch in batches:
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                waiting.append(part)
                size += part["bytes"].nbytes
                if size > MOST_POSITIONS // 4:
                    rows = pa.Table.from_batches(waiting).combine_chunks()
                    keys = rows["key"].to_numpy()
                    whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
                    if whole:
                        yield from search(rows.slice(0, whole))
                        waiting = rows.slice(whole).to_batches()
                        size = sum(b["bytes"].nbytes for b in waiting)
        if waiting:
            yield from search(pa.Table.from_batches(waiting))

    return pieces.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(run, "key long, piece long, first int, last int")


def counted_matches(pieces: DataFrame, length: int) -> DataFrame:
    """The same for keys of any number of pieces: each string is counted by 128 bits of hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, piece, copies, text in zip(*(batch[c].to_pylist() for c in ("key", "piece", "copies", "bytes"))):
                data = np.frombuffer(text, np.uint8)
                a, b = (run_hashes(data, length, seed).view(np.int64) for seed in (1, 2))
                same = lambda value: pa.array(np.full(len(a), value))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), same(key), same(piece), same(copies), pa.array(np.arange(len(a), dtype=np.int32))],
                                                 ["a", "b", "key", "piece", "copies", "first"])

    strings = stored(pieces.dropDuplicates(["key", "piece"]).mapInArrow(run, "a long, b long, key long, piece long, copies long, first int"), "frequent-strings")
    repeated = stored(strings.groupBy("a", "b").agg(F.sum("copies").alias("n")).where("n > 1").select("a", "b"), "repeated-strings")
    return strings.join(repeated, ["a", "b"], "left_semi").select("key", "piece", "first", F.col("first").alias("last"))


def merged(runs: DataFrame) -> DataFrame:
    """``repeats`` of each text: its ``runs`` (from ``start`` up to ``end``) with those that touch or overlap made one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats = []
            for row in batch["runs"]:
                start, end = (row.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate(end[order])
                first = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                repeats.append([{"start": a, "end": b} for a, b in zip(start[first].tolist(), end[np.append(first[1:] - 1, len(end) - 1)].tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch["holder"], batch["content"], pa.array(repeats, batch.schema.field("runs").type)], ["holder", "content", "repeats"])

    return runs.mapInArrow(run, f"holder long, content long, repeats {REPEATS}")


def find_repeats(docs: DataFrame, length: int = LENGTH, most_pieces: int | None = None) -> DataFrame:
    """``docs`` with ``repeats``: the maximal runs of bytes that stand elsewhere too, as ``start`` and ``end``.

    A byte belongs to one if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same text or another; strings may overlap. Texts are UTF-8; NULL counts as
    empty. Repeated rows are copies of each other. A column ``repeats`` of ``docs`` is replaced.

    Keys with more than ``most_pieces`` different pieces don't fit one index. Their
    strings are counted one by one instead.
    """
    most_pieces = most_pieces or MOST_POSITIONS // (4 * length)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows that share an id by mistake are told apart by a hash of their text.
    identity = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("holder"), F.xxhash64(text).alias("content")]
    texts = docs.select(*identity, text.cast("binary").alias("text")).where(F.octet_length("text") >= length)
    places = stored(cut(texts, length), "pieces")
    pieces = stored(places.groupBy("key", "piece").agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("holder", "content", "start", "size", "recurs"))), "different-pieces")
    keys = pieces.groupBy("key").agg(F.count("*").alias("different"), F.sum("copies").alias("n"), F.max("recurs").alias("recurs")).where("n > 1 OR recurs").select("key", "different")
    wanted = pieces.join(stored(keys, "repeated-keys"), "key").groupBy("holder", "content").agg(
        F.collect_list(F.struct("key", "piece", "copies", "different", "start", "size")).alias("wanted"))
    found = stored(texts.join(wanted, ["holder", "content"]).select(F.explode(F.expr(
        "transform(wanted, w -> struct(w.key, w.piece, w.copies, w.different, substring(text, w.start + 1, w.size) AS bytes))")).alias("p")).select("p.*"), "piece-bytes")
    matches = indexed_matches(found.where(F.col("different") <= most_pieces), length)
    frequent = found.where(F.col("different") > most_pieces)
    if not frequent.isEmpty():
        matches = matches.unionAll(counted_matches(frequent, length))
    runs = places.join(stored(matches, "matches"), ["key", "piece"]).groupBy("holder", "content").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).cast("long").alias("start"), (F.col("start") + F.col("last") + length).cast("long").alias("end"))).alias("runs"))
    return docs.select(F.struct(*docs.columns).alias("row"), *identity).join(stored(merged(runs), "repeats"), ["holder", "content"], "left").select(
        "row", F.coalesce("repeats", F.expr(f"cast(array() AS {REPEATS})")).alias("found")).select("row.*", "found").withColumn(
        "repeats", F.col("found")).drop("found")


def bytes_left(text: str = "text", repeats: str = "repeats") -> Column:
    """The bytes of a text without its repeats."""
    return F.expr(f"""CASE WHEN size({repeats}) = 0 THEN binary(coalesce({text}, '')) ELSE unhex(array_join(zip_with(
        concat(array(0L), {repeats}.end), concat({repeats}.start, array(bigint(octet_length({text})))),
        (a, b) -> hex(substring(binary({text}), int(a) + 1, int(b - a)))), '')) END""")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, and what is left without it?"""
    found = find_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2(bytes_left(), 256).alias("kept_sha256"))
