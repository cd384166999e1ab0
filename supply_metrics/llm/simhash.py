"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has a bit set where more than half of its shingle hashes have
it; similar texts differ in few bits. Two fingerprints that differ in at most ``d``
bits agree in two of ``d + 2`` blocks of bits, so joining on each pair of blocks
brings all of them together; the exact distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from supply_metrics.llm.blocks import in_blocks, runs, spanning_links
from supply_metrics.llm.components import connected_components
from supply_metrics.llm.storing import stored, table

SEED = 42
#: Fingerprints of one piece of a block; a block compares two pieces.
PIECE_ROWS = 2048


def shingle_hashes(text: bytes | None, shingle_words: int) -> np.ndarray:
    """XXH64 of every run of ``shingle_words`` words, or of all words if there are fewer."""
    words = (text or b"").lower().split()  # on bytes: only A-Z, and only ASCII white space
    if len(words) <= shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint for each array of hashes; zero for an empty one."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    out = np.zeros(len(hashes), np.uint64)
    if not sizes.sum():
        return out.view(np.int64)
    # Four counters of 16 bits are summed at once; a part of under 2**16 hashes can't overflow them.
    most = 2**16 - 1
    owner = np.repeat(np.arange(len(hashes)), -(-sizes // most))
    first = np.concatenate([np.arange(s, s + n, most) for s, n in zip(np.cumsum(sizes) - sizes, sizes) if n])
    every, ones = np.concatenate(hashes), np.zeros((64, len(hashes)), np.int64)
    for k in range(16):
        sums = np.add.reduceat((every >> np.uint64(k)) & np.uint64(0x0001000100010001), first)
        for lane in range(4):
            np.add.at(ones[k + 16 * lane], owner, ((sums >> np.uint64(16 * lane)) & np.uint64(most)).astype(np.int64))
    for bit in range(64):
        out |= (2 * ones[bit] > sizes).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


def content_hash() -> Column:
    """With ``doc_id`` it tells rows apart that share an id by mistake."""
    return F.xxhash64(F.col("text").cast("string"))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``content`` and ``fingerprint`` (longs) of each row; zero for a text without words or NULL."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            bits = majority_bits([shingle_hashes(t.as_py(), shingle_words) for t in texts])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits)], ["doc_id", "content", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), content_hash().alias("content"), F.col("text").cast("string"))
    return rows.mapInArrow(compute, "doc_id long, content long, fingerprint long")


def block_masks(distance: int) -> list[int]:
    """The bits of each pair of ``distance + 2`` blocks, as signed 64-bit numbers."""
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, distance: int = 3, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``a``, ``b``: links that connect the distinct fingerprints within ``distance`` bits.

    ``prints`` has ``node`` and ``fingerprint``. Within a block only connecting links
    are kept, so a large group of near copies doesn't yield all its pairs.
    """
    keys = F.explode(F.array(*(
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(block_masks(distance))
    )))
    rows = prints.select("node", "fingerprint", keys.alias("k")).select("node", "fingerprint", "k.pair", "k.bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["pair", "bits", "low", "high"]):
            bits, node = run["fingerprint"].to_numpy(), run["node"].to_numpy()
            a, b = spanning_links(len(bits), lambda i, left: np.bitwise_count((bits[left] ^ bits[i]).view(np.uint64)) <= distance)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return in_blocks(rows, ["pair", "bits"], "fingerprint", piece_rows).mapInArrow(compare, "a long, b long")


def classified(docs: DataFrame, shingle_words: int, distance: int, piece_rows: int) -> DataFrame:
    """``doc_id``, ``content``, ``fingerprint``, ``class`` (its smallest fingerprint) and ``component_id`` of each row."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = near_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), distance, piece_rows)
    found = connected_components(links, "a", "b").select(F.col("node").alias("fingerprint"), F.col("component").alias("class"))
    linked = found.join(distinct, "fingerprint").groupBy("class").agg(F.min("first_id").alias("component_id"))
    classes = distinct.join(found.join(linked, "class"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("class", "fingerprint").alias("class"), F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``distance``
    differing bits lead to, the document's own included. Texts without words, empty or
    NULL, share fingerprint zero and link like any other. Repeated rows are returned as
    often as they come. A group in which no row has an id has none either. Equal fingerprints are compared once, whatever their number.
    """
    return classified(docs, shingle_words, distance, piece_rows).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 3, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one of the smallest ``doc_id``.

    Of repeated rows one stays. Rows without an id give way to those with one. Different
    texts that share an id are judged each.
    """
    key = ["doc_id", "content"]
    rows = stored(classified(docs, shingle_words, distance, piece_rows).groupBy("class", *key).agg(F.count("*").alias("copies")), "near-duplicate-rows")
    best = rows.groupBy("class").agg(F.count("*").alias("members"), F.min(F.struct(F.col("doc_id").isNull(), *key)).alias("best"))
    stays = F.struct(F.col("doc_id").isNull(), *key).eqNullSafe(F.col("best")) | F.col("best").isNull()
    # Documents without any copy, which are most, need no entry.
    copied = stored(rows.join(best.where("members > 1"), "class", "left").withColumn("stays", stays).where("copies > 1 or not stays").select(
        F.col("doc_id").alias("copied_id"), F.col("content").alias("copied_content"), "stays"), "copied-rows")
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), content_hash().alias("content"))
    same = F.col("doc_id").eqNullSafe(F.col("copied_id")) & (F.col("content") == F.col("copied_content"))
    single = whole.join(copied, same, "left_anti")
    repeated = whole.join(copied.where("stays"), same, "left_semi").dropDuplicates(key)
    return single.unionAll(repeated).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: which copies would a training set repeat?"""
    return near_duplicates(table(spark, folder, "documents"))
