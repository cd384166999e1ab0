"""A sparse document-term matrix of a whole corpus, in shards.

Each shard holds the rows of some documents in compressed sparse row form:
``starts`` says where a document's entries begin, ``counts`` how often each word occurs,
and ``terms`` where in the shard's ``numbers`` it stands, which number the words alike in
the whole corpus. A shard is a row, and Spark holds many rows at once, so shards are cut by
the size of their texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

SHARD_BYTES = 1 << 18
#: Columns computed from the text of each document: name to Arrow type and function of the bytes.
Facts = dict[str, tuple[pa.DataType, Callable[[bytes], object]]]


def lists(values: np.ndarray | pa.Array, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def cut(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices whose texts have about ``SHARD_BYTES``, but for a single longer one at the end."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    window = np.concatenate([[0], ends[:-1]]) // SHARD_BYTES
    borders = [0, *(np.flatnonzero(np.diff(window)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(borders, borders[1:]) if b > a)


def shards_of(docs: DataFrame, text: str, facts: Facts) -> DataFrame:
    """One row for each slice of documents that :func:`cut` gives, with the ``words`` behind its ``numbers``."""
    others = [c for c in docs.columns if c != text]
    names = [*others, *facts]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in cut(batch, text))
        for number, batch in enumerate(parts):
            texts = [value.as_py() or b"" for value in batch.column(text)]
            place: dict[bytes, int] = {}
            terms, counts, sizes = [], [], []
            for value in texts:
                found = Counter(value.split())  # bytes split at ASCII white space only
                terms.extend([place.setdefault(word, len(place)) for word in found])
                counts.extend(found.values())
                sizes.append(len(found))
            shard = (TaskContext.get().partitionId() << 32) + number
            rows = pa.StructArray.from_arrays(
                [*(batch.column(c) for c in others), *(pa.array(map(fact, texts), kind) for kind, fact in facts.values())], names)
            whole = lambda values: lists(values, [len(values)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), whole(rows), whole(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))),
                 whole(pa.array(terms, pa.int32())), whole(pa.array(counts, pa.int32())), whole(pa.array(list(place), pa.binary())),
                 whole(pa.array(np.fromiter(map(xxh3_64_intdigest, place), np.uint64, len(place)).view(np.int64)))],
                ["shard", "docs", "starts", "terms", "counts", "words", "hashes"])

    row = ", ".join([*(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema if f.name != text),
                     *(f"`{name}`: {from_arrow_type(kind).simpleString()}" for name, (kind, _) in facts.items())])
    return docs.mapInArrow(count, f"shard long, docs array<struct<{row}>>, starts array<long>, terms array<int>, "
                                  "counts array<int>, words array<binary>, numbers array<long>")


def term_matrix(docs: DataFrame, text: str = "text", facts: Facts | None = None) -> tuple[DataFrame, DataFrame]:
    """The matrix, one row per shard, and its dictionary (``number``, ``word``).

    Words are maximal runs of other characters than ASCII white space, case kept, as
    UTF-8 bytes. ``docs`` holds the other columns of each document, in the order of
    ``starts``, which has one entry more than there are documents; ``facts`` adds columns
    computed from its text. A NULL or empty text is a row without entries. Nothing is
    stored: each use of the matrix or the dictionary reads the texts, shard by shard.

    A word's number is its 64-bit hash, so all tasks agree on it without a look-up. The
    dictionary is only computed where it is used. Should two words ever share a number, it
    shows both, and their entries in a document stay apart.
    """
    matrix = shards_of(docs.withColumn(text, F.col(text).cast("string").cast("binary")), text, facts or {})
    dictionary = matrix.select(F.explode(F.arrays_zip("numbers", "words")).alias("w")).select(
        F.col("w.numbers").alias("number"), F.col("w.words").alias("word")).distinct()
    return matrix.drop("words"), dictionary


def row_totals(matrix: DataFrame) -> DataFrame:
    """Each document's other columns with ``n_words``, its row sum, and ``n_distinct``, its entries."""
    doc = matrix.schema["docs"].dataType.elementType

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                starts, counts = row["starts"].flatten().to_numpy(), row["counts"].flatten().to_numpy()
                before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                docs = row["docs"].flatten()
                yield pa.RecordBatch.from_arrays(
                    [*docs.flatten(), pa.array(before[starts[1:]] - before[starts[:-1]]), pa.array(np.diff(starts))], [*doc.names, "n_words", "n_distinct"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in doc)
    return matrix.select("docs", "starts", "counts").mapInArrow(total, f"{fields}, n_words long, n_distinct long")
