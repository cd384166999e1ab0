"""Token counts of whole texts without encoding most of their words.

Which vocabulary strings encode alone as one token is proved once with the tokenizer
itself. A text is then split as the tokenizer splits it; pieces that are such strings
count one each, and only the others are merged, each distinct one once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.llm.storing import table
from supply_metrics.llm.vocabulary import PATTERN, byte_bpe, encode, tokenizer, vocabulary_path

#: Merged pieces remembered in a process; beyond them it starts anew.
REMEMBERED = 500_000


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer encodes as exactly one token when they stand alone."""
    encoding, texts = byte_bpe(path), []
    for token in encoding.token_byte_values():
        try:
            texts.append(token.decode())
        except UnicodeDecodeError:  # a part of a character
            pass
    encoded = tokenizer(path).encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1)


class TokenCounter(dict):
    """Counts tokens; as a dict it holds the counts of pieces that had to be merged."""

    def __init__(self, path: str):
        super().__init__()
        self.path, self.whole = path, whole_tokens(path)
        self.pieces = regex.compile(PATTERN)
        special = sorted(byte_bpe(path).special_tokens_set, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = n = len(encode(self.path, piece))
        return n

    def count(self, text: str) -> int:
        parts = self.special.split(text)  # a special string is one token
        total = len(parts) - 1
        for part in parts:
            pieces = self.pieces.findall(part)
            others = [p for p in pieces if p not in self.whole]
            total += len(pieces) - len(others) + sum(map(self.__getitem__, others))
        return total


@lru_cache(maxsize=4)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` for each row; a NULL text counts as empty.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can read.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(compute, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens is each document, and which ones exceed a context of 1,024?"""
    return count_tokens(table(spark, folder, "documents"), vocabulary_path())
