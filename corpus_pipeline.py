"""From raw documents to training sequences, in stages that are each stored.

Documents that break a quality rule go, one document of each group of near-duplicates
stays, secrets are masked, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supply_metrics.llm.credentials import mask_secrets
from supply_metrics.llm.packing import pack_documents
from supply_metrics.llm.quality_rules import keep_good
from supply_metrics.llm.simhash import keep_one_of_each
from supply_metrics.llm.storing import stored, table
from supply_metrics.llm.vocabulary import vocabulary_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each(docs)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_secrets(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, vocabulary_path(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", mask_live_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces, with their ids, of the documents that every stage keeps."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
