"""How five document filters interact: what each removes after the others, in every order.

Word counts and distinct words come from the sparse document-term matrix. The flags of
all documents are then reduced to counts by combination of failed filters, from which
every order of the filters follows without another look at the documents.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from supply_metrics.llm.storing import table
from supply_metrics.llm.term_matrix import row_totals, term_matrix

FILTERS = "ABCDE"
#: A: fewer words. B: a smaller percentage of distinct words. C: a larger percentage of capital letters.
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 3
SYMBOLS = b"#$%&*|"  # D: any of them
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that don't begin a character in UTF-8


def without(text: bytes, dropped: bytes) -> int:
    return len(text.translate(None, dropped))


#: What C, D and E need to know of a text; equal texts have equal contents.
FACTS = {
    "c": (pa.bool_(), lambda t: 100 * (len(t) - without(t, CAPITALS)) > MAX_CAPITALS_PERCENT * without(t, CONTINUATION)),
    "d": (pa.bool_(), lambda t: without(t, SYMBOLS) < len(t)),
    "content": (pa.binary(), xxh3_128_digest),
}


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (a letter for each failed filter), ``good``, ``toxic`` and the number ``n`` of such documents."""
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), "text")
    matrix, _ = term_matrix(rows, facts=FACTS)
    flags = row_totals(matrix).select("id", "part", "content", F.concat(
        F.when(F.col("n_words") < MIN_WORDS, "A").otherwise(""),
        F.when(100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"), "B").otherwise(""),
        F.when(F.col("c"), "C").otherwise(""), F.when(F.col("d"), "D").otherwise("")).alias("failed"))
    labelled = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    # Equal texts are reduced to one row per kind before they meet, so a text may have any number of copies.
    same = flags.join(labelled, "id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}).groupBy(
        "content", *kind, "id").agg(F.count("*").alias("n"))
    kinds = same.groupBy("content", *kind).agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("without_id"))
    leads = F.col("first.id") == F.min("first.id").over(Window.partitionBy("content"))
    # Copies of a text fail E, but for the rows of its smallest id and those without an id.
    fresh = F.col("without_id") + F.when(leads, F.col("first.n")).otherwise(0)
    by_e = F.array(F.struct(F.lit("").alias("e"), F.col("fresh").alias("n")), F.struct(F.lit("E").alias("e"), (F.col("n") - F.col("fresh")).alias("n")))
    return kinds.withColumn("fresh", fresh).withColumn("x", F.explode(by_e)).where("x.n > 0").groupBy(
        "part", F.concat("failed", "x.e").alias("failed"), "good", "toxic").agg(F.sum("x.n").alias("n"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` (all 120) and ``step``; counts are of documents of the part.

    ``part`` is the language, empty for NULL. ``kept`` pass this step and all before;
    ``removed`` fall at this step; ``redundant`` fail its filter but fell before;
    ``unique_fails`` fail its filter alone; ``good_lost`` and ``toxic_lost`` are removed here
    and labelled so; ``shapley`` sums what the filter removes over all orders. NULL texts
    are empty. Of equal texts all but those of the smallest ``doc_id`` fail E. Rows without
    an id have no labels and never fail E. Several labels of a document count as one that has all their ones.
    """
    steps = F.array(*(F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(step + 1).alias("step"), F.lit(order[step]).alias("filter"),
                               F.lit("".join(order[:step])).alias("before")) for order in permutations(FILTERS) for step in range(5)))
    rows = failure_counts(docs, labels).withColumn("s", F.explode(steps)).select("*", "s.*")
    fails = F.col("failed").contains(F.col("filter"))
    # Deleting the letters of earlier filters shortens the failed ones if any of those failed.
    fell = F.expr("translate(failed, before, '') != failed")
    removed = fails & ~fell
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")
    share = F.when(fails, F.col("n") * F.lit(120) / F.length("failed")).otherwise(0).cast("long")  # 120 orders: every failed filter leads equally often
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~fell).alias("kept"), total(removed).alias("removed"), total(fails & fell).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"), F.sum(share).alias("shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which filter removes what, and what do good documents lose, in every order of five filters?"""
    return filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))
