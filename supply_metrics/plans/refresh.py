"""Gold refresh: full rebuild, month refresh, refresh audit, and merging late rows into silver.

A month refresh reads only the silver partitions of the chosen months
(partition pruning), recomputes those months of both gold facts and replaces
exactly those month folders. A month that no longer has rows is emptied. The
customer dimension is read whole, so a customer whose business unit changed
only reaches refreshed months; ``customer_unit_changes`` finds such customers
and they call for a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics import schemas
from supply_metrics.operators import conform, skew
from supply_metrics.operators.survivor import EXTRACTED_AT
from supply_metrics.plans import pipeline
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES
from supply_metrics.session import fresh_dir, shared_dir
from supply_metrics.sources import storage
from supply_metrics.sources.extracts import Sources
from supply_metrics.sources.storage import MONTH

FACTS = {"order_line": "fact_order_line_gold", "batch": "fact_batch_gold"}


def full_rebuild(spark: SparkSession, silver_dir: str, gold_dir: str) -> None:
    """Recompute both gold facts from silver and replace every month; dimensions untouched."""
    s = pipeline.read_silver(spark, silver_dir)
    lines, batches = pipeline.gold_facts(s["fact_order_line_silver"], s["fact_batch_silver"],
                                         s["dim_customer"], pipeline.stored_hot_customers(spark, silver_dir))
    storage.run_concurrently({
        "order_line": lambda: storage.write_fact(lines, gold_dir, FACTS["order_line"], pipeline.scattered(s["dim_customer"])),
        "batch": lambda: storage.write_fact(batches, gold_dir, FACTS["batch"], rebalance=False),
    })


def latest_silver_month(spark: SparkSession, silver_dir: str) -> int | None:
    """The greatest month of the stored silver line fact (NULL when it is empty).

    Months are tried from the last folder on, so that only one is read, or a few if the last ones are empty.
    """
    lines = storage.read_stored(spark, silver_dir, "fact_order_line_silver",
                                schemas.FACT_ORDER_LINE_SILVER)
    months = reversed(storage.partition_values(spark, silver_dir, "fact_order_line_silver"))
    return next((m for m in months if not lines.where(F.col(MONTH) == m).isEmpty()), None)


def refresh_months(spark: SparkSession, silver_dir: str, gold_dir: str,
                   months: Iterable[int | None] | None = None, facts: Iterable[str] = FACTS) -> list[int | None]:
    """Recompute the given months (default: latest silver month) of both gold facts, or of some.

    Other months keep their files. Rerunning gives the same stored facts.
    Returns the refreshed months.
    """
    if months is None:
        latest = latest_silver_month(spark, silver_dir)
        months = [] if latest is None else [latest]
    months = sorted(set(months), key=lambda m: (m is None, m))
    if not months:
        return []
    read = lambda name, schema: storage.read_stored(spark, silver_dir, name, schema)
    in_s = storage.in_partitions(MONTH, months)
    silver_lines = read("fact_order_line_silver", schemas.FACT_ORDER_LINE_SILVER).where(in_s)
    silver_batches = read("fact_batch_silver", schemas.FACT_BATCH_SILVER).where(in_s)
    customers = read("dim_customer", schemas.DIM_CUSTOMER)
    lines, batches = pipeline.gold_facts(silver_lines, silver_batches, customers,
                                         pipeline.stored_hot_customers(spark, silver_dir))

    # Gold rows are 1:1 with silver rows, so a month has gold rows exactly when
    # its silver partition has rows.
    def replace(fact, silver, gold):
        def job():
            present = lambda: [r[MONTH] for r in silver.select(MONTH).distinct().collect()]
            scattered = fact == "order_line" and pipeline.scattered(customers)
            storage.overwrite_partitions(gold, gold_dir, FACTS[fact], MONTH, months, present, scattered)
        return job

    jobs = {"order_line": replace("order_line", silver_lines, lines), "batch": replace("batch", silver_batches, batches)}
    storage.run_concurrently({fact: jobs[fact] for fact in facts})
    return months


def gold_month_counts(spark: SparkSession, gold_dir: str, refreshed: Iterable[int] | None = None) -> DataFrame:
    g = pipeline.read_gold(spark, gold_dir)
    out = reduce(DataFrame.unionByName, [storage.month_counts(g[table], fact)
                                         for fact, table in FACTS.items()])
    if refreshed is not None:
        out = out.withColumn("refreshed", F.col(MONTH).isin(list(refreshed)))
    return out


def gold_full_rebuild(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the layers, rebuild both gold facts in full; rows per fact and month."""
    layers = pipeline.build_layers(spark, raw_dir)
    full_rebuild(spark, layers.silver, layers.gold)
    return gold_month_counts(spark, layers.gold)


def gold_month_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the layers, refresh the latest month; rows per fact and month, refreshed or not."""
    layers = pipeline.build_layers(spark, raw_dir)
    months = refresh_months(spark, layers.silver, layers.gold)
    return gold_month_counts(spark, layers.gold, months)


def partition_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month: rows before and after, and whether the multiset of rows changed."""
    b = before.select(MONTH, F.col("n").alias("n_before"), F.col("h1").alias("b1"),
                      F.col("h2").alias("b2"))
    a = after.select(MONTH, F.col("n").alias("n_after"), F.col("h1").alias("a1"),
                     F.col("h2").alias("a2"))
    j = b.join(a, MONTH, "full")
    same = (F.coalesce(F.col("n_before"), F.lit(0)) == F.coalesce(F.col("n_after"), F.lit(0))) \
        & F.col("b1").eqNullSafe(F.col("a1")) & F.col("b2").eqNullSafe(F.col("a2"))
    return j.select(MONTH, F.coalesce(F.col("n_before"), F.lit(0)).cast("bigint").alias("n_before"),
                    F.coalesce(F.col("n_after"), F.lit(0)).cast("bigint").alias("n_after"),
                    (~same).alias("content_changed"))


def audited_refresh(spark: SparkSession, silver_dir: str, gold_dir: str,
                    months: Sequence[int] | None = None) -> DataFrame:
    """Refresh months of gold and report, per month, rows and content before and after.

    The stored fact is copied to the shared folder before the refresh runs, so a
    reported change can be looked up row by row.
    """
    table, copy_dir = FACTS["order_line"], fresh_dir(spark, "before-refresh")
    read = lambda layer: storage.read_stored(spark, layer, table, schemas.FACT_ORDER_LINE_GOLD)
    storage.write_fact(read(gold_dir), copy_dir, table, rebalance=False)
    refresh_months(spark, silver_dir, gold_dir, months)
    return partition_diff(storage.month_digest(read(copy_dir)), storage.month_digest(read(gold_dir)))


def dq_partition_diff(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh audit of the latest month with silver unchanged: every month unchanged."""
    layers = pipeline.build_layers(spark, raw_dir)
    return audited_refresh(spark, layers.silver, layers.gold)


# ---- merging late rows into stored silver -------------------------------------

def _late(df: DataFrame, since: datetime) -> DataFrame:
    return df.where(F.col(EXTRACTED_AT) > F.lit(since))


def merge_late_rows(spark: SparkSession, extracts: dict[str, DataFrame], plants: DataFrame,
                    products: DataFrame, silver_dir: str, since: datetime,
                    month_days: int = 30, gold_dir: str | None = None) -> list[int]:
    """Merge rows extracted after ``since`` into the stored silver layer.

    ``extracts`` hold every row (old and late). Keys touched by a late row are
    recomputed from all of their rows and replace their stored version; a key
    whose evidence now fails validation is deleted. Touched keys are:

    * customers and batches with a late row (their dimension / fact rows),
    * order ids with a late order, shipment or link row,
    * order ids that reference a touched customer or batch in any version,
      since their validity may have changed.

    Only the months in which rows change are rewritten; they are returned. With
    ``gold_dir``, the same months of the same gold fact are refreshed before a merge counts
    as done, so a line that moves to another month leaves its old one there too. Then
    gold follows the customers (see :func:`follow_dimensions`). A merge that was stopped
    is completed by running it again.
    """
    months: set[int | None] = set()
    refreshed: set[int | None] = set()  # gold's months of lines, which have the new customers' units then

    def rewritten(fact: str) -> Callable[[storage.Merged], None]:
        def refresh(merged: storage.Merged) -> None:
            months.update(merged.values)
            if gold_dir:
                refresh_months(spark, silver_dir, gold_dir, merged.values, [fact])
                refreshed.update(merged.values if fact == "order_line" else [])
        return refresh

    shared_dir(spark)
    e = extracts
    # customers: the dimension is small and made anew from the extracts, never from its stored self
    late_customers = _late(e["customer_accounts"], since).select("customer_id").distinct()
    customers = conform.dim_customer(e["customer_accounts"]).checkpoint()
    storage.write_table(customers, silver_dir, "dim_customer")
    storage.write_table(conform.dim_business_unit(customers), silver_dir, "dim_business_unit")

    # batches: recompute touched ids, rewrite the months they were or are in
    late_batches = _late(e["batch_records"], since).select("batch_id").distinct()
    fresh_batches = conform.silver_batch(
        e["batch_records"].join(late_batches, "batch_id", "left_semi"), plants, products, month_days)
    _merge_fact(spark, silver_dir, "fact_batch_silver", schemas.FACT_BATCH_SILVER, "batch_id",
                late_batches, fresh_batches, rewritten("batch"))

    # order lines
    late_ids = (_late(e["order_lines"], since).select("order_id")
                .unionByName(_late(e["shipments"], since).select("order_id"))
                .unionByName(_late(e["order_batch_links"], since).select("order_id")))
    hot = skew.HotKeys.of(e["order_lines"], "customer_id")
    hot_batches = skew.HotKeys.of(e["order_batch_links"], "batch_id")
    by_customer = skew.salted_join(e["order_lines"].select("order_id", "customer_id"),
                                   late_customers, "customer_id", "left_semi", hot,
                                   "order_id").select("order_id")
    by_batch = skew.salted_join(e["order_batch_links"], late_batches, "batch_id", "left_semi", hot_batches,
                                "order_id").select("order_id")
    touched = late_ids.unionByName(by_customer).unionByName(by_batch).distinct().checkpoint()
    batches = storage.read_stored(spark, silver_dir, "fact_batch_silver", schemas.FACT_BATCH_SILVER)
    only = lambda df: df.join(touched, "order_id", "left_semi")
    fresh_lines = conform.silver_order_line(
        only(e["order_lines"]), only(e["shipments"]), only(e["order_batch_links"]),
        customers, batches, plants, products, month_days, hot, hot_batches)
    _merge_fact(spark, silver_dir, "fact_order_line_silver", schemas.FACT_ORDER_LINE_SILVER,
                "order_id", touched, fresh_lines, rewritten("order_line"))
    if gold_dir:
        months.update(follow_dimensions(spark, silver_dir, gold_dir, refreshed))
    return sorted(months, key=lambda m: (m is None, m))


def follow_dimensions(spark: SparkSession, silver_dir: str, gold_dir: str, refreshed: Iterable[int | None] = ()) -> list[int | None]:
    """Bring gold's lines and dimensions in step with silver's dimensions; returns the months refreshed.

    Gold's customers still say which unit each line was given. Months with lines of
    customers whose unit differs now are refreshed first and the dimensions replaced
    last, so a stopped run finds the same months again. Months of lines ``refreshed`` since
    silver's customers were last written are in step already.
    """
    unit = lambda layer, name: storage.read_stored(spark, layer, "dim_customer", schemas.DIM_CUSTOMER).select(
        "customer_id", F.col("business_unit").alias(name))
    moved = unit(silver_dir, "now").join(unit(gold_dir, "before"), "customer_id", "left").where("NOT now <=> before").select("customer_id")
    months = []
    if not moved.isEmpty():
        lines = storage.read_stored(spark, silver_dir, "fact_order_line_silver", schemas.FACT_ORDER_LINE_SILVER)
        theirs = lines.select("customer_id", MONTH).distinct().join(moved, "customer_id", "left_semi")
        months = [r[0] for r in theirs.select(MONTH).distinct().collect() if r[0] not in refreshed]
    refresh_months(spark, silver_dir, gold_dir, months, ["order_line"])
    pipeline.copy_dimensions(spark, silver_dir, gold_dir)
    return months


def _merge_fact(spark: SparkSession, silver_dir: str, name: str, schema, key: str,
                touched: DataFrame, fresh: DataFrame, then) -> None:
    """Replace the stored rows of touched keys by their fresh rows, month by month."""
    storage.merge_by_key(spark, silver_dir, name, schema, key, MONTH, touched, fresh, then)


LATE_FROM = datetime(2026, 9, 1, tzinfo=timezone.utc)


def _merged_layers(spark: SparkSession, raw_dir: str, since: datetime, before_dir: str | None = None) -> pipeline.Layers:
    """Silver and gold of the rows extracted up to ``since``, with all later rows merged in.

    ``before_dir`` gets a copy of gold as it was before the merge.
    """
    src = Sources.read(spark, raw_dir)
    early = {n: df.where(F.col(EXTRACTED_AT) <= F.lit(since)) for n, df in src.extracts().items()}
    layers = pipeline.Layers(*(fresh_dir(spark, f"late-rows-{n}") for n in ("bronze", "silver", "gold")))
    pipeline.build_silver_from(spark, early, layers.silver, src.plants, src.products)
    pipeline.build_gold(spark, layers.silver, layers.gold)
    if before_dir:
        gold = pipeline.read_gold(spark, layers.gold)
        for name in FACTS.values():
            storage.write_fact(gold[name], before_dir, name, rebalance=False)
        pipeline.copy_dimensions(spark, layers.gold, before_dir)
    merge_late_rows(spark, src.extracts(), src.plants, src.products, layers.silver, since, gold_dir=layers.gold)
    return layers


def silver_line_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The conformed line fact after late rows were merged into its earlier state."""
    layers = _merged_layers(spark, raw_dir, LATE_FROM)
    return storage.read_stored(spark, layers.silver, "fact_order_line_silver", schemas.FACT_ORDER_LINE_SILVER)



def changed_rows(before: DataFrame, after: DataFrame, label: Column, *by: str) -> DataFrame:
    """Rows before and after, and how many of them the other side lacks, in all or by columns such as the month."""
    side = lambda df, sign: df.withColumn("sign", F.lit(sign))
    rows = side(before, -1).unionByName(side(after, 1)).groupBy(*before.columns).agg(
        F.count_if(F.col("sign") < 0).alias("n_before"), F.count_if(F.col("sign") > 0).alias("n_after"))
    total = lambda c: F.sum(c).cast("bigint")
    return rows.groupBy(label, *by).agg(
        total("n_before").alias("n_before"), total("n_after").alias("n_after"),
        total(F.greatest(F.col("n_before") - F.col("n_after"), F.lit(0))).alias("n_removed"),
        total(F.greatest(F.col("n_after") - F.col("n_before"), F.lit(0))).alias("n_added"))


def late_rows_to_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What do late rows change in the reporting facts? Rows removed and added per fact and month."""
    before_dir = fresh_dir(spark, "gold-before-late-rows")
    layers = _merged_layers(spark, raw_dir, LATE_FROM, before_dir)
    after = pipeline.read_gold(spark, layers.gold)
    return reduce(DataFrame.unionByName, [
        changed_rows(storage.read_stored(spark, before_dir, table, after[table].schema), after[table], F.lit(fact).alias("fact"), MONTH)
        for fact, table in FACTS.items()])


def gold_star_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What do late rows change in the dimensions of the reporting layer? Rows removed and added per table."""
    before_dir = fresh_dir(spark, "gold-before-late-rows")
    after = pipeline.read_gold(spark, _merged_layers(spark, raw_dir, LATE_FROM, before_dir).gold)
    return reduce(DataFrame.unionByName, [
        changed_rows(storage.read_stored(spark, before_dir, name, schema), after[name], F.lit(name).alias("table_name"))
        for name, schema in schemas.DIMENSIONS.items()])


GOLD_FULL_REBUILD_SQL = CONFORMED_STAR_CTES + """
SELECT 'order_line' AS fact, month_index, CAST(count(*) AS BIGINT) AS n_rows
FROM gold_order_line GROUP BY month_index
UNION ALL
SELECT 'batch', month_index, count(*) FROM gold_batch GROUP BY month_index
"""
GOLD_MONTH_REFRESH_SQL = CONFORMED_STAR_CTES + """
SELECT fact, month_index, n_rows,
       month_index = (SELECT max(month_index) FROM silver_order_line) AS refreshed
FROM (SELECT 'order_line' AS fact, month_index, CAST(count(*) AS BIGINT) AS n_rows
      FROM gold_order_line GROUP BY month_index
      UNION ALL
      SELECT 'batch', month_index, count(*) FROM gold_batch GROUP BY month_index)
"""
DQ_PARTITION_DIFF_SQL = CONFORMED_STAR_CTES + """
SELECT month_index, CAST(count(*) AS BIGINT) AS n_before, CAST(count(*) AS BIGINT) AS n_after,
       false AS content_changed
FROM gold_order_line GROUP BY month_index
"""
