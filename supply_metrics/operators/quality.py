"""Data-quality checks that return counts or offending rows as DataFrames.

Nothing here asserts on the driver: each check is a distributed aggregate a
scheduler can store, alert on, or compare between runs. References are
pre-aggregated before they are matched against their parent keys, so a hot
key (one customer holding a tenth of the lines) is collapsed map-side and
never sent whole to one task.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supply_metrics.functions.columns import month_of
from supply_metrics.functions.measures import MEASURES
from supply_metrics.operators import conform
from supply_metrics.operators.skew import salted_join
from supply_metrics.operators.survivor import EXTRACTED_AT

ACCOUNTING_REASONS = ["duplicate", "no_shipment", "no_link", "customer", "batch", "domain",
                      "quantity", "kept"]


def _marker(df: DataFrame, key: str, alias: str, flag: str) -> DataFrame:
    """The keys of a table, which must be unique, as a lookup (alias, flag=true) for left joins."""
    return df.select(F.col(key).alias(alias), F.lit(True).alias(flag))


def _with_all(names: Sequence[str], counts: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Counts for a fixed list of names, 0 for names absent from ``counts``."""
    spark = counts.sparkSession
    listing = spark.createDataFrame([(i, n) for i, n in enumerate(names)], f"_pos int, {name_col} string")
    return (listing.join(counts, name_col, "left")
            .select(name_col, F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias(value_col),
                    "_pos")
            .orderBy("_pos").drop("_pos"))


def row_accounting(order_lines: DataFrame, shipments: DataFrame, order_batch_links: DataFrame,
                   customers: DataFrame, batches: DataFrame, plants: DataFrame,
                   products: DataFrame, hot_customers: Collection = (),
                   hot_batches: Collection = ()) -> DataFrame:
    """Give every raw order-line row its first failing reason, or 'kept', and count them.

    Only the survivor of each order id is classified; every other raw row is a
    duplicate, counted as raw rows minus survivors inside the same aggregate.
    So no step ever needs all copies of one order id together: the dedupe
    keeps one row per key in each map task before its shuffle.
    """
    rows = conform.order_survivors(order_lines).drop(EXTRACTED_AT)
    ships = conform.shipment_survivors(shipments).select("order_id", "qty_shipped",
                                                         F.lit(True).alias("_has_ship"))
    links = conform.link_survivors(order_batch_links).select("order_id", "batch_id",
                                                             F.lit(True).alias("_has_link"))
    x = rows.join(ships, "order_id", "left").join(links, "order_id", "left")
    x = salted_join(x, _marker(customers, "customer_id", "customer_id", "_cust"), "customer_id",
                    "left", hot_customers, "order_id")
    x = salted_join(x, _marker(batches, "batch_id", "batch_id", "_batch"), "batch_id", "left",
                    hot_batches, "order_id")
    x = (x.join(_marker(plants, "plant_id", "plant_id", "_plant"), "plant_id", "left")
         .join(_marker(products, "product_id", "product_id", "_product"), "product_id", "left"))
    reason = (F.when(F.col("_has_ship").isNull(), "no_shipment")
              .when(F.col("_has_link").isNull(), "no_link")
              .when(F.col("_cust").isNull(), "customer")
              .when(F.col("_batch").isNull(), "batch")
              .when(F.col("_plant").isNull() | F.col("_product").isNull(), "domain")
              .when(~conform.valid_quantity(), "quantity")
              .otherwise("kept"))
    # Each survivor counts +1 for its reason and -1 for 'duplicate'; each raw row
    # counts +1 for 'duplicate'. One pass over the survivors, one over the raw rows.
    per_survivor = x.select(F.inline(F.array(
        F.struct(reason.alias("reason"), F.lit(1).alias("n")),
        F.struct(F.lit("duplicate").alias("reason"), F.lit(-1).alias("n")))))
    raw_in = order_lines.select(F.lit("duplicate").alias("reason"), F.lit(1).alias("n"))
    counts = (per_survivor.unionByName(raw_in)
              .groupBy("reason").agg(F.sum("n").alias("n_rows")))
    return _with_all(ACCOUNTING_REASONS, counts, "reason", "n_rows")


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct keys and repeated keys of one table (one row)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.col(key)).alias("n_distinct_keys"),
        F.count_if(F.col("n") > 1).alias("n_repeated_keys"))


def orphan_check(child: DataFrame, ref: str, parent: DataFrame, parent_key: str,
                 name: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (exact)."""
    refs = child.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("n"))
    keys = _marker(parent.select(parent_key).distinct(), parent_key, "_ref", "_found")
    j = refs.join(keys, "_ref", "left")
    orphan = F.col("_ref").isNotNull() & F.col("_found").isNull()
    return j.agg(
        F.lit(name).alias("check_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("n_null"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count_if(orphan).alias("n_orphan_values"))


def _rules_table(df: DataFrame, rules: list[tuple[str, Column | None, Column]]) -> DataFrame:
    """One aggregate computing several (checked, violations) pairs, exploded to rows."""
    structs = [F.struct(F.lit(n).alias("rule"),
                        (F.count(F.lit(1)) if c is None else F.count_if(c)).cast("bigint")
                        .alias("n_checked"),
                        F.count_if(v).cast("bigint").alias("n_violations"))
               for n, c, v in rules]
    return df.agg(F.array(*structs).alias("r")).select(F.inline("r"))


def row_rules(batch_records: DataFrame, order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Row invariants over the survivors of the batch, order and shipment extracts."""
    b = conform.batch_survivors(batch_records)
    o = conform.order_survivors(order_lines)
    s = conform.shipment_survivors(shipments)
    c = F.col
    batch = _rules_table(b, [
        ("batch_end_before_start", None, c("batch_mfg_end_day") < c("batch_start_day")),
        ("batch_release_before_end", None, c("batch_release_day") < c("batch_mfg_end_day")),
    ])
    order = _rules_table(o, [("order_qty_not_positive", None, c("qty_ordered") <= 0)])
    matched = s.join(o.select("order_id", "qty_ordered", F.lit(True).alias("_matched")),
                     "order_id", "left")
    ship = _rules_table(matched, [
        ("ship_qty_negative", None, c("qty_shipped") < 0),
        ("ship_qty_above_ordered", c("_matched").isNotNull(),
         c("_matched").isNotNull() & (c("qty_shipped") > c("qty_ordered"))),
        ("backorder_with_dates", None,
         (c("qty_shipped") == 0) & (c("ship_date_day").isNotNull() | c("delivery_date_day").isNotNull())),
        ("shipped_without_delivery", None, (c("qty_shipped") > 0) & c("delivery_date_day").isNull()),
        ("delivery_before_ship", None, c("delivery_date_day") < c("ship_date_day")),
    ])
    return batch.unionByName(order).unionByName(ship)


def flag_rules(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Consistency of gold flags and QC fields with their definitions."""
    from supply_metrics.operators.rules import expected_qc_result

    c = F.col
    line = _rules_table(lines, [
        ("otif_consistent", None, ~(c("otif") == (c("on_time_delivery") & c("in_full_delivery")))),
        ("backorder_consistent", None, ~(c("backorder") == (c("qty_shipped") == 0))),
        ("on_time_needs_shipment", None, c("on_time_delivery") & ~c("shipped")),
    ])
    # exact match: a NULL QC result is not 'Pass', so the expected flag is never NULL
    expected_rft = (F.coalesce(c("deviation_count") == 0, F.lit(False))
                    & F.coalesce(c("qc_result") == F.lit("Pass"), F.lit(False)))
    batch = _rules_table(batches, [
        ("deviation_flag_consistent", None, ~(c("deviation_flag") == (c("deviation_count") > 0))),
        ("rft_consistent", None,
         c("right_first_time").isNull() | ~c("right_first_time").eqNullSafe(expected_rft)),
        ("qc_matches_deviations", None,
         ~F.coalesce(c("qc_result") == expected_qc_result(c("deviation_count")), F.lit(False))),
    ])
    return line.unionByName(batch)


PERCENT_MEASURES = ["otif_pct", "order_fill_rate_pct", "on_time_delivery_pct",
                    "in_full_delivery_pct", "backorder_rate_pct", "rft_pct",
                    "deviation_rate_per_100_batches"]
DAY_MEASURES = ["batch_mfg_cycle_days", "batch_release_cycle_days"]


def measure_ranges(snapshot: DataFrame) -> DataFrame:
    """Presence and plausibility of each measure of a one-row snapshot."""
    names = list(MEASURES)
    long = snapshot.unpivot([], names, "measure", "value")
    v = F.col("value")
    in_range = F.coalesce(
        F.when(F.col("measure").isin(*DAY_MEASURES), v > 0).otherwise(v.between(0, 100)),
        F.lit(False))
    return long.select("measure", "value", v.isNotNull().alias("present"),
                       in_range.alias("in_range"), (v.isNotNull() & in_range).alias("passed"))


def duplicate_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Exact repeats versus keys re-sent with conflicting content, one row."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy(key).agg(F.sum("n").alias("n"),
                                             F.count(F.lit(1)).alias("versions"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.coalesce(F.sum("versions"), F.lit(0))).cast("bigint")
        .alias("n_exact_repeats"),
        F.count(F.lit(1)).alias("n_distinct_keys"),
        F.count_if(F.col("versions") >= 2).alias("n_conflicting_keys"))


def line_batch_mismatch(lines: DataFrame, batches: DataFrame, hot_batches: Collection = ()) -> DataFrame:
    """Conformed lines whose plant or product differs from their batch's."""
    b = batches.select("batch_id", F.col("plant_id").alias("batch_plant_id"),
                       F.col("product_id").alias("batch_product_id"))
    j = lines.select("order_id", "batch_id", F.col("plant_id").alias("line_plant_id"),
                     F.col("product_id").alias("line_product_id"))
    j = salted_join(j, b, "batch_id", "inner", hot_batches, "order_id")
    differs = (~F.col("line_plant_id").eqNullSafe(F.col("batch_plant_id"))
               | ~F.col("line_product_id").eqNullSafe(F.col("batch_product_id")))
    return j.where(differs).select("order_id", "batch_id", "line_plant_id", "batch_plant_id",
                                   "line_product_id", "batch_product_id")


def customer_unit_changes(customer_accounts: DataFrame) -> DataFrame:
    """Customers whose rows carry two or more distinct non-NULL business units.

    One aggregate per customer: the earliest non-NULL unit is the minimum of
    (extracted_at, unit) pairs; the latest unit is the survivor's unit, the
    maximum of (extracted_at, region, unit) with NULL lowest, which is the
    survivor rule of the customer dimension.
    """
    c = F.col
    agg = customer_accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("business_unit").alias("n_units"),
        F.min(F.when(c("business_unit").isNotNull(),
                     F.struct(EXTRACTED_AT, "business_unit"))).alias("_first"),
        F.max(F.struct(EXTRACTED_AT, "region", "business_unit")).alias("_latest"))
    return agg.where(c("n_units") >= 2).select(
        "customer_id", "n_rows", "n_units", c("_first.business_unit").alias("first_unit"),
        c("_latest.business_unit").alias("latest_unit"))


DEFAULT_CUTOFF = datetime(2026, 9, 1, tzinfo=timezone.utc)


def months_to_refresh(order_lines: DataFrame, shipments: DataFrame,
                      order_batch_links: DataFrame, batch_records: DataFrame,
                      cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Fact months that received extract rows after the cut-off.

    Late order-keyed rows are counted per order id first; only orders that have
    late rows are deduplicated to find their month.
    """
    t = F.lit(cutoff)
    late = lambda df: df.where(F.col(EXTRACTED_AT) > t)
    kinds = (late(order_lines).select("order_id", F.lit("o").alias("kind"))
             .unionByName(late(shipments).select("order_id", F.lit("s").alias("kind")))
             .unionByName(late(order_batch_links).select("order_id", F.lit("l").alias("kind"))))
    per_order = kinds.groupBy("order_id").agg(
        F.count_if(F.col("kind") == "o").alias("o"), F.count_if(F.col("kind") == "s").alias("s"),
        F.count_if(F.col("kind") == "l").alias("l"))
    touched = order_lines.join(per_order.select("order_id"), "order_id", "left_semi")
    months = conform.order_survivors(touched).select(
        "order_id", month_of("order_date_day").alias("month_index"))
    order_side = (per_order.join(months, "order_id", "left")
                  .groupBy("month_index")
                  .agg(F.sum("o").alias("o"), F.sum("s").alias("s"), F.sum("l").alias("l"),
                       F.lit(0).cast("bigint").alias("b")))
    batch_side = (late(batch_records).groupBy(month_of("batch_start_day").alias("month_index"))
                  .agg(F.lit(0).cast("bigint").alias("o"), F.lit(0).cast("bigint").alias("s"),
                       F.lit(0).cast("bigint").alias("l"), F.count(F.lit(1)).alias("b")))
    both = order_side.unionByName(batch_side).groupBy("month_index").agg(
        F.sum("o").cast("bigint").alias("n_order_rows"),
        F.sum("s").cast("bigint").alias("n_shipment_rows"),
        F.sum("l").cast("bigint").alias("n_link_rows"),
        F.sum("b").cast("bigint").alias("n_batch_rows"))
    return both
