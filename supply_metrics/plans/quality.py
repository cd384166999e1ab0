"""Data-quality queries over the raw extracts and the conformed star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from supply_metrics import schemas
from supply_metrics.operators import quality
from supply_metrics.operators.star import Star
from supply_metrics.plans.kpis import snapshot
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def dq_row_accounting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw order-line row kept, or dropped with its first failing reason."""
    star = Star.read(spark, raw_dir)
    s = star.sources
    return quality.row_accounting(s.order_lines, s.shipments, s.order_batch_links,
                                  star.dim_customer, star.silver_batch, s.plants, s.products,
                                  star.hot_customers, star.hot_batches)


def dq_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key uniqueness of the five raw extracts and of both gold facts."""
    star = Star.read(spark, raw_dir)
    frames = [quality.key_profile(df, name, schemas.EXTRACT_KEYS[name])
              for name, df in star.sources.extracts().items()]
    frames.append(quality.key_profile(star.gold_order_line, "fact_order_line_gold", "order_id"))
    frames.append(quality.key_profile(star.gold_batch, "fact_batch_gold", "batch_id"))
    return _union(frames)


ORPHAN_CHECKS = [
    ("order_lines", "customer_id", "customer_accounts", "customer_id"),
    ("order_lines", "plant_id", "plants", "plant_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("batch_records", "plant_id", "plants", "plant_id"),
    ("batch_records", "product_id", "products", "product_id"),
    ("order_batch_links", "batch_id", "batch_records", "batch_id"),
    ("shipments", "order_id", "order_lines", "order_id"),
    ("order_batch_links", "order_id", "order_lines", "order_id"),
]


def dq_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Foreign references in the raw extracts that resolve to nothing."""
    s = Star.read(spark, raw_dir).sources
    return _union([
        quality.orphan_check(getattr(s, child), ref, getattr(s, parent), key,
                             f"{child}.{ref}->{parent}.{key}")
        for child, ref, parent, key in ORPHAN_CHECKS])


def dq_row_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Milestone order, quantity bounds and backorder dates over extract survivors."""
    s = Star.read(spark, raw_dir).sources
    return quality.row_rules(s.batch_records, s.order_lines, s.shipments)


def dq_flag_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold flags and QC fields against their definitions."""
    star = Star.read(spark, raw_dir)
    return quality.flag_rules(star.gold_order_line, star.gold_batch)


def dq_measure_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each measure of the snapshot present and within its plausible range."""
    star = Star.read(spark, raw_dir)
    return quality.measure_ranges(snapshot(star.gold_order_line, star.gold_batch))


def dq_duplicate_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact repeats versus conflicting re-sends in each raw extract."""
    s = Star.read(spark, raw_dir).sources
    return _union([quality.duplicate_profile(df, name, schemas.EXTRACT_KEYS[name])
                   for name, df in s.extracts().items()])


def dq_line_batch_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conformed lines whose plant or product differs from their batch's."""
    star = Star.read(spark, raw_dir)
    return quality.line_batch_mismatch(star.silver_order_line, star.silver_batch,
                                       star.hot_batches)


def customer_unit_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers whose business unit changed across extracts (month refresh not enough)."""
    return quality.customer_unit_changes(Star.read(spark, raw_dir).sources.customer_accounts)


def months_to_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact months with extract rows that arrived after the 2026-09-01 cut-off."""
    s = Star.read(spark, raw_dir).sources
    return quality.months_to_refresh(s.order_lines, s.shipments, s.order_batch_links,
                                     s.batch_records)


DQ_ROW_ACCOUNTING_SQL = CONFORMED_STAR_CTES + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC,
        plant_id DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
        order_date_day DESC NULLS LAST, promised_date_day DESC NULLS LAST,
        qty_ordered DESC NULLS LAST) AS rn
    FROM (SELECT order_id, plant_id, product_id, customer_id, order_date_day,
            CASE WHEN isnan(promised_date_day) THEN NULL ELSE promised_date_day END AS promised_date_day,
            qty_ordered, extracted_at FROM order_lines)
)
, reasons AS (
    SELECT CASE
        WHEN r.rn > 1 THEN 'duplicate'
        WHEN s.order_id IS NULL THEN 'no_shipment'
        WHEN l.order_id IS NULL THEN 'no_link'
        WHEN r.customer_id IS NULL OR r.customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'customer'
        WHEN l.batch_id NOT IN (SELECT batch_id FROM silver_batch) THEN 'batch'
        WHEN r.plant_id NOT IN (SELECT plant_id FROM plants)
          OR r.product_id NOT IN (SELECT product_id FROM products) THEN 'domain'
        WHEN coalesce(r.qty_ordered > 0 AND s.qty_shipped >= 0 AND s.qty_shipped <= r.qty_ordered, false)
          THEN 'kept'
        ELSE 'quantity' END AS reason
    FROM ranked r
    LEFT JOIN shipment_survivors s ON s.order_id = r.order_id
    LEFT JOIN link_survivors l ON l.order_id = r.order_id
)
SELECT n.reason, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM (VALUES ('duplicate'), ('no_shipment'), ('no_link'), ('customer'), ('batch'), ('domain'),
             ('quantity'), ('kept')) n(reason)
LEFT JOIN (SELECT reason, count(*) AS n FROM reasons GROUP BY reason) c ON c.reason = n.reason
"""

_KEY_PROFILE = """SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(sum(n) AS BIGINT) AS n_rows,
    CAST(count({k}) AS BIGINT) AS n_distinct_keys, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_repeated_keys
    FROM (SELECT {k}, count(*) AS n FROM {src} GROUP BY {k})"""
DQ_UNIQUE_KEYS_SQL = CONFORMED_STAR_CTES + "\nUNION ALL\n".join(
    _KEY_PROFILE.format(t=t, k=k, src=src) for t, k, src in [
        ("customer_accounts", "customer_id", "customer_accounts"),
        ("batch_records", "batch_id", "batch_records"),
        ("order_lines", "order_id", "order_lines"),
        ("shipments", "order_id", "shipments"),
        ("order_batch_links", "order_id", "order_batch_links"),
        ("fact_order_line_gold", "order_id", "gold_order_line"),
        ("fact_batch_gold", "batch_id", "gold_batch"),
    ])

_ORPHAN = """SELECT '{c}.{r}->{p}.{k}' AS check_name, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(*) FILTER (WHERE {r} IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE {r} IS NOT NULL AND {r} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)) AS BIGINT) AS n_orphan_rows,
    CAST(count(DISTINCT {r}) FILTER (WHERE {r} IS NOT NULL AND {r} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)) AS BIGINT) AS n_orphan_values
    FROM {c}"""
DQ_ORPHANS_SQL = "\nUNION ALL\n".join(
    _ORPHAN.format(c=c, r=r, p=p, k=k) for c, r, p, k in ORPHAN_CHECKS)

DQ_ROW_RULES_SQL = CONFORMED_STAR_CTES + """
SELECT 'batch_end_before_start' AS rule, CAST(count(*) AS BIGINT) AS n_checked,
    CAST(count(*) FILTER (WHERE batch_mfg_end_day < batch_start_day) AS BIGINT) AS n_violations FROM batch_survivors
UNION ALL SELECT 'batch_release_before_end', count(*), count(*) FILTER (WHERE batch_release_day < batch_mfg_end_day) FROM batch_survivors
UNION ALL SELECT 'order_qty_not_positive', count(*), count(*) FILTER (WHERE qty_ordered <= 0) FROM order_survivors
UNION ALL SELECT 'ship_qty_negative', count(*), count(*) FILTER (WHERE qty_shipped < 0) FROM shipment_survivors
UNION ALL SELECT 'ship_qty_above_ordered', count(*), count(*) FILTER (WHERE s.qty_shipped > o.qty_ordered)
    FROM shipment_survivors s JOIN order_survivors o ON o.order_id = s.order_id
UNION ALL SELECT 'backorder_with_dates', count(*), count(*) FILTER (WHERE qty_shipped = 0
    AND (ship_date_day IS NOT NULL OR delivery_date_day IS NOT NULL)) FROM shipment_survivors
UNION ALL SELECT 'shipped_without_delivery', count(*), count(*) FILTER (WHERE qty_shipped > 0
    AND delivery_date_day IS NULL) FROM shipment_survivors
UNION ALL SELECT 'delivery_before_ship', count(*), count(*) FILTER (WHERE delivery_date_day < ship_date_day)
    FROM shipment_survivors
"""

DQ_FLAG_RULES_SQL = CONFORMED_STAR_CTES + """
SELECT 'otif_consistent' AS rule, CAST(count(*) AS BIGINT) AS n_checked,
    CAST(count(*) FILTER (WHERE otif <> (on_time_delivery AND in_full_delivery)) AS BIGINT) AS n_violations
    FROM gold_order_line
UNION ALL SELECT 'backorder_consistent', count(*), count(*) FILTER (WHERE backorder <> (qty_shipped = 0)) FROM gold_order_line
UNION ALL SELECT 'on_time_needs_shipment', count(*), count(*) FILTER (WHERE on_time_delivery AND NOT shipped) FROM gold_order_line
UNION ALL SELECT 'deviation_flag_consistent', count(*), count(*) FILTER (WHERE deviation_flag <> (deviation_count > 0)) FROM gold_batch
UNION ALL SELECT 'rft_consistent', count(*), count(*) FILTER (WHERE right_first_time IS NULL
    OR right_first_time <> (coalesce(deviation_count = 0, false) AND coalesce(qc_result = 'Pass', false)))
    FROM gold_batch
UNION ALL SELECT 'qc_matches_deviations', count(*), count(*) FILTER (WHERE NOT coalesce(qc_result =
    CASE WHEN deviation_count = 0 THEN 'Pass' WHEN deviation_count IN (1, 2) THEN 'Conditional Pass'
         WHEN deviation_count >= 3 THEN 'Fail' END, false)) FROM gold_batch
"""

DQ_MEASURE_RANGES_SQL = CONFORMED_STAR_CTES + """
, snap AS (
    SELECT
      CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE otif) / nullif(count(*), 0) AS otif_pct,
      CAST(100.0 AS DOUBLE) * CAST(sum(qty_shipped) AS DOUBLE) / nullif(CAST(sum(qty_ordered) AS DOUBLE), 0) AS order_fill_rate_pct,
      CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE on_time_delivery) / nullif(count(*), 0) AS on_time_delivery_pct,
      CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE in_full_delivery) / nullif(count(*), 0) AS in_full_delivery_pct,
      CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE backorder) / nullif(count(*), 0) AS backorder_rate_pct
    FROM gold_order_line
)
, bsnap AS (
    SELECT
      CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE right_first_time) / nullif(count(*), 0) AS rft_pct,
      avg(batch_mfg_cycle_days) AS batch_mfg_cycle_days,
      avg(batch_release_cycle_days) AS batch_release_cycle_days,
      CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE deviation_flag) / nullif(count(*), 0) AS deviation_rate_per_100_batches
    FROM gold_batch
)
, long AS (
    SELECT 'otif_pct' AS measure, otif_pct AS value, false AS days FROM snap
    UNION ALL SELECT 'order_fill_rate_pct', order_fill_rate_pct, false FROM snap
    UNION ALL SELECT 'on_time_delivery_pct', on_time_delivery_pct, false FROM snap
    UNION ALL SELECT 'in_full_delivery_pct', in_full_delivery_pct, false FROM snap
    UNION ALL SELECT 'backorder_rate_pct', backorder_rate_pct, false FROM snap
    UNION ALL SELECT 'rft_pct', rft_pct, false FROM bsnap
    UNION ALL SELECT 'batch_mfg_cycle_days', batch_mfg_cycle_days, true FROM bsnap
    UNION ALL SELECT 'batch_release_cycle_days', batch_release_cycle_days, true FROM bsnap
    UNION ALL SELECT 'deviation_rate_per_100_batches', deviation_rate_per_100_batches, false FROM bsnap
)
SELECT measure, value, value IS NOT NULL AS present,
    coalesce(CASE WHEN days THEN value > 0 ELSE value BETWEEN 0 AND 100 END, false) AS in_range,
    value IS NOT NULL AND coalesce(CASE WHEN days THEN value > 0 ELSE value BETWEEN 0 AND 100 END, false) AS passed
FROM long
"""

_DUP = """SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(v) AS BIGINT) AS n_distinct_rows,
    CAST(sum(n) - sum(v) AS BIGINT) AS n_exact_repeats, CAST(count(*) AS BIGINT) AS n_distinct_keys,
    CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS n_conflicting_keys
    FROM (SELECT {k}, sum(n) AS n, count(*) AS v FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY {k})"""
DQ_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    _DUP.format(t=t, k=k) for t, k in [
        ("customer_accounts", "customer_id"), ("batch_records", "batch_id"),
        ("order_lines", "order_id"), ("shipments", "order_id"),
        ("order_batch_links", "order_id")])

DQ_LINE_BATCH_MISMATCH_SQL = CONFORMED_STAR_CTES + """
SELECT l.order_id, l.batch_id, l.plant_id AS line_plant_id, b.plant_id AS batch_plant_id,
       l.product_id AS line_product_id, b.product_id AS batch_product_id
FROM silver_order_line l JOIN silver_batch b ON b.batch_id = l.batch_id
WHERE l.plant_id IS DISTINCT FROM b.plant_id OR l.product_id IS DISTINCT FROM b.product_id
"""

CUSTOMER_UNIT_CHANGES_SQL = CONFORMED_STAR_CTES + """
, first_units AS (
    SELECT customer_id, business_unit AS first_unit FROM customer_accounts
    WHERE business_unit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at, business_unit) = 1
)
SELECT a.customer_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT a.business_unit) AS BIGINT) AS n_units,
       any_value(f.first_unit) AS first_unit, any_value(d.business_unit) AS latest_unit
FROM customer_accounts a
JOIN first_units f ON f.customer_id = a.customer_id
JOIN dim_customer d ON d.customer_id = a.customer_id
GROUP BY a.customer_id
HAVING count(DISTINCT a.business_unit) >= 2
"""

MONTHS_TO_REFRESH_SQL = CONFORMED_STAR_CTES + """
, late AS (
    SELECT order_id, 'o' AS kind FROM order_lines WHERE extracted_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
    UNION ALL SELECT order_id, 's' FROM shipments WHERE extracted_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
    UNION ALL SELECT order_id, 'l' FROM order_batch_links WHERE extracted_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
)
, tagged AS (
    SELECT CAST(floor(o.order_date_day / 30) AS INTEGER) AS month_index, l.kind
    FROM late l LEFT JOIN order_survivors o ON o.order_id = l.order_id
    UNION ALL
    SELECT CAST(floor(batch_start_day / 30) AS INTEGER), 'b' FROM batch_records
    WHERE extracted_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
)
SELECT month_index,
    CAST(count(*) FILTER (WHERE kind = 'o') AS BIGINT) AS n_order_rows,
    CAST(count(*) FILTER (WHERE kind = 's') AS BIGINT) AS n_shipment_rows,
    CAST(count(*) FILTER (WHERE kind = 'l') AS BIGINT) AS n_link_rows,
    CAST(count(*) FILTER (WHERE kind = 'b') AS BIGINT) AS n_batch_rows
FROM tagged GROUP BY month_index
"""
