"""Order lines and batches that reach no report, with their faults and the ids probably meant.

The rejected rows are stored apart from the facts, for the source systems to mend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.operators import conform
from supply_metrics.operators.skew import HotKeys, salted_join
from supply_metrics.operators.star import Star
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES
from supply_metrics.session import fresh_dir, stored
from supply_metrics.sources import storage

TABLE = "rejected_rows"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def meant_ids(used: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Each id in ``used`` that ``master`` holds, or holds once but for case and outer spaces.

    Returns ``key`` and ``meant_<key>``, the id as ``master`` writes it; an id
    that is known as it stands means itself. Ids that match nothing, or several, are left out.
    """
    alike = f"translate(trim(`{key}`), '{UPPER}', '{LOWER}')"
    ids = master.select(key)
    close = ids.groupBy(F.expr(alike).alias("_alike")).agg(F.min(key).alias("_meant"), F.count(F.lit(1)).alias("_n"))
    known = ids.withColumn("_known", F.lit(True))
    return (used.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_alike", F.expr(alike))
            .join(known, key, "left").join(close, "_alike", "left")
            .select(key, F.expr(f"CASE WHEN _known THEN `{key}` WHEN _n = 1 THEN _meant END").alias(f"meant_{key}"))
            .where(f"meant_{key} IS NOT NULL"))


def _known(key: str) -> str:
    return f"coalesce(meant_{key} = {key}, false)"


DOMAIN_SQL = f"NOT ({_known('plant_id')} AND {_known('product_id')})"
DOMAIN_MENDABLE_SQL = "meant_plant_id IS NOT NULL AND meant_product_id IS NOT NULL"
FAULTS = {
    "no_shipment": "_shipment IS NULL",
    "no_link": "_link IS NULL",
    "customer": f"NOT {_known('customer_id')}",
    "batch": "_link AND NOT coalesce(_batch_kept, false)",
    "domain": DOMAIN_SQL,
    "quantity": f"NOT if(_shipment IS NULL, coalesce(qty_ordered > 0, false), {conform.VALID_QUANTITY_SQL})",
}
OUTPUT = ["source", "id", "customer_id", "plant_id", "product_id", "faults",
          *[f"CASE WHEN meant_{k} != {k} THEN meant_{k} END AS meant_{k}" for k in ("customer_id", "plant_id", "product_id")],
          "mendable"]


def rejected(star: Star) -> DataFrame:
    """Current order lines and batches that the conformed facts leave out.

    ``faults`` lists every failed check, each judged alone. ``mendable`` says whether the row would be kept
    if all ids were written as meant, those of its batch included.
    """
    s = star.sources
    batches = conform.batch_survivors(s.batch_records).select("batch_id", "plant_id", "product_id")
    orders = conform.order_survivors(s.order_lines)

    # A few plants and products hold all lines. Stored, their ids have a known size, so Spark can
    # broadcast them instead of gathering the lines of each; large ones are split.
    used = lambda key: s.order_lines.select(key).unionByName(s.batch_records.select(key))
    meant = {key: stored(meant_ids(used(key), master, key), f"meant-{key}") for key, master in (("plant_id", s.plants), ("product_id", s.products))}
    hot = {key: HotKeys.of(s.order_lines, key) for key in meant}

    def with_meant(rows: DataFrame, salt_from: str) -> DataFrame:
        for key in meant:
            rows = salted_join(rows, meant[key], key, "left", hot[key], salt_from)
        return rows

    batches = with_meant(batches, "batch_id").selectExpr("*", f"NOT ({DOMAIN_SQL}) AS _batch_kept", f"{DOMAIN_MENDABLE_SQL} AS _batch_mendable")
    ships = conform.shipment_survivors(s.shipments).selectExpr("order_id", "qty_shipped", "true AS _shipment")
    links = conform.link_survivors(s.order_batch_links).selectExpr("order_id", "batch_id", "true AS _link")
    lines = orders.join(ships, "order_id", "left").join(links, "order_id", "left")
    lines = salted_join(lines, meant_ids(s.order_lines, star.dim_customer, "customer_id"), "customer_id", "left",
                        star.hot_customers, "order_id")
    lines = salted_join(lines, batches.select("batch_id", "_batch_kept", "_batch_mendable"), "batch_id", "left",
                        star.hot_batches, "order_id")
    lines = with_meant(lines, "order_id")
    found = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in FAULTS.items())
    lines = (lines.withColumn("faults", F.expr(f"array_compact(array({found}))")).where("size(faults) > 0")
             .withColumns({"source": F.lit("order_line"), "id": F.col("order_id"), "mendable": F.expr(
                 f"_shipment IS NOT NULL AND _link IS NOT NULL AND meant_customer_id IS NOT NULL AND {DOMAIN_MENDABLE_SQL} "
                 f"AND coalesce(_batch_mendable, false) AND {conform.VALID_QUANTITY_SQL}")}))
    batches = batches.where("NOT _batch_kept").withColumns({
        "source": F.lit("batch"), "id": F.col("batch_id"), "faults": F.array(F.lit("domain")),
        "customer_id": F.lit(None).cast("string"), "meant_customer_id": F.lit(None).cast("string"),
        "mendable": F.col("_batch_mendable")})
    return lines.selectExpr(*OUTPUT).unionByName(batches.selectExpr(*OUTPUT))


def store_rejected(star: Star, layer_dir: str) -> DataFrame:
    """Replace the table of rejected rows in a folder of its own; the stored rows."""
    rows = rejected(star)
    storage.write_table(rows, layer_dir, TABLE)
    return storage.read_stored(rows.sparkSession, layer_dir, TABLE, rows.schema)


def rejected_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the rows that reach no report apart from the facts, and read them back."""
    return store_rejected(Star.read(spark, raw_dir), fresh_dir(spark, "rejected"))


REJECTED_ROWS_SQL = CONFORMED_STAR_CTES + """
, ids AS (
    SELECT 'customer' AS kind, customer_id AS id FROM dim_customer
    UNION ALL SELECT 'plant', plant_id FROM plants UNION ALL SELECT 'product', product_id FROM products
), used AS (
    SELECT 'customer' AS kind, customer_id AS id FROM order_survivors UNION SELECT 'plant', plant_id FROM order_survivors
    UNION SELECT 'product', product_id FROM order_survivors UNION SELECT 'plant', plant_id FROM batch_survivors
    UNION SELECT 'product', product_id FROM batch_survivors
), meant AS (
    SELECT u.kind, u.id, min(i.id) AS meant FROM used u JOIN ids i ON i.kind = u.kind AND lower(trim(i.id)) = lower(trim(u.id))
    WHERE NOT EXISTS (SELECT 1 FROM ids k WHERE k.kind = u.kind AND k.id = u.id)
    GROUP BY u.kind, u.id HAVING count(*) = 1
), batches AS (
    SELECT b.*, p.meant AS meant_plant_id, q.meant AS meant_product_id,
        (p.meant IS NOT NULL OR b.plant_id IN (SELECT plant_id FROM plants))
            AND (q.meant IS NOT NULL OR b.product_id IN (SELECT product_id FROM products)) AS mendable
    FROM batch_survivors b LEFT JOIN meant p ON p.kind = 'plant' AND p.id = b.plant_id
    LEFT JOIN meant q ON q.kind = 'product' AND q.id = b.product_id
), lines AS (
    SELECT o.*, s.order_id IS NOT NULL AS sent, l.order_id IS NOT NULL AS linked, s.qty_shipped, b.mendable AS batch_mendable,
        c.meant AS meant_customer_id, p.meant AS meant_plant_id, q.meant AS meant_product_id,
        coalesce(o.customer_id IN (SELECT customer_id FROM dim_customer), false) AS customer_known,
        l.batch_id IN (SELECT batch_id FROM silver_batch) AS batch_known,
        o.plant_id IN (SELECT plant_id FROM plants) AS plant_known, o.product_id IN (SELECT product_id FROM products) AS product_known,
        coalesce(o.qty_ordered > 0, false) AS ordered_valid,
        coalesce(o.qty_ordered > 0 AND s.qty_shipped >= 0 AND s.qty_shipped <= o.qty_ordered, false) AS valid
    FROM order_survivors o LEFT JOIN shipment_survivors s ON s.order_id = o.order_id
    LEFT JOIN link_survivors l ON l.order_id = o.order_id LEFT JOIN batches b ON b.batch_id = l.batch_id
    LEFT JOIN meant c ON c.kind = 'customer' AND c.id = o.customer_id
    LEFT JOIN meant p ON p.kind = 'plant' AND p.id = o.plant_id LEFT JOIN meant q ON q.kind = 'product' AND q.id = o.product_id
)
SELECT 'order_line' AS source, order_id AS id, customer_id, plant_id, product_id, list_filter([
        CASE WHEN NOT sent THEN 'no_shipment' END, CASE WHEN NOT linked THEN 'no_link' END,
        CASE WHEN NOT customer_known THEN 'customer' END, CASE WHEN linked AND NOT batch_known THEN 'batch' END,
        CASE WHEN NOT (plant_known AND product_known) THEN 'domain' END,
        CASE WHEN NOT (CASE WHEN sent THEN valid ELSE ordered_valid END) THEN 'quantity' END], lambda x: x IS NOT NULL) AS faults,
    meant_customer_id, meant_plant_id, meant_product_id,
    sent AND linked AND valid AND (customer_known OR meant_customer_id IS NOT NULL) AND coalesce(batch_mendable, false)
        AND (plant_known OR meant_plant_id IS NOT NULL) AND (product_known OR meant_product_id IS NOT NULL) AS mendable
FROM lines WHERE order_id NOT IN (SELECT order_id FROM silver_order_line)
UNION ALL SELECT 'batch', batch_id, NULL, plant_id, product_id, ['domain'], NULL, meant_plant_id, meant_product_id, mendable
FROM batches WHERE batch_id NOT IN (SELECT batch_id FROM silver_batch)
"""
