"""The conformed and flagged star stated in plain SQL (DuckDB dialect).

Used as an independent statement of the conforming rules: tests run the
Spark plans and these statements over the same Parquet tables (registered as
views under their table names) and compare the results. The SQL spells out
each rule directly (window dedupe, IN lists, CASE flags) rather than sharing
code with the Spark operators.
"""

# CTEs defining dim_customer, silver_batch, gold_batch, silver_order_line and
# gold_order_line over the raw extracts and master data.
CONFORMED_STAR_CTES = """
WITH
customer_survivors AS (
    SELECT * FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC,
        region DESC NULLS LAST, business_unit DESC NULLS LAST) = 1
),
dim_customer AS (SELECT customer_id, region, business_unit FROM customer_survivors),
batch_clean AS (
    SELECT batch_id, plant_id, product_id, batch_start_day,
        CASE WHEN isnan(batch_mfg_end_day) THEN NULL ELSE batch_mfg_end_day END AS batch_mfg_end_day,
        CASE WHEN isnan(batch_release_day) THEN NULL ELSE batch_release_day END AS batch_release_day,
        qc_result, deviation_count, right_first_time, extracted_at
    FROM batch_records
),
batch_survivors AS (
    SELECT * FROM batch_clean
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY extracted_at DESC,
        plant_id DESC NULLS LAST, product_id DESC NULLS LAST, batch_start_day DESC NULLS LAST,
        batch_mfg_end_day DESC NULLS LAST, batch_release_day DESC NULLS LAST,
        qc_result DESC NULLS LAST, deviation_count DESC NULLS LAST,
        right_first_time DESC NULLS LAST) = 1
),
silver_batch AS (
    SELECT batch_id, plant_id, product_id, batch_start_day, batch_mfg_end_day,
        batch_release_day, qc_result, deviation_count, right_first_time,
        batch_mfg_end_day - batch_start_day AS batch_mfg_cycle_days,
        batch_release_day - batch_mfg_end_day AS batch_release_cycle_days,
        CAST(floor(batch_start_day / 30) AS INTEGER) AS month_index
    FROM batch_survivors
    WHERE plant_id IN (SELECT plant_id FROM plants)
      AND product_id IN (SELECT product_id FROM products)
),
gold_batch AS (
    SELECT *, coalesce(deviation_count > 0, false) AS deviation_flag FROM silver_batch
),
order_survivors AS (
    SELECT * FROM (
        SELECT order_id, plant_id, product_id, customer_id, order_date_day,
            CASE WHEN isnan(promised_date_day) THEN NULL ELSE promised_date_day END AS promised_date_day,
            qty_ordered, extracted_at
        FROM order_lines)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC,
        plant_id DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
        order_date_day DESC NULLS LAST, promised_date_day DESC NULLS LAST,
        qty_ordered DESC NULLS LAST) = 1
),
shipment_survivors AS (
    SELECT * FROM (
        SELECT order_id,
            CASE WHEN isnan(ship_date_day) THEN NULL ELSE ship_date_day END AS ship_date_day,
            CASE WHEN isnan(delivery_date_day) THEN NULL ELSE delivery_date_day END AS delivery_date_day,
            qty_shipped, extracted_at
        FROM shipments)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC,
        ship_date_day DESC NULLS LAST, delivery_date_day DESC NULLS LAST,
        qty_shipped DESC NULLS LAST) = 1
),
link_survivors AS (
    SELECT * FROM order_batch_links
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC,
        batch_id DESC NULLS LAST) = 1
),
silver_order_line AS (
    SELECT o.order_id, o.plant_id, o.product_id, o.customer_id, o.order_date_day,
        o.promised_date_day, o.qty_ordered, s.ship_date_day, s.delivery_date_day,
        s.qty_shipped, l.batch_id, CAST(floor(o.order_date_day / 30) AS INTEGER) AS month_index
    FROM order_survivors o
    JOIN shipment_survivors s ON s.order_id = o.order_id
    JOIN link_survivors l ON l.order_id = o.order_id
    WHERE o.customer_id IN (SELECT customer_id FROM dim_customer)
      AND l.batch_id IN (SELECT batch_id FROM silver_batch)
      AND o.plant_id IN (SELECT plant_id FROM plants)
      AND o.product_id IN (SELECT product_id FROM products)
      AND o.qty_ordered > 0 AND s.qty_shipped >= 0 AND s.qty_shipped <= o.qty_ordered
),
gold_order_line AS (
    SELECT f.*, c.business_unit,
        f.qty_shipped > 0 AS shipped,
        (f.qty_shipped > 0 AND f.delivery_date_day IS NOT NULL
            AND f.promised_date_day IS NOT NULL
            AND f.delivery_date_day <= f.promised_date_day) AS on_time_delivery,
        f.qty_shipped >= f.qty_ordered AS in_full_delivery,
        (f.qty_shipped > 0 AND f.delivery_date_day IS NOT NULL
            AND f.promised_date_day IS NOT NULL
            AND f.delivery_date_day <= f.promised_date_day
            AND f.qty_shipped >= f.qty_ordered) AS otif,
        f.qty_shipped = 0 AS backorder
    FROM silver_order_line f LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
)
"""

# Line measures over a grouped gold_order_line, in registry order.
LINE_MEASURES_SQL = """
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE otif) / nullif(count(*), 0) AS otif_pct,
    CAST(100.0 AS DOUBLE) * CAST(sum(qty_shipped) AS DOUBLE)
        / nullif(CAST(sum(qty_ordered) AS DOUBLE), 0) AS order_fill_rate_pct,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE on_time_delivery) / nullif(count(*), 0) AS on_time_delivery_pct,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE in_full_delivery) / nullif(count(*), 0) AS in_full_delivery_pct,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE backorder) / nullif(count(*), 0) AS backorder_rate_pct,
    CAST(count(*) AS BIGINT) AS n_order_lines
"""

# Batch measures over a grouped gold_batch, in registry order.
BATCH_MEASURES_SQL = """
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE right_first_time) / nullif(count(*), 0) AS rft_pct,
    avg(batch_mfg_cycle_days) AS batch_mfg_cycle_days,
    avg(batch_release_cycle_days) AS batch_release_cycle_days,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE deviation_flag) / nullif(count(*), 0)
        AS deviation_rate_per_100_batches,
    CAST(count(*) AS BIGINT) AS n_batches
"""
