"""Conform the raw extracts into the silver star: dimensions and two facts.

Rules, in the order they are applied:

1. Each extract is reduced to one row per key by the survivor rule, before
   any validity check, so a bad latest copy drops the key rather than falling
   back to an older copy.
2. NaN day values count as NULL.
3. A batch is kept only when its plant and product are known master data
   (exact comparison: case and white space matter).
4. A line is kept only when it has a surviving shipment and batch link, a
   known customer, a batch in the conformed batch fact, a known plant and
   product, ``qty_ordered > 0`` and ``0 <= qty_shipped <= qty_ordered``.
   NULL fails every test. Split shipments are not summed.

Joins: the three order-keyed inputs are deduplicated on ``order_id`` and
joined on it, so they share one hash partitioning and the joins add no
shuffle. The lookups (customers, batches, plants, products) are left-semi or
equi joins whose strategy Spark picks from the measured size of the lookup
side: broadcast while it is under the broadcast threshold, a shuffled join
beyond it, in which customers and batches holding a large share of the lines
are salted (see :mod:`supply_metrics.operators.skew`).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supply_metrics.functions.columns import MONTH_DAYS, month_of, with_nan_as_null
from supply_metrics.operators.skew import salted_join
from supply_metrics.operators.survivor import EXTRACTED_AT, survivors

BATCH_DAY_COLUMNS = ["batch_mfg_end_day", "batch_release_day"]
ORDER_DAY_COLUMNS = ["promised_date_day"]
SHIPMENT_DAY_COLUMNS = ["ship_date_day", "delivery_date_day"]

SILVER_BATCH_COLUMNS = [
    "batch_id", "plant_id", "product_id", "batch_start_day", "batch_mfg_end_day",
    "batch_release_day", "qc_result", "deviation_count", "right_first_time",
    "batch_mfg_cycle_days", "batch_release_cycle_days", "month_index",
]
SILVER_LINE_COLUMNS = [
    "order_id", "plant_id", "product_id", "customer_id", "order_date_day",
    "promised_date_day", "qty_ordered", "ship_date_day", "delivery_date_day",
    "qty_shipped", "batch_id", "month_index",
]


def dim_customer(customer_accounts: DataFrame) -> DataFrame:
    """One row per customer id, values copied from the survivor as stored."""
    return survivors(customer_accounts, "customer_id").select(
        "customer_id", "region", "business_unit")


def dim_business_unit(customers: DataFrame) -> DataFrame:
    """Distinct non-NULL business units of the customer dimension."""
    return (customers.select("business_unit").where(F.col("business_unit").isNotNull())
            .distinct())


def dim_date(spark, first_month: int = 0, last_month: int = 23, month_days: int = MONTH_DAYS) -> DataFrame:
    """Date spine: the day numbers of the months from the first to the last one."""
    return spark.range(first_month * month_days, (last_month + 1) * month_days).select(
        F.col("id").alias("day_index"), month_of("id", month_days).alias("month_index"))


def batch_survivors(batch_records: DataFrame) -> DataFrame:
    return survivors(with_nan_as_null(batch_records, BATCH_DAY_COLUMNS), "batch_id")


def order_survivors(order_lines: DataFrame) -> DataFrame:
    return survivors(with_nan_as_null(order_lines, ORDER_DAY_COLUMNS), "order_id")


def shipment_survivors(shipments: DataFrame) -> DataFrame:
    return survivors(with_nan_as_null(shipments, SHIPMENT_DAY_COLUMNS), "order_id")


def link_survivors(order_batch_links: DataFrame) -> DataFrame:
    return survivors(order_batch_links, "order_id")


def known(df: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` equals some master-data key exactly (NULL never matches)."""
    return df.join(master.select(key), key, "left_semi")


def silver_batch(batch_records: DataFrame, plants: DataFrame, products: DataFrame,
                 month_days: int = MONTH_DAYS) -> DataFrame:
    """Conformed batch fact: valid survivors with cycle times and start month."""
    b = known(known(batch_survivors(batch_records), plants, "plant_id"), products, "product_id")
    return b.select(
        *SILVER_BATCH_COLUMNS[:9],
        F.expr("batch_mfg_end_day - batch_start_day").alias("batch_mfg_cycle_days"),
        F.expr("batch_release_day - batch_mfg_end_day").alias("batch_release_cycle_days"),
        month_of("batch_start_day", month_days).alias("month_index"),
    )


VALID_QUANTITY_SQL = ("coalesce(qty_ordered > 0 AND qty_shipped >= 0 "
                      "AND qty_shipped <= qty_ordered, false)")


def valid_quantity() -> F.Column:
    """qty_ordered > 0 and 0 <= qty_shipped <= qty_ordered; NULL fails."""
    return F.expr(VALID_QUANTITY_SQL)


def matched_lines(order_lines: DataFrame, shipments: DataFrame,
                  order_batch_links: DataFrame) -> DataFrame:
    """Surviving lines matched 1:1 to their surviving shipment and batch link."""
    return match_survivors(order_survivors(order_lines), shipment_survivors(shipments),
                           link_survivors(order_batch_links))


def match_survivors(orders: DataFrame, ships: DataFrame, links: DataFrame) -> DataFrame:
    """Join already-deduplicated orders, shipments and links on order_id."""
    return (orders.drop(EXTRACTED_AT).join(ships.drop(EXTRACTED_AT), "order_id")
            .join(links.drop(EXTRACTED_AT), "order_id"))


def conformed_lines(order_lines: DataFrame, shipments: DataFrame, order_batch_links: DataFrame,
                    customers: DataFrame, batches: DataFrame, plants: DataFrame,
                    products: DataFrame, month_days: int = MONTH_DAYS,
                    with_business_unit: bool = False, hot_customers: Collection = (),
                    hot_batches: Collection = ()) -> DataFrame:
    """Valid conformed lines; optionally with the customer's business unit attached."""
    return validate_lines(matched_lines(order_lines, shipments, order_batch_links), customers,
                          batches, plants, products, month_days, with_business_unit,
                          hot_customers, hot_batches)


def validate_lines(lines: DataFrame, customers: DataFrame, batches: DataFrame,
                   plants: DataFrame, products: DataFrame, month_days: int = MONTH_DAYS,
                   with_business_unit: bool = False, hot_customers: Collection = (),
                   hot_batches: Collection = ()) -> DataFrame:
    """Keep matched lines that pass every integrity and quantity check.

    The customer check is an inner join on the unique customer key, which both
    drops unknown customers and, when asked, attaches the business unit in the
    same join instead of a second lookup. Customers and batches that hold a
    large share of the lines (``hot_*``, see :mod:`skew`) are salted.
    """
    cust_cols = ["customer_id", "business_unit"] if with_business_unit else ["customer_id"]
    lines = salted_join(lines, customers.select(*cust_cols), "customer_id", "inner",
                        hot_customers, "order_id")
    lines = salted_join(lines, batches.select("batch_id"), "batch_id", "left_semi",
                        hot_batches, "order_id")
    lines = known(known(lines, plants, "plant_id"), products, "product_id")
    lines = lines.where(valid_quantity())
    extra = ["business_unit"] if with_business_unit else []
    return lines.select(
        *SILVER_LINE_COLUMNS[:-1], month_of("order_date_day", month_days).alias("month_index"),
        *extra)


def silver_order_line(order_lines: DataFrame, shipments: DataFrame, order_batch_links: DataFrame,
                      customers: DataFrame, batches: DataFrame, plants: DataFrame,
                      products: DataFrame, month_days: int = MONTH_DAYS,
                      hot_customers: Collection = (), hot_batches: Collection = ()) -> DataFrame:
    """Conformed order-line fact, one row per kept order id."""
    return conformed_lines(order_lines, shipments, order_batch_links, customers, batches,
                           plants, products, month_days, hot_customers=hot_customers,
                           hot_batches=hot_batches)
