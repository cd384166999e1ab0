"""Gold flags: the row-level booleans every measure aggregates.

Flags are never NULL. A backorder, or a shipped line with no delivery day or
no promised day, is not on time; a partial shipment is in full only when the
shipped quantity reaches the ordered one and is never a backorder.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from supply_metrics.operators.skew import salted_join

LINE_FLAGS = ["shipped", "on_time_delivery", "in_full_delivery", "otif", "backorder"]


# The five delivery flags as Spark SQL expressions over a conformed line.
LINE_FLAG_SQL = {
    "shipped": "coalesce(qty_shipped > 0, false)",
    "on_time_delivery": "coalesce(qty_shipped > 0 AND delivery_date_day IS NOT NULL "
                        "AND promised_date_day IS NOT NULL "
                        "AND delivery_date_day <= promised_date_day, false)",
    "in_full_delivery": "coalesce(qty_shipped >= qty_ordered, false)",
    "otif": "coalesce(qty_shipped > 0 AND delivery_date_day IS NOT NULL "
            "AND promised_date_day IS NOT NULL AND delivery_date_day <= promised_date_day, false) "
            "AND coalesce(qty_shipped >= qty_ordered, false)",
    "backorder": "coalesce(qty_shipped = 0, false)",
}


def flag_lines(lines_with_unit: DataFrame) -> DataFrame:
    """Add the five delivery flags in one projection (no chained withColumn)."""
    return lines_with_unit.selectExpr("*", *[f"{sql} AS {n}" for n, sql in LINE_FLAG_SQL.items()])


def gold_order_line(silver_lines: DataFrame, customers: DataFrame,
                    hot_customers: Collection = ()) -> DataFrame:
    """Silver lines plus the customer's business unit (may be NULL) and the flags."""
    enriched = salted_join(silver_lines, customers.select("customer_id", "business_unit"),
                           "customer_id", "left", hot_customers, "order_id")
    return flag_lines(enriched.select(*silver_lines.columns, "business_unit"))


DEVIATION_FLAG_SQL = "coalesce(deviation_count > 0, false)"


def gold_batch(silver_batches: DataFrame) -> DataFrame:
    """Silver batches plus deviation_flag (false when the count is NULL)."""
    return silver_batches.selectExpr("*", f"{DEVIATION_FLAG_SQL} AS deviation_flag")
