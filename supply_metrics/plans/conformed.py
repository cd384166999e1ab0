"""Conformed and flagged tables computed in memory straight from the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supply_metrics.operators.star import Star
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension: one row per customer id, the latest account row's values."""
    return Star.read(spark, raw_dir).dim_customer


def silver_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch fact: one valid row per batch with cycle times and start month."""
    return Star.read(spark, raw_dir).silver_batch


def silver_order_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order-line fact: deduplicated, matched and validated lines with order month."""
    return Star.read(spark, raw_dir).silver_order_line


def gold_order_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order-line fact with the customer's business unit and the five delivery flags."""
    return Star.read(spark, raw_dir).gold_order_line


def gold_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch fact with the deviation flag."""
    return Star.read(spark, raw_dir).gold_batch


DIM_CUSTOMER_SQL = CONFORMED_STAR_CTES + "SELECT * FROM dim_customer"
SILVER_BATCH_SQL = CONFORMED_STAR_CTES + "SELECT * FROM silver_batch"
SILVER_ORDER_LINE_SQL = CONFORMED_STAR_CTES + "SELECT * FROM silver_order_line"
GOLD_ORDER_LINE_SQL = CONFORMED_STAR_CTES + "SELECT * FROM gold_order_line"
GOLD_BATCH_SQL = CONFORMED_STAR_CTES + "SELECT * FROM gold_batch"
