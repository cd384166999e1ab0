"""Declared schemas of every table the library reads or stores.

Tables are always read with these schemas, never by inference, so a plant id
such as ``007`` stays the string ``007`` after a round trip through a
partition directory name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- master data -----------------------------------------------------------
PLANTS = _struct(("plant_id", S), ("name", S), ("region", S))
PRODUCTS = _struct(("product_id", S), ("family", S), ("base_unit", S), ("batch_yield_units", L))
FAMILY_LEAD_TIMES = _struct(("family", S), ("lead_days", I))
LANES = _struct(("plant_region", S), ("customer_region", S), ("transit_days", I))
ACCESS_GRANTS = _struct(("user_name", S), ("role", S), ("business_unit", S))
KPI_TARGETS = _struct(("plant_id", S), ("measure", S), ("target_value", D))

# ---- transactional extracts (key first, extracted_at last) ------------------
CUSTOMER_ACCOUNTS = _struct(
    ("customer_id", S), ("region", S), ("business_unit", S), ("extracted_at", TS)
)
BATCH_RECORDS = _struct(
    ("batch_id", S), ("plant_id", S), ("product_id", S), ("batch_start_day", I),
    ("batch_mfg_end_day", D), ("batch_release_day", D), ("qc_result", S),
    ("deviation_count", I), ("right_first_time", B), ("extracted_at", TS),
)
ORDER_LINES = _struct(
    ("order_id", S), ("plant_id", S), ("product_id", S), ("customer_id", S),
    ("order_date_day", I), ("promised_date_day", D), ("qty_ordered", L), ("extracted_at", TS),
)
SHIPMENTS = _struct(
    ("order_id", S), ("ship_date_day", D), ("delivery_date_day", D), ("qty_shipped", L),
    ("extracted_at", TS),
)
ORDER_BATCH_LINKS = _struct(("order_id", S), ("batch_id", S), ("extracted_at", TS))

EXTRACTS = {
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "batch_records": BATCH_RECORDS,
    "order_lines": ORDER_LINES,
    "shipments": SHIPMENTS,
    "order_batch_links": ORDER_BATCH_LINKS,
}
MASTER = {
    "plants": PLANTS,
    "products": PRODUCTS,
    "family_lead_times": FAMILY_LEAD_TIMES,
    "lanes": LANES,
    "access_grants": ACCESS_GRANTS,
    "kpi_targets": KPI_TARGETS,
}
# The key of each extract is its first column.
EXTRACT_KEYS = {name: schema.fieldNames()[0] for name, schema in EXTRACTS.items()}

# ---- conformed layer -------------------------------------------------------
DIM_CUSTOMER = _struct(("customer_id", S), ("region", S), ("business_unit", S))
DIM_BUSINESS_UNIT = _struct(("business_unit", S))
DIM_DATE = _struct(("day_index", L), ("month_index", I))

FACT_BATCH_SILVER = _struct(
    ("batch_id", S), ("plant_id", S), ("product_id", S), ("batch_start_day", I),
    ("batch_mfg_end_day", D), ("batch_release_day", D), ("qc_result", S),
    ("deviation_count", I), ("right_first_time", B), ("batch_mfg_cycle_days", D),
    ("batch_release_cycle_days", D), ("month_index", I),
)
FACT_ORDER_LINE_SILVER = _struct(
    ("order_id", S), ("plant_id", S), ("product_id", S), ("customer_id", S),
    ("order_date_day", I), ("promised_date_day", D), ("qty_ordered", L),
    ("ship_date_day", D), ("delivery_date_day", D), ("qty_shipped", L),
    ("batch_id", S), ("month_index", I),
)
FACT_BATCH_GOLD = T.StructType(FACT_BATCH_SILVER.fields + [T.StructField("deviation_flag", B)])
FACT_ORDER_LINE_GOLD = T.StructType(
    FACT_ORDER_LINE_SILVER.fields
    + [T.StructField(n, t) for n, t in (
        ("business_unit", S), ("shipped", B), ("on_time_delivery", B),
        ("in_full_delivery", B), ("otif", B), ("backorder", B),
    )]
)

DIMENSIONS = {
    "dim_plant": PLANTS,
    "dim_product": PRODUCTS,
    "dim_business_unit": DIM_BUSINESS_UNIT,
    "dim_customer": DIM_CUSTOMER,
    "dim_date": DIM_DATE,
}
SILVER_FACTS = {
    "fact_batch_silver": FACT_BATCH_SILVER,
    "fact_order_line_silver": FACT_ORDER_LINE_SILVER,
}
GOLD_FACTS = {
    "fact_batch_gold": FACT_BATCH_GOLD,
    "fact_order_line_gold": FACT_ORDER_LINE_GOLD,
}

# ---- measure snapshot ------------------------------------------------------
LINE_MEASURE_NAMES = [
    "otif_pct", "order_fill_rate_pct", "on_time_delivery_pct",
    "in_full_delivery_pct", "backorder_rate_pct",
]
BATCH_MEASURE_NAMES = [
    "rft_pct", "batch_mfg_cycle_days", "batch_release_cycle_days",
    "deviation_rate_per_100_batches",
]
KPI_SNAPSHOT = _struct(
    *[(n, D) for n in LINE_MEASURE_NAMES], ("n_order_lines", L),
    *[(n, D) for n in BATCH_MEASURE_NAMES], ("n_batches", L),
)


def with_run_id(schema: T.StructType, column: str = "run_id") -> T.StructType:
    """The schema of a bronze table: the extract's columns plus the run marker."""
    return T.StructType(schema.fields + [T.StructField(column, S, True)])
