"""Business rules that derive expected values from master data and compare them
with what the source systems recorded.

All lookups are equi-joins against small master tables (lead times, lanes,
plants, products), which Spark broadcasts on their measured size.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supply_metrics.operators.skew import salted_join

# QC outcome by number of deviations: none passes, one or two pass
# conditionally, three or more fail.
QC_PASS = "Pass"
QC_CONDITIONAL = "Conditional Pass"
QC_FAIL = "Fail"

# Business unit of a customer region (region compared trimmed, case-folded).
REGION_UNITS = {"emea": "BU-EMEA", "apac": "BU-APAC", "americas": "BU-AMER"}


def normalized(column: str | Column) -> Column:
    """Lower-cased text without leading or trailing white space."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def expected_qc_result(deviations: Column) -> Column:
    return (F.when(deviations == 0, F.lit(QC_PASS))
             .when(deviations.between(1, 2), F.lit(QC_CONDITIONAL))
             .when(deviations >= 3, F.lit(QC_FAIL)))


def expected_right_first_time(deviations: Column) -> Column:
    return F.when(deviations == 0, F.lit(True)).when(deviations >= 1, F.lit(False))


def qc_outcome(batches: DataFrame) -> DataFrame:
    """Expected QC result and right-first-time from the deviation count, and agreement."""
    d = F.col("deviation_count")
    exp_qc, exp_rft = expected_qc_result(d), expected_right_first_time(d)
    return batches.select(
        "batch_id", "deviation_count", "qc_result", exp_qc.alias("expected_qc_result"),
        "right_first_time", exp_rft.alias("expected_right_first_time"),
        (F.col("qc_result").eqNullSafe(exp_qc) & F.col("right_first_time").eqNullSafe(exp_rft))
        .alias("qc_consistent"))


def derived_business_unit(region: str | Column, units: dict[str, str] | None = None) -> Column:
    units = units or REGION_UNITS
    key = normalized(region)
    expr = None
    for reg, unit in units.items():
        expr = (F.when(key == F.lit(reg.lower()), F.lit(unit)) if expr is None
                else expr.when(key == F.lit(reg.lower()), F.lit(unit)))
    return expr


def business_unit_check(customers: DataFrame, units: dict[str, str] | None = None) -> DataFrame:
    """Business unit implied by each customer's region, and whether the record agrees."""
    derived = derived_business_unit("region", units)
    return customers.select(
        "customer_id", "region", "business_unit", derived.alias("derived_business_unit"),
        F.coalesce(F.col("business_unit") == derived, F.lit(False)).alias("agrees"))


def promise_check(lines: DataFrame, products: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Promised day implied by the product family's lead time against the recorded one."""
    with_family = lines.join(products.select("product_id", "family"), "product_id", "left")
    with_lead = with_family.join(lead_times.select("family", "lead_days"), "family", "left")
    expected = (F.col("order_date_day") + F.col("lead_days")).cast("double")
    gap = F.col("promised_date_day") - expected
    return with_lead.select(
        "order_id", "family", "lead_days", "order_date_day", "promised_date_day",
        expected.alias("expected_promised_day"), gap.alias("promise_gap"),
        F.coalesce(gap == 0, F.lit(False)).alias("matches_lead_time"))


def with_transit(lines: DataFrame, plants: DataFrame, customers: DataFrame,
                 lanes: DataFrame, hot_customers: Collection = ()) -> DataFrame:
    """Lines with plant region, customer region and the transit days between them (NULL without a lane).

    The customer's region is matched to the lanes' own spelling of the region,
    trimmed and case-insensitively; one spelling per normalized region is kept
    so the lookup can never multiply lines.
    """
    lane_regions = (lanes.groupBy(normalized("customer_region").alias("region_key"))
                    .agg(F.min("customer_region").alias("customer_region")))
    cust = (customers.select("customer_id", normalized("region").alias("region_key"))
            .join(lane_regions, "region_key", "left").select("customer_id", "customer_region"))
    plant = plants.select("plant_id", F.col("region").alias("plant_region"))
    lane = (lanes.groupBy("plant_region", "customer_region")
            .agg(F.min("transit_days").alias("transit_days")))
    return salted_join(lines.join(plant, "plant_id", "left"), cust, "customer_id", "left",
                       hot_customers, "order_id").join(lane, ["plant_region", "customer_region"], "left")


def lane_check(lines: DataFrame, plants: DataFrame, customers: DataFrame,
               lanes: DataFrame, hot_customers: Collection = ()) -> DataFrame:
    """Expected delivery day of shipped lines from the plant-to-customer lane transit time."""
    x = with_transit(lines.where(F.col("shipped")), plants, customers, lanes, hot_customers)
    expected = F.col("ship_date_day") + F.col("transit_days")
    return x.select(
        "order_id", "plant_region", "customer_region", "transit_days", "ship_date_day",
        expected.alias("expected_delivery_day"), "delivery_date_day",
        (F.col("delivery_date_day") - expected).alias("delivery_gap"))
