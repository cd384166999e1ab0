"""Late deliveries: the stage that used up the time, and open lines that will probably be late.

Both follow a line from its batch through release and dispatch to the customer,
against the last day on which it could leave the plant and still arrive in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.operators.rules import with_transit
from supply_metrics.operators.skew import salted_join
from supply_metrics.operators.star import Star
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES

BATCH_DAYS = ["batch_start_day", "batch_mfg_end_day", "batch_release_day"]


def with_milestones(star: Star, lines: DataFrame) -> DataFrame:
    """Flagged lines with their batch's days and ``last_ship_day``, the promised day less the transit time."""
    s = star.sources
    lines = with_transit(lines, s.plants, star.dim_customer, s.lanes, star.hot_customers)
    lines = salted_join(lines, star.silver_batch.select("batch_id", *BATCH_DAYS), "batch_id", "left",
                        star.hot_batches, "order_id")
    return lines.withColumn("last_ship_day", F.expr("promised_date_day - coalesce(transit_days, 0)"))


# The first cause that applies, for lines that were not on time in full.
MISS_CAUSE_SQL = """CASE
    WHEN otif THEN NULL
    WHEN backorder THEN 'backorder'
    WHEN on_time_delivery THEN 'short'
    WHEN promised_date_day IS NULL THEN 'no_promise'
    WHEN delivery_date_day IS NULL THEN 'no_delivery_day'
    WHEN batch_mfg_end_day > last_ship_day THEN 'manufacture'
    WHEN batch_release_day > last_ship_day THEN 'release'
    WHEN ship_date_day > last_ship_day THEN 'dispatch'
    ELSE 'transit' END"""


def miss_causes(lines: DataFrame) -> DataFrame:
    """Lines missed per plant, month and cause, and their share of all lines there.

    ``lines`` come from :func:`with_milestones`. A line that was both late and short counts by its lateness.
    """
    counts = lines.groupBy("plant_id", "month_index", F.expr(MISS_CAUSE_SQL).alias("cause")).agg(
        F.count(F.lit(1)).alias("n_lines"))
    return counts.withColumn("miss_pct", F.expr(
        "100.0D * n_lines / sum(n_lines) OVER (PARTITION BY plant_id, month_index)")).where("cause IS NOT NULL")


def otif_miss_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Why lines missed on time in full, per plant and order month."""
    star = Star.read(spark, raw_dir)
    return miss_causes(with_milestones(star, star.gold_order_line))


# How far a line had come by the start of day ``as_of``, and the days left to keep its promise:
# after dispatch those beyond the usual transit time, before it those until it must leave.
STAGE_SQL = """CASE
    WHEN ship_date_day < as_of AND qty_shipped > 0 THEN 'dispatched'
    WHEN batch_release_day < as_of THEN 'released'
    WHEN batch_mfg_end_day < as_of THEN 'manufactured'
    WHEN batch_start_day < as_of THEN 'started'
    ELSE 'waiting' END"""
SPARE_DAYS_SQL = """CAST(greatest(-30D, least(60D, floor(last_ship_day -
    CASE WHEN ship_date_day < as_of AND qty_shipped > 0 THEN ship_date_day ELSE as_of END))) AS INT)"""
OPEN_SQL = "order_date_day < {day} AND promised_date_day >= {day} AND (delivery_date_day IS NULL OR delivery_date_day >= {day})"


def late_risk(lines: DataFrame, day: int, look_back: int = 12, every: int = 30, settled: int = 60,
              weight: float = 20) -> DataFrame:
    """The probability that each line open at the start of ``day`` misses its promised day.

    The share of late lines among those that were as far, with as many days to
    spare, on ``look_back`` earlier days, ``every`` days apart. The latest of them lies ``settled`` days back,
    when the outcome of nearly all lines open then is known. Groups of few lines lean on their
    stage's share, which counts like ``weight`` lines, and stages on the share of all lines. Only
    what was known on ``day`` is used. Without any earlier lines the risk is 0.5.

    ``lines`` come from :func:`with_milestones`. Returns ``order_id``, ``promised_date_day``, ``late``
    (as recorded later) and ``late_risk``.
    """
    if look_back < 1 or every < 1 or weight <= 0:
        raise ValueError("look_back and every must be at least 1, weight above 0")
    state = [f"{STAGE_SQL} AS stage", f"{SPARE_DAYS_SQL} AS spare_days"]
    # Lines that were not delivered by their promised day are late, whatever came after ``day``.
    outcome = f"CASE WHEN delivery_date_day < {day} THEN NOT on_time_delivery WHEN promised_date_day < {day} THEN true END"
    last = day - settled
    days = f"filter(sequence({last - every * (look_back - 1)}, {last}, {every}), d -> {OPEN_SQL.format(day='d')})"
    past = (lines.withColumn("was_late", F.expr(outcome)).where("was_late IS NOT NULL")
            .withColumn("as_of", F.expr(f"explode({days})")).selectExpr(*state, "was_late")
            .groupBy("stage", "spare_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("was_late").alias("n_late")))
    overall = past.agg(F.expr(f"(coalesce(sum(n_late), 0) + 0.5D * {weight}) / (coalesce(sum(n), 0) + {weight})")).scalar()
    stages = past.groupBy("stage").agg(F.sum("n").alias("stage_n"), F.sum("n_late").alias("stage_late"))
    now = lines.withColumn("as_of", F.lit(day)).where(OPEN_SQL.format(day=day)).selectExpr(
        "order_id", "promised_date_day", "NOT on_time_delivery AS late", *state)
    return (now.join(past, ["stage", "spare_days"], "left").join(stages, "stage", "left")
            .withColumn("overall", overall)
            .withColumn("stage_share", F.expr(
                f"(coalesce(stage_late, 0) + {weight} * overall) / (coalesce(stage_n, 0) + {weight})"))
            .selectExpr("order_id", "promised_date_day", "late",
                        f"CAST((coalesce(n_late, 0) + {weight} * stage_share) / (coalesce(n, 0) + {weight}) AS DOUBLE) AS late_risk"))


def late_order_risk(spark: SparkSession, raw_dir: str, day: int = 600) -> DataFrame:
    """Which lines open on ``day`` will probably miss their promised day?"""
    star = Star.read(spark, raw_dir)
    # Later orders tell nothing about this day.
    return late_risk(with_milestones(star, star.gold_order_line.where(F.col("order_date_day") < day)), day)


OTIF_MISS_CAUSES_SQL = CONFORMED_STAR_CTES + """
, lines AS (
    SELECT g.*, b.batch_mfg_end_day, b.batch_release_day, g.promised_date_day - coalesce((
        SELECT min(n.transit_days) FROM lanes n JOIN plants p ON p.region = n.plant_region
        WHERE p.plant_id = g.plant_id AND lower(trim(n.customer_region)) = lower(trim(c.region))), 0) AS last_ship_day
    FROM gold_order_line g JOIN silver_batch b ON b.batch_id = g.batch_id JOIN dim_customer c ON c.customer_id = g.customer_id
), causes AS (
    SELECT plant_id, month_index, CASE
        WHEN backorder THEN 'backorder' WHEN on_time_delivery THEN 'short'
        WHEN promised_date_day IS NULL THEN 'no_promise' WHEN delivery_date_day IS NULL THEN 'no_delivery_day'
        WHEN batch_mfg_end_day > last_ship_day THEN 'manufacture' WHEN batch_release_day > last_ship_day THEN 'release'
        WHEN ship_date_day > last_ship_day THEN 'dispatch' ELSE 'transit' END AS cause
    FROM lines WHERE NOT otif
), totals AS (SELECT plant_id, month_index, count(*) AS n FROM gold_order_line GROUP BY plant_id, month_index)
SELECT c.plant_id, c.month_index, c.cause, count(*) AS n_lines, 100.0::DOUBLE * count(*) / t.n AS miss_pct
FROM causes c JOIN totals t ON t.plant_id = c.plant_id AND t.month_index = c.month_index
GROUP BY c.plant_id, c.month_index, c.cause, t.n
"""
