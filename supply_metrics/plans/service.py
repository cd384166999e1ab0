"""Service reviews over the order-line fact: customers, order book and lead times.

Each job first collapses the lines to counts per group (partial + final
aggregation), so a customer or plant with a large share of the lines never
passes through one task; windows only run over those few totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.functions.columns import MONTH_DAYS, month_of
from supply_metrics.functions.measures import ORDER_LINE
from supply_metrics.operators.star import Star, attach
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES


def customer_service(lines: DataFrame) -> DataFrame:
    """Lines, OTIF lines and backorders of every customer in every month with lines."""
    return lines.groupBy("customer_id", "month_index").agg(
        F.expr("count(*) AS n_order_lines"),
        F.expr("count_if(otif) AS n_otif_lines"),
        F.expr("100.0D * count_if(otif) / count(*) AS otif_pct"),
        F.expr("count_if(backorder) AS n_backorders"),
        F.expr("100.0D * count_if(backorder) / count(*) AS backorder_rate_pct"))


def customer_service_level(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Service level per customer and order month, for account reviews."""
    return customer_service(Star.read(spark, raw_dir).gold_order_line)


def order_backlog(lines: DataFrame, month_days: int = MONTH_DAYS) -> DataFrame:
    """Open and overdue lines and units per plant at the end of every order month.

    A line is open from its order month on with the units not yet delivered;
    what a partial delivery leaves out stays open. It is overdue once its
    promised day has passed. Lines are counted by the months in which their
    state changes, and running sums over these few changes give the order book,
    so no line is repeated for each month it stays open.
    """
    dated = lines.select(
        "plant_id", "month_index", "qty_ordered", "qty_shipped",
        F.when(F.col("delivery_date_day").isNotNull(), F.greatest(
            "month_index", month_of("delivery_date_day", month_days))).alias("delivered"),
        F.when(F.col("promised_date_day").isNotNull(), F.greatest(
            "month_index", month_of("promised_date_day", month_days))).alias("due"))
    counted = dated.groupBy("plant_id", "month_index", "delivered", "due").agg(
        F.expr("count(*) AS n"), F.expr("count_if(qty_shipped = qty_ordered) AS n_complete"),
        F.expr("sum(qty_ordered) AS ordered"), F.expr("sum(qty_shipped) AS shipped"))
    changes = counted.selectExpr("plant_id", """stack(4,
        month_index, n, ordered, 0L, 0L,
        delivered, -n_complete, -shipped, 0L, 0L,
        due, 0L, 0L, n, ordered,
        CASE WHEN due IS NOT NULL AND delivered IS NOT NULL THEN greatest(due, delivered) END,
            0L, 0L, -n_complete, -shipped
        ) AS (month, lines, units, late_lines, late_units)""").where("month IS NOT NULL")
    running = ", ".join(
        f"sum(sum({c})) OVER (PARTITION BY plant_id ORDER BY month) AS {name}" for c, name in [
            ("lines", "n_open_lines"), ("units", "qty_open"),
            ("late_lines", "n_overdue_lines"), ("late_units", "qty_overdue")])
    book = changes.sparkSession.sql(
        f"SELECT plant_id, month, lead(month) OVER (PARTITION BY plant_id ORDER BY month) AS next_month, "
        f"{running} FROM {{changes}} GROUP BY plant_id, month", changes=changes)
    order_months = counted.agg(F.collect_set("month_index")).scalar()
    return (book.withColumn("order_months", order_months)
            .selectExpr("plant_id", "explode(filter(order_months, m -> m >= month AND "
                        "(next_month IS NULL OR m < next_month))) AS month_index",
                        "n_open_lines", "qty_open", "n_overdue_lines", "qty_overdue")
            .where("n_open_lines > 0"))


def order_backlog_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units ordered but not delivered per plant at each month's end, and the overdue part."""
    return order_backlog(Star.read(spark, raw_dir).gold_order_line)


def lead_times(lines: DataFrame, products: DataFrame, family_lead_times: DataFrame,
               percent: float = 80) -> DataFrame:
    """Promised lead time of each family against the days from order to delivery.

    ``needed_lead_days`` is the smallest whole number of days within which
    ``percent`` (above 0) of all lines arrive, NULL if too few ever do.
    """
    if percent <= 0:
        raise ValueError("percent must be above 0")
    lines = attach(lines, ORDER_LINE, ["family"], {"product": products})
    cycle = "CASE WHEN shipped THEN delivery_date_day - order_date_day END"
    by_day = (lines.selectExpr("family", f"{cycle} AS cycle")
              .groupBy("family", F.expr("ceil(cycle)").alias("days"))
              .agg(F.expr("count(*) AS n"), F.expr("sum(cycle) AS cycle_days")))
    lead = family_lead_times.select("family", "lead_days")
    share = F.expr("100.0D * sum(n) OVER (PARTITION BY family ORDER BY days NULLS LAST) "
                   "/ sum(n) OVER (PARTITION BY family)")
    return (by_day.withColumn("arrived_pct", share).join(lead, "family", "left")
            .groupBy("family", "lead_days").agg(
                F.expr("sum(n) AS n_order_lines"),
                F.expr("coalesce(sum(CASE WHEN days IS NOT NULL THEN n END), 0L) AS n_delivered"),
                F.expr("sum(cycle_days) / sum(CASE WHEN days IS NOT NULL THEN n END) AS avg_cycle_days"),
                F.expr("CASE WHEN lead_days IS NOT NULL THEN 100.0D * "
                       "sum(CASE WHEN days <= lead_days THEN n ELSE 0L END) / sum(n) END AS within_lead_pct"),
                F.min(F.when(F.col("days").isNotNull() & (F.col("arrived_pct") >= F.lit(float(percent))),
                             F.greatest("days", F.lit(0).cast("bigint")))).alias("needed_lead_days"))
            .select("family", "n_order_lines", "n_delivered", "avg_cycle_days", "lead_days",
                    "within_lead_pct", "needed_lead_days"))


def lead_time_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Promised lead time per product family and the one that 80% of lines would keep."""
    star = Star.read(spark, raw_dir)
    return lead_times(star.gold_order_line, star.sources.products, star.sources.family_lead_times)


def change_drivers(lines: DataFrame) -> DataFrame:
    """What moved OTIF since the month before, per plant and product family, in percentage points.

    ``lines`` have their ``family``. A segment moves the total by its own performance, at its
    mean share of all lines, and by its share, as far as it is better or worse than the
    total. Both effects of all segments add up to the change. Months without lines in
    the month before are left out.
    """
    counts = lines.groupBy("month_index", "plant_id", "family").agg(F.count(F.lit(1)).alias("n"), F.count_if("otif").alias("good"))
    # Each month's counts stand once for it and once as those before the next month.
    sides = counts.selectExpr("""inline(array(
        struct(month_index, plant_id, family, 0L AS n0, 0L AS good0, n AS n1, good AS good1),
        struct(month_index + 1 AS month_index, plant_id, family, n AS n0, good AS good0, 0L AS n1, 0L AS good1)))""")
    both = sides.groupBy("month_index", "plant_id", "family").agg(*[F.sum(c).alias(c) for c in ("n0", "good0", "n1", "good1")])
    totals = both.selectExpr("*", *[f"sum({c}) OVER (PARTITION BY month_index) AS all_{c}" for c in ("n0", "good0", "n1", "good1")])
    shares = totals.where("all_n0 > 0 AND all_n1 > 0").selectExpr(
        "month_index", "plant_id", "family", "n0 AS n_before", "n1 AS n_after", "n0 / all_n0 AS w0", "n1 / all_n1 AS w1",
        "100D * if(n0 > 0, try_divide(good0, n0), good1 / n1) AS r0", "100D * if(n1 > 0, try_divide(good1, n1), good0 / n0) AS r1",
        "50D * (all_good0 / all_n0 + all_good1 / all_n1) AS middle")
    return shares.selectExpr(
        "month_index", "plant_id", "family", "n_before", "n_after", "(w0 + w1) / 2 * (r1 - r0) AS performance_effect",
        "(w1 - w0) * ((r0 + r1) / 2 - middle) AS mix_effect")


def kpi_change_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which plants and product families moved OTIF since the month before, by performance and by share of orders?"""
    star = Star.read(spark, raw_dir)
    return change_drivers(attach(star.gold_order_line, ORDER_LINE, ["family"], {"product": star.sources.products}))


CUSTOMER_SERVICE_LEVEL_SQL = CONFORMED_STAR_CTES + """
SELECT customer_id, month_index, count(*) AS n_order_lines,
    count(*) FILTER (WHERE otif) AS n_otif_lines,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE otif) / count(*) AS otif_pct,
    count(*) FILTER (WHERE backorder) AS n_backorders,
    CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE backorder) / count(*) AS backorder_rate_pct
FROM gold_order_line GROUP BY customer_id, month_index
"""
ORDER_BACKLOG_BY_MONTH_SQL = CONFORMED_STAR_CTES + """
, months AS (SELECT DISTINCT month_index, 30 * (month_index + 1) AS month_end FROM gold_order_line)
, book AS (
    SELECT g.plant_id, m.month_index,
        CASE WHEN g.delivery_date_day < m.month_end THEN g.qty_ordered - g.qty_shipped
             ELSE g.qty_ordered END AS open_units,
        coalesce(g.promised_date_day < m.month_end, false) AS overdue
    FROM gold_order_line g JOIN months m ON g.order_date_day < m.month_end
)
SELECT plant_id, month_index, count(*) AS n_open_lines, CAST(sum(open_units) AS BIGINT) AS qty_open,
    count(*) FILTER (WHERE overdue) AS n_overdue_lines,
    CAST(coalesce(sum(open_units) FILTER (WHERE overdue), 0) AS BIGINT) AS qty_overdue
FROM book WHERE open_units > 0 GROUP BY plant_id, month_index
"""
LEAD_TIME_REVIEW_SQL = CONFORMED_STAR_CTES + """
, cycles AS (
    SELECT p.family, t.lead_days,
        CASE WHEN g.shipped THEN g.delivery_date_day - g.order_date_day END AS cycle
    FROM gold_order_line g JOIN products p ON p.product_id = g.product_id
    LEFT JOIN family_lead_times t ON t.family = p.family
)
, needed AS (
    SELECT c.family, d.days FROM cycles c, range(0, 2000) AS d(days)
    GROUP BY c.family, d.days
    HAVING CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE c.cycle <= d.days) / count(*) >= 80
)
SELECT family, count(*) AS n_order_lines, count(cycle) AS n_delivered, avg(cycle) AS avg_cycle_days,
    lead_days, CASE WHEN lead_days IS NOT NULL THEN
        CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE cycle <= lead_days) / count(*) END AS within_lead_pct,
    (SELECT min(days) FROM needed n WHERE n.family = cycles.family) AS needed_lead_days
FROM cycles GROUP BY family, lead_days
"""
KPI_CHANGE_DRIVERS_SQL = CONFORMED_STAR_CTES + """
, segments AS (
    SELECT f.month_index, f.plant_id, p.family, count(*) AS n, 100.0::DOUBLE * count(*) FILTER (WHERE otif) / count(*) AS r
    FROM gold_order_line f JOIN products p ON p.product_id = f.product_id
    GROUP BY f.month_index, f.plant_id, p.family
), months AS (
    SELECT month_index, count(*) AS n, 100.0::DOUBLE * count(*) FILTER (WHERE otif) / count(*) AS r
    FROM gold_order_line GROUP BY month_index
), pairs AS (
    SELECT coalesce(a.month_index, b.month_index + 1) AS month_index, coalesce(a.plant_id, b.plant_id) AS plant_id,
        coalesce(a.family, b.family) AS family, coalesce(b.n, 0) AS n0, coalesce(a.n, 0) AS n1,
        coalesce(b.r, a.r) AS r0, coalesce(a.r, b.r) AS r1
    FROM segments a FULL JOIN segments b
        ON b.month_index = a.month_index - 1 AND b.plant_id = a.plant_id AND b.family = a.family
)
SELECT s.month_index, s.plant_id, s.family, s.n0 AS n_before, s.n1 AS n_after,
    (s.n0::DOUBLE / b.n + s.n1::DOUBLE / a.n) / 2 * (s.r1 - s.r0) AS performance_effect,
    (s.n1::DOUBLE / a.n - s.n0::DOUBLE / b.n) * ((s.r0 + s.r1) / 2 - (a.r + b.r) / 2) AS mix_effect
FROM pairs s JOIN months a ON a.month_index = s.month_index JOIN months b ON b.month_index = s.month_index - 1
"""
