"""How far late extract rows change figures that were already published.

Instead of conforming the extracts once for each reporting moment, every row
carries the set of moments at which it was the current row of its key, as bits
of one number. Joins intersect these sets, lines are counted per month and
set, and only those few counts are spread over the moments.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.functions.columns import MONTH_DAYS, month_of, with_nan_as_null
from supply_metrics.functions.measures import ORDER_LINE, measures_of_sums, sums_by
from supply_metrics.operators import conform, flags
from supply_metrics.operators.skew import salted_join
from supply_metrics.operators.star import Star
from supply_metrics.operators.survivor import EXTRACTED_AT, survivors
from supply_metrics.plans.star_sql import CONFORMED_STAR_CTES

DAY_ZERO = datetime(2025, 1, 6, tzinfo=timezone.utc)  # the calendar date of day number 0
MEASURES = ["otif_pct", "order_fill_rate_pct"]


def versions(extract: DataFrame, key: str, months: int, month_days: int = MONTH_DAYS,
             day_zero: datetime = DAY_ZERO) -> DataFrame:
    """The rows of ``extract`` that were ever current at a month's end, with these months as bits of ``states``.

    Bit k stands for the end of month k, bit ``months`` for all rows, however late.
    At most one row per key and month passes on, however often a key was sent.
    """
    start = int(day_zero.timestamp()) * 1_000_000
    month = month_days * 86_400_000_000
    dated = extract.withColumn("_from", F.expr(
        f"CAST(least(greatest((unix_micros({EXTRACTED_AT}) - {start}L - 1) DIV {month}L, 0L), {months}L) AS INT)"))
    until = f"coalesce(lead(_from) OVER (PARTITION BY `{key}` ORDER BY _from), {months + 1})"
    return (survivors(dated, [key, "_from"])
            .withColumn("states", F.expr(f"shiftleft(1L, {until}) - shiftleft(1L, _from)"))
            .drop("_from", EXTRACTED_AT))


def restated_measures(star: Star, months: int = 24, day_zero: datetime = DAY_ZERO) -> DataFrame:
    """OTIF and fill rate of every order month at the end of each of ``months`` months, and from all rows."""
    if not 0 < months < 62:
        raise ValueError("months must lie between 1 and 61")
    s = star.sources

    def of(extract: DataFrame, key: str, alias: str) -> DataFrame:
        return versions(extract, key, months, star.month_days, day_zero).withColumnRenamed("states", alias)

    orders = of(with_nan_as_null(s.order_lines, conform.ORDER_DAY_COLUMNS), "order_id", "_ordered")
    ships = of(with_nan_as_null(s.shipments, conform.SHIPMENT_DAY_COLUMNS), "order_id", "_shipped")
    links = of(s.order_batch_links, "order_id", "_linked")
    customers = of(s.customer_accounts, "customer_id", "_known").groupBy("customer_id").agg(
        F.bit_or("_known").alias("_known"))
    batches = of(with_nan_as_null(s.batch_records, conform.BATCH_DAY_COLUMNS), "batch_id", "_made")
    batches = conform.known(conform.known(batches, s.plants, "plant_id"), s.products, "product_id").groupBy(
        "batch_id").agg(F.bit_or("_made").alias("_made"))

    lines = (orders.join(ships, "order_id").where("_ordered & _shipped != 0")
             .join(links, "order_id").where("_ordered & _shipped & _linked != 0"))
    lines = conform.known(conform.known(lines, s.plants, "plant_id"), s.products, "product_id")
    lines = lines.where(conform.valid_quantity())
    lines = salted_join(lines, customers, "customer_id", "inner", star.hot_customers, "order_id")
    lines = salted_join(lines, batches, "batch_id", "inner", star.hot_batches, "order_id")
    lines = lines.withColumns({"states": F.expr("_ordered & _shipped & _linked & _known & _made"),
                               "month_index": month_of("order_date_day", star.month_days)}).where("states != 0")
    sums = sums_by(flags.flag_lines(lines), ORDER_LINE, ["month_index", "states"], MEASURES)
    by_moment = (sums.withColumn("as_of_month", F.expr(
        f"explode(filter(sequence(0, {months}), k -> shiftright(states, k) & 1 = 1))"))
        .groupBy("as_of_month", "month_index").agg(*measures_of_sums(ORDER_LINE, MEASURES)))
    now = [f"max(CASE WHEN as_of_month = {months} THEN {c} END) OVER (PARTITION BY month_index) AS {c}_now"
           for c in ["n_order_lines", *MEASURES]]
    return by_moment.selectExpr("*", *now).where(F.col("as_of_month") < months).selectExpr(
        "as_of_month", "month_index", "n_order_lines", *MEASURES,
        "coalesce(n_order_lines_now, 0L) AS n_order_lines_now", *[f"{m}_now" for m in MEASURES],
        "otif_pct_now - otif_pct AS otif_change")


def kpi_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery measures of each order month as they stood at every month's end, against today's."""
    return restated_measures(Star.read(spark, raw_dir))


def _measures_at(moment: str) -> str:
    """The same measures in plain SQL from only the rows extracted up to ``moment``."""
    star = CONFORMED_STAR_CTES
    for extract in ("customer_accounts", "batch_records", "order_lines", "shipments", "order_batch_links"):
        star = star.replace(f"FROM {extract}", f"FROM (SELECT * FROM {extract} WHERE extracted_at <= {moment})")
    return f"""({star}
        SELECT month_index, count(*) AS n_order_lines, 100.0::DOUBLE * count(*) FILTER (WHERE otif) / count(*) AS otif_pct,
            100.0::DOUBLE * sum(qty_shipped)::DOUBLE / sum(qty_ordered)::DOUBLE AS order_fill_rate_pct
        FROM gold_order_line GROUP BY month_index)"""


KPI_RESTATEMENT_SQL = "WITH past AS (" + " UNION ALL ".join(
    f"SELECT {k}::INTEGER AS as_of_month, * FROM " + _measures_at(f"TIMESTAMPTZ '{DAY_ZERO + timedelta(days=30 * (k + 1))}'")
    for k in range(24)) + "), today AS (SELECT * FROM " + _measures_at("TIMESTAMPTZ 'infinity'") + """)
SELECT p.*, coalesce(t.n_order_lines, 0) AS n_order_lines_now, t.otif_pct AS otif_pct_now,
    t.order_fill_rate_pct AS order_fill_rate_pct_now, t.otif_pct - p.otif_pct AS otif_change
FROM past p LEFT JOIN today t ON t.month_index = p.month_index
"""
