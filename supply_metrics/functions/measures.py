"""The one registry of KPI measures.

Each measure is defined once, as an aggregate over the rows of one fact that
are in *scope*. The scope is a boolean column: ``true`` for a plain
aggregate over a single fact, or a test of a fact discriminator when both
facts travel through one aggregate (see :func:`snapshot_columns`). Catalyst
folds ``true AND x`` back to ``x``, so the single-fact plans are the plain
``count_if`` / ``sum`` / ``avg`` aggregates, planned as partial + final
hash aggregation.

Line measures (order-line fact): every line counts in every denominator,
including backorders and lines without a delivery day.
Batch measures (batch fact): NULL right-first-time counts as not right first
time; cycle-time means skip NULL cycle times; the deviation rate counts
batches with at least one deviation, not deviations.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ORDER_LINE = "order_line"
BATCH = "batch"


@dataclass(frozen=True)
class Measure:
    """A named aggregate over the in-scope rows of one fact.

    ``top`` and ``bottom`` are aggregates as Spark SQL text with ``{scope}`` standing
    for the boolean that selects the fact's rows. The measure is ``factor`` times
    their quotient, or ``top`` alone. Both can be summed up over parts of the rows.
    """

    name: str
    fact: str
    top: str
    bottom: str | None = None
    factor: str = "100.0D * "
    description: str = ""

    def expression(self, scope: str = "true") -> str:
        return self.quotient(self.top.format(scope=scope), (self.bottom or "").format(scope=scope))

    def quotient(self, top: str, bottom: str) -> str:
        return f"try_divide({self.factor}{top}, {bottom})" if self.bottom else top

    def column(self, scope: str | None = None) -> Column:
        return F.expr(self.expression(scope or "true")).alias(self.name)


def _share(name: str, fact: str, flag: str, description: str) -> Measure:
    return Measure(name, fact, f"count_if(({{scope}}) AND {flag})", "count_if({scope})", description=description)


def _sum(column: str) -> str:
    return f"sum(CASE WHEN {{scope}} THEN {column} END)"


def _mean(name: str, fact: str, column: str, description: str) -> Measure:
    return Measure(name, fact, _sum(column), f"count(CASE WHEN {{scope}} THEN {column} END)", "", description)


MEASURES: dict[str, Measure] = {m.name: m for m in [
    _share("otif_pct", ORDER_LINE, "otif", "Share of lines on time and in full"),
    Measure("order_fill_rate_pct", ORDER_LINE, _sum("qty_shipped"), _sum("qty_ordered"),
            description="Units shipped per unit ordered, a ratio of sums"),
    _share("on_time_delivery_pct", ORDER_LINE, "on_time_delivery",
           "Share of lines delivered by the promised day"),
    _share("in_full_delivery_pct", ORDER_LINE, "in_full_delivery",
           "Share of lines shipped in full, late or not"),
    _share("backorder_rate_pct", ORDER_LINE, "backorder",
           "Share of lines with nothing shipped"),
    _share("rft_pct", BATCH, "right_first_time", "Share of batches right first time"),
    _mean("batch_mfg_cycle_days", BATCH, "batch_mfg_cycle_days",
          "Mean days from batch start to manufacturing end"),
    _mean("batch_release_cycle_days", BATCH, "batch_release_cycle_days",
          "Mean days from manufacturing end to release, released batches only"),
    _share("deviation_rate_per_100_batches", BATCH, "deviation_flag",
           "Batches with at least one deviation per 100 batches"),
]}

COUNTS: dict[str, Measure] = {
    ORDER_LINE: Measure("n_order_lines", ORDER_LINE, "count_if({scope})", description="Number of order lines"),
    BATCH: Measure("n_batches", BATCH, "count_if({scope})", description="Number of batches"),
}

LINE_MEASURES = [m for m in MEASURES if MEASURES[m].fact == ORDER_LINE]
BATCH_MEASURES = [m for m in MEASURES if MEASURES[m].fact == BATCH]

# Columns each fact must provide to the registry.
INPUT_COLUMNS = {
    ORDER_LINE: ["otif", "qty_shipped", "qty_ordered", "on_time_delivery",
                 "in_full_delivery", "backorder"],
    BATCH: ["right_first_time", "batch_mfg_cycle_days", "batch_release_cycle_days",
            "deviation_flag"],
}


def measure_columns(fact: str, names: Sequence[str] | None = None,
                    scope: str | None = None, count_first: bool = False,
                    with_count: bool = True) -> list[Column]:
    """Aggregate columns of one fact's measures (all of them by default) and its count."""
    chosen = [n for n in (names or MEASURES) if MEASURES[n].fact == fact]
    cols = [MEASURES[n].column(scope) for n in chosen]
    if not with_count:
        return cols
    count = COUNTS[fact].column(scope)
    return [count, *cols] if count_first else [*cols, count]


def measures_by(fact_df: DataFrame, fact: str, by: Iterable[str | Column] = (),
                names: Sequence[str] | None = None) -> DataFrame:
    """One row per group with the fact's measures; a global row when ``by`` is empty."""
    by = list(by)
    cols = measure_columns(fact, names)
    if by:
        return fact_df.groupBy(*by).agg(*cols)
    return fact_df.agg(*cols)


def sums_by(fact_df: DataFrame, fact: str, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per group with the sums behind the fact's measures, for :func:`measures_of_sums`."""
    parts = {f"{n}_top": MEASURES[n].top for n in names} | {f"{n}_bottom": MEASURES[n].bottom for n in names}
    parts[COUNTS[fact].name] = COUNTS[fact].top
    return fact_df.groupBy(*by).agg(*[F.expr(sql.format(scope="true")).alias(c) for c, sql in parts.items()])


def measures_of_sums(fact: str, names: Sequence[str]) -> list[Column]:
    """Aggregate columns that make measures of larger groups from the rows of :func:`sums_by`."""
    count = COUNTS[fact].name
    return [*[F.expr(MEASURES[n].quotient(f"sum({n}_top)", f"sum({n}_bottom)")).alias(n) for n in names],
            F.expr(f"coalesce(sum({count}), 0L)").alias(count)]


def tag_fact(df: DataFrame, fact: str, keep: Iterable[str] = ()) -> DataFrame:
    """Project a fact onto the registry's inputs plus ``keep``, with a fact discriminator."""
    return df.selectExpr(f"'{fact}' AS fact", *[f"`{c}`" for c in keep], *INPUT_COLUMNS[fact])


def both_facts(lines: DataFrame, batches: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Stack both facts so that one aggregate computes the measures of each separately.

    The facts are never joined row to row; each measure only sees rows whose
    ``fact`` matches its own, so one pass (one partial + final aggregate)
    yields all nine measures, globally or per shared attribute.
    """
    keep = list(keep)
    return tag_fact(lines, ORDER_LINE, keep).unionByName(
        tag_fact(batches, BATCH, keep), allowMissingColumns=True
    )


def snapshot_columns(line_names: Sequence[str] | None = None,
                     batch_names: Sequence[str] | None = None) -> list[Column]:
    """Aggregates over :func:`both_facts`: line measures, line count, batch measures, batch count."""
    is_line = f"fact = '{ORDER_LINE}'"
    is_batch = f"fact = '{BATCH}'"
    return [*measure_columns(ORDER_LINE, line_names or LINE_MEASURES, is_line),
            *measure_columns(BATCH, batch_names or BATCH_MEASURES, is_batch)]
