"""The general measure query: any measures, any reachable attributes, filters, a role.

Every report page is one call of :func:`measure_query`. It

1. secures the order-line fact for a role or user (lines only; batches carry
   no business unit),
2. attaches only the dimension attributes that grouping or filters need,
   following the star's relationships (left joins on unique keys),
3. applies equality filters to each fact that can reach the attribute (a
   filter on an attribute a fact cannot reach leaves that fact unfiltered,
   as a slicer on an unrelated dimension does in a BI model),
4. stacks the facts and aggregates once, so each fact's measures are computed
   over its own rows only and the facts are never joined row to row.

Grouping by an attribute that a needed fact cannot reach raises
:class:`UnreachableAttribute` instead of silently repeating totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.functions.measures import (
    BATCH, BATCH_MEASURES, LINE_MEASURES, MEASURES, ORDER_LINE, both_facts, measures_by,
    snapshot_columns,
)
from supply_metrics.operators import security
from supply_metrics.operators.star import ATTRIBUTES, REACHABLE, Star, UnreachableAttribute, attach


def _reaches(fact: str, attribute: str, fact_columns: Sequence[str]) -> bool:
    if attribute in fact_columns:
        return True
    return attribute in ATTRIBUTES and ATTRIBUTES[attribute][0] in REACHABLE[fact]


def measure_query(star: Star, measures: Sequence[str] | None = None, by: Sequence[str] = (),
                  filters: Mapping[str, object] | None = None, role: str | None = None,
                  user: str | None = None) -> DataFrame:
    """Measures (default: all nine) grouped by attributes, filtered and secured."""
    names = list(measures or MEASURES)
    unknown = [n for n in names if n not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures {unknown}")
    by, filters = list(by), dict(filters or {})
    facts = [f for f in (ORDER_LINE, BATCH) if any(MEASURES[n].fact == f for n in names)]
    dims = {"customer": star.dim_customer, "product": star.sources.products,
            "plant": star.sources.plants}

    prepared = {}
    for fact in facts:
        df = star.fact(fact)
        if fact == ORDER_LINE and role is not None:
            df = security.lines_for_role(df, star.sources.access_grants, role)
        if fact == ORDER_LINE and user is not None:
            df = security.lines_for_user(df, star.sources.access_grants, user)
        for a in by:
            if not _reaches(fact, a, df.columns):
                raise UnreachableAttribute(f"{fact} measures cannot be grouped by {a!r}")
        applied = {a: v for a, v in filters.items() if _reaches(fact, a, df.columns)}
        df = attach(df, fact, list(dict.fromkeys(by + list(applied))), dims,
                    hot={"customer_id": star.hot_customers})
        for a, v in applied.items():
            df = df.where(F.col(a).isNull() if v is None else F.col(a) == F.lit(v))
        prepared[fact] = df

    if len(facts) == 1:
        fact = facts[0]
        return measures_by(prepared[fact], fact, by, names)
    line_names = [n for n in names if n in LINE_MEASURES]
    batch_names = [n for n in names if n in BATCH_MEASURES]
    stacked = both_facts(prepared[ORDER_LINE], prepared[BATCH], keep=by)
    cols = snapshot_columns(line_names, batch_names)
    return stacked.groupBy(*by).agg(*cols) if by else stacked.agg(*cols)


def kpi_query_any_grouping(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All nine measures by plant region and product family, as the EMEA analyst role sees them."""
    return measure_query(Star.read(spark, raw_dir), by=["plant_region", "family"],
                         role="analyst_emea")
