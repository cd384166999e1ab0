"""Small JVM-side column helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Length of a month on the abstract day calendar of the extracts.
MONTH_DAYS = 30


def nan_as_null(column: str | Column) -> Column:
    """A NaN day value means 'unknown', exactly like NULL.

    Spark orders NaN above every number, so ``x <= NaN`` would be true; turning
    NaN into NULL first keeps comparisons and NULL-aware aggregates honest.
    """
    if isinstance(column, str):
        return F.expr(f"nanvl(`{column}`, CAST(NULL AS DOUBLE))")
    return F.nanvl(column, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: nan_as_null(c) for c in columns})


def month_of(day: str | Column, month_days: int = MONTH_DAYS) -> Column:
    """Month bucket of a day number: floor(day / month_days); negative before day 0."""
    if isinstance(day, str):
        return F.expr(f"CAST(floor(`{day}` / {int(month_days)}) AS INT)")
    return F.floor(day / F.lit(month_days)).cast("int")
