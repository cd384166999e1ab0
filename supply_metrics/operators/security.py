"""Row-level security on the order-line fact.

Grants map users to roles and roles to business units. Security filters the
order-line fact only (batches carry no unit) and always before any
aggregation. It is a query filter, not storage access control: whoever can
read the stored tables can read every row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supply_metrics.session import shared_dir


class UnknownRole(ValueError):
    """The role has no grant, or its grants do not name exactly one non-NULL unit."""


def role_unit(access_grants: DataFrame, role: str) -> str:
    """The single business unit a role may see.

    Only the role's distinct units come back to the driver, at most two of
    them, which is all the check needs.
    """
    units = (access_grants.where(F.col("role") == F.lit(role))
             .select("business_unit").distinct().limit(2).collect())
    if not units:
        raise UnknownRole(f"role {role!r} has no grant")
    if len(units) > 1 or units[0]["business_unit"] is None:
        raise UnknownRole(f"role {role!r} does not map to exactly one business unit")
    return units[0]["business_unit"]


def may_see(unit: Column, granted: Column) -> Column:
    """Whether a grant of one unit shows lines of another; a NULL unit is visible to no one."""
    return unit == granted


def lines_for_unit(lines: DataFrame, unit: str) -> DataFrame:
    """Lines of one business unit."""
    return lines.where(may_see(F.col("business_unit"), F.lit(unit)))


def lines_for_role(lines: DataFrame, access_grants: DataFrame, role: str) -> DataFrame:
    """The order lines a role may see. Raises :class:`UnknownRole`."""
    return lines_for_unit(lines, role_unit(access_grants, role))


def user_units(access_grants: DataFrame, user: str) -> DataFrame:
    """Distinct non-NULL units granted to a user name (exact, case-sensitive)."""
    return (access_grants.where((F.col("user_name") == F.lit(user))
                                & F.col("business_unit").isNotNull())
            .select("business_unit").distinct())


def lines_for_user(lines: DataFrame, access_grants: DataFrame, user: str) -> DataFrame:
    """Lines whose unit is one of the user's; no grant means no rows, not an error."""
    return lines.join(user_units(access_grants, user), "business_unit", "left_semi").select(*lines.columns)


def single_unit_roles(access_grants: DataFrame) -> DataFrame:
    """Roles whose grant rows all carry one and the same non-NULL unit: (role, business_unit)."""
    return (access_grants.groupBy("role")
            .agg(F.count_if(F.col("business_unit").isNull()).alias("n_null"),
                 F.count_distinct("business_unit").alias("n_units"),
                 F.min("business_unit").alias("business_unit"))
            .where((F.col("n_null") == 0) & (F.col("n_units") == 1))
            .select("role", "business_unit"))


def coverage(lines: DataFrame, access_grants: DataFrame, rule: Callable[[Column, Column], Column] = may_see) -> DataFrame:
    """Audit of the role filter: what each role sees, and what nobody can see.

    The fact is first reduced to line counts per business unit (a handful of
    rows, computed with a partial aggregate), then ``rule``, the role filter's own
    predicate, is applied to those counts, so the audit never pairs lines with roles
    and reports the foreign lines that a faulty rule lets through.
    """
    shared_dir(lines.sparkSession)
    # One pass over the fact; the per-unit counts are materialized in the
    # shared checkpoint folder so the steps below never recompute the fact.
    by_unit = lines.groupBy("business_unit").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    roles = single_unit_roles(access_grants)
    granted = roles.select(F.col("business_unit").alias("granted_unit")).distinct()
    totals = by_unit.join(granted, by_unit["business_unit"] == granted["granted_unit"], "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_total_lines"),
        F.coalesce(F.sum(F.when(F.col("granted_unit").isNull(), F.col("n"))), F.lit(0))
        .alias("n_unreachable_lines"))
    seen = roles.alias("r").join(
        by_unit.alias("u"), rule(F.col("u.business_unit"), F.col("r.business_unit")), "left")
    per_role = seen.groupBy(F.col("r.role").alias("role"), F.col("r.business_unit").alias("business_unit")).agg(
        F.coalesce(F.sum("u.n"), F.lit(0)).alias("n_visible_lines"),
        F.coalesce(F.sum(F.when(~F.col("u.business_unit").eqNullSafe(F.col("r.business_unit")),
                                F.col("u.n"))), F.lit(0)).alias("n_foreign_lines"))
    # The two totals are one aggregate row; bring those two numbers back and
    # repeat them on every role row.
    t = totals.first()
    return per_role.select(
        "role", "business_unit", F.col("n_visible_lines").cast("bigint"),
        F.col("n_foreign_lines").cast("bigint"),
        F.lit(t["n_total_lines"]).cast("bigint").alias("n_total_lines"),
        F.lit(t["n_unreachable_lines"]).cast("bigint").alias("n_unreachable_lines"))
