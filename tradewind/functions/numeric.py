"""Exact money and ratio arithmetic.

Every rounded measure in the reports is defined as "computed exactly, then
rounded half away from zero to two decimals". Floating point cannot promise
that (``round(1.005, 2)`` depends on the binary expansion), so ratios are
evaluated in integer hundredths with decimal arithmetic, which is exact and
independent of partition order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_WIDE_INT = "decimal(38,0)"


def money(col: Column) -> Column:
    """Cast an exact decimal sum to the published money type."""
    return col.cast(MONEY)


def _half_up_quotient(num: Column, den: Column) -> Column:
    """Integer quotient of two integral decimals, rounded half away from zero."""
    a = F.abs(num) * 2 + den
    b = den * 2
    # (a - a % b) is an exact multiple of b, so the decimal division is exact.
    q = ((a - a % b) / b).cast(_WIDE_INT)
    return F.when(num < 0, -q).otherwise(q)


def ratio_r2(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to 2 decimals, as decimal(18,2).

    ``num`` must be exact with at most two decimals (an integer count or a
    decimal money sum); ``den`` an integer. A zero or NULL denominator, or a
    NULL numerator, gives NULL.
    """
    n = (num * 100).cast(_WIDE_INT)
    d = den.cast(_WIDE_INT)
    return F.when(d != 0, (_half_up_quotient(n, d) * F.lit(Decimal("0.01"))).cast(MONEY))


def pct_r2(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 decimals."""
    return ratio_r2(part.cast(_WIDE_INT) * 100, whole)


def r2_sql(num: str, den: str) -> str:
    """DuckDB spelling of :func:`ratio_r2`, used by the reference SQL of the reports."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"((2 * abs({n}) + {d}) // (2 * {d}))"
    return (
        f"CASE WHEN {d} <> 0 THEN CAST(CAST(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END"
    )


def pct_r2_sql(part: str, whole: str) -> str:
    """DuckDB spelling of :func:`pct_r2`."""
    return r2_sql(f"CAST(({part}) AS HUGEINT) * 100", whole)
