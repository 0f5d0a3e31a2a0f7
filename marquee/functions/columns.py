"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and need no Python at run time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands for a missing key part inside a hashed surrogate key.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by ``-``.

    A null part is written as :data:`NULL_KEY_MARKER`, so a key is never null.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor division of two non-negative integer columns."""
    whole = a - F.pmod(a, b)
    return (whole.cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def rounded_hundredths(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in hundredths, rounded half away from zero, as a long.

    Works on the exact quotient of two integers, so ``41 / 40`` gives 103,
    where rounding the double ``1.025`` would give 102. A zero denominator
    gives 0.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    magnitude = floor_div(F.abs(n) * 200 + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d == 0, F.lit(0).cast("long")).otherwise(signed)


def exact_round(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded to two decimals, halves away from zero, as a double.

    This is how a SQL ``round(numeric, 2)`` behaves: 40 ratings that sum to
    41 give 1.03, and 100 x 23 / 160 gives 14.38. A zero denominator gives 0.
    """
    return rounded_hundredths(num, den) / F.lit(100.0)


def guarded_percentage(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` rounded to two decimals, or 0 when total is 0."""
    return exact_round(_col(part).cast("long") * 100, total)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` as a long; null if either is null.

    Both sides are days (or midnight timestamps), so the count of whole
    24-hour periods equals the calendar-day difference.
    """
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("long")


def value_or_zero(c: Column | str, dtype: str = "long") -> Column:
    """A metric with missing values replaced by zero of the given type."""
    return F.coalesce(_col(c), F.lit(0).cast(dtype))


def array_or_empty(c: Column | str, element_type: str = "string") -> Column:
    """An array column with a missing array replaced by an empty one."""
    return F.coalesce(_col(c), F.array().cast(f"array<{element_type}>"))


def label_lookup(c: Column | str, mapping: Mapping[int, str], default: str = "Unknown") -> Column:
    """Maps codes to labels; unknown codes get ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(_col(c) == code, label) if expr is None else expr.when(_col(c) == code, label)
    return (expr.otherwise(default) if expr is not None else F.lit(default))


def sql_exact_round(num: str, den: str) -> str:
    """The DuckDB SQL text of :func:`exact_round` for integer expressions."""
    n, d = f"CAST({num} AS BIGINT)", f"CAST({den} AS BIGINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN 0.0 ELSE "
        f"sign({n}) * ((abs({n}) * 200 + {d}) // (2 * {d})) / 100.0 END)"
    )
