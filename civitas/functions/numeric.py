"""Exact decimal ratios and rounding.

Spark's ``round`` rounds half away from zero, but a decimal quotient is first cut to six places,
so rounding that quotient again could round twice. ``exact_ratio`` divides integers instead and
rounds once, which is what "computed exactly, rounded half away from zero" means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _integral(col: Column, scale: int) -> Column:
    """``col`` times 10**scale as an exact integer-valued decimal."""
    if scale:
        col = col * F.lit(10 ** scale)
    return col.cast(_INT)


def int_div(a: Column, b: Column) -> Column:
    """Truncating integral division (SQL ``a div b``); the quotient must fit a bigint."""
    return F.call_function("div", a, b)


def round_half_away_div(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half away from zero; both are integer-valued decimals."""
    n = num.cast(_INT)
    d = den.cast(_INT)
    magnitude = int_div((F.abs(n) * 2 + F.abs(d)).cast(_INT), (F.abs(d) * 2).cast(_INT))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -magnitude).otherwise(magnitude))


def exact_ratio(num: Column | str, den: Column | str, places: int, num_scale: int = 2,
                den_scale: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are exact decimals or integers with at most ``num_scale`` / ``den_scale``
    decimal places, given as Columns or as SQL text (one parse on the JVM instead of many calls).
    NULL when ``den`` is 0 or either side is NULL.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(exact_ratio_sql(num, den, places, num_scale, den_scale, factor))
    num = F.expr(num) if isinstance(num, str) else num
    den = F.expr(den) if isinstance(den, str) else den
    n = _integral(num, num_scale) * F.lit(factor * 10 ** places)
    d = _integral(den, den_scale)
    shift = num_scale - den_scale
    if shift > 0:
        d = d * F.lit(10 ** shift)
    elif shift < 0:
        n = n * F.lit(10 ** -shift)
    rounded = round_half_away_div(n, d)
    return F.when(d != 0, rounded.cast("double") / F.lit(float(10 ** places)))


def exact_ratio_sql(num: str, den: str, places: int, num_scale: int = 2, den_scale: int = 2,
                    factor: int = 1) -> str:
    """Spark SQL text of ``exact_ratio`` over SQL expressions ``num`` and ``den``."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS DECIMAL(38,0)) * {factor * 10 ** places})"
    d = f"CAST(({den}) * {10 ** den_scale} AS DECIMAL(38,0))"
    shift = num_scale - den_scale
    if shift > 0:
        d = f"({d} * {10 ** shift})"
    elif shift < 0:
        n = f"({n} * {10 ** -shift})"
    n, d = f"CAST({n} AS DECIMAL(38,0))", f"CAST({d} AS DECIMAL(38,0))"
    magnitude = f"((abs({n}) * 2 + abs({d})) div (abs({d}) * 2))"
    return (f"CASE WHEN {d} != 0 THEN CAST(CASE WHEN ({n} < 0) != ({d} < 0) THEN -{magnitude} "
            f"ELSE {magnitude} END AS DOUBLE) / {float(10 ** places)!r} END")


def exact_quotient(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def round_double(col: Column, places: int) -> Column:
    """Round a double half away from zero (values a hair from a midpoint may go either way)."""
    return F.round(col.cast("double"), places)
