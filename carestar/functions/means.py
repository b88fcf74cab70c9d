"""Exactly rounded means.

Spark's ``avg`` of a decimal rounds to six places before any final cast, so a
mean such as 0.004999975 would end as 0.01. Here the sum and the count stay
exact and the quotient is rounded once, half away from zero, with integral
division. A mean too large for the result type fails the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: str, count: str, precision: int, scale: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` and ``count`` name columns holding an exact sum (integral or
    decimal with at most ``scale`` places) and a row count. NULL when the
    count is zero or NULL.
    """
    return rounded_ratio(total, count, precision, scale)


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded once, half away from zero; NULL when dividing by zero.

    The numerator may carry at most ``scale`` decimal places; the denominator
    must be integral.
    """
    unit = 10**scale
    units = f"cast({numerator} * {unit} as decimal(38,0))"
    n = f"cast({denominator} as decimal(38,0))"
    magnitude = f"((abs({units}) * 2 + abs({n})) div (abs({n}) * 2))"
    negative = f"(({units} < 0) <> ({n} < 0))"
    quotient = f"(case when {negative} then -{magnitude} else {magnitude} end)"
    value = f"cast(cast({quotient} as decimal(38,0)) / {unit} as decimal({precision},{scale}))"
    # fail explicitly, whatever the session's ANSI setting, when the mean does not fit
    too_large = f"{magnitude} >= {10 ** precision}"
    message = f"'mean does not fit decimal({precision},{scale})'"
    return F.expr(
        f"case when {denominator} <> 0 then "
        f"(case when {too_large} then raise_error({message}) else {value} end) end"
    )
