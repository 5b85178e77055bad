from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounded toward minus infinity, exact for any long."""
    d = F.lit(divisor)
    return F.call_function("div", numerator - F.pmod(numerator, d), d)
