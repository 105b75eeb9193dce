"""Row-level completeness and validity tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def is_complete(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of the columns is NULL and no floating column is NaN.

    Infinities count as complete values.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    tests = [F.col(f.name).isNotNull() for f in fields]
    tests += [~F.isnan(F.col(f.name)) for f in fields if isinstance(f.dataType, _FLOATING)]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def is_usable_price(c: Column | str) -> Column:
    """A price that is present, a number and above zero."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (col > 0)
