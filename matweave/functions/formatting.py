"""Text form of doubles for coordinate exports.

Exported values must read back to the same double and be as short as possible:
plain form (``3.0``, ``-0.25``) when ``1e-3 <= |v| < 1e7`` or ``v == 0``, else
``d.dddE<n>`` (``1.0E7``, ``2.5E-4``); non-finite values as ``NaN``,
``Infinity`` and ``-Infinity``.  The JVM's ``Double.toString`` on the supported
Java 17 is not always shortest (``1e23`` prints as ``9.999999999999999E22``), so
the digits come from Python's shortest round-trip representation inside an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_text(x: float) -> str:
    """Shortest round-trip text of ``x`` in the export layout."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exp += 1
    text = "".join(map(str, digits))
    point = exp + len(digits) - 1  # decimal exponent of the first digit
    minus = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point >= 0:
            whole = text[: point + 1].ljust(point + 1, "0")
            frac = text[point + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-point - 1) + text
        return f"{minus}{whole}.{frac}"
    return f"{minus}{text[0]}.{text[1:] or '0'}E{point}"


def _shortest_series(values: pd.Series) -> pd.Series:
    return values.map(shortest_text)


def double_text(v: Column) -> Column:
    """``v`` as shortest round-trip text; null stays null."""
    shortest = F.pandas_udf(_shortest_series, "string")
    return F.when(v.isNotNull(), shortest(v))
