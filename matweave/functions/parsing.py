"""Column expressions that parse coordinate text lines.

Three rules are used across the jobs:

* strict: ``i,j,v`` split on commas; each of the first three fields is trimmed
  of ASCII white space (space, tab, CR, LF); ``i`` and ``j`` must be 64-bit
  integers written with ASCII digits (optional sign, leading zeros allowed) and
  ``v`` a decimal or exponent number or NaN / Infinity in any case.  Further
  fields are ignored.  Anything else makes the line invalid.
* keyed: as strict, but fields are split on commas *and* tabs, which reads the
  ``i,j<TAB>v`` lines written by a staged product.
* lenient: indices are kept as exact text (no trimming), a missing or empty
  field is null and a value that is not a number becomes null.  No line fails.

Everything is a built-in expression, so parsing stays inside whole-stage code
generation and costs one pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed from strict and keyed fields: space, tab, CR, LF.
ASCII_SPACE = " \t\r\n"

# A 64-bit integer field: optional sign, ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A double field: decimal or exponent form, or NaN / Infinity in any case.
NUMBER_PATTERN = (
    r"(?i)^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?"
    r"|[+-]?infinity|nan)\z"
)


def trimmed(field: Column) -> Column:
    return F.btrim(field, F.lit(ASCII_SPACE))


def as_long(text: Column) -> Column:
    """Text that matches INTEGER_PATTERN as BIGINT; null when out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_double(text: Column) -> Column:
    """Text that matches NUMBER_PATTERN as DOUBLE; null otherwise."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def strict_fields(line: Column | str, separator: str = ",") -> dict[str, Column]:
    """Strict parse of ``line``: returns expressions ``i``, ``j``, ``v`` and ``valid``.

    ``i``, ``j`` and ``v`` are null unless the line is valid.  ``separator`` is a
    regular expression; the keyed rule passes ``[,\\t]``.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, separator, -1)
    i = as_long(trimmed(F.get(parts, 0)))
    j = as_long(trimmed(F.get(parts, 1)))
    v = as_double(trimmed(F.get(parts, 2)))
    valid = (F.size(parts) >= 3) & i.isNotNull() & j.isNotNull() & v.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return {
        "i": F.when(valid, i),
        "j": F.when(valid, j),
        "v": F.when(valid, v),
        "valid": valid,
    }


def strict_values(line: Column | str, separator: str = ",") -> tuple[dict[str, Column], Column]:
    """Unmasked strict fields and the condition that the line is valid.

    ``i``, ``j`` and ``v`` are each null unless that field parses; the line is
    valid exactly when the returned condition holds.  Filtering on it and then
    selecting the fields evaluates the parse once, where the masked form of
    :func:`strict_fields` evaluates it in the filter and again in the projection.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, separator, -1)
    fields = {
        "i": as_long(trimmed(F.get(parts, 0))),
        "j": as_long(trimmed(F.get(parts, 1))),
        "v": as_double(trimmed(F.get(parts, 2))),
        "_n3": F.size(parts) >= 3,
    }
    ok = F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull() & F.col("_n3")
    return fields, ok


def tabs_as_commas(line: Column | str) -> Column:
    """``line`` with tabs turned into commas.

    Splitting that on ``,`` is the same as splitting the line on commas and
    tabs, and a one-character separator splits without a regular expression
    per row.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.replace(line, F.lit("\t"), F.lit(","))


def keyed_fields(line: Column | str) -> dict[str, Column]:
    """Parse ``i,j<TAB>v`` stage lines (commas and tabs both separate fields)."""
    return strict_fields(tabs_as_commas(line))


def lenient_fields(line: Column | str) -> dict[str, Column]:
    """Lenient parse: exact-text indices, null for missing, empty or bad fields."""
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, ",", -1)

    def text(n: int) -> Column:
        field = F.get(parts, n)
        return F.when(field != "", field)

    return {
        "i": text(0),
        "j": text(1),
        "v": as_double(trimmed(F.get(parts, 2))),
    }


def is_number_text(text: Column) -> Column:
    """Whether trimmed ``text`` is a number under the strict value rule."""
    return F.coalesce(trimmed(text).rlike(NUMBER_PATTERN), F.lit(False))


def positive_zero(v: Column) -> Column:
    """Report ``-0.0`` as ``0.0``; other values, NaN and null pass unchanged."""
    return F.when(v == 0.0, F.lit(0.0)).otherwise(v)
