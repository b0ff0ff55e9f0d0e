"""Lenient numeric coercion of text cells, as the CSV producer applies it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite spellings accepted in any case, with an optional sign.
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"


def to_number(cell: Column) -> Column:
    """The cell as a double when, trimmed, it reads as a number; otherwise null.

    Decimal numbers, and ``nan``, ``inf`` and ``infinity`` in any case with an optional
    sign, are numbers. Other spellings (``1_000``, ``0x1p3``, ``1d``) are not.
    """
    t = F.btrim(cell, F.lit(" \t\r\n\f\v"))
    low = F.lower(t)
    special = (
        F.when(low.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(low.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(SPECIAL_PATTERN), special)
    )


def coerce_cell(cell: Column) -> Column:
    """``struct(number, text)``: the number when the cell reads as one, else the text verbatim."""
    num = to_number(cell)
    return F.struct(num.alias("number"), F.when(num.isNull(), cell).alias("text"))
