"""JSON encoding of flow records with the producer's conventions.

Non-finite doubles are written bare (``NaN``, ``Infinity``, ``-Infinity``), as Python's
``json.dumps`` writes them, and nulls are written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_SPECIAL = r':"(NaN|Infinity|-Infinity)"'


def unquote_specials(js: Column) -> Column:
    """Turn ``"NaN"``-style string values that Spark writes for doubles into bare literals."""
    return F.regexp_replace(js, _QUOTED_SPECIAL, ":$1")


def encode_struct(fields: list[tuple[str, Column]], keep_nulls: bool = True) -> Column:
    """A JSON object of ``(key, double column)`` pairs, in order."""
    st = F.struct(*[c.alias(k) for k, c in fields])
    return unquote_specials(F.to_json(st, {"ignoreNullFields": "false" if keep_nulls else "true"}))


def json_string(c: Column) -> Column:
    """A string column as a JSON string literal, quotes and escapes included."""
    array = F.to_json(F.array(c))
    return F.substring(array, F.lit(2), F.length(array) - 2)


def json_number(c: Column) -> Column:
    """A double column as a JSON number literal, non-finite values bare, null as ``null``."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == float("inf"), F.lit("Infinity"))
        .when(c == float("-inf"), F.lit("-Infinity"))
        .otherwise(c.cast("string"))
    )


def encode_pairs(keys: Column, values: Column) -> Column:
    """A JSON object from an array of keys and an array of already-encoded JSON values.

    Used when the keys differ per row (a CSV file's own header), where a fixed struct
    cannot be declared. Repeated keys are written as they come.
    """
    pairs = F.transform(
        F.arrays_zip(keys.alias("k"), values.alias("v")),
        lambda p: F.concat(json_string(p["k"]), F.lit(":"), p["v"]),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
