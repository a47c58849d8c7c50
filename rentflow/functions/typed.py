"""Typed casts of text fields, with a record of what could not be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The text each type accepts; Spark's own casts also take exponents, time zones and cut-off dates.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def typed(text: Column, kind: str) -> Column:
    """Text as ``kind`` (timestamp, decimal(p,s), bigint or int); NULL when it is not one.

    Spaces around a value are ignored.  Decimals are rounded half away from
    zero, and timestamps are UTC whatever the session's time zone.
    """
    value = F.trim(text)
    if kind == "timestamp":
        midnight = F.when(F.length(value) == 10, F.lit(" 00:00:00")).otherwise(F.lit(""))
        return F.when(value.rlike(TIMESTAMP), F.concat(value, midnight, F.lit("Z")).try_cast(kind))
    return F.when(value.rlike(DECIMAL_NUMBER if kind.startswith("decimal") else WHOLE_NUMBER), value.try_cast(kind))


def cast_fields(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """``df`` with the columns of ``types`` cast from text.

    Empty text is NULL.  Lenient: text that does not fit its type becomes NULL
    and ``bad_fields`` names the columns concerned, in the order of ``types``.
    Strict: one pass counts the bad fields first, and any raises ``ValueError``.
    """
    given = {c: F.nullif(F.col(c), F.lit("")) for c in types}
    bad = [F.when(given[c].isNotNull() & typed(given[c], t).isNull(), F.lit(c)) for c, t in types.items()]
    if strict:
        counts = df.select(*[b.alias(c) for b, c in zip(bad, types)]).agg(*[F.count(c).alias(c) for c in types]).first()
        found = {c: n for c, n in counts.asDict().items() if n}
        if found:
            raise ValueError(f"fields that do not fit their type, with rows: {found}")
    return df.select(*[typed(given[c], types[c]).alias(c) if c in types else F.col(c) for c in df.columns],
                     F.array_compact(F.array(*bad)).alias("bad_fields"))
