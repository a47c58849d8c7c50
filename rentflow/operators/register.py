"""The fixed-asset register: cleaning, category, useful life and depreciation.

Register rows arrive as spreadsheet text.  Everything here is a narrow,
row-wise projection with no shuffle, so it scales with the number of files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.functions.dates import calendar_months, lit_date, parse_loose_date
from rentflow.functions.text import is_blank

MONEY_COLUMNS = ("total_cost", "purchase_cost", "parts_cost", "tax_cost", "instalment_amount",
                 "booked_depreciation", "booked_net")

# Category rules in priority order: the first rule with a keyword found in
# the upper-cased description wins.
CATEGORY_RULES = (
    ("Notebook", ("NOTEBOOK", "LAPTOP")),
    ("Desktop", ("DESKTOP", "COMPUTADOR")),
    ("Servidor", ("SERVIDOR", "SERVER")),
    ("Tablet", ("TABLET", "IPAD")),
    ("Impressora", ("IMPRESSORA",)),
    ("Monitor", ("MONITOR",)),
    ("Smartphone", ("SAMSUNG", "IPHONE", "SMARTPHONE", "MOTOROLA", "CELULAR")),
)
OTHER_CATEGORY = "Outros"

# Descriptions with these words get a 24-month life when none is stated.
SHORT_LIFE_WORDS = ("SAMSUNG", "IPHONE", "SMARTPHONE", "MOTOROLA")
SHORT_LIFE_MONTHS, DEFAULT_LIFE_MONTHS = 24, 60


def plain_number(c: str | Column, to: str = "decimal(18,2)") -> Column:
    """Plain decimal text ('-12.5', '1890') as a number; anything else is NULL."""
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), s.try_cast(to))


def clean_asset_register(raw: DataFrame) -> DataFrame:
    """Rows with an asset code, the code trimmed, two dates and eight numbers parsed."""
    rows = raw.where(~is_blank("asset_id"))
    return rows.select(
        F.trim("asset_id").alias("asset_id"),
        parse_loose_date("purchased_on").alias("purchased_on"),
        parse_loose_date("entered_on").alias("entered_on"),
        *[plain_number(c).alias(c) for c in MONEY_COLUMNS[:5]],
        plain_number("life_months", "double").alias("life_months"),
        *[plain_number(c).alias(c) for c in MONEY_COLUMNS[5:]],
        "description",
    )


def _has_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(text.contains(w), F.lit(False))
    return cond


def category(description: str | Column = "description") -> Column:
    """Asset category by the first matching keyword rule; else 'Outros'."""
    up = F.upper(F.col(description) if isinstance(description, str) else description)
    expr = None
    for label, words in CATEGORY_RULES:
        cond = _has_any(up, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def useful_life(life_months: str | Column = "life_months",
                description: str | Column = "description") -> Column:
    """Stated life truncated to whole months; if absent, 24 for phones, else 60."""
    stated = F.col(life_months) if isinstance(life_months, str) else life_months
    up = F.upper(F.col(description) if isinstance(description, str) else description)
    default = F.when(_has_any(up, SHORT_LIFE_WORDS), F.lit(SHORT_LIFE_MONTHS)).otherwise(
        F.lit(DEFAULT_LIFE_MONTHS))
    return F.coalesce(stated.try_cast("int"), default)


def value_lost(by: Column) -> Column:
    """Depreciation of a cleaned register row at a date, as :func:`depreciation` explains it."""
    life, cost = useful_life(), F.col("total_cost")
    life_used = F.when(life == 0, F.lit(DEFAULT_LIFE_MONTHS)).otherwise(life)
    months = calendar_months("purchased_on", by)
    lost = F.round(F.least(cost, cost * months / life_used), 2).cast("decimal(18,2)")
    return F.when(cost.isNotNull() & F.col("purchased_on").isNotNull(), lost)


def depreciation(clean: DataFrame, as_of: str | dt.date = "2026-09-30") -> DataFrame:
    """Straight-line depreciation and net value at ``as_of`` per cleaned row.

    ``d = round(min(cost, cost * months / life), 2)`` rounding half up, with
    cost the total acquisition value, months counted by calendar month and a
    life of 0 read as 60.  A purchase after ``as_of`` gives negative months
    and negative depreciation.  No date or no cost gives NULL.
    """
    months = calendar_months("purchased_on", lit_date(as_of))
    cost = F.col("total_cost")
    return (clean.withColumn("category", category())
                 .withColumn("depreciation", value_lost(lit_date(as_of)))
                 .withColumn("life_months", useful_life())
                 .withColumn("months", months.cast("int"))
                 .withColumn("net_value", F.when(F.col("depreciation").isNotNull(), F.greatest(F.lit(0).cast("decimal(18,2)"),
                                                                   cost - F.col("depreciation"))
                                               .cast("decimal(18,2)"))))


def asset_depreciation(clean: DataFrame, as_of: str | dt.date = "2026-09-30") -> DataFrame:
    return depreciation(clean, as_of).select(
        "asset_id", "category", "life_months", "total_cost", "purchased_on", "months",
        "depreciation", "net_value")


def depreciation_variance(clean: DataFrame, as_of: str | dt.date = "2026-09-30") -> DataFrame:
    """One summary row: rows, total cost, booked net, booked-minus-computed variance, future buys."""
    d = depreciation(clean, as_of)
    zero = F.lit(0).cast("decimal(18,2)")
    variance = F.coalesce("booked_depreciation", zero) - F.coalesce("depreciation", zero)
    return d.agg(F.count("*").cast("bigint").alias("rows"),
                 F.coalesce(F.sum("total_cost"), zero).cast("decimal(28,2)").alias("total_cost"),
                 F.coalesce(F.sum("booked_net"), zero).cast("decimal(28,2)").alias("total_booked_net"),
                 F.coalesce(F.sum(variance), zero).cast("decimal(28,2)").alias("total_variance"),
                 F.count_if(F.col("months") < 0).cast("bigint").alias("future_purchases"))
