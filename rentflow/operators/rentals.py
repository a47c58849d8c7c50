"""Rental periods and what they earn: the movement log as intervals.

A send opens a period and the asset's next movement ends it.  The log is
shuffled once, on the asset id; everything priced afterwards is first counted
per (contract, product, plan), so a hot contract is reduced before its join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.codes import RETURN, SEND, not_retired
from rentflow.functions.dates import calendar_months, lit_date
from rentflow.functions.text import blank_to_null, is_blank, key
from rentflow.operators.common import zero_if_null
from rentflow.operators.positions import normalized_movements
from rentflow.operators.prices import plan_key, three_key_price_sums


def _dated_movements(movements: DataFrame) -> DataFrame:
    return normalized_movements(movements).where(~is_blank("asset_id") & F.col("moved_on").isNotNull())


def _by_asset() -> Window:
    return Window.partitionBy("asset_id").orderBy("moved_on", "seq", "row_id")


def rental_periods(movements: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row per send: when the asset went out, where to, and when it moved again.

    Open periods have no end and count their days up to ``as_of``.  Exact
    repeats follow each other in an asset's order and are dropped there, so
    removing them needs no shuffle of its own.
    """
    repeat = F.lag("row_id").over(_by_asset()).eqNullSafe(F.col("row_id"))
    moves = _dated_movements(movements).withColumn("_repeat", repeat).where(~F.col("_repeat"))
    ended = moves.select("*", F.lead("moved_on").over(_by_asset()).alias("ended_on"),
                         F.lead("direction").over(_by_asset()).alias("ended_by"))
    return ended.where(F.col("direction") == SEND).select(
        "row_id", "asset_id", "contract_id", "plan", F.col("moved_on").alias("started_on"), "ended_on", "ended_by",
        F.datediff(F.coalesce("ended_on", lit_date(as_of)), "moved_on").alias("days"))


def custody_breaks(movements: DataFrame) -> DataFrame:
    """Every movement that can't follow its asset's movement before it, with the ``problem`` and that movement.

    ``sent_while_out`` follows another send, ``returned_while_in`` follows a return
    or nothing, and ``returned_elsewhere`` comes back from another contract than
    the asset was sent to.  Movements that are neither a send nor a return,
    or lack an asset or a date, are left out.
    """
    moves = (_dated_movements(movements).where(F.col("direction").isin(SEND, RETURN))
             .withColumn("contract_id", blank_to_null("contract_id")))
    once = (moves.withColumn("_repeat", F.lag("row_id").over(_by_asset()).eqNullSafe(F.col("row_id")))
                 .where(~F.col("_repeat")))
    before = F.lag(F.struct("direction", "row_id", "contract_id")).over(_by_asset())
    sent_before = F.coalesce(F.col("_before.direction") == SEND, F.lit(False))
    elsewhere = ~F.col("_before.contract_id").eqNullSafe(F.col("contract_id"))
    problem = (F.when((F.col("direction") == SEND) & sent_before, F.lit("sent_while_out"))
                .when((F.col("direction") == RETURN) & ~sent_before, F.lit("returned_while_in"))
                .when((F.col("direction") == RETURN) & elsewhere, F.lit("returned_elsewhere")))
    return once.withColumn("_before", before).withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "row_id", "asset_id", "contract_id", "moved_on", "problem", F.col("_before.row_id").alias("previous_row_id"),
        F.col("_before.contract_id").alias("previous_contract_id"))


def _priced(uses: DataFrame, price_lines: DataFrame) -> DataFrame:
    """``uses`` with ``price``: the summed lines on its contract, product and plan; 0 without any."""
    prices = three_key_price_sums(price_lines)
    return (uses.join(prices, ["contract_id", "product_id", "plan_key"], "left")
                .withColumn("price", zero_if_null("price_sum")).drop("price_sum"))


def _products_of(assets: DataFrame) -> DataFrame:
    return assets.select("asset_id", key("product_id").alias("product_id"))


def asset_payback(register: DataFrame, movements: DataFrame, assets: DataFrame, price_lines: DataFrame,
                  as_of: str | dt.date) -> DataFrame:
    """Per purchased asset: its cost, the rent of all its periods, and whether that covers the cost.

    ``register`` is the cleaned fixed-asset register; an asset's rows add up to
    its cost.  A period earns its monthly price for every calendar month.
    """
    costs = register.groupBy("asset_id").agg(zero_if_null(F.sum("total_cost")).alias("cost"))
    months = F.greatest(calendar_months("started_on", F.coalesce("ended_on", lit_date(as_of))), F.lit(0))
    uses = (rental_periods(movements, as_of).join(costs.select("asset_id"), "asset_id", "left_semi")
            .groupBy("asset_id", "contract_id", plan_key().alias("plan_key")).agg(F.sum(months).alias("months"))
            .join(_products_of(assets), "asset_id"))
    earned = (_priced(uses, price_lines).groupBy("asset_id")
              .agg(F.sum(F.col("price") * F.col("months").cast("decimal(9,0)")).alias("earned")))
    balance = F.col("earned") - F.col("cost")
    return (costs.join(earned, "asset_id", "left").withColumn("earned", zero_if_null("earned"))
                 .select("asset_id", "cost", "earned", balance.cast("decimal(28,2)").alias("balance"),
                         ((F.col("cost") > 0) & (balance >= 0)).alias("paid_back")))


def _month(date: Column | str) -> Column:
    return F.trunc(date, "month")


def expected_rent(movements: DataFrame, assets: DataFrame, price_lines: DataFrame, last_month: Column) -> DataFrame:
    """Per contract and month with assets out at its end: how many, and their monthly price.

    An asset's last movement of a month decides where it is until the next
    month in which it moves.  Only these changes are counted and priced; a
    running sum over each contract's months gives the state in between.
    """
    moves = _dated_movements(movements).withColumn("month", _month("moved_on")).where(F.col("month") <= last_month)
    upcoming = F.lead("month").over(_by_asset())
    stays = (moves.withColumn("until", upcoming)
                  .where((F.col("direction") == SEND) & ~F.col("until").eqNullSafe(F.col("month")))
                  .join(_products_of(assets.where(not_retired("status"))), "asset_id"))
    change = F.explode(F.array(F.struct(F.col("month").alias("month"), F.lit(1).alias("n")),
                               F.struct(F.col("until").alias("month"), F.lit(-1).alias("n"))))
    changes = (stays.select("contract_id", "product_id", plan_key().alias("plan_key"), change.alias("c"))
                    .where("c.month IS NOT NULL")
                    .groupBy("contract_id", "product_id", "plan_key", F.col("c.month").alias("month"))
                    .agg(F.sum("c.n").alias("n")))
    steps = (_priced(changes, price_lines).groupBy("contract_id", "month")
             .agg(F.sum("n").alias("n"), F.sum(F.col("price") * F.col("n").cast("decimal(9,0)")).alias("rent")))
    by_month = Window.partitionBy("contract_id").orderBy("month")
    through = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    state = steps.select("contract_id", "month", through.alias("through"), F.sum("n").over(by_month).alias("assets"),
                         F.sum("rent").over(by_month).alias("expected"))
    return state.where("assets > 0").select(
        "contract_id", F.explode(F.expr("sequence(month, through, interval 1 month)")).alias("month"),
        "assets", "expected")


def rent_billing_gap(contracts: DataFrame, movements: DataFrame, assets: DataFrame, price_lines: DataFrame,
                     invoices: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per contract and month: assets out at month end, the rent they should bring, the amount billed, the gap.

    ``as_of`` is the last day of the last month reported.
    """
    last_month = _month(lit_date(as_of))
    expected = expected_rent(movements, assets, price_lines, last_month)
    billed = (invoices.select(key("contract_id").alias("contract_id"), _month("issued_on").alias("month"), "amount")
                      .where(F.col("month") <= last_month)
                      .groupBy("contract_id", "month").agg(zero_if_null(F.sum("amount")).alias("billed")))
    both = (expected.join(billed, ["contract_id", "month"], "full_outer")
                    .join(contracts.select("contract_id"), "contract_id", "left_semi"))
    out = both.select("contract_id", "month", F.coalesce("assets", F.lit(0)).cast("bigint").alias("assets"),
                      zero_if_null("expected").alias("expected"), zero_if_null("billed").alias("billed"))
    return out.withColumn("gap", (F.col("expected") - F.col("billed")).cast("decimal(28,2)"))
