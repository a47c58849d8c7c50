"""What contracts and customers bring in over time, built on rental periods and expected rent.

Each figure is added up per contract (or per customer and month) by itself and
the sums are then united, so no table is joined row by row to another's rows
and a hot contract is reduced before anything else happens to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.dates import lit_date
from rentflow.functions.text import blank_to_null
from rentflow.operators.common import zero_if_null
from rentflow.operators.register import value_lost
from rentflow.operators.rentals import expected_rent, rental_periods


def contract_result(invoices: DataFrame, payables: DataFrame, movements: DataFrame, register: DataFrame,
                    as_of: str | dt.date) -> DataFrame:
    """Per contract: invoiced, supplier bills, commission, wear of its assets while out, and what is left.

    Commission is 10% of first instalments and 1% of all others; invoices
    without a contract earn none.  Wear is the value that an asset's register
    rows lose between the start and the end of each of its rental periods.
    ``register`` is the cleaned fixed-asset register.
    """
    contract = blank_to_null("contract_id").alias("contract_id")
    rate = (F.when(contract.isNull(), F.lit("0.00")).when(F.col("instalment") == 1, F.lit("0.10")).otherwise(F.lit("0.01"))
             .cast("decimal(4,2)"))
    billed = invoices.select(contract, F.col("amount").alias("invoiced"), (F.col("amount") * rate).alias("commission"))
    bills = payables.select(contract, F.col("amount").alias("supplier_bills"))

    def lost(by):
        return F.greatest(F.coalesce(value_lost(by), F.lit(0).cast("decimal(18,2)")), F.lit(0).cast("decimal(18,2)"))

    worn = F.greatest(lost(F.coalesce("ended_on", lit_date(as_of))) - lost(F.col("started_on")), F.lit(0).cast("decimal(18,2)"))
    costs = register.select("asset_id", "purchased_on", "total_cost", "life_months", "description")
    # A period of an asset without a register row still makes its contract appear.
    used = rental_periods(movements, as_of).select("asset_id", contract, "started_on", "ended_on").join(
        costs, "asset_id", "left").select("contract_id", worn.alias("wear"))
    parts = [part.groupBy("contract_id").agg(*[F.sum(c).alias(c) for c in part.columns[1:]]) for part in (billed, bills, used)]
    total = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    sums = total.groupBy("contract_id").agg(
        *[zero_if_null(F.sum(c), 28, 4 if c == "commission" else 2).alias(c)
          for c in ("invoiced", "supplier_bills", "commission", "wear")])
    left = F.col("invoiced") - F.col("supplier_bills") - F.col("commission") - F.col("wear")
    return sums.withColumn("result", left.cast("decimal(28,4)"))


def contract_service_load(orders: DataFrame, movements: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per contract: days its assets were out, service orders opened for them meanwhile, and orders per 1000 days.

    An order counts for the contract its asset was out on when the order was
    opened.  Orders without one, and periods without a contract, share the
    row with a NULL ``contract_id``.
    """
    periods = rental_periods(movements, as_of).withColumn("contract_id", blank_to_null("contract_id"))
    opened = F.when(F.col("opened_on").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("opened_on", "yyyy-MM-dd"))
    asked = orders.select("asset_id", opened.alias("opened")).alias("o")
    out = periods.select("asset_id", "contract_id", "started_on", "ended_on").alias("p")
    during = ((F.col("o.asset_id") == F.col("p.asset_id")) & (F.col("p.started_on") <= F.col("o.opened"))
              & (F.col("p.ended_on").isNull() | (F.col("o.opened") < F.col("p.ended_on"))))
    served = (asked.join(out, during, "left").groupBy("p.contract_id", "o.asset_id").agg(F.count("*").alias("orders"))
                   .groupBy("contract_id").agg(F.sum("orders").alias("orders"), F.count_if(F.col("asset_id") != "").alias("assets_serviced")))
    days = periods.groupBy("contract_id").agg(F.sum("days").alias("asset_days"))
    both = days.unionByName(served, allowMissingColumns=True).groupBy("contract_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("asset_days", "orders", "assets_serviced")])
    rate = F.when(F.col("contract_id").isNotNull() & (F.col("asset_days") > 0), 1000.0 * F.col("orders") / F.col("asset_days"))
    return both.withColumn("orders_per_1000_days", rate)


def recurring_revenue_bridge(contracts: DataFrame, movements: DataFrame, assets: DataFrame, price_lines: DataFrame,
                             as_of: str | dt.date) -> DataFrame:
    """Per month: recurring rent before and after, and what customers gained, grown, shrunk and lost make of it.

    A customer's rent in a month is that of all its contracts; customers
    without an id count as one.  Months run without gaps from the first with
    any rent to that of ``as_of``.
    """
    last_month = F.trunc(lit_date(as_of), "month")
    customers = contracts.select("contract_id", blank_to_null("customer_id").alias("customer_id"))
    rent = (expected_rent(movements, assets, price_lines, last_month).join(customers, "contract_id")
            .groupBy("customer_id", "month").agg(F.sum("expected").alias("rent")).where("rent <> 0"))
    own = Window.partitionBy("customer_id").orderBy("month")
    earlier, later = F.lag(F.struct("month", "rent")).over(own), F.lead("month").over(own)
    following = F.add_months("month", 1)
    steps = rent.select("month", "rent", following.alias("next"), earlier.alias("before"), later.alias("later"))
    kept = F.col("before.month").eqNullSafe(F.add_months("month", -1))
    change = F.when(kept, F.col("rent") - F.col("before.rent")).otherwise(F.col("rent"))
    none = F.lit(0).cast("decimal(28,2)")

    def event(month, name, amount, closing=none, customers=0):
        """One change in its column, with the others at 0."""
        return F.struct(month.alias("month"), *[F.when(name == c, amount).otherwise(none).cast("decimal(28,2)").alias(c) for c in KINDS],
                        closing.cast("decimal(28,2)").alias("closing"), F.lit(customers).alias("customers"))

    kind = F.when(~kept, F.lit("gained")).when(change >= 0, F.lit("expansion")).otherwise(F.lit("contraction"))
    leaves = ~F.col("later").eqNullSafe(F.col("next")) & (F.col("next") <= last_month)
    events = F.array_compact(F.array(event(F.col("month"), kind, change, F.col("rent"), 1),
                                     F.when(leaves, event(F.col("next"), F.lit("lost"), -F.col("rent")))))
    changes = steps.select(F.inline(events)).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in (*KINDS, "closing", "customers")])
    # One row per calendar month from here on.
    months = changes.agg(F.min("month").alias("first")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("month"))
    filled = months.join(changes, "month", "left")
    opening = F.lag("closing", 1).over(Window.partitionBy(F.lit(0)).orderBy("month"))
    return filled.select("month", zero_if_null(opening).alias("opening"), *[zero_if_null(c).alias(c) for c in KINDS],
                         zero_if_null("closing").alias("closing"), F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


KINDS = ("gained", "expansion", "contraction", "lost")
