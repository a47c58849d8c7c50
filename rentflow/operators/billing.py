"""Receivables, payables and commission figures.

Every figure is a grouped aggregate with a map-side partial step; the hot
customer and contract that carry a large share of the invoices are reduced
inside each task before the shuffle.  Money stays decimal throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.codes import (NO, NO_CONTRACT, NO_SELLER, NO_TYPE, TOTAL, YES, is_open_payable,
                                      is_paid, is_settled)
from rentflow.functions.dates import in_period, lit_date, trailing_window
from rentflow.functions.text import blank_to_null, is_blank, key
from rentflow.operators.common import top_n, with_whole_row, zero_if_null
from rentflow.operators.customers import latest_names


def _sellers(contracts: DataFrame) -> DataFrame:
    return contracts.select(key("contract_id").alias("_contract"), "seller_id", "seller_name")


def _amount_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("amount")))


def invoice_register(invoices: DataFrame, contracts: DataFrame,
                     start: str | dt.date = "2026-01-01", end: str | dt.date | None = None) -> DataFrame:
    """Invoices of a period with the contract's seller and a yes/no settled label."""
    inv = invoices.where(in_period("issued_on", start, end))
    inv = inv.withColumn("_contract", blank_to_null("contract_id"))
    return (inv.join(_sellers(contracts), "_contract", "left")
               .select("row_id", "invoice_number", "instalment",
                       F.coalesce("_contract", F.lit(NO_CONTRACT)).alias("contract_label"),
                       "customer_name", "amount", "issued_on", "due_on", "seller_name",
                       F.when(is_settled("settled"), F.lit(YES)).otherwise(F.lit(NO)).alias("settled_label")))


def billing_by_year(invoices: DataFrame) -> DataFrame:
    """Invoice count and total per issue year; undated invoices are left out."""
    return (invoices.where(F.col("issued_on").isNotNull())
                    .groupBy(F.year("issued_on").cast("int").alias("year"))
                    .agg(F.count("*").alias("invoices"), F.sum("amount").alias("total"))
                    .select("year", F.col("invoices").cast("bigint"), zero_if_null("total").alias("total")))


def billing_by_month(invoices: DataFrame, year: int = 2026) -> DataFrame:
    """Per month of ``year``: count, total, settled and open; plus a whole-year row (month NULL)."""
    inv = invoices.where((F.col("issued_on") >= lit_date(dt.date(year, 1, 1)))
                         & (F.col("issued_on") < lit_date(dt.date(year + 1, 1, 1))))
    settled = is_settled("settled")
    agg = (inv.withColumn("month", F.month("issued_on").cast("int"))
              .rollup("month")
              .agg(F.count("*").alias("invoices"), F.sum("amount").alias("total"),
                   _amount_if(settled).alias("settled"), _amount_if(~settled).alias("open"),
                   F.grouping("month").alias("_whole")))
    return with_whole_row(agg).select("month", F.col("invoices").cast("bigint"), zero_if_null("total").alias("total"),
                      zero_if_null("settled").alias("settled"), zero_if_null("open").alias("open"))


def billing_by_dimension(invoices: DataFrame) -> DataFrame:
    """Count and total by document type, instalment number and settlement state.

    Each invoice contributes one (dimension, value) pair per dimension; the
    pairs are aggregated in a single grouped pass.
    """
    pairs = F.array(
        F.struct(F.lit("document_type").alias("dimension"),
                 F.coalesce("document_type", F.lit(NO_TYPE)).alias("value")),
        F.struct(F.lit("instalment").alias("dimension"),
                 F.col("instalment").cast("string").alias("value")),
        F.struct(F.lit("settled").alias("dimension"),
                 F.when(is_settled("settled"), F.lit("settled")).otherwise(F.lit("open")).alias("value")))
    exploded = invoices.select(F.inline(pairs), "amount")
    return (exploded.groupBy("dimension", "value")
                    .agg(F.count("*").cast("bigint").alias("invoices"), F.sum("amount").alias("total"))
                    .select("dimension", "value", "invoices", zero_if_null("total").alias("total")))


def billing_period_summary(invoices: DataFrame, start: str | dt.date = "2026-04-01",
                           end: str | dt.date = "2026-06-30") -> DataFrame:
    """Count, distinct contracts (blank counts, NULL not), distinct customers, total."""
    inv = invoices.where(in_period("issued_on", start, end))
    return inv.agg(F.count("*").cast("bigint").alias("invoices"),
                   F.count_distinct("contract_id").cast("bigint").alias("contracts"),
                   F.count_distinct("customer_id").cast("bigint").alias("customers"),
                   zero_if_null(F.sum("amount")).alias("total"))


def invoices_by_seller(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Invoice count per non-blank seller, largest first.

    Invoices are counted per contract before the join, so it never sees a contract with many of them as a hot key.
    """
    per = invoices.groupBy(key("contract_id").alias("_contract")).agg(F.count("*").alias("_invoices"))
    return (per.join(_sellers(contracts), "_contract", "inner")
               .where(~is_blank("seller_name"))
               .groupBy("seller_name").agg(F.sum("_invoices").cast("bigint").alias("invoices"))
               .orderBy(F.col("invoices").desc(), F.col("seller_name")))


def top_billed_contracts(invoices: DataFrame, since: str | dt.date = "2026-01-01", n: int = 15) -> DataFrame:
    """The ``n`` contracts billed most since a date, with settled, open and last issue date.

    The customer name is the one on the contract's highest-row-id invoice.
    """
    inv = (invoices.where(in_period("issued_on", since))
                   .withColumn("contract_id", key("contract_id"))
                   .where(~is_blank("contract_id")))
    settled = is_settled("settled")
    per = inv.groupBy("contract_id").agg(
        F.count("*").alias("invoices"), zero_if_null(F.sum("amount")).alias("billed"),
        zero_if_null(_amount_if(settled)).alias("settled"),
        zero_if_null(_amount_if(~settled)).alias("open"),
        F.max("issued_on").alias("last_issued_on"))
    top = top_n(per, n, [F.col("billed").desc(), F.col("contract_id").asc()])
    names = latest_names(invoices, "contract_id")
    return (top.join(names, "contract_id", "left")
               .select("rank", "contract_id", "customer_name", F.col("invoices").cast("bigint"),
                       "billed", "settled", "open", "last_issued_on"))


def largest_invoices(invoices: DataFrame, since: str | dt.date = "2026-01-01", n: int = 15) -> DataFrame:
    """The ``n`` largest single invoices issued since a date."""
    inv = invoices.where(in_period("issued_on", since) & F.col("amount").isNotNull())
    top = top_n(inv, n, [F.col("amount").desc(), F.col("row_id").desc()])
    return top.select("rank", "row_id", "invoice_number", "customer_name", "contract_id", "amount",
                      "issued_on")


def commission_lines(invoices: DataFrame, contracts: DataFrame, start: str | dt.date = "2026-04-01",
                     end: str | dt.date = "2026-06-30", first: str = "0.10", rest: str = "0.01",
                     settled_only: bool = False) -> DataFrame:
    """Commission per invoice with a contract issued in the period.

    The first instalment earns ``first``; any other, NULL included, earns
    ``rest``.  Settlement is not checked unless ``settled_only``.  Amounts
    are not rounded.
    """
    inv = (invoices.where(in_period("issued_on", start, end))
                   .withColumn("_contract", key("contract_id"))
                   .where(~is_blank("_contract")))
    if settled_only:
        inv = inv.where(is_settled("settled"))
    rate = (F.when(F.col("instalment") == 1, F.lit(first).cast("decimal(4,2)"))
             .otherwise(F.lit(rest).cast("decimal(4,2)")))
    return (inv.join(_sellers(contracts).select("_contract", "seller_name"), "_contract", "left")
               .select("row_id", F.col("_contract").alias("contract_id"), "seller_name", "instalment",
                       "amount", rate.alias("rate"),
                       (F.col("amount") * rate).cast("decimal(22,4)").alias("commission")))


def commission_by_seller(lines: DataFrame) -> DataFrame:
    """Commission per seller (NULL or blank sellers as one group) plus a TOTAL row."""
    labelled = lines.withColumn("_seller", F.when(is_blank("seller_name"), F.lit(NO_SELLER))
                                             .otherwise(F.col("seller_name")))
    agg = labelled.rollup("_seller").agg(F.count("*").alias("lines"),
                                         F.sum("commission").alias("commission"),
                                         F.grouping("_seller").alias("_whole"))
    return with_whole_row(agg).select(F.when(F.col("_whole") == 1, F.lit(TOTAL)).otherwise(F.col("_seller")).alias("seller_name"),
                      F.col("lines").cast("bigint"),
                      zero_if_null("commission", 28, 4).alias("commission"))


def payables_summary(payables: DataFrame, as_of: str | dt.date = "2026-09-30", days: int = 120) -> DataFrame:
    """Payables due in the window: rows, and count and amount paid and open.

    A NULL payment batch counts in the rows but in neither bucket.
    """
    p = payables.where(trailing_window("due_on", days, as_of))
    paid, open_ = F.col("payment_batch") > 0, F.col("payment_batch") == 0
    return p.agg(F.count("*").cast("bigint").alias("rows"),
                 F.count_if(paid).cast("bigint").alias("paid_rows"),
                 zero_if_null(_amount_if(paid)).alias("paid_amount"),
                 F.count_if(open_).cast("bigint").alias("open_rows"),
                 zero_if_null(_amount_if(open_)).alias("open_amount"))


def price_stats(price_lines: DataFrame) -> DataFrame:
    """Statistics of lines priced above 0, and unit price times quantity over all lines."""
    priced = F.col("unit_price") > 0
    up = F.col("unit_price")
    return price_lines.agg(
        F.count_if(priced).cast("bigint").alias("lines"),
        F.min(F.when(priced, up)).alias("min_price"),
        F.max(F.when(priced, up)).alias("max_price"),
        F.avg(F.when(priced, up.cast("double"))).alias("mean_price"),
        zero_if_null(F.sum(F.when(priced, F.col("line_total")))).alias("lines_total"),
        zero_if_null(F.sum(up * F.col("quantity")), 38, 2).alias("unit_times_quantity"))


def cash_statement(invoices: DataFrame, payables: DataFrame) -> DataFrame:
    """Per due month: received (settled invoices), paid and still to pay (payables).

    A payable is paid when its batch is above 0 and still to pay when its
    batch is 0 or NULL.
    """
    zero = F.lit(None).cast("decimal(18,2)")
    inv = invoices.where(F.col("due_on").isNotNull()).select(
        F.trunc("due_on", "month").alias("month"),
        F.when(is_settled("settled"), F.col("amount")).alias("received"),
        zero.alias("paid"), zero.alias("to_pay"))
    pay = payables.where(F.col("due_on").isNotNull()).select(
        F.trunc("due_on", "month").alias("month"), zero.alias("received"),
        F.when(is_paid("payment_batch"), F.col("amount")).alias("paid"),
        F.when(is_open_payable("payment_batch"), F.col("amount")).alias("to_pay"))
    return (inv.unionByName(pay).groupBy("month")
               .agg(zero_if_null(F.sum("received")).alias("received"),
                    zero_if_null(F.sum("paid")).alias("paid"),
                    zero_if_null(F.sum("to_pay")).alias("to_pay")))


def upcoming_payables(payables: DataFrame, as_of: str | dt.date = "2026-09-30", days: int = 90) -> DataFrame:
    """Open payables due from ``as_of`` to ``as_of + days``, both inclusive."""
    d = lit_date(as_of)
    return (payables.where(is_open_payable("payment_batch")
                           & F.col("due_on").between(d, F.date_add(d, days)))
                    .select("row_id", "supplier_name", "amount", "due_on", "expense_type"))


def receivables_aging(invoices: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per customer with open invoices: what is owed, split by days overdue at ``as_of``.

    Invoices without a customer form one nameless row.  One grouped aggregate
    over all invoices also finds the customer's latest name.
    """
    overdue = F.datediff(lit_date(as_of), "due_on")
    bands = {"not_due": overdue <= 0, "days_1_30": overdue.between(1, 30), "days_31_60": overdue.between(31, 60),
             "days_61_90": overdue.between(61, 90), "over_90": overdue > 90, "undated": F.col("due_on").isNull()}
    still_open = ~is_settled("settled")
    owed = {**{name: still_open & band for name, band in bands.items()}, "total": still_open}
    g = invoices.groupBy(blank_to_null("customer_id").alias("customer_id")).agg(
        F.max_by("customer_name", "row_id").alias("_name"), F.count_if(still_open).alias("invoices"),
        *[zero_if_null(F.sum(F.when(cond, F.col("amount")))).alias(name) for name, cond in owed.items()])
    return g.where("invoices > 0").select(
        "customer_id", F.when(F.col("customer_id").isNotNull(), F.col("_name")).alias("customer_name"),
        "invoices", *owed)
