"""Customers and approved contracts.

There is no customer table: a customer's name is the name on their invoice
with the highest row id, over all dates.  That lookup is an aggregate with a
map-side partial step, so a customer with a huge share of the invoices is
reduced before the shuffle, and the result (one row per customer) is joined
to whatever needs a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.codes import approved
from rentflow.functions.text import key


def latest_names(invoices: DataFrame, by: str = "customer_id") -> DataFrame:
    """The name on the highest-row-id invoice per trimmed ``by`` key.

    Names are kept as stored.  Keyed by customer for contracts and reports,
    or by contract for the billing lists.
    """
    return (invoices.select(key(by).alias(by), "row_id", "customer_name")
                    .where(F.col(by).isNotNull())
                    .groupBy(by)
                    .agg(F.max_by("customer_name", "row_id").alias("customer_name")))


def with_customer_name(df: DataFrame, invoices: DataFrame, by: str = "customer_id") -> DataFrame:
    """Left-join the latest invoice name onto ``df`` by its trimmed ``by`` column."""
    return df.join(latest_names(invoices, by), by, "left")


def approved_contracts(contracts: DataFrame) -> DataFrame:
    """Approved contracts with trimmed codes and their terms."""
    return (contracts.where(approved("status"))
                     .select(key("contract_id").alias("contract_id"),
                             key("customer_id").alias("customer_id"),
                             "start_date", "end_date", "seller_id", "seller_name"))


def active_contracts(contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Approved contracts with term dates and the customer's latest invoice name."""
    c = approved_contracts(contracts)
    return (with_customer_name(c, invoices)
            .select("contract_id", "customer_id", "customer_name", "start_date", "end_date"))
