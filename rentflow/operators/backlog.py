"""Contracted backlog: what the deployed portfolio will still bill.

For each portfolio line the remaining term is the contract's term (from the
CRM) minus the calendar months the asset has been out since its first
delivery; the backlog is the monthly price times the remaining months, at
least one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.dates import calendar_months, lit_date
from rentflow.functions.text import key
from rentflow.operators.common import with_whole_row, zero_if_null


def contract_terms(crm_contracts: DataFrame) -> DataFrame:
    """Term in months per trimmed contract number (smallest CRM id when repeated)."""
    c = crm_contracts.select(key("contract_number").alias("contract_id"), "id", "period_months")
    return (c.where(F.col("contract_id").isNotNull())
             .groupBy("contract_id")
             .agg(F.min_by("period_months", "id").alias("term_months")))


def backlog_lines(lines: DataFrame, first_delivery: DataFrame, crm_contracts: DataFrame,
                  as_of: str | dt.date = "2026-09-30") -> DataFrame:
    """Per portfolio line: months out, remaining term months and backlog.

    A missing term (or delivery date) gives NULL remaining and backlog.
    ``expired`` is true when nothing of the term remains.
    """
    j = (lines.join(first_delivery, "asset_id", "left")
              .join(contract_terms(crm_contracts), "contract_id", "left"))
    months_out = calendar_months("first_sent_on", lit_date(as_of))
    j = j.withColumn("months_out", months_out.cast("int"))
    known = F.col("term_months").isNotNull() & F.col("months_out").isNotNull()
    remaining = F.when(known, F.greatest(F.lit(0), F.col("term_months") - F.col("months_out")))
    j = j.withColumn("remaining", remaining.cast("int"))
    backlog = F.col("unit_price") * F.greatest(F.lit(1), F.col("remaining"))
    return j.select("asset_id", "contract_id", "unit_price", F.col("term_months").cast("int"),
                    "months_out", "remaining",
                    F.when(known, backlog).cast("decimal(28,2)").alias("backlog"),
                    F.coalesce(F.col("remaining") == 0, F.lit(False)).alias("expired"))


def backlog_summary(lines: DataFrame) -> DataFrame:
    """Per contract and overall (contract NULL): assets, recurring revenue, backlog, renewal."""
    agg = lines.rollup("contract_id").agg(
        F.count_distinct("asset_id").alias("assets"),
        F.sum("unit_price").alias("mrr"),
        F.sum("backlog").alias("backlog"),
        F.sum(F.when(F.col("expired"), F.col("unit_price"))).alias("renewal"),
        F.grouping("contract_id").alias("_whole"))
    return with_whole_row(agg).select(F.when(F.col("_whole") == 0, F.col("contract_id")).alias("contract_id"),
                      F.col("assets").cast("bigint"), zero_if_null("mrr").alias("mrr"),
                      zero_if_null("backlog").alias("backlog"), zero_if_null("renewal").alias("renewal"))
