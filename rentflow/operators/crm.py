"""Updates of the CRM's own tables from ERP facts.

All of them are update-only: every CRM row comes out once, matched rows
take new values, and nothing is inserted.  Each is a left join of the CRM
table to a per-key lookup that has already been reduced to one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.functions.codes import approved, retired
from rentflow.functions.text import is_blank, key
from rentflow.operators.customers import latest_names
from rentflow.operators.merge import MergeResult, update_matched
from rentflow.operators.positions import deployed_assets, last_movement


def contract_dates_update(crm_contracts: DataFrame, contracts: DataFrame,
                          run_ts: dt.datetime | str, flag: str | None = None) -> MergeResult:
    """Copy start and end dates of approved contracts onto CRM rows with the same number.

    A NULL ERP date overwrites.  Matched rows get ``updated_at = run_ts``;
    rows with no match (blank numbers included) are unchanged.  With ``flag``,
    a column of that name tells which rows matched.
    """
    src = (contracts.where(approved("status"))
           .select(key("contract_id").alias("_key"), "start_date", "end_date")
           .where(~is_blank("_key"))
           .dropDuplicates(["_key"]))
    target = crm_contracts.withColumn("_key", key("contract_number"))
    res = update_matched(target, src, ["_key"], ["start_date", "end_date"], run_ts, stamp="updated_at", flag=flag)
    return MergeResult(res.table.drop("_key"), res._counts)


def deployed_with_customer(movements: DataFrame, contracts: DataFrame, invoices: DataFrame,
                           last: DataFrame | None = None) -> DataFrame:
    """Deployed assets with their contract and the customer's latest invoice name.

    ``last`` is each asset's latest movement when the caller already has it.
    """
    dep = deployed_assets(last if last is not None else last_movement(movements), contracts)
    return dep.join(latest_names(invoices), "customer_id", "left").select(
        "asset_id", "contract_id", "customer_id", "customer_name")


def deployed_asset_assignment(crm_assets: DataFrame, movements: DataFrame, contracts: DataFrame,
                              invoices: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """The CRM asset table with the ERP contract and customer name of every deployed asset.

    Adds ``erp_contract`` and ``customer_name`` where the table lacks them;
    assets that are not deployed keep what they had.  ``assigned`` marks the
    rows that were set.
    """
    dep = deployed_with_customer(movements, contracts, invoices, last).select(
        F.col("asset_id").alias("_key"), F.col("contract_id").alias("_contract"), F.col("customer_name").alias("_name"))
    new = {"erp_contract": F.col("_contract"), "customer_name": F.col("_name")}
    j = crm_assets.withColumn("_key", key("name")).join(dep, "_key", "left")
    assigned = F.col("_contract").isNotNull()
    kept = [c for c in crm_assets.columns if c not in new]
    return j.select(*kept, *[F.when(assigned, value).otherwise(F.col(c) if c in crm_assets.columns else F.lit(None)).alias(c)
                             for c, value in new.items()], assigned.alias("assigned"))


def asset_contract_linking(crm_assets: DataFrame, crm_contracts: DataFrame, movements: DataFrame,
                           contracts: DataFrame, last: DataFrame | None = None,
                           run_ts: dt.datetime | None = None) -> DataFrame:
    """The CRM asset table with each deployed asset linked to the CRM id of its ERP contract.

    A blank contract number leaves the row unchanged; an unknown number sets
    NULL; several CRM rows for one number resolve to the smallest id.
    ``changed`` marks the rows that were set; they get ``updated_at = run_ts``
    when it is given.
    """
    last = last if last is not None else last_movement(movements)
    dep = deployed_assets(last, contracts).select(
        F.col("asset_id").alias("_key"), F.col("contract_id").alias("_number"), F.lit(True).alias("_dep"))
    ids = (crm_contracts.select(key("contract_number").alias("_number"), F.col("id").alias("_crm_id"))
           .where(F.col("_number").isNotNull())
           .groupBy("_number").agg(F.min("_crm_id").alias("_crm_id")))
    j = crm_assets.withColumn("_key", key("name")).join(dep, "_key", "left").join(ids, "_number", "left")
    changed = F.coalesce(F.col("_dep"), F.lit(False)) & ~is_blank("_number")
    new = {"contract_id": F.col("_crm_id")}
    if run_ts is not None:
        new["updated_at"] = F.lit(run_ts).cast("timestamp")
    return j.select(*[F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                      for c in crm_assets.columns], changed.alias("changed"))


def map_status(status: str | Column, rules) -> Column:
    """Map a free-text ERP status through ordered (word, new status) rules.

    The first rule whose word is in the upper-cased, trimmed status wins;
    NULL or no matching rule maps to NULL.
    """
    s = F.upper(F.trim(F.col(status) if isinstance(status, str) else status))
    expr = None
    for word, value in rules:
        cond = F.coalesce(s.contains(word), F.lit(False))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def propagate_asset_status(crm_assets: DataFrame, assets: DataFrame, rules,
                           flag: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Copy mapped ERP statuses onto CRM assets.

    Returns the updated CRM asset table and a report with, per new status,
    the CRM rows evaluated and those whose status actually changed.  With
    ``flag``, a column of that name in the table tells which rows were set.
    """
    erp = (assets.select(key("asset_id").alias("_key"), map_status("status", rules).alias("_new"))
           .where(F.col("_key").isNotNull()).dropDuplicates(["_key"]))
    c = crm_assets.withColumn("_key", key("name"))
    j = c.join(erp, "_key", "left")
    differs = ~F.col("asset_status").eqNullSafe(F.col("_new"))
    table = j.select(*[F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col(x)).alias(x)
                       if x == "asset_status" else F.col(x) for x in crm_assets.columns],
                     *([F.col("_new").isNotNull().alias(flag)] if flag else []))
    report = (j.where(F.col("_new").isNotNull())
               .groupBy(F.col("_new").alias("new_status"))
               .agg(F.count("*").cast("bigint").alias("evaluated"),
                    F.count_if(differs).cast("bigint").alias("updated")))
    return table, report


def presence_check(assets: DataFrame, crm_assets: DataFrame) -> DataFrame:
    """For every asset key in the ERP or the CRM: where it is, and whether retirement explains a gap."""
    src = (assets.select(key("asset_id").alias("asset_id"), retired("status").alias("_retired"))
           .where(F.col("asset_id").isNotNull())
           .groupBy("asset_id").agg(F.max("_retired").alias("_retired"))
           .withColumn("in_source", F.lit(True)))
    mirror = (crm_assets.select(key("name").alias("asset_id")).where(F.col("asset_id").isNotNull())
              .distinct().withColumn("in_mirror", F.lit(True)))
    j = src.join(mirror, "asset_id", "full_outer")
    in_source = F.coalesce("in_source", F.lit(False))
    in_mirror = F.coalesce("in_mirror", F.lit(False))
    return j.select("asset_id", in_source.alias("in_source"), in_mirror.alias("in_mirror"),
                    (in_source & ~in_mirror & F.coalesce("_retired", F.lit(False))).alias("explained"))


def _differences(table: DataFrame, entity: str, fields: list[str]) -> DataFrame:
    """One row per changed field of a table that holds each field's value of before as ``_old_<field>``."""
    def pair(c: str) -> Column:
        old, new = F.col(f"_old_{c}"), F.col(c)
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit(c).alias("field"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")))

    changes = F.array_compact(F.array(*map(pair, fields)))
    return table.select(F.lit(entity).alias("entity"), "id", F.inline(changes))


def change_preview(crm_contracts: DataFrame, crm_assets: DataFrame, contracts: DataFrame, assets: DataFrame,
                   movements: DataFrame, rules, run_ts: dt.datetime | str) -> DataFrame:
    """Every CRM field that the contract-date, link and status updates would change, with both values.

    The updates run on tables that carry their old values along, so nothing is
    written and nothing is joined back.  The two asset updates set different
    fields and read neither, so one pass applies both.
    """
    def remembered(table: DataFrame, fields: list[str]) -> DataFrame:
        return table.select("*", *[F.col(c).alias(f"_old_{c}") for c in fields])

    dates, links = ["start_date", "end_date"], ["contract_id", "asset_status"]
    dated = contract_dates_update(remembered(crm_contracts, dates), contracts, run_ts).table
    linked = asset_contract_linking(remembered(crm_assets, links), crm_contracts, movements, contracts)
    updated, _ = propagate_asset_status(linked, assets, rules)
    return _differences(dated, "contract", dates).unionByName(_differences(updated, "asset", links))
