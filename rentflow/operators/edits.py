"""Users' edits of the CRM's rows, and how they meet the next sync.

Two sources of edits are covered: a log of single-field edits, and the CRM's
own tables, whose rows are compared with the copy that the last cycle saw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.operators import crm
from rentflow.operators.common import checked_broadcast

# The fields a user may edit, with their types.
CONTRACT_FIELDS = {"contract_number": "string", "start_date": "date", "end_date": "date", "period_months": "int"}
ASSET_FIELDS = {"name": "string", "serial_number": "string", "product_code": "string", "contract_id": "string",
                "asset_status": "string"}

# What a mirror row remembers of its source row as the last cycle saw it.
SEEN = "source_copy"


def _typed(value: Column, kind: str) -> Column:
    """An edit's text as the field's type: dates as yyyy-MM-dd, whole numbers in plain digits; NULL for other text."""
    if kind == "date":
        return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(value, "yyyy-MM-dd"))
    if kind == "int":
        return F.when(value.rlike(r"^[0-9]+\z"), value.try_cast("int"))
    return value


def judge_edits(edits: DataFrame, entity: str, table: DataFrame, fields: dict[str, str]) -> DataFrame:
    """The edits of one entity with the ``reason`` each is rejected for, NULL for those that apply."""
    ids = table.select(F.col("id").alias("record_id"), F.lit(True).alias("_known"))
    value, misfit = F.col("new_value"), F.lit(None).cast("string")
    for name, kind in fields.items():
        unread = (F.col("field") == name) & value.isNotNull() & _typed(value, kind).isNull()
        misfit = F.when(unread, F.lit(f"not a {'date' if kind == 'date' else 'whole number'}")).otherwise(misfit)
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown row"))
               .when(~F.col("field").isin(*fields), F.lit("unknown field")).otherwise(misfit))
    return (edits.where(F.col("entity") == entity).join(ids, "record_id", "left")
                 .select(*edits.columns, reason.alias("reason")))


def apply_edits(table: DataFrame, judged: DataFrame, fields: dict[str, str]) -> DataFrame:
    """The table with the last valid edit of every field; ``edited`` lists the fields set.

    Edits count in order of ``edited_at``, then ``edit_id``.  A NULL value
    clears the field.  The row's ``updated_at`` becomes its last edit's time if that is later.
    """
    order = F.struct("edited_at", "edit_id")
    last = (judged.where(F.col("reason").isNull()).groupBy(F.col("record_id").alias("id")).agg(
        F.max("edited_at").alias("_edited_at"),
        *[F.max(F.when(F.col("field") == name, F.struct(order, "new_value"))).alias(f"_{name}") for name in fields]))
    j = table.join(checked_broadcast(last), "id", "left")
    new = {name: F.when(F.col(f"_{name}").isNotNull(), _typed(F.col(f"_{name}.new_value"), kind)).otherwise(F.col(name))
           for name, kind in fields.items()} | {"updated_at": F.greatest("updated_at", "_edited_at")}
    edited = F.array_compact(F.array(*[F.when(F.col(f"_{name}").isNotNull(), F.lit(name)) for name in fields]))
    return j.select(*[new[c].alias(c) if c in new else F.col(c) for c in table.columns], edited.alias("edited"))


def sync_edited(crm_contracts: DataFrame, crm_assets: DataFrame, contracts: DataFrame, assets: DataFrame,
                movements: DataFrame, rules, run_ts: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Run the contract-date, link and status updates on edited tables.

    Each table keeps its ``edited`` fields and gains ``erp_set``, the fields the sync set.
    """
    def named(flags: dict[str, str]) -> Column:
        return F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in flags.items()])).alias("erp_set")

    dated = crm.contract_dates_update(crm_contracts, contracts, run_ts, flag="_dated").table
    linked = crm.asset_contract_linking(crm_assets, crm_contracts, movements, contracts, run_ts=run_ts)
    stated, _ = crm.propagate_asset_status(linked, assets, rules, flag="_stated")
    return (dated.select(*crm_contracts.columns, named({"start_date": "_dated", "end_date": "_dated"})),
            stated.select(*crm_assets.columns, named({"contract_id": "changed", "asset_status": "_stated"})))


def field_values(table: DataFrame, entity: str, fields: dict[str, str]) -> DataFrame:
    """One row per row and field of a synced table: its value as text, and who set it last."""
    def one(name: str) -> Column:
        by = (F.when(F.array_contains("erp_set", name), F.lit("erp"))
               .when(F.array_contains("edited", name), F.lit("edit")).otherwise(F.lit("crm")))
        return F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value"), by.alias("set_by"))

    return table.select(F.lit(entity).alias("entity"), "id", F.inline(F.array(*map(one, fields))))


def follow_source(mirror: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """A mirror that keeps what the sync set and takes what changed in its source since the last cycle.

    Each row remembers its source row in ``source_copy``.  A field whose source
    value is still the remembered one keeps the mirror's value; any other takes the
    source's.  New source rows are added.  A row that left the source leaves
    the mirror, unless the source is empty: a failed extract removes nothing.
    Columns that only the mirror has are kept.
    """
    rows = source.dropDuplicates([key])
    seen = F.struct(*source.columns)
    if mirror is None:
        return rows.withColumn(SEEN, seen)
    if source.isEmpty():
        return mirror
    now = rows.select(F.col(key).alias("_key"), seen.alias("_now"))
    j = now.join(mirror.withColumn("_had", F.lit(True)), F.col("_key") == F.col(key), "left")
    known = F.col("_had").isNotNull()

    def value(c: str) -> Column:
        same = F.col(f"{SEEN}.{c}").eqNullSafe(F.col(f"_now.{c}"))
        return F.when(known & same, F.col(c)).otherwise(F.col(f"_now.{c}")).alias(c)

    extra = [c for c in mirror.columns if c not in source.columns and c != SEEN]
    return j.select(*map(value, source.columns), *extra, F.col("_now").alias(SEEN))
