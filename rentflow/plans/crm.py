"""CRM update jobs over a folder of source tables (run time 2026-09-30 00:00 UTC).

Each job computes the updated CRM table, writes it as a new snapshot under
the shared work folder, and returns the written table (or the report the
contract of the job asks for).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions.text import extract_order_number
from rentflow.operators import crm, dossier, edits, outbox, portfolio, positions, prices
from rentflow.plans.feeds import RUN_TS
from rentflow.session import work_dir
from rentflow.sinks import snapshots
from rentflow.sources.tables import Sources

# Stand-in mapping from ERP asset status to CRM status, first match wins:
# retired, rented (unavailable), in stock.
STATUS_RULES = (("INATIV", "Baixado"), ("INDISPON", "Locado"), ("DISPON", "Disponível"))


def _written(spark: SparkSession, df: DataFrame, name: str, updated: Column | None = None) -> DataFrame:
    """The table as written; with ``updated``, the number of such rows is written beside it as ``report``."""
    root = work_dir(spark, name)
    table = spark.read.parquet(snapshots.commit(df, f"{root}/table"))
    if updated is not None:
        table.agg(F.count_if(updated).alias("updated")).write.parquet(f"{root}/report")
    return table


def contract_dates_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy ERP contract dates onto the CRM's contracts; the written table, with the updated count beside it."""
    s = Sources(spark, source_dir)
    res = crm.contract_dates_update(s.crm_contracts, s.contracts, RUN_TS, flag="updated")
    return _written(spark, res.table, "crm-contract-dates", F.col("updated")).drop("updated")


def deployed_asset_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set contract and customer on deployed CRM assets; their columns of the written table."""
    s = Sources(spark, source_dir)
    table = crm.deployed_asset_assignment(s.crm_assets, s.movements, s.contracts, s.invoices)
    return _written(spark, table, "crm-asset-assignment", F.col("assigned")).select(
        "id", "name", "erp_contract", "customer_name", "assigned")


def asset_contract_linking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link deployed CRM assets to their CRM contract; the link columns of the written table."""
    s = Sources(spark, source_dir)
    table = crm.asset_contract_linking(s.crm_assets, s.crm_contracts, s.movements, s.contracts, run_ts=RUN_TS)
    return _written(spark, table, "crm-asset-links", F.col("changed")).select("id", "name", "contract_id", "changed")


def asset_status_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy ERP asset status onto CRM assets through the status rules; counts per new status."""
    s = Sources(spark, source_dir)
    table, report = crm.propagate_asset_status(s.crm_assets, s.assets, STATUS_RULES)
    _written(spark, table, "crm-asset-status")
    return report


def crm_change_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CRM field the next sync would change, with old and new value; changes nothing."""
    s = Sources(spark, source_dir)
    return crm.change_preview(s.crm_contracts, s.crm_assets, s.contracts, s.assets, s.movements, STATUS_RULES, RUN_TS)


def crm_sync_with_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the users' edits, then one sync; every CRM field with its value and who set it.

    Both updated tables are written, and the rejected edits with their reason beside them.
    """
    s = Sources(spark, source_dir)
    root = work_dir(spark, "crm-edits")
    log = s.table("crm_edits")
    judged = {"contract": edits.judge_edits(log, "contract", s.crm_contracts, edits.CONTRACT_FIELDS),
              "asset": edits.judge_edits(log, "asset", s.crm_assets, edits.ASSET_FIELDS)}
    other = log.where(~F.coalesce(F.col("entity").isin(*judged), F.lit(False))).withColumn("reason", F.lit("unknown row"))
    rejected = judged["contract"].unionByName(judged["asset"]).where(F.col("reason").isNotNull()).unionByName(other)
    rejected.write.parquet(f"{root}/rejected-edits")
    edited = {"contract": edits.apply_edits(s.crm_contracts, judged["contract"], edits.CONTRACT_FIELDS),
              "asset": edits.apply_edits(s.crm_assets, judged["asset"], edits.ASSET_FIELDS)}
    contracts, assets = edits.sync_edited(edited["contract"], edited["asset"], s.contracts, s.assets, s.movements, STATUS_RULES, RUN_TS)
    contracts = spark.read.parquet(snapshots.commit(contracts, f"{root}/crm_contracts"))
    assets = spark.read.parquet(snapshots.commit(assets, f"{root}/crm_assets"))
    return edits.field_values(contracts, "contract", edits.CONTRACT_FIELDS).unionByName(
        edits.field_values(assets, "asset", edits.ASSET_FIELDS))


def order_number_from_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order number that every saved ERP reply names, or N/A."""
    return Sources(spark, source_dir).table("erp_replies").select(
        "reply_id", "request_id", "body", extract_order_number("body").alias("order_number"))


def request_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settle service-order requests from the ERP replies at hand; the written queue, with accepted replies counted."""
    s = Sources(spark, source_dir)
    recovered = outbox.recover_requests(s.outbox, s.table("erp_replies"), RUN_TS)
    return _written(spark, recovered, "request-recovery").select("request_id", "status", "order_number", "error", "orders")


def presence_check(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return crm.presence_check(s.assets, s.crm_assets)


def asset_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-retired asset with product group, last movement and a two-sided inconsistency flag."""
    s = Sources(spark, source_dir)
    return portfolio.asset_catalog(s.assets, s.products, s.movements)


def asset_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price line matching each catalog asset's current contract and product."""
    s = Sources(spark, source_dir)
    return prices.asset_prices(portfolio.asset_catalog(s.assets, s.products, s.movements), s.price_lines)


def asset_dossier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per asset: catalog row, CRM details, matching price lines and last five movements."""
    s = Sources(spark, source_dir)
    catalog = portfolio.asset_catalog(s.assets, s.products, s.movements)
    return dossier.asset_dossier(catalog, s.crm_assets, prices.asset_prices(catalog, s.price_lines),
                                 positions.recent_movements(s.movements, 5))
