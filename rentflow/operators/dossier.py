"""The asset dossier: catalog row, CRM details, prices and recent moves in one record.

Every nested list is bounded: at most ``n`` recent movements, and the price
lines of one (contract, product) pair.  Lists are built by a grouped
``collect_list`` per asset and sorted inside the record, so no asset's data
ever passes through one task with other assets' data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_empty_fields(m: Column, keep_false: bool = False) -> Column:
    """A map without NULL and empty entries and, unless ``keep_false``, without false ones."""
    return F.map_filter(m, lambda k, v: v.isNotNull() & (v != "") & (F.lit(keep_false) | (F.lower(v) != "false")))


def crm_details(crm_assets: DataFrame) -> DataFrame:
    """Non-empty fields of each asset's CRM row (smallest id per trimmed name) as a map."""
    fields = crm_assets.columns
    rows = (crm_assets.select(F.trim("name").alias("asset_id"), *fields)
            .where(F.col("asset_id").isNotNull())
            .groupBy("asset_id").agg(F.min_by(F.struct(*fields), "id").alias("_row"))
            .select("asset_id", "_row.*"))
    pairs = []
    for c in fields:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return rows.select("asset_id", drop_empty_fields(F.create_map(*pairs), keep_false=True).alias("crm"))


def asset_dossier(catalog: DataFrame, crm_assets: DataFrame, asset_prices: DataFrame,
                  recent: DataFrame) -> DataFrame:
    """One record per catalog asset with CRM map, price list and recent moves."""
    prices = (asset_prices.groupBy("asset_id")
              .agg(F.array_sort(F.collect_list(F.struct("price_row_id", "plan", "unit_price"))).alias("prices")))
    moves = (recent.groupBy("asset_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "row_id", "contract_id", "direction",
                                                       "moved_on"))).alias("moves")))
    empty_map = F.create_map().cast("map<string,string>")
    empty_prices = F.array().cast("array<struct<price_row_id:bigint,plan:string,unit_price:decimal(18,2)>>")
    empty_moves = F.array().cast(
        "array<struct<rank:int,row_id:bigint,contract_id:string,direction:string,moved_on:date>>")
    j = (catalog.select("asset_id", "status", "current_contract")
                .join(crm_details(crm_assets), "asset_id", "left")
                .join(prices, "asset_id", "left")
                .join(moves, "asset_id", "left"))
    return j.select("asset_id", "status", "current_contract",
                    F.coalesce("crm", empty_map).alias("crm"),
                    F.coalesce("prices", empty_prices).alias("prices"),
                    F.coalesce("moves", empty_moves).alias("moves"))
