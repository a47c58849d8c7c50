"""Traceability: every movement with its contract, asset and price.

The trace is the one wide join of the movement log.  Current positions and
summaries reduce it first and price only what remains.  The report bundle
writes it once and reads the written table for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.codes import (RETURN, SEND, contract_status_label, direction_label,
                                      marked_rented, numeric_code, on_rent, retired)
from rentflow.functions.text import key
from rentflow.operators.common import zero_if_null
from rentflow.operators.positions import distinct_movements
from rentflow.operators.prices import latest_price, zero


def placed_movements(movements: DataFrame, contracts: DataFrame, assets: DataFrame) -> DataFrame:
    """Every movement on a known contract, with contract and asset details.

    Movements of unknown assets are kept with NULL asset columns; those of
    retired assets are dropped.  Contracts of any status count.  Each task
    looks its movements up in its share of the assets, which are far fewer, so
    the log isn't sorted for the join.
    """
    m = distinct_movements(movements)
    c = contracts.select(key("contract_id").alias("contract_id"),
                         key("customer_id").alias("customer_id"),
                         F.trim("status").alias("_status"))
    a = assets.select(key("asset_id").alias("asset_id"), key("product_id").alias("product_id"),
                      "description", "serial", F.col("status").alias("asset_status"))
    t = (m.join(c, "contract_id", "inner")
          .join(a.hint("shuffle_hash"), "asset_id", "left")
          .where(~retired("asset_status")))
    return t.select(
        "row_id", "asset_id", "contract_id", "customer_id",
        contract_status_label("_status").alias("contract_status"),
        "direction", direction_label("direction").alias("direction_label"),
        "moved_on", "seq", "plan", "product_id", "description", "serial", "asset_status")


def with_latest_price(df: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Add ``unit_price``: the latest price on the row's contract and product, 0 without one."""
    lp = latest_price(price_lines).select("contract_id", "product_id", F.col("unit_price").alias("_price"))
    return (df.join(lp, ["contract_id", "product_id"], "left")
              .select(*[df[c] for c in df.columns], F.coalesce("_price", zero()).alias("unit_price")))


def movement_trace(movements: DataFrame, contracts: DataFrame, assets: DataFrame,
                   price_lines: DataFrame) -> DataFrame:
    """The placed movements, each with the latest two-key price."""
    return with_latest_price(placed_movements(movements, contracts, assets), price_lines)


def _latest_placed() -> list:
    """Latest first: date, sequence, numeric contract, row id."""
    return [F.col("moved_on").desc_nulls_last(), F.col("seq").desc_nulls_last(),
            numeric_code("contract_id").desc_nulls_last(), F.col("row_id").desc_nulls_last()]


def current_rows(placed: DataFrame) -> DataFrame:
    """Each asset's latest placed movement by date, sequence, numeric contract, row id.

    Unlike the latest movement, movements on unknown contracts are never
    seen, because the trace has already dropped them.
    """
    latest = Window.partitionBy("asset_id").orderBy(*_latest_placed())
    first = placed.where(F.col("asset_id").isNotNull()).withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
    return first.drop("_rn").withColumn("on_rent", on_rent("asset_status", "direction"))


def current_position(placed: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Each asset's current position with its price; only the rows that remain are priced."""
    return with_latest_price(current_rows(placed), price_lines).select(
        "asset_id", "row_id", "contract_id", "direction", "moved_on", "asset_status", "unit_price", "on_rent")


def trace_summary(placed: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Per contract over all history: movements, assets, sends, returns, value on rent.

    The movements are read once and first reduced to one row per asset and
    contract, which keeps the latest movement of the two.  The latest of an
    asset's rows is its current one.  Everything is then counted per contract
    and product before it is priced.
    """
    moves = placed.select("asset_id", "contract_id", "product_id", "customer_id", "moved_on", "seq", "row_id",
                          (F.col("direction") == SEND).alias("_sent"), (F.col("direction") == RETURN).alias("_returned"),
                          on_rent("asset_status", "direction").alias("_on_rent"))
    visits = moves.groupBy("asset_id", "contract_id", "product_id").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.count("*").alias("movements"), F.count_if("_sent").alias("sends"), F.count_if("_returned").alias("returns"),
        F.max(F.struct("moved_on", "seq", "row_id", "_on_rent")).alias("_latest")).select("*", "_latest.*").drop("_latest")
    # Movements without an asset are never current; kept apart by contract, they form no hot group.
    by_asset = Window.partitionBy("asset_id", F.when(F.col("asset_id").isNull(), F.col("contract_id")))
    current = F.col("asset_id").isNotNull() & (F.row_number().over(by_asset.orderBy(*_latest_placed())) == 1)
    per = (visits.withColumn("_rented", current & F.col("_on_rent"))
                 .groupBy("contract_id", "product_id", "customer_id").agg(
                     *[F.sum(c).alias(c) for c in ("movements", "sends", "returns")],
                     F.count("asset_id").alias("assets"), F.count_if("_rented").alias("_rented")))
    value = F.sum(F.col("unit_price") * F.col("_rented").cast("decimal(10,0)"))
    return with_latest_price(per, price_lines).groupBy("contract_id").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("movements", "assets", "sends", "returns")],
        zero_if_null(value).alias("on_rent_value"))


def position_counts(positions: DataFrame) -> DataFrame:
    """Counts of current positions: sent, returned, marked rented, rented though returned."""
    rented = marked_rented("asset_status")
    return positions.agg(
        F.count_if(F.col("direction") == SEND).cast("bigint").alias("sent"),
        F.count_if(F.col("direction") == RETURN).cast("bigint").alias("returned"),
        F.count_if(rented).cast("bigint").alias("marked_rented"),
        F.count_if(rented & (F.col("direction") == RETURN)).cast("bigint").alias("rented_but_returned"))
