"""Price lines: the three pricing rules of the portfolio.

* three-key: every line on (contract, product, plan), NULL plan as '';
  repeated lines add up (monthly value, portfolio lines, backlog);
* latest two-key: the highest-row-id line on (contract, product), NULL price
  as 0 (traceability, deployed-asset sheet, customer value);
* all two-key: every line on (contract, product) (asset prices).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.text import key


def zero():
    """0 as a decimal(18,2) price."""
    return F.lit(0).cast("decimal(18,2)")


def normalized_price_lines(price_lines: DataFrame) -> DataFrame:
    """Price lines with trimmed contract and product codes."""
    return price_lines.select(
        "row_id", key("contract_id").alias("contract_id"), key("product_id").alias("product_id"),
        "plan", "unit_price", "line_total", "quantity", "valid_from", "valid_to")


def plan_key(c: str = "plan"):
    """Plan as a join key: NULL counts as ''."""
    return F.coalesce(F.col(c), F.lit(""))


def three_key_price_sums(price_lines: DataFrame) -> DataFrame:
    """Summed unit price per (contract, product, plan key), NULL prices as 0.

    Aggregating before the join keeps one row per asset downstream.
    """
    p = normalized_price_lines(price_lines)
    return (p.groupBy("contract_id", "product_id", plan_key().alias("plan_key"))
             .agg(F.sum(F.coalesce("unit_price", zero())).alias("price_sum")))


def latest_price(price_lines: DataFrame) -> DataFrame:
    """The highest-row-id line per (contract, product), any plan; NULL price as 0."""
    p = normalized_price_lines(price_lines)
    w = Window.partitionBy("contract_id", "product_id").orderBy(F.col("row_id").desc())
    return (p.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
             .select("contract_id", "product_id", "row_id", "plan",
                     F.coalesce("unit_price", zero()).alias("unit_price")))


def first_price_line(price_lines: DataFrame) -> DataFrame:
    """A 'product - price' label of each contract's lowest-row-id line.

    NULL when the product or the price of that line is NULL.
    """
    p = normalized_price_lines(price_lines).where(F.col("contract_id").isNotNull())
    first = p.groupBy("contract_id").agg(
        F.min_by(F.struct("product_id", "unit_price"), "row_id").alias("_first"))
    # A decimal(18,2) prints with exactly two decimals.
    label = F.concat(F.col("_first.product_id"), F.lit(" - "),
                     F.col("_first.unit_price").cast("decimal(18,2)").cast("string"))
    return first.select("contract_id", label.alias("label"))


def asset_prices(catalog: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Every price line on each asset's current contract and product, any plan."""
    a = (catalog.where(F.col("current_contract").isNotNull())
                .select("asset_id", "current_contract", "product_id"))
    p = normalized_price_lines(price_lines).select(
        F.col("contract_id").alias("current_contract"), "product_id",
        F.col("row_id").alias("price_row_id"), "plan", "unit_price")
    return (a.join(p, ["current_contract", "product_id"], "inner")
             .select("asset_id", "current_contract", "product_id", "price_row_id", "plan", "unit_price"))
