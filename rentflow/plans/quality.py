"""Data-quality jobs over a folder of source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions.codes import SEND, is_settled
from rentflow.functions.text import is_blank, key
from rentflow.operators import portfolio, prices, quality
from rentflow.operators.common import checked_broadcast, distinct_top_n, top_n
from rentflow.operators.positions import last_movement_per_contract
from rentflow.operators.prices import plan_key
from rentflow.sources.tables import TABLES, Sources


def completeness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, empty, zero, description-is-code and settled/open counts of the feed columns."""
    s = Sources(spark, source_dir)
    m = quality.completeness(s.movements, "movements", [
        ("asset_id", "null", F.col("asset_id").isNull()),
        ("contract_id", "null", F.col("contract_id").isNull()),
        ("moved_on", "null", F.col("moved_on").isNull()),
        ("plan", "empty", is_blank("plan")),
    ])
    prod = checked_broadcast(s.products.select(key("product_id").alias("_pid"), F.col("description").alias("_desc"))
                             .dropDuplicates(["_pid"]))
    pl = s.price_lines.withColumn("_pid", key("product_id")).join(prod, "_pid", "left")
    p = quality.completeness(pl, "price_lines", [
        ("unit_price", "null", F.col("unit_price").isNull()),
        ("unit_price", "zero", F.col("unit_price") == 0),
        ("product_id", "desc_is_code", F.col("_desc").isNull() | (F.col("_desc") == F.col("_pid"))),
    ])
    i = quality.completeness(s.invoices, "invoices", [
        ("contract_id", "empty", is_blank("contract_id")),
        ("amount", "null", F.col("amount").isNull()),
        ("settled", "settled", is_settled("settled")),
        ("settled", "open", ~is_settled("settled")),
    ])
    return m.unionByName(p).unionByName(i)


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return (quality.value_counts(s.contracts, "contracts", ["status"])
            .unionByName(quality.value_counts(s.assets, "assets", ["status"]))
            .unionByName(quality.value_counts(s.movements, "movements", ["direction"]))
            .unionByName(quality.value_counts(s.invoices, "invoices", ["settled", "document_type"])))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return (quality.column_profile(s.movements, "movements", ["row_id", "moved_on", "contract_id"])
            .unionByName(quality.column_profile(s.price_lines, "price_lines", ["row_id", "valid_from", "contract_id"]))
            .unionByName(quality.column_profile(s.invoices, "invoices", ["row_id", "issued_on", "contract_id"]))
            .unionByName(quality.column_profile(s.payables, "payables", ["row_id", "due_on", "contract_id"])))


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.distinct_values(Sources(spark, source_dir).products, "product_group")


def duplicate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_summary(Sources(spark, source_dir).invoices, "invoice_number")


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(Sources(spark, source_dir).invoices, "invoice_number", "amount", 10)


def _loaders(s: Sources) -> dict:
    return {name: (lambda n=name: s.table(n)) for name in TABLES}


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_inventory(spark, _loaders(Sources(spark, source_dir)))


def column_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_inventory(spark, _loaders(Sources(spark, source_dir)))


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    left = quality.movements_with_product(s.movements, s.assets)
    right = prices.normalized_price_lines(s.price_lines)
    return quality.join_coverage(left, right, {
        "contract_product": [(left.contract_id, right.contract_id), (left.product_id, right.product_id)],
        "contract_product_plan": [(left.contract_id, right.contract_id), (left.product_id, right.product_id),
                                  (F.coalesce(left.plan, F.lit("")), plan_key())],
    })


def matched_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.matched_sample(quality.movements_with_product(s.movements, s.assets, repeats=True),
                                  s.price_lines, s.products, 10)


def unmatched_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.unmatched_sample(quality.movements_with_product(s.movements, s.assets, repeats=True),
                                    s.price_lines, prices.first_price_line(s.price_lines), 10)


def key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """(contract, product) pairs of assets last sent within each contract, priced or not."""
    s = Sources(spark, source_dir)
    last = last_movement_per_contract(s.movements).where(F.col("direction") == SEND)
    a = s.assets.select(key("asset_id").alias("asset_id"), key("product_id").alias("product_id"))
    left = last.join(a, "asset_id", "inner").select("contract_id", "product_id")
    right = prices.normalized_price_lines(s.price_lines).select("contract_id", "product_id")
    return quality.key_overlap(left, right, ["contract_id", "product_id"])


def ordered_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first or latest rows of three tables: movements as loaded, price lines by contract, invoices with a contract."""
    s = Sources(spark, source_dir)
    latest = F.col("row_id").desc()
    samples = {
        "latest_movements": distinct_top_n(s.movements.select("loaded_at", "seq", "row_id"), 10,
                                           [F.col("loaded_at").desc(), F.col("seq").desc(), latest]),
        "first_price_lines": top_n(s.price_lines, 10, [F.col("contract_id"), F.col("plan"), F.col("row_id")]),
        "latest_invoices": top_n(s.invoices.where(~is_blank("contract_id")), 5, [latest]),
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("sample"), F.col("rank").cast("int").alias("rank"), "row_id")
        for name, rows in samples.items()])


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assets on rent and monthly value of every contract against the last official figures, within 0.1 percent."""
    s = Sources(spark, source_dir)
    value = portfolio.contract_monthly_value(s.contracts, s.movements, s.assets, s.price_lines, s.invoices)
    figures = F.inline(F.array(
        F.struct(F.lit("assets").alias("metric"), F.col("asset_count").cast("double").alias("value")),
        F.struct(F.lit("monthly_value").alias("metric"), F.col("monthly_value").cast("double").alias("value"))))
    return quality.reconcile_totals(value.select("contract_id", figures),
                                    quality.latest_statements(s.table("control_totals")), ("contract_id", "metric"))
