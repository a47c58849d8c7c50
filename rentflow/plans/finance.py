"""Fixed-asset register and backlog jobs over a folder of source tables (cut-off 2026-09-30)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.functions import typed
from rentflow.operators import backlog, positions, register
from rentflow.operators.portfolio import portfolio_lines
from rentflow.sources.tables import Sources

AS_OF = "2026-09-30"
REGISTER_TYPES = {"purchased_on": "timestamp", "total_cost": "decimal(18,2)", "invoice_number": "bigint",
                  "life_months": "int"}


def register_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixed-asset register rows with a code: code trimmed, two dates and eight numbers parsed."""
    return register.clean_asset_register(Sources(spark, source_dir).asset_register)


def asset_depreciation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned register row: category, useful life, straight-line depreciation and net value."""
    return register.asset_depreciation(register_clean(spark, source_dir), AS_OF)


def depreciation_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked minus computed depreciation per register row, with total cost and booked net value."""
    return register.depreciation_variance(register_clean(spark, source_dir), AS_OF)


def _backlog_lines(s: Sources) -> DataFrame:
    lines = portfolio_lines(s.contracts, s.movements, s.assets, s.products, s.price_lines)
    return backlog.backlog_lines(lines, positions.first_delivery(s.movements), s.crm_contracts, AS_OF)


def backlog_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per portfolio line: months in the field, remaining term months and contracted backlog."""
    return _backlog_lines(Sources(spark, source_dir))


def backlog_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per contract and overall: assets, monthly recurring revenue, backlog and renewal value."""
    return backlog.backlog_summary(_backlog_lines(Sources(spark, source_dir)))


def cast_fields(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """The register's dates, costs and counts as typed fields, with the names of those that could not be read."""
    rows = Sources(spark, source_dir).asset_register.select("asset_id", *REGISTER_TYPES)
    return typed.cast_fields(rows, REGISTER_TYPES, strict)
