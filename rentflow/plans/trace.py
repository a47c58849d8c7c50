"""Traceability jobs: the movement trace, positions and the per-contract summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.operators import trace
from rentflow.operators.common import with_total_row
from rentflow.session import work_dir
from rentflow.sinks.files import write_dataset
from rentflow.sources.tables import Sources


def _placed(s: Sources) -> DataFrame:
    return trace.placed_movements(s.movements, s.contracts, s.assets)


def movement_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return trace.with_latest_price(_placed(s), s.price_lines)


def current_position(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return trace.current_position(_placed(s), s.price_lines)


def trace_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return trace.trace_summary(_placed(s), s.price_lines)


def position_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trace.position_counts(trace.current_rows(_placed(Sources(spark, source_dir))))


def write_traceability_report(sources: Sources, out_dir: str) -> DataFrame:
    """Write the traceability bundle under ``out_dir`` and return the summary.

    The trace is written once and read back, so positions and the summary
    are computed from the written table instead of re-running the join.
    The summary gets a TOTAL row that adds up the displayed values.
    """
    spark = sources.spark
    t = write_dataset(trace.with_latest_price(_placed(sources), sources.price_lines), f"{out_dir}/movement_trace")
    placed = t.drop("unit_price")
    write_dataset(trace.current_position(placed, sources.price_lines), f"{out_dir}/current_position")
    summary = with_total_row(trace.trace_summary(placed, sources.price_lines), "contract_id", "TOTAL",
                             ["movements", "assets", "sends", "returns", "on_rent_value"])
    write_dataset(summary, f"{out_dir}/trace_summary")
    return spark.read.parquet(f"{out_dir}/trace_summary")


def traceability_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the traceability bundle (trace, positions, per-contract summary); return the summary."""
    return write_traceability_report(Sources(spark, source_dir), work_dir(spark, "traceability"))
