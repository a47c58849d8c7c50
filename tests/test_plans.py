"""The physical plans keep the properties the jobs rely on at scale.

Plans are built, not run: partial top-k before the shuffle of the movement
log, one shuffle where one is enough, no pairwise joins, filters pushed
into the Parquet scan, and broadcasts only under the size check.
"""

from __future__ import annotations

import pytest

from rentflow.operators import common, positions
from rentflow.plans import  quality, trace
from rentflow.sources.tables import Sources


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_movement_ranks_partially_before_the_shuffle(spark, small_dir):
    p = plan_of(positions.last_movement(Sources(spark, small_dir).movements))
    final, exchange, partial = p.find("Final"), p.find("Exchange hashpartitioning"), p.find("Partial")
    # Printed top-down: the final top-1 sits above the exchange, the partial one below it.
    assert -1 < final < exchange < partial


def test_recent_movements_shuffle_the_log_once(spark, small_dir):
    p = plan_of(positions.recent_movements(Sources(spark, small_dir).movements, 5))
    assert p.count("Exchange") == 1
    assert "WindowGroupLimit" in p


def test_trace_summary_reduces_the_log_before_ranking_it(spark, small_dir):
    p = plan_of(trace.trace_summary(spark, small_dir))
    # Printed top-down: the ranking sits above the aggregate, and that above the join with the assets.
    assert -1 < p.find("Window [") < p.find("partial_max(") < p.find("ShuffledHashJoin [asset_id")


def test_column_profile_holds_no_row_once_per_column(spark, small_dir):
    p = plan_of(quality.column_profile(spark, small_dir))
    assert "Expand" not in p and "SortAggregate" not in p.replace("SortAggregate(key=[]", "")


def test_broadcast_only_under_the_size_check(spark, small_dir):
    products = Sources(spark, small_dir).products
    assert common.estimated_bytes(products) > 0
    hinted = common.checked_broadcast(products)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert common.checked_broadcast(products, limit=0) is products
