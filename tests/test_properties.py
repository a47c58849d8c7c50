"""Properties across jobs: totals agree, and results do not depend on order or partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentflow.operators import  portfolio
from rentflow.sources.tables import Sources
from tests.compare import norm


def _bag(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_monthly_value_total_equals_the_portfolio_lines_total(spark, request, folder):
    s = Sources(spark, request.getfixturevalue(folder))
    value = portfolio.contract_monthly_value(s.contracts, s.movements, s.assets, s.price_lines, s.invoices)
    lines = portfolio.portfolio_lines(s.contracts, s.movements, s.assets, s.products, s.price_lines)
    v = value.agg(F.sum("monthly_value").alias("v"), F.sum("asset_count").alias("n")).first()
    l_ = lines.agg(F.sum("unit_price").alias("v"), F.count_distinct("asset_id").alias("n")).first()
    assert (v.v or 0) == (l_.v or 0)
    assert v.n == l_.n
