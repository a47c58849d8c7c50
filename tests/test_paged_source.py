"""Remote tables read by pages: every row once, filters applied by the service."""

from __future__ import annotations

import operator

import pytest
from pyspark.sql import types as T

from rentflow.sources.remote import PagedTable, read_paged

SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("name", T.StringType())])
COMPARE = {"=": operator.eq, ">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def service(rows: int, log: str | None = None) -> PagedTable:
    """A made-up service of ``rows`` rows that writes down each page it serves; every third row has no name."""
    def matching(conditions):
        return [i for i in range(rows) if all(COMPARE[c.sign](i, c.value) for c in conditions)]

    def fetch(offset, limit, conditions):
        if log:
            with open(log, "a") as file:
                file.write(f"{offset}\n")
        return [{"row_id": i} | ({"name": f"n{i}"} if i % 3 else {}) for i in matching(conditions)[offset:offset + limit]]

    return PagedTable(SCHEMA, lambda conditions: len(matching(conditions)), fetch, frozenset({"row_id"}), 10, 2)


@pytest.mark.parametrize("rows", [0, 1, 10, 95])
def test_every_row_is_read_once(spark, rows):
    got = [tuple(r) for r in read_paged(spark, service(rows)).collect()]
    assert sorted(got) == [(i, f"n{i}" if i % 3 else None) for i in range(rows)]


def test_a_cursor_reaches_the_service(spark, tmp_path):
    log = tmp_path / "pages"
    rows = read_paged(spark, service(95, str(log))).where("row_id > 80 AND name = 'n82'")
    assert [r.row_id for r in rows.collect()] == [82]
    assert sorted(map(int, log.read_text().split())) == [0, 10]


def test_two_tables_stay_apart(spark):
    small, large = read_paged(spark, service(3)), read_paged(spark, service(30))
    assert (small.count(), large.count()) == (3, 30)
