"""Cases in which rows once went missing or one bad value stopped a job."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rentflow.operators import billing, quality, register
from rentflow.plans import streams
from rentflow.plans.feeds import service_order_rows
from rentflow.sinks.files import read_csv_snapshot, write_csv_snapshot
from rentflow.sources.tables import Sources
from tests.builders import table


def test_streams_read_every_row_of_a_table_in_one_or_many_files(spark, small_dir, tmp_path):
    table = spark.read.parquet(os.path.join(small_dir, "movements.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "movements.parquet"))
    rows = table.select("row_id").distinct().count()
    assets = table.where("asset_id IS NOT NULL").select(F.trim("asset_id")).distinct().count()
    for folder in (small_dir, str(tmp_path)):
        assert streams.movement_stream_mirror(spark, folder).count() == rows
        assert 0 < streams.position_stream(spark, folder).count() <= assets


def test_orders_are_kept_whatever_words_and_length_their_page_has(spark):
    cells = "".join(f"<td>{c}</td>" for c in
                    ["", "", "", "7", "Ferro Velho Ltda", "", "", "123", "", "troca", "login", "aberta"])
    pages = spark.createDataFrame(
        [(1, "u", f"<table><tr>{cells}</tr></table>"), (2, "u", "<p>erro: sessão expirada</p>"), (3, "u", "")],
        "page_id long, url string, html string")
    orders = service_order_rows(Sources.of(spark, order_pages=pages)).collect()
    assert [(o.number, o.customer) for o in orders] == [("123", "Ferro Velho Ltda")]


def test_an_over_large_life_falls_back_to_the_default(spark):
    one = spark.createDataFrame([("99999999999", "notebook")], "life_months string, description string")
    assert one.select(register.useful_life()).first()[0] == 60


def test_a_damaged_table_is_reported_and_the_rest_counted(spark, tmp_path):
    (tmp_path / "bad.parquet").write_bytes(b"PAR1 not a table PAR1")
    loaders = {"bad": lambda: spark.read.schema("a int").parquet(str(tmp_path / "bad.parquet")),
               "good": lambda: spark.range(3)}
    assert {tuple(r) for r in quality.table_inventory(spark, loaders).collect()} == {
        ("bad", None, None, False), ("good", 3, 1, True)}
    assert {r.table_name for r in quality.column_inventory(spark, loaders).collect()} == {"good"}


def test_join_coverage_of_no_rows_counts_zero(spark):
    none = spark.createDataFrame([], "k string")
    row = quality.join_coverage(none, none, {"k": [(F.col("k"), F.col("k"))]}).first()
    assert (row.total, row.matched, row.unmatched, row.matched_pct) == (0, 0, 0, None)


def test_reports_of_no_rows_still_have_their_total(spark):
    invoices = table(spark, "invoices", [])
    assert [tuple(r)[:2] for r in billing.billing_by_month(invoices).collect()] == [(None, 0)]
    lines = billing.commission_lines(invoices, table(spark, "contracts", []), "2026-04-01", "2026-06-30")
    assert [tuple(r)[:2] for r in billing.commission_by_seller(lines).collect()] == [("TOTAL", 0)]


def test_csv_snapshots_tell_empty_text_from_null(spark, tmp_path):
    rows = [("a", ""), ("b", None), (' "c" ', "x,\ny")]
    df = spark.createDataFrame(rows, "k string, v string")
    path = write_csv_snapshot(df, str(tmp_path), "t", dt.datetime(2026, 1, 1))
    assert sorted(map(tuple, read_csv_snapshot(spark, path, ["k", "v"]).collect())) == sorted(rows)
