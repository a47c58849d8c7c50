"""Batches for outside receivers, the request queue, listing requests and strict casts."""

from __future__ import annotations

import json

import pytest

from rentflow.operators import outbox
from rentflow.operators.listings import answer_requests
from rentflow.plans import crm, feeds, listings, quality
from rentflow.functions.typed import cast_fields
from rentflow.sinks.delivery import acknowledge, deliver_batches, json_batches
from rentflow.sinks.files import write_dataset
from rentflow.sources.tables import Sources
from tests.builders import table


def refuse_first(body: str, key: str) -> int:
    if key.endswith("000000"):
        raise RuntimeError("unavailable")
    return len(json.loads(body))


def test_equal_batches_all_arrive_and_a_failed_one_stops_nothing(spark, tmp_path):
    rows = spark.range(1000).selectExpr("'same' AS v").coalesce(1)
    batches = write_dataset(json_batches(rows, 300), str(tmp_path / "inbox"))
    first, again = (deliver_batches(batches, acknowledge).orderBy("batch_key").collect() for _ in range(2))
    assert first == again and [r.rows_written for r in first] == [300, 300, 300, 100]
    assert len({r.batch_key for r in first}) == 4
    failed = deliver_batches(batches, refuse_first).orderBy("batch_key").collect()
    assert [r.rows_written for r in failed] == [0, 300, 300, 100] and failed[0].error == "RuntimeError: unavailable"


def test_every_pending_request_gets_its_turn_by_age(spark):
    rows = [{"request_id": f"r{i}", "status": "pendente" if i % 5 else "processando",
             "created_at": feeds.RUN_TS.replace(day=30 - i)} for i in range(20)]
    turns = {r.request_id: r.cycle for r in outbox.claim_all(table(spark, "outbox", rows), 6).collect()}
    waiting = [f"r{i}" for i in reversed(range(20)) if i % 5]
    assert turns == {f"r{i}": None for i in range(0, 20, 5)} | {r: n // 6 + 1 for n, r in enumerate(waiting)}


def test_listing_requests_keep_rows_that_meet_every_condition(spark, small_dir):
    df = spark.createDataFrame([("a", 1), ("a", 5), (None, 1), ("b", None)], "k string, n int")
    found = answer_requests(df, {"a": {"equals": {"k": "a"}}, "low": {"ranges": {"n": (None, 2)}}})
    assert sorted((r.request, r.k or "", r.n) for r in found.collect()) == [
        ("a", "a", 1), ("a", "a", 5), ("low", "", 1), ("low", "a", 1)]
    got = listings.listing_filter(spark, small_dir).collect()
    orders = {r.number: r for r in listings.service_order_parse(spark, small_dir).collect()}
    assert got and all(orders[r.code].status.strip() == "Aberta" for r in got if r.request == "open")


def test_strict_casts_stop_at_bad_text(spark):
    df = spark.createDataFrame([("1", "2024-02-30"), ("1e3", "2024-02-29 10:00:00.5"), ("", None)], "n string, d string")
    types = {"n": "int", "d": "timestamp"}
    assert [r.bad_fields for r in cast_fields(df, types).collect()] == [["d"], ["n"], []]
    with pytest.raises(ValueError, match="'n': 1, 'd': 1"):
        cast_fields(df, types, strict=True)
    assert cast_fields(df.where("n = ''"), types, strict=True).count() == 1


def test_dossier_and_inventory_cover_every_asset_and_column(spark, small_dir):
    dossier = crm.asset_dossier(spark, small_dir)
    assert dossier.count() == dossier.select("asset_id").distinct().count() == crm.asset_catalog(spark, small_dir).count()
    s = Sources(spark, small_dir)
    assert quality.column_inventory(spark, small_dir).count() == sum(len(s.table(t).columns) for t in s.names)
