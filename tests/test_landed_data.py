"""Landed payloads, saved replies and official figures: every row is accounted for."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from rentflow.functions.text import extract_order_number
from rentflow.operators.quality import latest_statements, reconcile_totals
from rentflow.plans import feeds, listings, portfolio
from rentflow.sources.api_records import json_records, rejected_payloads
from rentflow.sources.tables import Sources


def test_payloads_give_records_or_a_reason(spark):
    # Made-up payloads: good, cut off, empty, an error object, no text.
    bodies = ['[{"a":1},{"a":null}]', '[{"a":1},{"a"', "[]", '{"error":"x"}', None, " ", "[1,2]", '[{"a":1},null]']
    payloads = spark.createDataFrame(list(enumerate(bodies)), "payload_id int, body string")
    records = [(r.payload_id, r.record.get("a")) for r in json_records(payloads, keep=["payload_id"]).collect()]
    assert sorted(records, key=str) == [(0, "1"), (0, None), (7, "1")]
    assert {r.payload_id: r.reason for r in rejected_payloads(payloads).collect()} == {
        1: "broken text", 2: "empty list", 3: "not a list", 4: "no text", 5: "no text", 6: "not a list of records"}


def test_landed_assets_fall_back_to_code_and_location(spark, odd_dir):
    payloads = Sources(spark, odd_dir).table("api_payloads")
    rows = listings.api_asset_records(spark, odd_dir)
    assert rows.count() == json_records(payloads).count() > 0
    good = json_records(payloads, keep=["payload_id"]).select("payload_id").distinct().count()
    assert good + rejected_payloads(payloads).count() == payloads.count()
    assert rows.where("id = '' and codigo <> ''").count() == 0
    assert rows.where("trim(nome_fantasia) = '' and cliente <> localizacao").count() == 0


def test_order_numbers_follow_the_word_for_an_order(spark):
    # Made-up replies.
    replies = {"OS: 45 criada": "45", "OS 15": "15", "Dados 12 recebidos. OS #19 aberta": "19", "Gravado sem número": "N/A", None: "N/A"}
    rows = spark.createDataFrame([(r,) for r in replies], "body string")
    assert {r.body: r.n for r in rows.select("body", extract_order_number("body").alias("n")).collect()} == replies


def test_last_official_figures_are_met_within_the_tolerance(spark):
    day = dt.date(2026, 9, 1)
    totals = spark.createDataFrame(
        [(1, " 7", "assets", 90.0, day), (2, "7", "assets", 100.0, dt.date(2026, 9, 30)), (3, "7", "assets", None, dt.date(2026, 9, 30)),
         (4, "8", "assets", 0.0, day), (5, "9", "assets", 5.0, day)],
        "control_id long, contract_id string, metric string, value double, stated_on date")
    actual = spark.createDataFrame([("7", "assets", 101.0), ("8", "assets", 0.0), ("10", "assets", 1.0)],
                                   "contract_id string, metric string, value double")
    rows = reconcile_totals(actual, latest_statements(totals), ("contract_id", "metric"), tolerance_pct=1)
    assert {r.contract_id: (r.difference, r.difference_pct, r.within) for r in rows.collect()} == {
        "7": (1.0, 1.0, True), "8": (0.0, None, True), "9": (None, None, None), "10": (None, None, None)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_service_load_equals_a_search_of_every_period(spark, request, folder):
    source = request.getfixturevalue(folder)
    orders = feeds.service_order_rows(Sources(spark, source)).collect()
    periods = portfolio.rental_periods(spark, source).collect()
    of_asset, found = defaultdict(list), defaultdict(lambda: [0, 0, set()])
    for p in periods:
        of_asset[p.asset_id].append(p)
        found[(p.contract_id or "").strip() or None][0] += p.days
    for o in orders:
        try:
            opened = dt.datetime.strptime(o.opened_on, "%Y-%m-%d").date() if len(o.opened_on) == 10 else None
        except ValueError:
            opened = None
        home = [p for p in of_asset[o.asset_id] if opened and p.started_on <= opened and (p.ended_on is None or opened < p.ended_on)]
        assert len(home) <= 1
        row = found[((home[0].contract_id or "").strip() or None) if home else None]
        row[1] += 1
        row[2] |= {o.asset_id} - {""}
    want = {c: (d, n, len(a), pytest.approx(1000 * n / d) if c and d > 0 else None) for c, (d, n, a) in found.items()}
    got = {r.contract_id: tuple(r)[1:] for r in portfolio.contract_service_load(spark, source).collect()}
    assert got == want and sum(n for _, n, *_ in got.values()) == len(orders)


def test_a_position_batch_rewrites_only_its_buckets(spark, tmp_path):
    from rentflow.sinks import snapshots
    from rentflow.streaming import movements as streams
    from tests.builders import movement, table

    def batch(name, *rows):
        table(spark, "movements", list(rows)).write.parquet(f"{tmp_path}/in/{name}")
        stream = streams.read_movement_stream(spark, f"{tmp_path}/in/*")
        streams.start_position_stream(stream, f"{tmp_path}/state", f"{tmp_path}/ckpt", buckets=8).awaitTermination()
        return snapshots.split_index(spark, f"{tmp_path}/state")

    first = batch("b1", *[movement(i, f"A{i}", "1", "E", "2001-01-01") for i in range(60)])
    second = batch("b2", movement(100, "A7", "2", "R", "2001-02-01"), movement(101, "A7", "3", "E", "2000-01-01"))
    assert len(first) == 8 and sum(first[b] != second[b] for b in first) == 1
    rows = {r.asset_id: r.row_id for r in streams.read_positions(spark, f"{tmp_path}/state").collect()}
    assert rows == {f"A{i}": 100 if i == 7 else i for i in range(60)}
