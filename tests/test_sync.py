"""The sync cycle: every feed runs, failures stay local, shared positions change nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from rentflow.plans import sync
from rentflow.sinks import snapshots
from rentflow.sources.tables import Sources

# Tables the cycle writes from each asset's latest movement.
POSITION_FED = ("contract_values", "asset_catalog", "crm_assets")


@pytest.fixture(scope="module")
def full_cycle(spark, odd_dir):
    state = tempfile.mkdtemp(prefix="cycle-")
    steps = sync.run_cycle(Sources(spark, odd_dir), state, "full")
    return state, steps


def test_every_feed_runs_and_the_run_succeeds(spark, full_cycle):
    state, steps = full_cycle
    rows = steps.orderBy("step").collect()
    assert [r.feed for r in rows] == [name for name, _ in sync.CYCLE]
    assert [r.feed for r in rows if r.error is not None] == []
    log = sync.run_log(steps).first()
    assert log.status == "success" and log.errors is None
    assert log.rows_written == sum(r.rows_written for r in rows)


def test_shared_positions_change_no_written_table(spark, odd_dir, full_cycle):
    state, _ = full_cycle
    alone = tempfile.mkdtemp(prefix="cycle-alone-")
    # The same cycle without the shared step: every feed ranks the movements itself.
    steps = tuple(step for step in sync.CYCLE if step[0] != "positions")
    sync.run_cycle(Sources(spark, odd_dir), alone, "alone", steps=steps)
    for name in POSITION_FED:
        a = spark.read.parquet(snapshots.latest_snapshot(spark, f"{state}/{name}"))
        b = spark.read.parquet(snapshots.latest_snapshot(spark, f"{alone}/{name}"))
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr), name


def test_a_failing_feed_is_logged_and_the_rest_run(spark, odd_dir):
    def broken(s, state_root, run_ts):
        raise RuntimeError("extract unavailable")

    steps = (sync.CYCLE[0], ("broken", broken), sync.CYCLE[1])
    out = sync.run_cycle(Sources(spark, odd_dir), tempfile.mkdtemp(prefix="cycle-fail-"), "fail", steps=steps)
    rows = {r.feed: r for r in out.collect()}
    assert rows["broken"].error == "RuntimeError: extract unavailable"
    assert rows["positions"].error is None and rows["contracts"].error is None
    assert rows["contracts"].rows_written > 0
    log = sync.run_log(out).first()
    assert log.status == "partial" and log.errors == ["broken: RuntimeError: extract unavailable"]


def test_run_status_by_failed_feeds(spark):
    t0 = dt.datetime(2026, 9, 30)

    def steps(errors):
        return spark.createDataFrame(
            [("r", i, f"f{i}", t0, t0 + dt.timedelta(seconds=i), 1, 1, 1, 0, 0, e) for i, e in enumerate(errors)],
            sync.STEP_SCHEMA)

    assert sync.run_log(steps([None, None])).first().status == "success"
    assert sync.run_log(steps(["x", None])).first().status == "partial"
    assert sync.run_log(steps(["x", "y"])).first().status == "error"
    assert sync.run_log(steps([None, None])).select(F.col("seconds")).first().seconds == 1.0


def erp(request: dict) -> str:
    """Answers in place of the ERP (made up for the test)."""
    return f"OS: {len(request['request_id'])}"


def test_later_cycles_see_new_rows_and_settle_their_requests(spark, small_dir):
    s = Sources(spark, small_dir)
    state = tempfile.mkdtemp(prefix="cycle-twice-")
    steps = tuple(step for step in sync.CYCLE if step[0] in ("crm_asset_assignment", "outbox_claims"))
    sync.run_cycle(s, state, "first", steps=steps, send=erp)
    new_request = s.outbox.limit(1).withColumn("request_id", F.lit("new")).withColumn("status", F.lit("pendente"))
    new_asset = s.crm_assets.limit(1).withColumn("id", F.lit("new"))
    later = s.with_tables(outbox=s.outbox.union(new_request), crm_assets=s.crm_assets.union(new_asset))
    out = sync.run_cycle(later, state, "second", steps=steps, send=erp)
    assert [r.error for r in out.collect()] == [None, None]
    queue = spark.read.parquet(snapshots.latest_snapshot(spark, f"{state}/outbox"))
    assert queue.where("status = 'pendente'").count() == 0
    assert queue.where("request_id = 'new'").first().order_number == "3"
    assert queue.count() == s.outbox.count() + 1
    assets = spark.read.parquet(snapshots.latest_snapshot(spark, f"{state}/crm_assets"))
    assert assets.count() == s.crm_assets.count() + 1
    assert assets.where("erp_contract IS NOT NULL").count() > 0


STEPS = {name: (name, fn) for name, fn in sync.CYCLE}


def written(spark, state: str, name: str):
    return spark.read.parquet(snapshots.latest_snapshot(spark, f"{state}/{name}"))


def test_edits_between_cycles_arrive_and_fields_set_by_the_sync_stay(spark, small_dir):
    s = Sources(spark, small_dir)
    state = tempfile.mkdtemp(prefix="cycle-edits-")
    steps = tuple(STEPS[n] for n in ("crm_contract_dates", "crm_asset_links", "crm_asset_status"))
    sync.run_cycle(s, state, "first", steps=steps)
    contracts, assets = (written(spark, state, n).collect() for n in ("crm_contracts", "crm_assets"))
    dated = next(r.id for r in contracts if r.dated)
    linked = next(r.id for r in assets if r.updated_at == sync.RUN_TS and r.contract_id)
    free, gone = [r.id for r in assets if r.updated_at != sync.RUN_TS][:2]

    def edit(table, column, record, value):
        return table.withColumn(column, F.when(F.col("id") == record, F.lit(value)).otherwise(F.col(column)))

    # Made-up edits: of a term, a serial number, a link of an asset that is not out, and a row removed.
    later = s.with_tables(
        crm_contracts=edit(s.crm_contracts, "period_months", dated, 99),
        crm_assets=edit(edit(s.crm_assets, "serial_number", linked, "EDITED"), "contract_id", free, "by hand").where(F.col("id") != gone))
    out = sync.run_cycle(later, state, "second", steps=steps)
    assert [r.error for r in out.collect()] == [None] * 3
    now = {r.id: r for r in written(spark, state, "crm_contracts").collect()}
    before = {r.id: r for r in contracts}
    assert now[dated].period_months == 99 and now[dated].start_date == before[dated].start_date
    now = {r.id: r for r in written(spark, state, "crm_assets").collect()}
    before = {r.id: r for r in assets}
    assert now[linked].serial_number == "EDITED" and now[linked].contract_id == before[linked].contract_id
    assert now[free].contract_id == "by hand" and set(before) - set(now) == {gone}
    # A failed extract leaves the mirror alone.
    sync.run_cycle(s.with_tables(crm_assets=s.crm_assets.limit(0)), state, "third", steps=steps)
    assert written(spark, state, "crm_assets").count() == len(now)


@pytest.mark.parametrize("stopped_at", ["send_requests", "settle_outbox"])
def test_an_interrupted_cycle_is_made_good_by_the_next(spark, small_dir, monkeypatch, stopped_at):
    s, state = Sources(spark, small_dir), tempfile.mkdtemp(prefix="cycle-stopped-")
    orders = tempfile.mkdtemp(prefix="orders-")

    def receiver(request: dict) -> str:
        """Creates one order per request id and counts how often it was asked (made up for the test)."""
        with open(f"{orders}/{request['request_id']}", "a") as f:
            f.write("x")
        return f"OS: {len(request['request_id'])}"

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(sync.outbox, stopped_at, stopped)
        out = sync.run_cycle(s, state, "stopped", steps=(STEPS["outbox_claims"],), send=receiver)
        assert out.first().error == "RuntimeError: stopped"
    claimed = {r.request_id for r in written(spark, state, "outbox").where("claimed").collect()}
    assert claimed
    out = sync.run_cycle(s, state, "next", steps=(STEPS["outbox_claims"],), send=receiver)
    assert out.first().error is None
    queue = {r.request_id: r for r in written(spark, state, "outbox").collect()}
    assert {queue[i].status for i in claimed} == {"criada"} and all(queue[i].order_number == str(len(i)) for i in claimed)
    asked = {i: len(open(f"{orders}/{i}").read()) for i in claimed}
    assert set(asked.values()) == {1}
    # Requests that another worker claimed are left to it.
    others = {r.request_id for r in s.outbox.where("status = 'processando'").collect()}
    assert {queue[i].status for i in others} <= {"processando"}
