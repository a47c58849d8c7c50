"""Laws of the incremental jobs: batch splits, restarts, replays and failures change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentflow.operators import listings, positions
from rentflow.plans import feeds
from rentflow.plans.listings import listing_parse
from rentflow.sinks import snapshots
from rentflow.sources.tables import Sources
from rentflow.streaming import movements as streams
from tests.builders import movement, table


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_movements(odd_dir):
    """The movement table of the defect copy cut into five files by row id."""
    folder = tempfile.mkdtemp(prefix="movement-parts-")
    t = pq.read_table(os.path.join(odd_dir, "movements.parquet")).sort_by("row_id")
    step = -(-t.num_rows // 5)
    for i in range(5):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def test_cursor_feed_in_batches_equals_one_load(spark, odd_dir, split_movements):
    one_state = tempfile.mkdtemp(prefix="one-")
    full = feeds.movement_feed(Sources(spark, odd_dir), one_state)
    many_state = tempfile.mkdtemp(prefix="many-")
    files = sorted(os.listdir(split_movements))
    last = None
    for i in range(1, len(files) + 1):
        part = spark.read.schema(Sources(spark, odd_dir).movements.schema).parquet(
            *[os.path.join(split_movements, f) for f in files[:i]])
        last = feeds.movement_feed(Sources.of(spark, movements=part), many_state)
    again = feeds.movement_feed(Sources(spark, odd_dir), many_state)
    whole = feeds.read_mirror(spark, full)
    cols = [c for c in whole.columns if c != "synced_at"]
    assert _rows(feeds.read_mirror(spark, last), cols) == _rows(whole, cols)
    assert again.rows_read == 0 and again.cursor == full.cursor


def test_rerun_after_a_lost_cursor_write_adds_no_duplicates(spark, odd_dir, monkeypatch):
    state = tempfile.mkdtemp(prefix="lost-cursor-")
    real = feeds.save_cursor

    def lost(*args, **kwargs):
        raise RuntimeError("cursor write lost")

    monkeypatch.setattr(feeds, "save_cursor", lost)
    with pytest.raises(RuntimeError):
        feeds.movement_feed(Sources(spark, odd_dir), state)
    assert feeds.load_cursor(spark, state, "movements") == 0
    monkeypatch.setattr(feeds, "save_cursor", real)
    run = feeds.movement_feed(Sources(spark, odd_dir), state)
    mirror = feeds.read_mirror(spark, run)
    ids = Sources(spark, odd_dir).movements.select("row_id").distinct().count()
    assert mirror.count() == mirror.select("row_id").distinct().count() == ids
    assert run.cursor == feeds.load_cursor(spark, state, "movements") > 0


def test_failed_write_leaves_the_cursor(spark, odd_dir):
    state = tempfile.mkdtemp(prefix="fail-")
    feeds.movement_feed(Sources(spark, odd_dir), state)
    before = feeds.load_cursor(spark, state, "movements")

    def broken(cursor):
        return spark.range(1).select(F.raise_error(F.lit("write failed")).alias("row_id"))

    with pytest.raises(Exception):
        feeds.run_cursor_feed(spark, "movements", broken, state, ["row_id"])
    assert feeds.load_cursor(spark, state, "movements") == before


def test_empty_contract_snapshot_changes_nothing(spark, small_dir):
    state = tempfile.mkdtemp(prefix="contracts-")
    first = feeds.contract_feed(Sources(spark, small_dir), state)
    empty = Sources(spark, small_dir).contracts.where(F.lit(False))
    second = feeds.contract_feed(Sources.of(spark, contracts=empty, invoices=Sources(spark, small_dir).invoices), state)
    assert second.path == first.path


def test_position_stream_equals_latest_movement(spark, odd_dir, split_movements):
    work = tempfile.mkdtemp(prefix="positions-")
    q = streams.start_position_stream(
        streams.read_movement_stream(spark, split_movements, max_files_per_trigger=1),
        f"{work}/state", f"{work}/ckpt")
    q.awaitTermination()
    got = streams.read_positions(spark, f"{work}/state")
    want = positions.last_movement(Sources(spark, odd_dir).movements)
    cols = list(streams.POSITION_COLUMNS)
    assert _rows(got, cols) == _rows(want, cols)


def test_back_dated_movement_never_replaces_a_newer_one(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    newer = table(spark, "movements", [movement(1, "A", "1", "E", "2001-05-01")])
    older = table(spark, "movements", [movement(2, "A", "2", "R", "2001-01-01")])
    newer.write.parquet(f"{folder}/in/b1")
    work = tempfile.mkdtemp(prefix="late-state-")

    def run():
        stream = spark.readStream.schema(newer.schema).option("recursiveFileLookup", True).parquet(f"{folder}/in")
        streams.start_position_stream(stream, f"{work}/state", f"{work}/ckpt").awaitTermination()

    run()
    older.write.parquet(f"{folder}/in/b2")
    run()
    row = streams.read_positions(spark, f"{work}/state").first()
    assert (row.row_id, row.contract_id) == (1, "1")
    assert snapshots.latest_snapshot(spark, f"{work}/state").endswith("v000002")


def test_listing_rows_by_cell_position(spark):
    # A made-up listing page: a header row, a 9-cell row, a row with text in
    # cell 7, and one valid 13-cell row with an entity in its note.
    def cells(xs):
        return "".join(f"<td>{x}</td>" for x in xs)

    valid = ["1", "01", "OS", "10007", "Cliente &amp; Filhos", "", "", '<a href="/os/5">5</a>', "",
             "Troca", "nota  <b>longa</b>", "", "Aberta"]
    html = ("<html><body><table><tr><th>#</th><th>Cliente</th></tr>"
            f"<tr>{cells(['x'] * 9)}</tr>"
            f"<tr>{cells(['1', '2', '3', '4', '5', '6', '7', 'abc', '9', '10'])}</tr>"
            f"<tr>{cells(valid)}</tr></table></body></html>")
    pages = spark.createDataFrame([(1, "u", html)], "page_id bigint, url string, html string")
    rows = listings.parse_service_orders(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.row_pos, r.number, r.customer, r.note, r.status) == (3, "5", "Cliente & Filhos", "nota longa", "Aberta")
    assert (r.opened_on, r.asset_id, r.technician, r.closed_on) == ("", "", "", "")


def test_seven_cell_listing_under_both_layouts(spark, odd_dir):
    # A made-up seven-cell asset listing row with a detail link, plus a header row.
    row = "".join(f"<td>{x}</td>" for x in ["9", "A-1", "Notebook", "SN1", "Cli", '<a href="/c/3">3</a>', "Ativo"])
    html = f"<table><tr><th>Id</th></tr><tr>{row}</tr></table>"
    pages = spark.createDataFrame([(1, "u", html)], "page_id bigint, url string, html string")
    r = listings.parse_listing(pages, "assets").collect()
    assert [(x.row_pos, x.code, x.contract, x.detail_url) for x in r] == [(1, "A-1", "3", "/c/3")]
    o = listings.parse_listing(pages, "orders").first()
    assert (o.number, o.opened_on) == ("9", "Ativo")
    # The job tags every parsed row once with each layout name.
    out = listing_parse(spark, odd_dir)
    per_row = out.groupBy("page_id", "row_pos").agg(F.count("*").alias("n"), F.collect_set("layout").alias("l"))
    assert per_row.where("n <> 2 or size(l) <> 2").count() == 0
    assert out.count() == 2 * listings.parse_listing(spark.read.parquet(f"{odd_dir}/order_pages.parquet"),
                                                     "assets").count()


def test_only_complete_parts_make_the_mirror(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    snapshots.write_part(spark.range(3).withColumnRenamed("id", "row_id"), root, "00000000000000000000")
    # A part whose write never finished has files but no success marker.
    unfinished = os.path.join(root, "part-00000000000000000002")
    spark.range(3, 6).withColumnRenamed("id", "row_id").write.parquet(unfinished)
    os.remove(os.path.join(unfinished, "_SUCCESS"))
    assert sorted(r.row_id for r in snapshots.read_parts(spark, root).collect()) == [0, 1, 2]
    # Rewriting a part replaces it rather than adding to it.
    snapshots.write_part(spark.range(2).withColumnRenamed("id", "row_id"), root, "00000000000000000000")
    assert snapshots.read_parts(spark, root).count() == 2


def test_table_export_samples_and_reports_unreadable_tables(spark, small_dir):
    from rentflow.sinks.files import export_tables
    s = Sources(spark, small_dir)
    root = tempfile.mkdtemp(prefix="export-")

    def unreadable():
        return spark.read.parquet(os.path.join(root, "no-such-table"))

    report = export_tables({"movements": lambda: s.movements, "broken": unreadable,
                            "products": lambda: s.products}, root, sample=500)
    by = {r["table_name"]: r for r in report}
    assert by["movements"] == {"table_name": "movements", "rows": 500, "ok": True}
    assert by["broken"] == {"table_name": "broken", "rows": None, "ok": False}
    assert by["products"]["rows"] == min(500, s.products.count())
    assert spark.read.parquet(os.path.join(root, "movements")).count() == 500


def test_stream_mirror_keeps_one_row_per_row_id_across_batches(spark):
    folder = tempfile.mkdtemp(prefix="mirror-in-")
    work = tempfile.mkdtemp(prefix="mirror-")
    first = table(spark, "movements", [movement(1, "A", "1", "E", "2001-01-01"),
                                       movement(2, "B", "1", "E", "2001-01-02")])
    # The second file repeats row 2 exactly and adds row 3.
    second = table(spark, "movements", [movement(2, "B", "1", "E", "2001-01-02"),
                                        movement(3, "A", "1", "R", "2001-02-01")])
    first.write.parquet(f"{folder}/b1")

    def run():
        stream = spark.readStream.schema(first.schema).option("recursiveFileLookup", True).parquet(folder)
        streams.start_movement_mirror(stream, f"{work}/mirror", f"{work}/ckpt").awaitTermination()

    run()
    second.write.parquet(f"{folder}/b2")
    run()
    got = streams.read_movement_mirror(spark, f"{work}/mirror")
    assert sorted(r.row_id for r in got.collect()) == [1, 2, 3]


def counts_beside(spark, root: str, snapshot: str) -> dict[str, int]:
    return spark.read.parquet(f"{root}/changes/{snapshot}").first().asDict()


def test_counts_of_a_merge_are_written_beside_the_mirror(spark):
    state = tempfile.mkdtemp(prefix="counts-")

    def run(keys):
        rows = spark.createDataFrame([(k, str(k)) for k in keys], "id int, name string")
        return feeds.run_full_feed(spark, "things", rows, state, ["id"], delete_missing=True)

    first, second, third = run([1, 2, 3, None]), run([2, 3, None, 4]), run([])
    assert (first.inserted, first.updated, first.deleted) == (4, 0, 0)
    assert (second.rows_read, second.rows_written, second.inserted, second.updated, second.deleted) == (4, 4, 1, 3, 1)
    assert counts_beside(spark, f"{state}/things", "v000002") == {"inserted": 1, "updated": 3, "kept": 0, "deleted": 1}
    assert third.path == second.path and third.rows_written == 0
    assert sorted(r.id or 0 for r in spark.read.parquet(second.path).collect()) == [0, 2, 3, 4]


def test_window_feed_rewrites_only_the_months_it_touches(spark):
    state = tempfile.mkdtemp(prefix="months-")
    root = f"{state}/bills"

    def run(*rows):
        table = spark.createDataFrame([(i, n, dt.date.fromisoformat(d) if d else None) for i, n, d in rows],
                                      "row_id int, number string, issued_on date")
        return feeds.run_window_feed(spark, "bills", table, state, ["number"], "issued_on")

    first = run((1, "a", "2026-05-01"), (2, "b", "2026-06-01"), (3, "c", "2026-07-01"), (4, "c", "2026-07-02"), (5, "d", None))
    before = snapshots.split_index(spark, root)
    assert (first.rows_read, first.inserted) == (5, 4) and set(before) == {"2026-05", "2026-06", "2026-07", "none"}
    # Number b moves from June, which is left empty, to August; c changes in place.
    second = run((6, "b", "2026-08-01"), (7, "c", "2026-07-03"))
    after = snapshots.split_index(spark, root)
    assert set(after) == {"2026-05", "2026-07", "2026-08", "none"}
    assert after["2026-05"] == before["2026-05"] and after["none"] == before["none"] and after["2026-07"] != before["2026-07"]
    assert (second.inserted, second.updated) == (0, 2)
    mirror = feeds.read_mirror(spark, second)
    assert sorted((r.number, r.row_id) for r in mirror.collect()) == [("a", 1), ("b", 6), ("c", 7), ("d", 5)]
    assert run().rows_read == 0 and snapshots.split_index(spark, root) == after
