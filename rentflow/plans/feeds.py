"""Mirror feeds: read new source rows, merge them into a mirror, record progress.

Mirrors live under a state folder (see :mod:`rentflow.sinks.snapshots`):
log mirrors fed past a cursor are append-only tables of parts, one per run,
named after the cursor the run started from; the other mirrors and the
cursor table are numbered snapshots.  The cursor advances only after the
mirror has been written, and it is taken from what was written, so a failed
write leaves it where it was and a re-run reloads the same rows idempotently.

Rows are counted while they are written: no feed reads its source or its
mirror again to report what it did.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.operators import feeds, listings, merge, portfolio
from rentflow.operators.common import checked_broadcast
from rentflow.session import checkpoint_root, work_dir
from rentflow.sinks import snapshots
from rentflow.sources.tables import Sources

# The run time every job of one cycle stamps on the rows it writes.
RUN_TS = dt.datetime(2026, 9, 30, 0, 0, 0)
AS_OF = "2026-09-30"

CURSOR_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("last_row_id", T.LongType()),
    T.StructField("synced_at", T.TimestampType())])


@dataclass
class FeedRun:
    """What one feed did in one run."""

    feed: str
    rows_read: int = 0
    rows_written: int = 0
    inserted: int = 0
    updated: int = 0
    cursor: int | None = None
    path: str | None = None
    error: str | None = None
    deleted: int = 0
    # "snapshot": ``path`` is one complete snapshot; "parts" and "months": it is
    # the root of an append-only or a split table, read with :func:`read_mirror`.
    layout: str = "snapshot"
    schema: T.StructType | None = None
    # A table this run wrote for the rest of its cycle to read (see sync).
    provides: str | None = None


def _with_stamp(schema: T.StructType, stamp: str = "synced_at") -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != stamp] + [T.StructField(stamp, T.TimestampType())])


def load_cursor(spark: SparkSession, state_root: str, feed: str) -> int:
    state = snapshots.read_table(spark, f"{state_root}/cursors", CURSOR_SCHEMA)
    return merge.read_cursor(state, feed)


def save_cursor(spark: SparkSession, state_root: str, feed: str, value: int | None,
                run_ts: dt.datetime) -> None:
    if value is None:
        return
    state = snapshots.read_table(spark, f"{state_root}/cursors", CURSOR_SCHEMA)
    snapshots.commit(merge.advance_cursor(state, feed, value, run_ts), f"{state_root}/cursors")


def _counted(feed: str, read: int, counts: dict[str, int], **where) -> FeedRun:
    """A run that reports what a merge changed."""
    return FeedRun(feed, rows_read=read, rows_written=counts["inserted"] + counts["updated"], inserted=counts["inserted"],
                   updated=counts["updated"], deleted=counts["deleted"], **where)


def run_cursor_feed(spark: SparkSession, feed: str, read_batch: Callable[[int], DataFrame],
                    state_root: str, keys: list[str], order_by: str | None = "row_id",
                    run_ts: dt.datetime = RUN_TS, cursor_col: str = "row_id") -> FeedRun:
    """Load rows past the stored cursor into the feed's mirror, then advance the cursor.

    When the cursor column is part of the key, every mirror row sits at or
    below the cursor and every batch row above it, so the upsert can only
    insert: the batch (one row per key) is written as a new part of the
    mirror and nothing already written is read or rewritten.  Otherwise the
    batch is upserted into a new snapshot of the whole mirror.
    """
    cursor = load_cursor(spark, state_root, feed)
    read = Observation("read")
    batch = read_batch(cursor).observe(read, F.count(F.lit(1)).alias("rows"))
    mirror_root = f"{state_root}/{feed}"
    rows = merge.latest_per_key(batch, keys, order_by)
    if cursor_col in keys:
        # The new cursor is taken from the rows as they are written.
        top = Observation("written")
        stamped = rows.withColumn("synced_at", F.lit(run_ts).cast("timestamp")).observe(
            top, F.count(F.lit(1)).alias("inserted"), F.max(cursor_col).alias("top"))
        snapshots.write_part(stamped, mirror_root, f"{cursor:020d}")
        highest, counts = top.get["top"], {"inserted": int(top.get["inserted"]), "updated": 0, "deleted": 0}
        where = {"path": mirror_root, "layout": "parts"}
    else:
        target = snapshots.read_table(spark, mirror_root, _with_stamp(batch.schema))
        path, counts = snapshots.commit_changes(merge.merged(target, rows, keys, run_ts), mirror_root)
        highest = spark.read.parquet(path).agg(F.max(cursor_col)).first()[0]
        where = {"path": path}
    new_cursor = cursor if highest is None or highest <= cursor else int(highest)
    if new_cursor != cursor:
        save_cursor(spark, state_root, feed, new_cursor, run_ts)
    return _counted(feed, int(read.get["rows"]), counts, cursor=new_cursor, **where)


def read_mirror(spark: SparkSession, run: FeedRun) -> DataFrame:
    """The whole mirror a feed run left behind, whatever its layout."""
    if run.layout == "parts":
        return snapshots.read_parts(spark, run.path)
    if run.layout == "months":
        return snapshots.read_split(spark, run.path, run.schema)
    return spark.read.parquet(run.path)


def _month(date_col: str) -> Column:
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit("none"))


def run_window_feed(spark: SparkSession, feed: str, window_rows: DataFrame, state_root: str,
                    keys: list[str], date_col: str, order_by: str | None = "row_id",
                    run_ts: dt.datetime = RUN_TS) -> FeedRun:
    """Upsert the rows of a trailing window into the feed's mirror, which is split by month of ``date_col``.

    Only the months of the window's rows, and those that hold an older row of
    one of their keys, are written again.  All other files stay as they were.
    """
    mirror_root, schema = f"{state_root}/{feed}", _with_stamp(window_rows.schema)
    read = Observation("read")
    rows = merge.latest_per_key(window_rows.observe(read, F.count(F.lit(1)).alias("rows")), keys, order_by)
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    mirror = snapshots.read_split(spark, mirror_root, schema)
    older = merge.matching(mirror.select(*keys, _month(date_col).alias("month")), checked_broadcast(rows.select(*keys)), keys)
    months = {r.month for r in rows.select(_month(date_col).alias("month")).union(older.select("month")).distinct().collect()}
    where = {"path": mirror_root, "layout": "months", "schema": schema}
    if not months:
        return FeedRun(feed, **where)
    target = snapshots.read_split(spark, mirror_root, schema, months)
    changes = merge.merged(target, rows, keys, run_ts).withColumn("month", _month(date_col))
    path, counts = snapshots.commit_changes(changes, mirror_root, "month")
    snapshots.replace_parts(path, mirror_root, "month", months, spark)
    return _counted(feed, int(read.get["rows"]), counts, **where)


def run_full_feed(spark: SparkSession, feed: str, rows: DataFrame, state_root: str, keys: list[str],
                  run_ts: dt.datetime = RUN_TS, delete_missing: bool = False) -> FeedRun:
    """Upsert a full snapshot into the feed's mirror, optionally deleting keys it no longer has.

    An empty snapshot changes nothing, so a failed or empty extract never
    wipes the mirror.
    """
    mirror_root = f"{state_root}/{feed}"
    target = snapshots.read_table(spark, mirror_root, _with_stamp(rows.schema))
    # The snapshot is computed once and kept in the shared checkpoint folder:
    # the emptiness check, the merge and the counts all read that copy, and a
    # lost executor never sends the merge back to the raw extracts.
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    if rows.isEmpty():
        return FeedRun(feed, path=snapshots.latest_snapshot(spark, mirror_root))
    rows_read = rows.count()
    path, counts = snapshots.commit_changes(
        merge.merged(target, rows.dropDuplicates(keys), keys, run_ts, delete_missing), mirror_root)
    return _counted(feed, rows_read, counts, path=path)


# Feeds of the sync cycle, each a function of (sources, state folder).

def movement_feed(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    return run_cursor_feed(s.spark, "movements", lambda c: feeds.movement_feed(s.movements, c),
                           state_root, ["row_id"], "row_id", run_ts)


def price_line_feed(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    return run_cursor_feed(s.spark, "price_lines",
                           lambda c: feeds.price_line_feed(s.price_lines, s.products, c),
                           state_root, ["row_id"], "row_id", run_ts)


def invoice_feed(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS, as_of=AS_OF) -> FeedRun:
    return run_window_feed(s.spark, "invoices", feeds.invoice_feed(s.invoices, s.contracts, as_of, 90),
                           state_root, ["invoice_number"], "issued_on", "row_id", run_ts)


def payable_feed(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS, as_of=AS_OF) -> FeedRun:
    return run_window_feed(s.spark, "payables", feeds.payable_feed(s.payables, as_of, 120),
                           state_root, ["row_id"], "due_on", "row_id", run_ts)


def contract_feed(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    return run_full_feed(s.spark, "contracts", feeds.contract_snapshot(s.contracts, s.invoices),
                         state_root, ["contract_id"], run_ts, delete_missing=True)


def latest_positions(s: Sources) -> DataFrame | None:
    """Each asset's latest movement as written earlier in the cycle, or None to compute it."""
    return s.table("positions") if s.provides("positions") else None


def contract_value_feed(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    rows = portfolio.contract_monthly_value(s.contracts, s.movements, s.assets, s.price_lines, s.invoices,
                                            last=latest_positions(s))
    return run_full_feed(s.spark, "contract_values", rows, state_root, ["contract_id"], run_ts)


def asset_catalog_feed(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    rows = portfolio.asset_catalog(s.assets, s.products, s.movements, last=latest_positions(s))
    return run_full_feed(s.spark, "asset_catalog", rows, state_root, ["asset_id"], run_ts)


def service_order_rows(s: Sources) -> DataFrame:
    parsed = listings.parse_service_orders(s.order_pages)
    return listings.latest_orders(parsed).select(
        "number", "type", "status", "customer", "asset_id", "note", "technician", "opened_on", "closed_on")


def service_order_feed(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    return run_full_feed(s.spark, "service_orders", service_order_rows(s), state_root, ["number"], run_ts)


# Jobs over a folder of source tables: each runs its feed once into a new,
# empty state folder and returns the mirror it wrote.

def _mirror_after(spark: SparkSession, source_dir: str, feed_fn, name: str) -> DataFrame:
    state = work_dir(spark, f"{name}-state")
    run = feed_fn(Sources(spark, source_dir), state)
    return read_mirror(spark, run)


def movement_feed_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load movements past the stored cursor into the movement mirror; return the mirror."""
    return _mirror_after(spark, source_dir, movement_feed, "movement-feed")


def price_line_feed_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load price lines past the cursor, with product description, into their mirror."""
    return _mirror_after(spark, source_dir, price_line_feed, "price-line-feed")


def invoice_window_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert invoices of the last 90 days, with the contract's seller, into the invoice mirror."""
    return _mirror_after(spark, source_dir, invoice_feed, "invoice-feed")


def payable_window_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert payables due from 120 days ago onward, marked paid or not, into their mirror."""
    return _mirror_after(spark, source_dir, payable_feed, "payable-feed")


def contract_mirror_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mirror approved contracts with terms and customer; delete rows no longer approved."""
    return _mirror_after(spark, source_dir, contract_feed, "contract-feed")


def contract_value_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each approved contract's deployed asset count and monthly value."""
    return _mirror_after(spark, source_dir, contract_value_feed, "contract-value-feed")


def asset_catalog_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the catalog of non-retired assets with group, last movement and inconsistency flag."""
    return _mirror_after(spark, source_dir, asset_catalog_feed, "asset-catalog-feed")


def service_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse landed service-order pages into orders and upsert them by order number."""
    return _mirror_after(spark, source_dir, service_order_feed, "service-order-feed")
