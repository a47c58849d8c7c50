"""One sync cycle: every mirror feed in order, then a run-log row.

Each asset's latest movement is written first and read by every feed that
needs it, so the movement log is ranked once per cycle, not once per feed.
Feeds run in the order the CRM depends on them: contracts, CRM contract
dates, deployed assets, CRM asset links, the movement and price-line logs,
the billing windows, contract values, the asset catalog, asset statuses,
service orders and the request queue.  A feed that fails is logged with its
error and the cycle goes on; the cursor of a failed cursor feed does not
move.  Every table a feed writes is a new snapshot under the state folder.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators import crm, edits, outbox, positions
from rentflow.plans import feeds
from rentflow.plans.crm import STATUS_RULES
from rentflow.plans.feeds import RUN_TS, FeedRun
from rentflow.session import work_dir
from rentflow.sinks import snapshots
from rentflow.sources.tables import Sources

RECEIPTS = "request_id string, reply string, error string, claim string"
STEP_SCHEMA = ("run_id string, step int, feed string, started_at timestamp, ended_at timestamp, "
               "rows_read bigint, rows_written bigint, rows_inserted bigint, rows_updated bigint, rows_deleted bigint, error string")


def _current(s: Sources, state_root: str, name: str) -> DataFrame:
    """A CRM table or the queue as last written by a cycle, with what its users changed and added since."""
    path = snapshots.latest_snapshot(s.spark, f"{state_root}/{name}")
    mirror = None if path is None else s.spark.read.parquet(path)
    return edits.follow_source(mirror, s.table(name), "request_id" if name == "outbox" else "id")


def _commit(df: DataFrame, state_root: str, name: str) -> str:
    return snapshots.commit(df, f"{state_root}/{name}")


def cycle_positions(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    """Write each asset's latest movement once, for every later feed of the cycle to read."""
    path = _commit(positions.last_movement(s.movements), state_root, "positions")
    return FeedRun("positions", rows_written=s.spark.read.parquet(path).count(), path=path,
                   provides="positions")


def crm_contract_dates(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    res = crm.contract_dates_update(_current(s, state_root, "crm_contracts").drop("dated"), s.contracts, run_ts, flag="dated")
    path = _commit(res.table, state_root, "crm_contracts")
    return FeedRun("crm_contract_dates", rows_written=s.spark.read.parquet(path).where("dated").count(), path=path)


def crm_asset_assignment(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    table = crm.deployed_asset_assignment(_current(s, state_root, "crm_assets").drop("assigned", "changed"), s.movements,
                                          s.contracts, s.invoices, last=feeds.latest_positions(s))
    path = _commit(table, state_root, "crm_assets")
    written = s.spark.read.parquet(path).where("assigned").count()
    return FeedRun("crm_asset_assignment", rows_written=written, path=path)


def crm_asset_links(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    table = crm.asset_contract_linking(_current(s, state_root, "crm_assets").drop("assigned", "changed"),
                                       _current(s, state_root, "crm_contracts"), s.movements, s.contracts,
                                       last=feeds.latest_positions(s), run_ts=run_ts)
    path = _commit(table, state_root, "crm_assets")
    return FeedRun("crm_asset_links", rows_written=s.spark.read.parquet(path).where("changed").count(), path=path)


def crm_asset_status(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS) -> FeedRun:
    table, report = crm.propagate_asset_status(
        _current(s, state_root, "crm_assets").drop("assigned", "changed"), s.assets, STATUS_RULES)
    path = _commit(table, state_root, "crm_assets")
    row = report.agg(F.sum("evaluated").alias("e"), F.sum("updated").alias("u")).first()
    return FeedRun("crm_asset_status", rows_read=int(row["e"] or 0), rows_written=int(row["u"] or 0), path=path)


def _recovered(s: Sources, state_root: str, queue: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The queue with every request settled or pending again that an interrupted cycle claimed for itself.

    Receipts count only for the claim they were written for, so a request that a
    user puts back in the queue is not settled by the answer to an earlier claim.
    """
    path = snapshots.latest_snapshot(s.spark, f"{state_root}/outbox_receipts")
    receipts = s.spark.read.parquet(path) if path else s.spark.createDataFrame([], RECEIPTS)
    replies = receipts.join(queue.select("request_id", "claim"), ["request_id", "claim"], "left_semi").select(
        "request_id", F.lit(run_ts).cast("timestamp").alias("sent_at"), F.lit(0).alias("reply_id"),
        F.when(F.col("error").isNull(), 200).otherwise(500).alias("http_status"), F.coalesce("error", "reply").alias("body"))
    interrupted = F.col("claim").isNotNull() & (F.col("status") == outbox.PROCESSING)
    return outbox.recover_requests(queue, replies, run_ts, interrupted).drop("orders")


def outbox_claims(s: Sources, state_root: str, run_ts: dt.datetime = RUN_TS,
                  send: Callable[[dict], str] | None = None) -> FeedRun:
    """Claim the oldest pending requests; with ``send``, also send and settle them.

    The claims are written before anything is sent, and the receipts before
    the queue is settled.  A cycle that was stopped in between is made good by
    the next one: saved receipts are applied, and requests without one are sent
    again under the same ``request_id``, by which the receiver knows a repeat.
    """
    queue = _current(s, state_root, "outbox").drop("claimed")
    if "claim" not in queue.columns:
        queue = queue.withColumn("claim", F.lit(None).cast("string"))
    if send is not None:
        queue = _recovered(s, state_root, queue, run_ts)
    claim = F.lit(uuid.uuid4().hex if send is not None else None).cast("string")
    marked = outbox.claim_outbox(queue, 50).withColumn("claim", F.when(F.col("claimed"), claim).otherwise(F.col("claim")))
    path = _commit(marked, state_root, "outbox")
    claimed = s.spark.read.parquet(path)
    count = claimed.where("claimed").count()
    if send is not None:
        sent = outbox.send_requests(claimed.where("claimed"), send).withColumn("claim", claim)
        receipts = s.spark.read.parquet(_commit(sent, state_root, "outbox_receipts"))
        path = _commit(outbox.settle_outbox(claimed, receipts, run_ts), state_root, "outbox")
    return FeedRun("outbox_claims", rows_written=count, path=path)


# The cycle's feeds in order.
CYCLE: tuple[tuple[str, Callable[..., FeedRun]], ...] = (
    ("positions", cycle_positions),
    ("contracts", feeds.contract_feed),
    ("crm_contract_dates", crm_contract_dates),
    ("crm_asset_assignment", crm_asset_assignment),
    ("crm_asset_links", crm_asset_links),
    ("movements", feeds.movement_feed),
    ("price_lines", feeds.price_line_feed),
    ("invoices", feeds.invoice_feed),
    ("payables", feeds.payable_feed),
    ("contract_values", feeds.contract_value_feed),
    ("asset_catalog", feeds.asset_catalog_feed),
    ("crm_asset_status", crm_asset_status),
    ("service_orders", feeds.service_order_feed),
    ("outbox_claims", outbox_claims),
)


def run_cycle(sources: Sources, state_root: str, run_id: str, run_ts: dt.datetime = RUN_TS,
              steps=CYCLE, send: Callable[[dict], str] | None = None) -> DataFrame:
    """Run every feed once, in order; return one outcome row per feed.

    ``send`` delivers one service-order request (a dictionary with its
    ``request_id``) and returns the reply; without it, claimed requests stay
    marked as processing for another worker to settle.
    """
    rows = []
    for i, (name, fn) in enumerate(steps, start=1):
        start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        t0 = time.perf_counter()
        try:
            extra = {"send": send} if fn is outbox_claims else {}
            r = fn(sources, state_root, run_ts, **extra)
            err = None
            if r.provides:
                # Later feeds read the written table instead of recomputing it.
                sources = sources.with_tables(**{r.provides: sources.spark.read.parquet(r.path)})
        except Exception as e:
            r, err = FeedRun(name), f"{type(e).__name__}: {e}"
        end = start + dt.timedelta(seconds=time.perf_counter() - t0)
        rows.append((run_id, i, name, start, end, r.rows_read, r.rows_written, r.inserted, r.updated, r.deleted, err))
    return sources.spark.createDataFrame(rows, STEP_SCHEMA)


def run_log(steps: DataFrame) -> DataFrame:
    """One row per run: start, end, seconds, row totals, errors (NULL if none) and status.

    Status is 'success' when no feed failed, 'error' when every feed failed,
    and 'partial' otherwise.
    """
    g = steps.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("rows_read").alias("rows_read"), F.sum("rows_written").alias("rows_written"),
        F.sum("rows_deleted").alias("rows_deleted"),
        F.collect_list(F.when(F.col("error").isNotNull(), F.concat_ws(": ", "feed", "error"))).alias("_errors"),
        F.count("*").alias("_feeds"), F.count("error").alias("_failed"))
    seconds = F.round(F.unix_micros("ended_at").cast("double") / 1e6 - F.unix_micros("started_at").cast("double") / 1e6, 1)
    status = (F.when(F.col("_failed") == 0, F.lit("success"))
               .when(F.col("_failed") == F.col("_feeds"), F.lit("error")).otherwise(F.lit("partial")))
    return g.select("run_id", "started_at", "ended_at", seconds.alias("seconds"),
                    F.col("rows_read").cast("bigint"), F.col("rows_written").cast("bigint"),
                    F.col("rows_deleted").cast("bigint"),
                    F.when(F.size("_errors") > 0, F.array_sort("_errors")).alias("errors"), status.alias("status"))


def sync_cycle(spark: SparkSession, source_dir: str, send: Callable[[dict], str] | None = None) -> DataFrame:
    """Run one full cycle into a new state folder; return each feed's outcome.

    With ``send``, the cycle also sends the service-order requests that it claims.
    """
    state = work_dir(spark, "sync-state")
    steps = run_cycle(Sources(spark, source_dir), state, run_id=state.rsplit("-", 1)[-1], send=send)
    return spark.read.parquet(snapshots.commit(steps, f"{state}/runs"))


def run_log_of_cycle(spark: SparkSession, source_dir: str, send: Callable[[dict], str] | None = None) -> DataFrame:
    """Run one full cycle and return its run-log row."""
    return run_log(sync_cycle(spark, source_dir, send))
