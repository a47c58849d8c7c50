"""The service-order request queue: claiming and settling requests.

Claiming takes the oldest pending requests (a top-k over the queue) and
marks them as processing; the updated queue is written before anything is
sent, so a crash after the claim never sends a request twice from the same
claim.  Settling sends each claimed request through the caller's ``send``
in parallel tasks and records the created order number or the error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.functions.text import extract_order_number
from rentflow.operators.common import ordered_positions

PENDING, PROCESSING, CREATED, FAILED = "pendente", "processando", "criada", "erro"
# The fields of a request that are sent to the ERP.
REQUEST_FIELDS = ("customer", "asset_id", "service_type", "note", "technician", "planned_on")


def claim_outbox(queue: DataFrame, n: int = 50) -> DataFrame:
    """Mark the ``n`` oldest pending requests as processing; add a ``claimed`` flag."""
    oldest = (queue.where(F.col("status") == PENDING)
                   .orderBy(F.col("created_at").asc(), F.col("request_id").asc())
                   .limit(n)
                   .select("request_id", F.lit(True).alias("claimed")))
    j = queue.join(oldest, "request_id", "left")
    claimed = F.coalesce("claimed", F.lit(False))
    return j.select(*[F.when(claimed, F.lit(PROCESSING)).otherwise(F.col("status")).alias("status")
                      if c == "status" else F.col(c) for c in queue.columns], claimed.alias("claimed"))


def claim_all(queue: DataFrame, per_cycle: int = 50) -> DataFrame:
    """Mark every pending request as processing and add the ``cycle``, from 1, in which its turn comes.

    Each cycle takes the ``per_cycle`` oldest requests still waiting.  The turns
    follow from the queue's order alone, so one pass numbers them all, however
    long the queue.  Other requests stay as they are, with a NULL cycle.
    """
    waiting = queue.where(F.col("status") == PENDING).select("created_at", "request_id")
    turns = ordered_positions(waiting, ["created_at", "request_id"]).select(
        "request_id", (F.floor((F.col("pos") - 1) / per_cycle) + 1).cast("int").alias("cycle"))
    j = queue.join(turns, "request_id", "left")
    return j.select(*[F.when(F.col("cycle").isNotNull(), F.lit(PROCESSING)).otherwise(F.col(c)).alias(c)
                      if c == "status" else F.col(c) for c in queue.columns], "cycle")


class Refused(Exception):
    """Raised by a ``send`` function when the receiver declines a request; its text is recorded as it is."""


def send_requests(claimed: DataFrame, send: Callable[[dict], str]) -> DataFrame:
    """Send every claimed request; one receipt (reply or error) per request.

    Spark may run a task again, so a request can reach ``send`` twice: each
    carries its ``request_id``, by which the receiver recognises a repeat.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies, errors = [], []
            for rec in pdf.to_dict("records"):
                payload = {k: (None if pd.isna(rec[k]) else str(rec[k])) for k in ("request_id", *REQUEST_FIELDS)}
                try:
                    replies.append(str(send(payload)))
                    errors.append(None)
                except Refused as e:
                    replies.append(None)
                    errors.append(str(e))
                except Exception as e:
                    replies.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"request_id": pdf["request_id"], "reply": replies, "error": errors})

    return (claimed.select("request_id", *REQUEST_FIELDS)
                   .mapInPandas(run, "request_id string, reply string, error string"))


def settle_outbox(queue: DataFrame, receipts: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Record each receipt on the queue: created with its order number, or the error.

    Both outcomes are stamped with ``run_ts``; failed requests are not retried.
    """
    r = receipts.select("request_id", F.lit(True).alias("_sent"),
                        F.when(F.col("error").isNull(), extract_order_number("reply")).alias("_number"),
                        F.col("error").alias("_error"))
    j = queue.join(r, "request_id", "left")
    sent = F.coalesce("_sent", F.lit(False))
    ok = sent & F.col("_error").isNull()
    new = {
        "status": F.when(ok, F.lit(CREATED)).when(sent, F.lit(FAILED)).otherwise(F.col("status")),
        "order_number": F.when(ok, F.col("_number")).otherwise(F.col("order_number")),
        "error": F.when(sent & ~ok, F.col("_error")).otherwise(F.col("error")),
        "processed_at": F.when(sent, F.lit(run_ts).cast("timestamp")).otherwise(F.col("processed_at")),
    }
    return j.select(*[new[c].alias(c) if c in new else F.col(c) for c in queue.columns])


def recover_requests(queue: DataFrame, replies: DataFrame, run_ts: dt.datetime,
                     unsettled: Column | None = None) -> DataFrame:
    """Settle requests from replies already received, and queue those without one again.

    ``replies`` has ``request_id``, ``sent_at``, ``reply_id``, ``http_status`` and
    ``body``.  An unsettled request (pending or processing, unless ``unsettled``
    says otherwise) is created if any reply accepted it, with the order of the
    earliest; refused if all replies did, with the text of the latest; and
    pending without a reply.  Settled requests keep their values.  ``orders``
    counts the accepted replies of every request: more than one means that the
    order was created twice.
    """
    accepted = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    reply = F.struct("sent_at", "reply_id", "body")
    answers = replies.groupBy("request_id").agg(
        F.count_if(accepted).alias("_orders"), F.min(F.when(accepted, reply)).alias("_accepted"),
        F.max(F.when(~accepted, reply)).alias("_refused"))
    waiting = F.coalesce(F.col("status").isin(PENDING, PROCESSING) if unsettled is None else unsettled, F.lit(False))
    j = queue.join(answers, "request_id", "left").withColumn("_waiting", waiting)
    created = F.col("_waiting") & F.col("_accepted").isNotNull()
    refused = F.col("_waiting") & ~created & F.col("_refused").isNotNull()
    new = {
        "status": F.when(created, F.lit(CREATED)).when(refused, F.lit(FAILED)).when(F.col("_waiting"), F.lit(PENDING)),
        "order_number": F.when(created, extract_order_number("_accepted.body")).when(~refused, F.col("order_number")),
        "error": F.when(refused, F.col("_refused.body")).when(~created, F.col("error")),
        "processed_at": F.when(created | refused, F.lit(run_ts).cast("timestamp")).otherwise(F.col("processed_at")),
    }
    new["status"] = new["status"].otherwise(F.col("status"))
    return j.select(*[new[c].alias(c) if c in new else F.col(c) for c in queue.columns],
                    F.coalesce("_orders", F.lit(0)).alias("orders"))
