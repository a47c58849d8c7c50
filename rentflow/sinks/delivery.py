"""Delivering rows to an outside receiver in JSON batches.

Rows are serialised to JSON inside the JVM and grouped into batches by the
task that holds them.  The batches are a table, which the caller writes to
shared storage; each is then handed to the caller's ``send`` function, in
parallel and never through the driver.  Spark may retry a task, so a receiver
sees a batch at least once and recognises a repeat by its key.  A failed batch
is reported in its receipt and does not stop the others.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import count, islice

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_SCHEMA = "batch_key string, rows_sent bigint, body string"
RECEIPT_SCHEMA = "batch_key string, rows_sent bigint, rows_written bigint, error string"

# send(body, key) -> number of rows the receiver reports as written.
Send = Callable[[str, str], int]


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, NULL fields written as null, dates ISO."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))


def json_safe(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round decimals and doubles, turn NaN and empty text into NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType.typeName()
        if t == "double" or t == "float":
            c = F.round(F.nanvl(c, F.lit(None).cast("double")), digits)
        elif t == "decimal":
            c = F.round(c, digits).cast(f.dataType)
        elif t == "string":
            c = F.when(F.trim(c).isin("", "nan", "NaN", "NaT", "None"), F.lit(None)).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def json_batches(df: DataFrame, size: int = 500) -> DataFrame:
    """The rows of ``df`` as JSON arrays of at most ``size``, each with its key and row count.

    Keys number the batches of each partition, so equal batches differ.  Write
    the result before delivering it: the written keys then stay the same
    however often a delivery is repeated.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (record for pdf in frames for record in pdf["record"])
        part = TaskContext.get().partitionId()
        for n in count():
            batch = list(islice(records, size))
            if not batch:
                return
            yield pd.DataFrame({"batch_key": [f"{part:06d}-{n:06d}"], "rows_sent": [len(batch)],
                                "body": ["[" + ",".join(batch) + "]"]})

    return json_records(df).mapInPandas(run, BATCH_SCHEMA)


def deliver_batches(batches: DataFrame, send: Send) -> DataFrame:
    """Hand every written batch to ``send``; return one receipt per batch."""
    def one(body: str, key: str) -> tuple[int, str | None]:
        try:
            return int(send(body, key)), None
        except Exception as e:
            return 0, f"{type(e).__name__}: {e}"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            sent = [one(body, key) for body, key in zip(pdf["body"], pdf["batch_key"])]
            yield pdf[["batch_key", "rows_sent"]].assign(rows_written=[n for n, _ in sent], error=[e for _, e in sent])

    return batches.mapInPandas(run, RECEIPT_SCHEMA)


def acknowledge(body: str, key: str) -> int:
    """The receiver of batches that are picked up from where they were written: all their records count."""
    return len(json.loads(body))
