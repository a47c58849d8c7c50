"""Movement log as a stream: a mirror and the current position of every asset.

Both queries run with ``foreachBatch`` and a checkpoint on shared storage,
so a stopped or crashed query resumes after its last committed batch.  Each
batch's output is written under a folder named after its batch id, so a
batch replayed after a failure overwrites its own output and never
duplicates it.

* The mirror is append-only: a batch writes only its rows whose row id no
  earlier batch wrote, to ``<mirror>/batch=<id>``.  The lookup scans only
  the row-id column within the batch's range (Parquet statistics skip the
  rest of an append-only log) against the batch's keys, so the mirror is
  never shuffled, and readers need no de-duplication.
* Positions are one row per asset, in buckets by a hash of the asset.  A batch
  ranks its own latest movement per asset against the stored ones and writes
  again only the buckets of the assets it moves, so a back-dated movement never
  replaces a newer one.  A batch applied twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentflow.operators.common import checked_broadcast
from rentflow.operators.feeds import MOVEMENT_COLUMNS
from rentflow.operators.positions import latest_first, last_movement
from rentflow.session import checkpoint_root
from rentflow.sinks import snapshots
from rentflow.sources.schemas import SCHEMAS

POSITION_COLUMNS = ("asset_id", "row_id", "contract_id", "direction", "moved_on", "seq")
POSITIONS = T.StructType([f for c in POSITION_COLUMNS for f in SCHEMAS["movements"] if f.name == c])
BUCKETS = 16


def read_movement_stream(spark: SparkSession, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Movement files as a stream, with the declared schema.

    ``folder`` is the folder they land in, or a path pattern that matches
    folders or single files.
    """
    r = spark.readStream.schema(SCHEMAS["movements"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _mirror_rows(batch: DataFrame) -> DataFrame:
    return batch.withColumn("plan", F.coalesce("plan", F.lit(""))).select(*MOVEMENT_COLUMNS)


def _batch_folders(spark: SparkSession, mirror_root: str, but: int | None = None) -> list[str]:
    """Complete batch folders of the mirror, except batch ``but``."""
    return [p for p in snapshots.complete_parts(spark, mirror_root, "batch=")
            if but is None or not p.endswith(f"/batch={but}")]


def start_movement_mirror(stream: DataFrame, mirror_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Apply the stream to a movement mirror, one batch folder per micro-batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _mirror_rows(batch).dropDuplicates(["row_id"])
        earlier = _batch_folders(spark, mirror_root, but=batch_id)
        if earlier:
            lo, hi = rows.agg(F.min("row_id"), F.max("row_id")).first()
            if lo is not None:
                seen = (spark.read.parquet(*earlier).select("row_id")
                        .where(F.col("row_id").between(lo, hi))
                        .join(checked_broadcast(rows.select("row_id")), "row_id", "left_semi"))
                rows = rows.join(seen, "row_id", "left_anti")
        rows.write.mode("overwrite").parquet(f"{mirror_root}/batch={batch_id}")

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_movement_mirror(spark: SparkSession, mirror_root: str) -> DataFrame:
    """The mirror: the rows of every complete batch folder (one row per row id)."""
    folders = _batch_folders(spark, mirror_root)
    if not folders:
        return spark.createDataFrame([], SCHEMAS["movements"]).select(*MOVEMENT_COLUMNS)
    return spark.read.parquet(*folders).select(*MOVEMENT_COLUMNS)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("asset_id"), F.lit(buckets)).cast("string")


def start_position_stream(stream: DataFrame, state_root: str, checkpoint: str,
                          available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep each asset's latest movement in a state table as movements arrive.

    ``buckets`` must stay the same for the life of a state table; about one per
    100 MB of positions keeps the files of a good size.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        fresh = last_movement(batch).select(*POSITION_COLUMNS).checkpoint(eager=True)
        touched = {r.bucket for r in fresh.select(_bucket(buckets).alias("bucket")).distinct().collect()}
        if not touched:
            return
        stored = snapshots.read_split(spark, state_root, POSITIONS, touched)
        ranked = F.row_number().over(Window.partitionBy("asset_id").orderBy(*latest_first()))
        current = (stored.unionByName(fresh).withColumn("_rn", ranked).where("_rn = 1")
                         .select(*POSITION_COLUMNS, _bucket(buckets).alias("bucket")))
        path = snapshots.commit(current, state_root, "bucket")
        snapshots.replace_parts(path, state_root, "bucket", touched, spark)

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_positions(spark: SparkSession, state_root: str) -> DataFrame:
    return snapshots.read_split(spark, state_root, POSITIONS)
