"""Streaming jobs over a folder of source tables.

Each job streams the folder's movement file to completion with an
``availableNow`` trigger, into fresh state and checkpoint folders under the
shared work folder, and returns what the stream built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.session import work_dir
from rentflow.sources.tables import table_path
from rentflow.streaming import movements as streams


def _movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movement table as a stream, whether it is one file or a folder of files."""
    path = table_path(source_dir, "movements")
    return streams.read_movement_stream(spark, f"{path[:-1]}[{path[-1]}]")  # a pattern may name a file


def movement_stream_mirror(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the movement table into a mirror to completion; return the mirror."""
    work = work_dir(spark, "movement-stream")
    q = streams.start_movement_mirror(_movements(spark, source_dir),
                                      f"{work}/mirror", f"{work}/checkpoint")
    q.awaitTermination()
    return streams.read_movement_mirror(spark, f"{work}/mirror")


def position_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the movement table into per-asset positions to completion; return them."""
    work = work_dir(spark, "position-stream")
    q = streams.start_position_stream(_movements(spark, source_dir),
                                      f"{work}/positions", f"{work}/checkpoint")
    q.awaitTermination()
    return streams.read_positions(spark, f"{work}/positions")
