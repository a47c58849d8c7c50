"""Mirror tables kept as numbered Parquet snapshots.

Every refresh writes the whole merged table to the next numbered folder
under the table's root; a snapshot counts only once Spark has written its
``_SUCCESS`` marker.  Readers take the highest complete snapshot, so a run
that dies half-way leaves the previous snapshot current, and a re-run
simply writes again.  Paths go through Hadoop's file system API, so the
same code works on local disks and on shared cluster storage.

Append-only tables (mirrors of logs read past a cursor) are kept as named
parts instead: each run writes only its new rows to one part folder named
after the cursor it started from, and the table is the union of its
complete parts.  A re-run from the same cursor rewrites the same part, so a
failed run never leaves duplicates behind.

Tables that change in few places are split, by month or by a hash of the key:
a snapshot holds only the parts that were written again, and an index, itself a
numbered snapshot, names the folder of every part.  Until the new index is
complete, readers see the old table; parts that nothing touched keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.operators.merge import CHANGES

_PREFIX = "v"
_PART = "part-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _complete_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Has a snapshot folder been fully written (it has Spark's success marker)?"""
    fs, p = _fs(spark, path)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def latest_snapshot(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """Path of the newest complete snapshot (numbered under ``below`` if given), or None."""
    versions = [v for v in _complete_versions(spark, root) if below is None or v < below]
    return f"{root.rstrip('/')}/{_PREFIX}{versions[-1]:06d}" if versions else None


def read_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current snapshot, or an empty table of ``schema`` before the first write."""
    path = latest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def commit(df: DataFrame, root: str, split_by: str | None = None) -> str:
    """Write ``df`` as the next snapshot, in one folder per value of ``split_by`` if given, and return its path."""
    spark = df.sparkSession
    versions = _complete_versions(spark, root)
    fs, _ = _fs(spark, root)
    n = (versions[-1] if versions else 0) + 1
    while fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{_PREFIX}{n:06d}")):
        n += 1
    path = f"{root.rstrip('/')}/{_PREFIX}{n:06d}"
    df.write.mode("errorifexists").partitionBy(*([split_by] if split_by else [])).parquet(path)
    return path


def commit_changes(merged: DataFrame, root: str, split_by: str | None = None) -> tuple[str, dict[str, int]]:
    """Write a merge's rows (see :func:`rentflow.operators.merge.merged`) as the next snapshot.

    The rows are counted by ``change`` while they are written, nothing is read
    again.  The counts are returned, and written as one row under ``changes``,
    in a folder with the snapshot's number.
    """
    counts = Observation("changes")
    seen = merged.observe(counts, *[F.count_if(F.col("change") == c).alias(c) for c in CHANGES])
    path = commit(seen.where("change <> 'deleted'").drop("change"), root, split_by)
    report = {c: int(counts.get[c]) for c in CHANGES}
    merged.sparkSession.createDataFrame([tuple(report.values())], ", ".join(f"{c} bigint" for c in CHANGES)) \
          .write.parquet(f"{root.rstrip('/')}/changes/{path.rsplit('/', 1)[-1]}")
    return path, report


def split_index(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each part of a split table lies under ``root``, by value."""
    path = latest_snapshot(spark, f"{root.rstrip('/')}/index")
    return {} if path is None else {r.value: r.folder for r in spark.read.parquet(path).collect()}


def read_split(spark: SparkSession, root: str, schema: T.StructType, values: set[str] | None = None) -> DataFrame:
    """A split table, or only the parts of some ``values``."""
    folders = [f"{root.rstrip('/')}/{folder}" for value, folder in split_index(spark, root).items()
               if values is None or value in values]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_parts(path: str, root: str, split_by: str, values: set[str], spark: SparkSession) -> None:
    """Let the parts of a written snapshot take the place of those of ``values``."""
    index = {value: folder for value, folder in split_index(spark, root).items() if value not in values}
    fs, p = _fs(spark, path)
    for entry in fs.listStatus(p):
        name = entry.getPath().getName()
        if name.startswith(f"{split_by}="):
            index[name.split("=", 1)[1]] = f"{path.rsplit('/', 1)[-1]}/{name}"
    commit(spark.createDataFrame(sorted(index.items()), "value string, folder string").coalesce(1), f"{root.rstrip('/')}/index")


def write_part(df: DataFrame, root: str, name: str) -> str:
    """Write (or rewrite) the part ``name`` of an append-only table and return its path."""
    path = f"{root.rstrip('/')}/{_PART}{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def complete_parts(spark: SparkSession, root: str, prefix: str = _PART) -> list[str]:
    """Paths of the parts of an append-only table that Spark finished writing, in name order.

    A part is a folder under ``root`` whose name starts with ``prefix``.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(f"{root.rstrip('/')}/{name}")
    return sorted(out)


def read_parts(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """An append-only table: the union of its complete parts (empty of ``schema`` before the first)."""
    paths = complete_parts(spark, root)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no complete part under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)
