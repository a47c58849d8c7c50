"""File sinks: Parquet datasets, CSV snapshots, table exports and report bundles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_dataset(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    Reading the written table back cuts the lineage: later stages restart
    from files on shared storage, not from a recomputation.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_folder(root: str, run_ts: dt.datetime) -> str:
    """The run's folder under ``root``, named ``yyyyMMdd_HHmmss``."""
    return f"{root.rstrip('/')}/{run_ts.strftime('%Y%m%d_%H%M%S')}"


def write_csv_snapshot(df: DataFrame, root: str, name: str, run_ts: dt.datetime,
                       columns: list[str] | None = None) -> str:
    """Write ``df`` as UTF-8 CSV with a header and a fixed column order.

    Dates are written ISO, NULL as an empty field, quotes inside values are
    escaped by doubling, and surrounding spaces are kept.  Returns the dataset's folder.
    """
    cols = columns or df.columns
    out = df.select(*[F.date_format(c, "yyyy-MM-dd").alias(c)
                      if isinstance(df.schema[c].dataType, T.DateType) else F.col(c) for c in cols])
    path = f"{snapshot_folder(root, run_ts)}/{name}"
    (out.write.mode("overwrite")
        .option("header", True).option("encoding", "UTF-8")
        .option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
    return path


# What the reader puts for a quoted empty field, to tell it from a NULL one.
EMPTY_TEXT = "\u0001empty\u0001"


def read_csv_snapshot(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a snapshot written by :func:`write_csv_snapshot`, every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", "").option("emptyValue", EMPTY_TEXT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))
    return rows.select(*[F.when(F.col(c) == EMPTY_TEXT, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def export_tables(tables: dict[str, "callable"], root: str, sample: int | None = None) -> list[dict]:
    """Write every table as its own dataset, whole or as a ``sample``-row sample.

    ``tables`` maps a name to a function returning the DataFrame, so a table
    that cannot be read is reported (rows NULL, ok False) without stopping
    the others.  Returns one report row per table.
    """
    report = []
    for name, load in tables.items():
        try:
            df = load()
            if sample is not None:
                df = df.limit(sample)
            written = write_dataset(df, f"{root.rstrip('/')}/{name}")
            report.append({"table_name": name, "rows": written.count(), "ok": True})
        except Exception:
            report.append({"table_name": name, "rows": None, "ok": False})
    return report
