"""Small helpers shared by operators: ranked top-k lists, total rows, size checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.session import checkpoint_root

# A side is broadcast only when the optimizer's own upper bound on its size is
# below this (the default adaptive threshold is used for everything else).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, without running it.

    For file scans, filters and aggregates this is an upper bound: a scan
    counts its files' size times ``spark.sql.sources.fileCompressionFactor``
    (set to 4 by the session, for compressed Parquet), and filters and
    aggregates never estimate more rows than their input.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is provably small.

    Larger sides are left to the adaptive planner, which picks a shuffled
    join (and splits skewed partitions) from the sizes it measures at run time.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``order`` must end in a unique key so the result is repeatable.  The
    limit runs as a per-partition top-k followed by a merge of at most
    ``n`` rows per partition; the rank is numbered over those ``n`` rows only.
    """
    limited = df.orderBy(*order).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def distinct_top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` distinct rows by ``order``, ranked from 1; exact repeats count once.

    ``order`` must end in a key that only repeats share.  Every task keeps its
    own first ``n`` ranks before the exchange, so repeats are removed among the
    few rows left, not over the whole table.
    """
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return (df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)
              .dropDuplicates([rank_col]))


def ordered_positions(df: DataFrame, order: list[str], pos_col: str = "pos") -> DataFrame:
    """Number rows 1, 2, ... in ascending ``order`` without one global task.

    The rows are range-partitioned and sorted, written to the checkpoint
    folder (so both passes below see the same partitions), counted per
    partition, and numbered with each partition's offset.  Only the
    per-partition counts (one row per partition) are combined centrally.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .checkpoint(eager=True))
    counts = sorted_df.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: the running count of the partitions before it.
    offsets = counts.select("_part", F.sum("_n").over(
        Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    # The offsets hold one row per partition, so their size is bounded by the partition count.
    return (sorted_df.join(F.broadcast(offsets), "_part")
                     .withColumn(pos_col, F.coalesce("_offset", F.lit(0)) + F.row_number().over(local))
                     .drop("_part", "_offset"))


def dec(c: Column | str, precision: int = 28, scale: int = 2) -> Column:
    """Cast a money expression to a decimal of the given size."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal({precision},{scale})")


def zero_if_null(c: Column | str, precision: int = 28, scale: int = 2) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0)).cast(f"decimal({precision},{scale})")


def with_whole_row(rolled: DataFrame, flag: str = "_whole") -> DataFrame:
    """A rollup's rows, with a row of zeros for the whole where there was nothing to roll up.

    ``rolled`` has ``flag`` (its ``grouping()``), one group column and numbers;
    a rollup over no rows has no total.  Only the finished report is summed again.
    """
    group, *numbers = [c for c in rolled.columns if c != flag]
    types = {f.name: f.dataType for f in rolled.schema.fields}
    none = rolled.sparkSession.range(1).select(
        F.lit(None).cast(types[group]).alias(group), F.lit(1).cast(types[flag]).alias(flag),
        *[F.lit(0).cast(types[c]).alias(c) for c in numbers])
    return (rolled.unionByName(none).groupBy(group, flag)
                  .agg(*[F.sum(c).cast(types[c]).alias(c) for c in numbers]))


def with_total_row(report: DataFrame, label_col: str, label: str, sum_cols: list[str]) -> DataFrame:
    """Append one row that adds up the displayed values of ``sum_cols``.

    Distinct counts are summed as displayed, not recounted.  Other columns of
    the total row are NULL.
    """
    aggs = [F.sum(c).cast(report.schema[c].dataType).alias(c) for c in sum_cols]
    total = report.agg(*aggs).withColumn(label_col, F.lit(label))
    return report.unionByName(total, allowMissingColumns=True)
