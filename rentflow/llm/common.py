"""Helpers shared by the corpus operators: tables, written frames, range lookup."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.session import work_dir
from rentflow.sources.tables import read_table


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it back.

    This cuts the lineage on storage every executor sees, computes the frame
    exactly once, and gives the planner its true size.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def constant_array(values: Iterable, kind: str) -> Column:
    """An array the optimizer folds into one constant, however many values it has."""
    text = ",".join(map(str, values))
    return F.split(F.lit(text), ",").cast(f"array<{kind}>") if text else F.array().cast(f"array<{kind}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``.

    A lambda over a one-element array binds the value, so the optimizer cannot
    copy the expression into every place (and every array element) that uses it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def splits_at_or_below(value: Column, splits: Column, count: int) -> Column:
    """How many entries of the ascending array ``splits`` are <= ``value``.

    A binary search in one expression: about log2(count) comparisons a row.
    NULL values count as below every split.
    """
    steps = [1 << k for k in reversed(range(max(1, count).bit_length()))]

    def step(low: Column, width: Column) -> Column:
        inside = low + width <= count
        return F.when(inside & (F.get(splits, low + width - 1) <= value), low + width).otherwise(low)

    if not count:
        return F.lit(0)
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), step)
