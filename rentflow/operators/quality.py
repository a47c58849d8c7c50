"""Profiling and data-quality checks over any DataFrame.

Each check is one grouped or global aggregate (computed partially in every
task) followed by an unpivot into rows, so a check over a huge table ships
only per-task partial counts across the network.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.functions.text import key
from rentflow.operators.common import checked_broadcast, distinct_top_n, ordered_positions, top_n
from rentflow.operators.positions import distinct_movements, normalized_movements


def completeness(df: DataFrame, table_name: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Count rows matching each (column, rule, predicate), with the table's row count."""
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)]
    one = df.agg(F.count("*").alias("rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                               F.col(f"r{i}").alias("matching")) for i, (c, r, _) in enumerate(rules)])
    return one.select(F.lit(table_name).alias("table_name"), F.inline(pairs), "rows").select(
        "table_name", "column_name", "rule", F.col("matching").cast("bigint"), F.col("rows").cast("bigint"))


def value_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Frequency of every stored value of each column, NULL included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (df.select(F.inline(pairs))
              .groupBy("column_name", "value").agg(F.count("*").cast("bigint").alias("rows"))
              .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows"))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def column_profile(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Row count, minimum, maximum (as text) and exact distinct count of each column.

    Each column is read by itself and reduced to its distinct values first, so
    no task holds a row once per column.
    """
    def profile(column: str) -> DataFrame:
        values = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        dtype = df.schema[column].dataType
        return values.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
            _as_text(F.min("value"), dtype).alias("min_value"), _as_text(F.max("value"), dtype).alias("max_value"),
            F.count("value").cast("bigint").alias("distinct_values"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "rows", "min_value",
                 "max_value", "distinct_values")

    return reduce(DataFrame.unionByName, map(profile, columns))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Non-blank distinct values of a column, as stored, numbered in binary order from 1."""
    vals = (df.select(F.col(column).alias("value"))
              .where(F.col("value").isNotNull() & (F.trim("value") != ""))
              .distinct())
    return ordered_positions(vals, ["value"]).select(F.col("pos").cast("int").alias("pos"), "value")


def duplicate_summary(df: DataFrame, key_col: str) -> DataFrame:
    """Rows, distinct non-NULL keys and the excess (NULL keys add to the excess)."""
    return (df.agg(F.count("*").alias("rows"), F.count_distinct(key_col).alias("distinct_keys"))
              .select(F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
                      (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("excess")))


def duplicate_keys(df: DataFrame, key_col: str, amount_col: str, n: int = 10) -> DataFrame:
    """The ``n`` most repeated non-NULL keys with their row count and summed amount."""
    g = (df.where(F.col(key_col).isNotNull())
           .groupBy(key_col).agg(F.count("*").alias("rows"), F.sum(amount_col).alias("total"))
           .where(F.col("rows") > 1))
    top = top_n(g, n, [F.col("rows").desc(), F.col(key_col).asc()])
    return top.select("rank", key_col, F.col("rows").cast("bigint"),
                      F.coalesce("total", F.lit(0)).cast("decimal(28,2)").alias("total"))


def table_inventory(spark: SparkSession, loaders: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Name, row count and column count of every table; unreadable tables are reported."""
    found = []
    for name, load in loaders.items():
        try:
            df = load()
            found.append((name, df.count(), len(df.columns), True))
        except Exception:  # damage shows when the rows are read
            found.append((name, None, None, False))
    return spark.createDataFrame(found, "table_name string, rows bigint, columns int, readable boolean")


def column_inventory(spark: SparkSession, loaders: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Per column of every table: position, type, nullability and its smallest value as text."""
    schema = ("table_name string, column_name string, position int, data_type string, "
              "nullable boolean, example string")
    out = spark.createDataFrame([], schema)
    for name, load in loaders.items():
        try:
            fields = load().schema.fields
            orderable = [f for f in fields if not isinstance(f.dataType, (T.MapType, T.StructType, T.ArrayType))]
            mins = load().agg(*[F.min(f.name).alias(f"m{i}") for i, f in enumerate(orderable)]) if orderable else None
            if mins is not None:  # read here, so that a damaged table is left out
                mins = spark.createDataFrame([mins.first()], mins.schema)
        except Exception:
            continue
        rows = []
        for pos, f in enumerate(fields, start=1):
            ex = (_as_text(F.col(f"m{orderable.index(f)}"), f.dataType) if f in orderable
                  else F.lit(None).cast("string"))
            rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(pos).alias("position"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.lit(f.nullable).alias("nullable"), ex.alias("example")))
        base = mins if mins is not None else spark.range(1)
        out = out.unionByName(base.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    return out


def join_coverage(left: DataFrame, right: DataFrame, candidates: dict[str, list[tuple[Column, Column]]]) -> DataFrame:
    """How well candidate keys join ``left`` to ``right``, counted as a left join would.

    Duplicate right rows inflate the totals exactly as the join would, but
    the join is never materialised: right rows are counted per key first, and
    each left row contributes that count (or 1 when unmatched).
    """
    out = None
    for name, pairs in candidates.items():
        lk = [l.alias(f"k{i}") for i, (l, _) in enumerate(pairs)]
        rk = [r.alias(f"k{i}") for i, (_, r) in enumerate(pairs)]
        keys = [f"k{i}" for i in range(len(pairs))]
        rc = right.select(*rk).groupBy(*keys).agg(F.count("*").alias("_n"))
        j = left.select(*lk).join(rc, keys, "left")
        agg = j.agg(F.coalesce(F.sum(F.coalesce("_n", F.lit(1))), F.lit(0)).alias("total"),
                    F.coalesce(F.sum(F.coalesce("_n", F.lit(0))), F.lit(0)).alias("matched"),
                    F.count_if(F.col("_n").isNull()).alias("unmatched"))
        row = agg.select(F.lit(name).alias("candidate"), F.col("total").cast("bigint"),
                         F.col("matched").cast("bigint"), F.col("unmatched").cast("bigint"),
                         (F.try_divide(F.col("matched") * 100.0, F.col("total"))).alias("matched_pct"),
                         (F.try_divide(F.col("unmatched") * 100.0, F.col("total"))).alias("unmatched_pct"))
        out = row if out is None else out.unionByName(row)
    return out


def movements_with_product(movements: DataFrame, assets: DataFrame, repeats: bool = False) -> DataFrame:
    """Movements with the product of their asset (NULL for unknown assets), exact repeats only if asked for."""
    a = assets.select(key("asset_id").alias("asset_id"), key("product_id").alias("product_id")) \
              .dropDuplicates(["asset_id"])
    m = normalized_movements(movements) if repeats else distinct_movements(movements)
    return m.join(a, "asset_id", "left")


def matched_sample(left: DataFrame, price_lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (movement, price line) pairs on (contract, product) with the highest row ids.

    Only the ``n`` highest matching movements can contribute, so they are
    picked first and only their pairs are formed.  ``left`` may hold repeats.
    """
    p = price_lines.select(F.col("row_id").alias("price_row_id"), key("contract_id").alias("contract_id"),
                           key("product_id").alias("product_id"), "unit_price")
    pk = p.select("contract_id", "product_id").distinct()
    cand = distinct_top_n(left.join(pk, ["contract_id", "product_id"], "left_semi"), n, [F.col("row_id").desc()])
    pairs = cand.select("row_id", "contract_id", "product_id").join(p, ["contract_id", "product_id"], "inner")
    prod = checked_broadcast(products.select(key("product_id").alias("product_id"), "description")
                             .dropDuplicates(["product_id"]))
    top = pairs.orderBy(F.col("row_id").desc(), F.col("price_row_id").desc()).limit(n)
    return top.join(prod, "product_id", "left").select(
        "row_id", "price_row_id", "contract_id", "product_id", "unit_price", "description")


def unmatched_sample(left: DataFrame, price_lines: DataFrame, hints: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest movements with no price line on (contract, product), with a hint.

    ``left`` may hold repeats.
    """
    pk = price_lines.select(key("contract_id").alias("contract_id"), key("product_id").alias("product_id")).distinct()
    miss = distinct_top_n(left.join(pk, ["contract_id", "product_id"], "left_anti"), n, [F.col("row_id").desc()])
    return miss.join(hints.select("contract_id", F.col("label").alias("hint")), "contract_id", "left").select(
        "row_id", "contract_id", "product_id", "hint")


def key_overlap(left_keys: DataFrame, right_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct left key with whether it is also a right key.

    Keys compare as in set operations: NULL equals NULL.
    """
    r = right_keys.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct().withColumn("_in", F.lit(True))
    left = left_keys.select(*keys).distinct()
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return (left.join(r, cond, "left")
            .select(*keys, F.coalesce("_in", F.lit(False)).alias("in_right")))


def reconcile_totals(actual: DataFrame, control: DataFrame, keys: tuple[str, ...] = ("metric",),
                     tolerance_pct: float = 0.1) -> DataFrame:
    """Absolute and percentage difference of computed figures from control totals, by ``keys``.

    ``within`` tells whether the difference is at most ``tolerance_pct`` percent of
    the control total; it is NULL where either side is missing.
    """
    def side(figures: DataFrame, name: str) -> DataFrame:
        return figures.select(*keys, F.col("value").cast("double").alias(name))

    j = side(actual, "actual").join(side(control, "control"), list(keys), "full_outer")
    difference = F.col("actual") - F.col("control")
    return j.select(*keys, "actual", "control", difference.alias("difference"),
                    F.try_divide(difference * 100.0, F.col("control")).alias("difference_pct"),
                    (F.abs(difference) * 100.0 <= F.abs("control") * tolerance_pct).alias("within"))


def latest_statements(control_totals: DataFrame) -> DataFrame:
    """The last official figure of every contract and metric; one without a value says nothing."""
    last = F.max_by("value", F.struct("stated_on", "control_id"))
    return (control_totals.where(F.col("value").isNotNull())
                          .groupBy(key("contract_id").alias("contract_id"), "metric").agg(last.alias("value")))
