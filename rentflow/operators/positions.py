"""Where each asset is: the movement log reduced to positions.

The movement log is the largest table.  Every operator here shuffles it at
most once, on the asset id, and ranks with ``row_number`` so Spark plans a
partial ``WindowGroupLimit`` before the exchange: a hot asset or contract is
cut down to one candidate row per map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.codes import SEND, approved
from rentflow.functions.codes import direction as norm_direction
from rentflow.functions.text import key
from rentflow.operators.common import ordered_positions


def latest_first() -> list:
    """Latest first: date, then same-day sequence, then row id.

    NULL dates and sequences rank below any value.
    """
    return [F.col("moved_on").desc_nulls_last(), F.col("seq").desc_nulls_last(),
            F.col("row_id").desc_nulls_last()]


def normalized_movements(movements: DataFrame) -> DataFrame:
    """Movements with trimmed codes and the direction upper-cased."""
    return movements.select(
        "row_id",
        key("asset_id").alias("asset_id"),
        key("contract_id").alias("contract_id"),
        norm_direction("direction").alias("direction"),
        "moved_on", "seq", "plan", "order_number",
    )


def distinct_movements(movements: DataFrame) -> DataFrame:
    """Normalised movements with exact repeats (same row id) counted once."""
    return normalized_movements(movements).dropDuplicates(["row_id"])


def last_movement(movements: DataFrame) -> DataFrame:
    """The latest movement of every asset, over all contracts and directions.

    Ranking comes first; callers filter on direction afterwards, so a return
    after a send hides the send.  Exact repeats tie with themselves, so they
    need no separate de-duplication.
    """
    m = normalized_movements(movements).where(F.col("asset_id").isNotNull())
    w = Window.partitionBy("asset_id").orderBy(*latest_first())
    return (m.withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") == 1)
             .drop("_rn"))


def deployed_assets(last: DataFrame, contracts: DataFrame) -> DataFrame:
    """Assets whose latest movement is a send on an approved contract.

    ``last`` is :func:`last_movement`.  Asset status and existence are not
    checked.  Adds the contract's trimmed customer id.
    """
    approved_contracts = (contracts.where(approved("status"))
                          .select(key("contract_id").alias("contract_id"),
                                  key("customer_id").alias("customer_id")))
    return (last.where(F.col("direction") == SEND)
                .join(approved_contracts, "contract_id", "inner"))


def first_delivery(movements: DataFrame) -> DataFrame:
    """Earliest send date of each asset across contracts.

    An asset never sent falls back to the date of its latest movement.  One
    grouped aggregate computes both, so the log is shuffled once.
    """
    m = normalized_movements(movements).where(F.col("asset_id").isNotNull())
    latest_key = F.struct(
        F.col("moved_on").isNotNull(), F.col("moved_on"),
        F.col("seq").isNotNull(), F.col("seq"), F.col("row_id"))
    g = m.groupBy("asset_id").agg(
        F.min(F.when(F.col("direction") == SEND, F.col("moved_on"))).alias("_first_sent"),
        F.max_by("moved_on", latest_key).alias("_last_moved"),
    )
    return g.select("asset_id", F.coalesce("_first_sent", "_last_moved").alias("first_sent_on"))


def recent_movements(movements: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` movements of every asset with the highest row ids (not dates).

    Exact repeats share a row id, so ``dense_rank`` gives them the same rank
    and numbers the distinct movements 1, 2, ...; the repeats are dropped
    after ranking, inside the asset partitioning the ranking already made.
    The log is shuffled once, and each task sends at most ``n`` row ids per
    asset (a partial top-k runs before the shuffle).
    """
    m = normalized_movements(movements).where(F.col("asset_id").isNotNull())
    w = Window.partitionBy("asset_id").orderBy(F.col("row_id").desc())
    return (m.withColumn("rank", F.dense_rank().over(w))
             .where(F.col("rank") <= n)
             .dropDuplicates(["asset_id", "row_id"])
             .select("asset_id", F.col("rank").cast("int").alias("rank"), "row_id", "contract_id",
                     "direction", "moved_on"))


def last_movement_per_contract(movements: DataFrame) -> DataFrame:
    """The latest movement of every (contract, asset) pair, ranked within the contract."""
    m = normalized_movements(movements).where(F.col("asset_id").isNotNull())
    w = Window.partitionBy("contract_id", "asset_id").orderBy(*latest_first())
    return (m.withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") == 1)
             .drop("_rn"))


def sheet_order(deployed: DataFrame) -> DataFrame:
    """Deployed assets with their position when sorted by contract code as a number, then by asset.

    Digits of any length compare by value: without leading zeros, a longer
    number is larger.  Codes that are not all digits count as zero, and equal
    numbers are ordered by the code's text.
    """
    code = F.col("contract_id")
    digits = F.when(code.rlike(r"^[0-9]+\z"), F.regexp_replace(code, "^0+", "")).otherwise(F.lit(""))
    rows = (deployed.where(F.col("asset_id").isNotNull())
                    .select("contract_id", "asset_id", F.length(digits).alias("_length"), digits.alias("_digits")))
    return ordered_positions(rows, ["_length", "_digits", "contract_id", "asset_id"]).select(
        F.col("pos").cast("bigint").alias("pos"), "contract_id", "asset_id")
