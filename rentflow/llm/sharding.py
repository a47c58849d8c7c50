"""Sharding by histogram sort: shards of near-equal bytes from exact counts.

Rows get a key that spreads evenly (the hash of their content, then of their
id).  Shard boundaries are keys, found by probing: each round counts the exact
bytes below a set of candidate keys in one distributed aggregate, and keeps for
every boundary the gap between the two candidates around its target.  Once
every boundary is within tolerance, or no row lies in its gap, the rows are
exchanged once, by key range.

Rows of equal content have neighbouring keys, so they share a shard unless
keeping them together would break the tolerance; a group larger than a shard
is split between its rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.common import constant_array, read_documents, splits_at_or_below, written

KEY_SPACE = 1 << 128
# Candidate keys per boundary and round: each round narrows a gap this many times.
PROBES = 128


@dataclass
class Gap:
    """A boundary's surroundings: keys ``low`` and ``high`` with the bytes below each."""

    target: float
    low: int
    high: int
    below_low: int
    below_high: int

    def nearest(self) -> int:
        return self.low if self.target - self.below_low <= self.below_high - self.target else self.high

    def miss(self) -> float:
        return min(self.target - self.below_low, self.below_high - self.target)

    def narrow(self, keys: list[int], below: list[int]) -> None:
        for key, size in zip(keys, below):
            if size <= self.target and key > self.low:
                self.low, self.below_low = key, size
            elif size > self.target and key < self.high:
                self.high, self.below_high = key, size

    def probes(self) -> list[int]:
        """Candidates spread over the gap, group starts (no second half) while it holds several groups."""
        first, last = -(-self.low // (1 << 64)), self.high // (1 << 64)
        if last - first > 1:
            return [k << 64 for k in _spread(first, last)]
        return _spread(self.low, self.high)


def _spread(low: int, high: int) -> list[int]:
    width = high - low
    return sorted({low + width * i // (PROBES + 1) for i in range(1, PROBES + 1)} - {low, high})


def _constant(keys: list[int]) -> Column:
    """128-bit keys as an array of hex strings, which sort like the numbers."""
    return constant_array((f"{key:032X}" for key in keys), "string")


def _sizes_below(rows: DataFrame, keys: list[int], measure: str) -> list[int]:
    """Exact total of ``measure`` over the rows whose key is below each candidate."""
    part = splits_at_or_below(F.col("_key"), _constant(keys), len(keys)).alias("part")
    sizes = dict(rows.groupBy(part).agg(F.sum(measure)).collect())  # at most one row per candidate
    return list(accumulate(sizes.get(i, 0) for i in range(len(keys))))


def boundaries(rows: DataFrame, measure: str, parts: int, tolerance: float) -> list[int]:
    """The ``parts - 1`` keys that cut the rows into near-equal totals of ``measure``."""
    total = rows.agg(F.sum(measure)).first()[0] or 0
    allowed = tolerance * total / parts
    gaps = [Gap(total * i / parts, 0, KEY_SPACE, 0, total) for i in range(1, parts)]
    open_gaps = [g for g in gaps if g.miss() > allowed]
    while open_gaps:
        keys = sorted({k for g in open_gaps for k in g.probes()})
        if not keys:
            break
        below = _sizes_below(rows, keys, measure)
        for gap in gaps:
            gap.narrow(keys, below)
        open_gaps = [g for g in open_gaps if g.miss() > allowed and g.high - g.low > 1]
    return [min(g.nearest(), KEY_SPACE - 1) for g in gaps]


def numbering_ranges(keyed: DataFrame, cuts: list[int], parts: int) -> list[int]:
    """Keys that cut the rows into ranges small enough to number in one task, shard cuts included.

    Contents spread evenly over equal steps of the key space.  Contents of many
    rows, by exact count, are cut further by the id half of the key.
    """
    step, share = KEY_SPACE // (parts + 1), keyed.count() / parts
    ranges = {*cuts, *range(step, KEY_SPACE, step)}
    hot = keyed.groupBy(F.substring("_key", 1, 16).alias("content")).count().where(F.col("count") > share / 4)
    for row in hot.collect():  # fewer than 4 * parts rows
        first, pieces = int(row["content"], 16) << 64, int(row["count"] / share) + 1
        ranges |= {first + (i << 64) // pieces for i in range(pieces + 1)}
    return sorted(ranges - {KEY_SPACE})


def histogram_shards(rows: DataFrame, size_col: str, content_col: str, id_col: str,
                     shards: int = 8, tolerance: float = 0.002) -> DataFrame:
    """All rows with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards differ from the mean in ``size_col`` by at most ``tolerance`` of it,
    or by half a row where one row is larger than that.  Sizes must be positive.
    NULL ids and contents are hashed like other values; rows equal in both keep
    one shard.  An empty input gives an empty result.
    """
    key = F.concat(*[F.lpad(F.hex(part), 16, "0")
                     for part in (F.xxhash64(F.col(content_col)), F.xxhash64(F.lit("row"), F.col(id_col)))])
    keyed = written(rows.withColumn("_key", key), "shards")
    cuts = boundaries(keyed, size_col, shards, tolerance)
    # Finer ranges inside the shards spread the exchange and the numbering over many tasks.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = numbering_ranges(keyed, cuts, partitions)
    placed = keyed.withColumn("_range", splits_at_or_below(F.col("_key"), _constant(ranges), len(ranges)))
    counts = dict(placed.groupBy("_range").count().collect())  # at most one row per range
    shard_of, first_slot, taken = [], [], [0] * shards
    for i in range(len(ranges) + 1):
        shard = sum(cut <= ranges[i - 1] for cut in cuts) if i else sum(cut <= 0 for cut in cuts)
        shard_of.append(shard)
        first_slot.append(taken[shard])
        taken[shard] += counts.get(i, 0)
    order = Window.partitionBy("_range").orderBy("_key")
    slot = F.get(constant_array(first_slot, "bigint"), F.col("_range")) + F.row_number().over(order) - 1
    return (placed.withColumn("shard", F.get(constant_array(shard_of, "int"), F.col("_range")))
                  .withColumn("slot", slot.cast("bigint")).drop("_key", "_range"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of eight shards of near-equal text bytes.

    ``size`` is the UTF-8 length plus one (a separator); a NULL text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"))
    return histogram_shards(docs, "size", "content", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
