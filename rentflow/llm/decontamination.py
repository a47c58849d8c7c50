"""Finds benchmark items inside documents by size-partitioned containment search.

An item is short and a document may be long, so their resemblance says little;
what counts is the share of the item's word shingles that the document holds.

* Items are partitioned by size, and each is sketched by its smallest shingle
  hashes (MinHash values), those that few items share first.  The sketch of a size class is one hash longer than
  the number of shingles an item of that class may miss, so a document that
  contains enough of an item always holds at least one hash of its sketch.
* Documents that hold a sketch hash are candidates for that item, and only they
  are verified by exact containment of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import let, read_documents, written
from rentflow.operators.common import checked_broadcast
from rentflow.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Letters and digits make words; case and everything else is ignored.
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def shingles(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of a text's word shingles; empty for NULL and for fewer words than a shingle."""
    text = F.col(text) if isinstance(text, str) else text
    split = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda w: w != "")
    hashed = F.transform(split, lambda w: F.xxhash64(w))

    def rolled(h: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(h) - words),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))
        return F.when(F.size(h) >= words, F.array_distinct(each)).otherwise(F.array().cast("array<bigint>"))

    return let(hashed, rolled)


def item_sketches(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``(item, hash)``: the first hashes of every item, as many as its size class needs.

    Hashes that few items hold come first, then the smallest: a phrase common to
    many items would make every document with it a candidate for all of them.
    ``items`` has ``item`` and ``item_shingles``.  Size classes are powers of two.
    """
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("item_shingles")))).cast("int")
    may_miss = F.floor(size_class * (1 - min_containment) + 1e-9).cast("int")
    each = items.select("item", F.xxhash64("item_shingles").alias("content"), may_miss.alias("may_miss"),
                        F.explode("item_shingles").alias("hash"))
    ranked = (each.join(each.groupBy("hash").agg(F.count("*").alias("items")), "hash")
                  .groupBy("item", "content", "may_miss").agg(F.array_sort(F.collect_set(F.struct("items", "hash"))).alias("hashes")))
    return ranked.select("item", F.explode(F.slice("hashes.hash", F.lit(1), F.col("may_miss") + 1)).alias("hash"))


def contained_items(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT,
                    id_col: str = "doc_id") -> DataFrame:
    """``(id_col, item_id, shared_shingles, containment)`` of every item found in a document.

    A row per pair whose document holds at least ``min_containment`` of the
    item's distinct five-word shingles.  Items of fewer than five words have no
    shingle and are never found; nor are NULL or empty texts.  Rows that repeat
    an id are judged one by one, and the best match per id pair is returned;
    rows without an id count as one such group, and items without one as another.
    """
    items = written(benchmark.select(F.struct(F.col("item_id").alias("id")).alias("item"), shingles("text").alias("item_shingles"))
                             .where("size(item_shingles) > 0"), "items")
    # A struct around an id is never NULL itself, so rows without one are joined like any other.
    named = docs.select(F.struct(F.col(id_col).alias("id")).alias("doc"), "text")
    keyed = named.select("doc", F.explode(shingles("text")).alias("hash"))
    # Sketches grow with the benchmark, so they are broadcast only when small.
    candidates = written(keyed.join(checked_broadcast(written(item_sketches(items, min_containment), "sketches")), "hash")
                              .select("doc", "item").distinct(), "candidates")
    texts = (named.join(checked_broadcast(candidates.select("doc").distinct()), "doc", "left_semi")
                  .select("doc", shingles("text").alias("doc_shingles")))
    shared = F.size(F.array_intersect("item_shingles", "doc_shingles"))
    return (texts.join(candidates, "doc").join(checked_broadcast(items), "item")
                 .select(F.col("doc.id").alias(id_col), F.col("item.id").alias("item_id"), shared.alias("shared_shingles"),
                         (shared / F.size("item_shingles")).alias("containment"))
                 .where(F.col("containment") >= min_containment)
                 .groupBy(id_col, "item_id").agg(F.max("shared_shingles").alias("shared_shingles"),
                                                 F.max("containment").alias("containment")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contained_items(read_documents(spark, root), read_table(spark, root, "benchmark"))
