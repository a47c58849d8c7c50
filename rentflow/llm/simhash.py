"""SimHash near-duplicate groups, found through distances to fixed pivots.

A text's fingerprint takes, per bit, the majority over the 64-bit hashes of its
word shingles, so texts that share most shingles differ in few bits.  Linking:

1. Equal fingerprints are collapsed to one row first, so a group of exact
   copies costs one row however large it is.
2. Every distinct fingerprint gets a row of the pivot table: its Hamming
   distances to fixed reference fingerprints.
3. Two fingerprints at most ``max_bits`` apart agree in all but ``max_bits`` of
   their blocks, so equality on the remaining blocks is the join key; no pair
   is missed.  A joined pair whose distance to any pivot differs by more than
   ``max_bits`` cannot be close (triangle inequality) and is discarded first;
   the few survivors are verified bit by bit.
4. Connected components of the verified links are the groups.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import read_documents, written
from rentflow.llm.components import connected_components

HASH_SEED = 42
PIVOTS = 16
BITS = 64
# Shingle hashes turned into bits at a time; bounds memory on very long texts.
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text (0 when it has no words).

    ASCII letters are lower-cased and words split at ASCII white space; a text
    of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    spans = list(zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()))
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED)
                           for s, e in spans[i:i + HASHES_AT_ONCE]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(spans), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype="u8").view("i8"))
    return simhash(text)


def _hamming(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def pivot_table(prints: DataFrame) -> DataFrame:
    """``node`` and ``fingerprint`` with the distance to each pivot, ``p0`` and so on."""
    pivots = [_signed(xxhash.xxh64_intdigest(str(k), HASH_SEED)) for k in range(PIVOTS)]
    return prints.select("node", "fingerprint", *[
        _hamming(F.col("fingerprint"), F.lit(p)).cast("tinyint").alias(f"p{k}") for k, p in enumerate(pivots)])


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has ``fingerprint`` (unique) and ``node``; returns the two nodes
    of every pair once, as ``a`` and ``b``.
    """
    blocks = max_bits + 2
    bounds = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(bounds[k], bounds[k + 1])) for k in range(blocks)]
    # Two blocks stay equal when max_bits of the others differ: each choice of two is one key.
    keys = [_signed(masks[i] | masks[j]) for i, j in combinations(range(blocks), 2)]
    fp = F.col("fingerprint")
    keyed = pivot_table(prints).select("*", F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m in keys])).alias("choice", "key"))
    x, y = keyed.alias("x"), keyed.alias("y")
    differing = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    # A pair that meets under several choices counts under the first only.
    first_choice = [(F.col("x.choice") <= k) | (differing.bitwiseAND(F.lit(m)) != 0) for k, m in enumerate(keys[:-1])]
    near_pivots = [F.abs(F.col(f"x.p{k}") - F.col(f"y.p{k}")) <= max_bits for k in range(PIVOTS)]
    checks = [F.col("x.choice") == F.col("y.choice"), F.col("x.key") == F.col("y.key"),
              F.col("x.fingerprint") < F.col("y.fingerprint"), *near_pivots,
              F.bit_count(differing) <= max_bits, *first_choice]
    return x.join(y, reduce(Column.__and__, checks)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, fingerprint and group.

    Returns ``id_col``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` bits.  A NULL or wordless text has fingerprint zero and is
    linked like any other.  Repeated rows each keep their row.  Rows without an
    id are returned, and take the group of documents with their fingerprint or
    a close one; if no such document has an id, ``component_id`` is NULL.
    """
    prints = written(docs.select(F.col(id_col).cast("bigint").alias("_id"),
                                 fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("_id").alias("node")).where("node IS NOT NULL"), "simhash")
    # One id may stand for several fingerprints (repeated ids): they share a node, hence a group.
    groups = connected_components(close_pairs(nodes, max_bits))
    labels = (nodes.join(groups, "node", "left")
                   .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(labels, "fingerprint", "left").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two bits apart."""
    return near_duplicates(read_documents(spark, root))
