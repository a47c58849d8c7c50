"""Byte-level BPE over overlapping chunks, and decoding back to bytes.

Long texts are cut into chunks of fixed length that overlap, so one huge text
does not hold up one task.  A chunk may start in the middle of a token, but
every tokenisation, wherever it started, has a boundary between a printing
character and white space.  In each overlap the two chunks resynchronise at the
first such boundary: the earlier chunk is pre-tokenised and encoded up to it,
the later one from it, and the ids are joined in order.  A text whose overlap
has no such boundary (over a thousand characters without white space) is
encoded in one piece.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import read_documents, written

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# A printing ASCII character before an ASCII blank: a boundary under any start.
BOUNDARY = re.compile(r"(?<=[!-~])(?=[ \t\n\r])")


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(text: str | None, ranks_file: str) -> bytes:
    """Ids of one text as little-endian unsigned 32-bit integers; none for a NULL text."""
    return np.array(load_encoding(ranks_file).encode_ordinary(text or ""), dtype="<u4").tobytes()


def encode_chunk(text: str, first: bool, last: bool, ranks_file: str,
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> bytes | None:
    """Ids of a chunk between its two stitches; None if an overlap has none."""
    start = None if first else BOUNDARY.search(text, 1, overlap)
    stop = None if last else BOUNDARY.search(text, chunk + 1, chunk + overlap)
    if not (first or start) or not (last or stop):
        return None
    return encode_text(text[start.start() if start else 0:stop.start() if stop else None], ranks_file)


def _encode_long(texts: DataFrame, ranks_file: str, chunk: int, overlap: int) -> DataFrame:
    """``(row, ids)`` of texts of several chunks, given as ``row`` and ``text``."""
    @F.pandas_udf("binary")
    def encode(parts: pd.Series, k: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([encode_chunk(t, i == 0, i == n, ranks_file, chunk, overlap)
                          for t, i, n in zip(parts, k, last)], dtype=object)

    last = F.floor((F.char_length("text") - 1) / chunk).cast("int").alias("last")
    window = F.expr(f"substring(text, k * {chunk} + 1, {chunk + overlap})")
    chunks = (texts.select("row", "text", last).withColumn("k", F.explode(F.sequence(F.lit(0), "last")))
                   .select("row", "k", "last", window.alias("text")).repartition("row", "k"))
    stitched = (chunks.select("row", "k", encode("text", "k", "last").alias("ids")).groupBy("row")
                      .agg(F.bool_and(F.col("ids").isNotNull()).alias("whole"),
                           F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts"))
                      .select("row", F.when(F.col("whole"), F.expr("aggregate(parts.ids, X'', (a, b) -> a || b)"))
                      .alias("ids")))
    in_one = F.pandas_udf(lambda s: pd.Series([encode_text(t, ranks_file) for t in s], dtype=object), "binary")
    unstitched = stitched.where("ids IS NULL").select("row").join(texts, "row").select("row", in_one("text"))
    return stitched.where("ids IS NOT NULL").union(unstitched)


def encode_documents(docs: DataFrame, ranks_file: str, text_col: str = "text", ids_col: str = "ids",
                     chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """All rows and columns of ``docs`` plus the token ids of their text.

    Ids are a binary column of little-endian unsigned 32-bit integers, empty
    for NULL and empty texts.  An existing column named ``ids_col`` is replaced.
    """
    docs = docs.drop(ids_col)
    in_one = F.pandas_udf(lambda s: pd.Series([encode_text(t, ranks_file) for t in s], dtype=object), "binary")
    is_long = F.coalesce(F.char_length(text_col), F.lit(0)) > chunk
    short = docs.where(~is_long).withColumn(ids_col, in_one(F.col(text_col)))
    long = written(docs.where(is_long).select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("text"),
                                              F.monotonically_increasing_id().alias("row")), "long-texts")
    encoded = _encode_long(long.select("row", "text"), ranks_file, chunk, overlap)
    return short.unionByName(long.join(encoded, "row").select("doc.*", F.col("ids").alias(ids_col)))


def decode(ids: Column | str, ranks_file: str) -> Column:
    """The raw bytes of a binary id column: the tokens' bytes, joined."""
    @F.pandas_udf("binary")
    def joined(values: pd.Series) -> pd.Series:
        to_bytes = load_encoding(ranks_file).decode_bytes
        return pd.Series([to_bytes(np.frombuffer(v, dtype="<u4").tolist()) for v in values], dtype=object)
    return joined(ids)


def ranks_path(tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of their decoded bytes."""
    ranks_file = ranks_path(tokenizers)
    encoded = encode_documents(read_documents(spark, root).select("doc_id", "text"), ranks_file)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decode("ids", ranks_file), 256).alias("decoded_sha256"))
