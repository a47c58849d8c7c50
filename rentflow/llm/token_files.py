"""Token-id files with Simple-8b word-aligned coding.

File format: a Parquet dataset whose rows are blocks of whole documents, in
ascending document order within ``part`` and over parts.  Each block holds

* ``words``: 64-bit little-endian words.  The top four bits select a packing
  (``COUNTS[s]`` ids of ``60 // COUNTS[s]`` bits each, first id lowest); the
  selector ``ESCAPE`` says that the next word is one id of more than 60 bits.
* ``doc_ids`` and ``ends``: the documents and where each one's ids end, which
  are the offsets for reading one document or decoding all at once.
* ``part``, ``block``, ``before``: its place, and the ids of the part before it.

Blocks are written and committed by Spark, so a lost executor costs only its
unfinished tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.common import read_documents, written

# Ids a word can hold, by selector; each takes 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
LARGEST = (np.uint64(1) << WIDTHS.astype(np.uint64)) - np.uint64(1)
ESCAPE = 14
SELECTOR_SHIFT = np.uint64(60)
# A block is closed once it holds this many ids; a document is never split.
BLOCK_IDS = 1 << 17
END_ID = 2

BLOCK_SCHEMA = ("part int, block int, before long, n_ids long, "
                "doc_ids array<bigint>, ends array<bigint>, words binary")

# White space as the tokenizer's splitter sees it.  A token never holds a
# printing character followed by white space, nor a letter or digit followed by
# punctuation other than an apostrophe, so texts may be cut there.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN, PUNCTUATION = "A-Za-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "!-&(-/:-@[-`{-~"
PIECE = re.compile(f"[{SPACE}]*(?:[{LATIN}]++(?=[{PUNCTUATION}])|[^{SPACE}]+)|[{SPACE}]+")
# Encoded pieces a worker remembers (twice as many at most), and the longest piece worth remembering.
REMEMBERED = 300_000
REMEMBERED_CHARS = 40


def pack(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned 64-bit ids: greedily the packing that takes most ids."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    # Each id's width, as the narrowest packing it fits; one byte an id keeps the passes below short.
    width = np.searchsorted(LARGEST, ids).astype(np.uint8)
    packings = np.zeros(n, dtype=np.uint8)
    for s in reversed(range(len(COUNTS))):  # from one id a word to sixty: what fits one fits those before it
        count = int(COUNTS[s])
        fits, run = width <= s, 1
        while run < count and len(fits):  # fits[i]: the ``run`` ids from i on all fit
            step = min(run, count - run)
            fits, run = fits[:-step] & fits[step:], run + step
        if not fits.any():
            break
        packings[:len(fits)] += fits
    selector = ESCAPE - packings.astype(np.int64)
    steps = np.append(COUNTS, 1)[selector].tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts, dtype=np.int64)
    chosen = selector[starts]
    escaped = chosen == ESCAPE
    place = np.arange(len(starts)) + np.concatenate(([0], np.cumsum(escaped)[:-1])) if n else starts
    words = np.zeros(len(starts) + int(escaped.sum()), dtype=np.uint64)
    words[place] = chosen.astype(np.uint64) << SELECTOR_SHIFT
    words[place[escaped] + 1] = ids[starts[escaped]]
    for s in np.unique(chosen[~escaped]):
        at = np.flatnonzero(chosen == s)
        first, packed = starts[at], words[place[at]]
        for k in range(COUNTS[s]):
            packed |= ids[first + k] << np.uint64(k * WIDTHS[s])
        words[place[at]] = packed
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of ``pack``, decoded selector by selector over the whole block."""
    selector = (words >> SELECTOR_SHIFT).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    # The word after an escape is an id, whatever its top bits say.
    for i in np.flatnonzero(selector == ESCAPE).tolist():
        if not raw[i]:
            raw[i + 1] = True
    counts = np.append(COUNTS, [0, 0])[selector]
    counts[raw] = 1
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), dtype=np.uint64)
    ids[starts[raw]] = words[raw]
    for s in np.unique(selector[~raw]):
        if s == ESCAPE:
            continue
        at = (selector == s) & ~raw
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            ids[starts[at] + k] = (words[at] >> np.uint64(k * WIDTHS[s])) & mask
    return ids


class PieceEncoder:
    """Encodes texts with a tokenizer file, each distinct piece of text once.

    Texts are cut where the tokenizer always splits, so joined pieces give the
    ids of the whole text.  Pieces not met again within the next ``REMEMBERED``
    new ones are forgotten, which bounds the memory.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        encoded = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return {p: array("I", e.ids).tobytes() for p, e in zip(pieces, encoded)}

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        pieces = PIECE.findall(text)
        known, older = self._known, self._older
        missing = [p for p in set(pieces) if p not in known]
        if not missing:
            return b"".join(map(known.__getitem__, pieces))
        found = {p: older[p] for p in missing if p in older}
        found |= self._encode([p for p in missing if p not in found])
        ids = b"".join([known[p] if p in known else found[p] for p in pieces])
        if len(known) >= REMEMBERED:
            self._known, self._older = {}, known
        self._known.update((p, v) for p, v in found.items() if len(p) <= REMEMBERED_CHARS)
        return ids


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks of a worker, so later tasks profit from earlier ones."""
    return PieceEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, name: str = "token-ids") -> DataFrame:
    """Encode every text, append ``end_id``, and write blocks in ascending id order.

    Returns the written blocks as read back.  A NULL text is empty (one id, the
    end).  Rows without an id come first; rows that share an id stay adjacent.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = piece_encoder(tokenizer_file)
        part, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, ends, chunks, held = [], [], [], 0

        def closed() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(chunks), dtype="<u4")
            return pd.DataFrame({"part": [part], "block": [block], "before": [before], "n_ids": [held],
                                 "doc_ids": [doc_ids], "ends": [ends], "words": [pack(ids).astype("<u8").tobytes()]})

        for batch in batches:
            for doc_id, unnamed, text in zip(batch["id"], batch["unnamed"], batch["text"]):
                chunk = encode(text or "") + end
                held += len(chunk) // 4
                chunks.append(chunk)
                doc_ids.append(None if unnamed else doc_id)
                ends.append(held)
                if held >= BLOCK_IDS:
                    yield closed()
                    block, before = block + 1, before + held
                    doc_ids, ends, chunks, held = [], [], [], 0
        if doc_ids:
            yield closed()

    # The row number lets many rows without an id, or with the same, go to several tasks.
    order = [F.col("unnamed").desc(), "id", "row"]
    doc_id = F.col(id_col).cast("bigint")
    # A filled id and a flag: pandas would turn a column with NULLs into floats.
    ordered = (docs.select(F.coalesce(doc_id, F.lit(0)).alias("id"), doc_id.isNull().alias("unnamed"), F.col(text_col).alias("text"))
                   .withColumn("row", F.monotonically_increasing_id())
                   .repartitionByRange(*order).sortWithinPartitions(*order).drop("row"))
    return written(ordered.mapInPandas(blocks, BLOCK_SCHEMA), name)


def document_offsets(blocks: DataFrame) -> DataFrame:
    """Per document of written blocks: where its ids start, how many, and their checksum."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, ends = (batch[name].slice(i, 1).flatten() for name in ("doc_ids", "ends"))
                ends = ends.to_numpy()
                starts = np.concatenate(([0], ends[:-1]))
                ids = memoryview(unpack(np.frombuffer(batch["words"][i].as_buffer(), dtype="<u8")).astype("<u4"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), batch["part"][i].as_py(), dtype=np.int32)), doc_ids,
                     pa.array(starts + batch["before"][i].as_py()), pa.array(ends - starts),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part: as many as the session's shuffle partitions at most.
    parts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    docs = blocks.select("part", "before", "doc_ids", "ends", "words").mapInArrow(
        decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of every document as token files and describe each document from them."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return document_offsets(write_token_files(read_documents(spark, root), os.path.join(folder, "byte_bpe_50k.json")))
