"""Ranked lexical search: the best documents for each query, with pair-bound MaxScore.

The index is a table of blocks of documents.  Each block holds, for every term
of the queries, the documents with it and what it adds to their scores (its
impacts), and for pairs of terms what they add together to each document that
holds both, with the largest sum the pair reaches in any document of the block.  That joint maximum
is seldom the sum of the two terms' own maxima.

A query starts from the ``k``-th best sum among the documents of its strongest
pair, which no result can be below.  Pairs whose joint maxima together stay
under that score can't bring in a document by themselves: only documents from
the other lists are scored, and each is dropped as soon as its score so far and
the joint maxima still to come can't reach the ``k``-th best.  No document that
belongs to the result is skipped.  The blocks' best are merged at the end.

A document's score adds up, over the query's distinct terms, whole numbers::

    weight * ((10^9 * tf) div (1000 * tf + 8 * m)),   m = 10 + (90 * n * N) div L
    weight = floor(1000 * ln((2N + 2) / (2 df + 1)))

with ``tf`` occurrences among the document's ``n`` terms, ``df`` documents with
the term, ``N`` documents with any term, and ``L`` terms in all of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.common import read_documents, written
from rentflow.sources.tables import read_table

RESULTS = 10
# Documents in an index block, and text bytes of the queries answered in one pass over the index.
BLOCK_DOCUMENTS = 1 << 13
PASS_BYTES = 8 << 20

# ASCII letters in lower case; every other ASCII character but digits parts terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

COUNTS = "id bigint, length bigint, terms array<int>, times array<int>"
# An index row; a document's place in its block takes 32 bits.
LISTS = {name: pa.int32() if name == "members" else pa.int64() for name in (
    "ids", "members", "impacts", "starts", "maxima", "pair_impacts", "pair_starts", "pair_maxima")}
INDEX = ", ".join(f"{name} array<{'int' if kind == pa.int32() else 'bigint'}>" for name, kind in LISTS.items())
HITS = "query int, doc_id bigint, score bigint"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class QuerySet:
    """Queries answered in one pass: their ids and terms, the terms' numbers, and the pairs to index."""

    ids: list
    terms: list[list[int]]
    numbers: dict[bytes, int]
    weights: np.ndarray | None = None
    pairs: list[tuple[int, int]] | None = None
    pair_numbers: list[list[int]] | None = None

    @classmethod
    def of(cls, rows: list[tuple[object, bytes | None]]) -> QuerySet:
        numbers: dict[bytes, int] = {}
        terms = [[numbers.setdefault(t, len(numbers)) for t in dict.fromkeys(terms_of(text))] for _, text in rows]
        return cls([query_id for query_id, _ in rows], terms, numbers)

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Set the weights, and pair up each query's terms from the most common to the rarest."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1)))
                                 for t in range(len(self.numbers))], dtype=np.int64)
        known: dict[tuple[int, int], int] = {}
        self.pair_numbers = []
        for query in self.terms:
            ranked = sorted(query, key=lambda t: (self.weights[t], t))
            # An odd term out is paired with itself.
            pairs = [(ranked[i], ranked[min(i + 1, len(ranked) - 1)]) for i in range(0, len(ranked), 2)]
            self.pair_numbers.append([known.setdefault(pair, len(known)) for pair in pairs])
        self.pairs = list(known)


def term_counts(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document with any term: its id, its number of terms, and how often it holds each numbered one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                words = terms_of(text)
                if words:
                    found = Counter(map(numbers.get, words))
                    found.pop(None, None)
                    rows.append((doc_id, len(words), list(found), list(found.values())))
            ids, lengths, terms, times = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int32()))], ["id", "length", "terms", "times"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return written(texts.mapInArrow(count, COUNTS), "term-counts")


def _bounds(starts: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """The largest impact of every list (0 for an empty one)."""
    return np.array([impacts[a:b].max() if b > a else 0 for a, b in zip(starts[:-1], starts[1:])], dtype=np.int64)


def index_block(lengths: np.ndarray, owners: np.ndarray, terms: np.ndarray, times: np.ndarray,
                queries: QuerySet, documents: int, total: int) -> dict[str, np.ndarray]:
    """The lists of one block; ``owners`` is the document (by place) of each entry of ``terms`` and ``times``."""
    order = np.lexsort((owners, terms))
    owners, terms, times = owners[order], terms[order], times[order].astype(np.int64)
    norm = 10 + (90 * lengths * documents) // total
    impacts = queries.weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[owners]))
    starts = np.searchsorted(terms, np.arange(len(queries.numbers) + 1))
    maxima = _bounds(starts, impacts)
    sums, pair_maxima = [], []
    held = np.zeros(len(lengths), dtype=np.int64)
    for a, b in queries.pairs:
        docs_a, docs_b = owners[starts[a]:starts[a + 1]], owners[starts[b]:starts[b + 1]]
        if a == b or not len(docs_a) or not len(docs_b):
            sums.append(impacts[:0])
            pair_maxima.append(max(maxima[a], maxima[b]))
            continue
        held[docs_a] = impacts[starts[a]:starts[a + 1]] + 1  # one more, so that a weight of 0 counts as held
        first = held[docs_b]
        both = first > 0
        held[docs_a] = 0
        sums.append(first[both] - 1 + impacts[starts[b]:starts[b + 1]][both])
        pair_maxima.append(max(maxima[a], maxima[b], sums[-1].max(initial=0)))
    pair_starts = np.concatenate(([0], np.cumsum([len(s) for s in sums]))).astype(np.int64)
    return {"members": owners, "impacts": impacts, "starts": starts, "maxima": maxima,
            "pair_impacts": np.concatenate([impacts[:0], *sums]), "pair_starts": pair_starts, "pair_maxima": np.array(pair_maxima, dtype=np.int64)}


def build_index(counts: DataFrame, queries: QuerySet, documents: int, total: int,
                block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Write the index blocks of counted documents."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            terms, times = rows["terms"].combine_chunks(), rows["times"].combine_chunks()
            sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
            lists = index_block(rows["length"].to_numpy(), np.repeat(np.arange(len(sizes)), sizes),
                                terms.flatten().to_numpy(), times.flatten().to_numpy(), queries, documents, total)
            lists["ids"] = rows["id"].combine_chunks()
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(lists[name])], pa.array(lists[name]).cast(kind)) for name, kind in LISTS.items()],
                list(LISTS))

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, block_documents):
                piece = batch.slice(at, block_documents)
                if size + piece.num_rows > block_documents and held:
                    yield block(held)
                    held, size = [], 0
                held.append(piece)
                size += piece.num_rows
        if size:
            yield block(held)

    relevant = counts.where(F.size("terms") > 0)
    return written(relevant.mapInArrow(blocks, INDEX), "search-index")


def best_in_block(lists: dict[str, np.ndarray], pairs: list[int], queries: QuerySet, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and scores of all documents of a block that may be among a query's ``k`` best."""
    starts, maxima = lists["starts"], lists["pair_maxima"]
    pairs = sorted((p for p in pairs if maxima[p] > 0), key=lambda p: maxima[p])
    if not pairs:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    # rest[i]: the most that the i weakest pairs can add together.
    rest = np.concatenate(([0], np.cumsum(maxima[pairs])))

    def kth(scores: np.ndarray) -> int:
        return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 1

    joint = lists["pair_starts"]
    floor = max(kth(lists["pair_impacts"][joint[p]:joint[p + 1]]) for p in pairs[-3:])
    # The weakest pairs that can't reach the floor together are not needed to find documents.
    optional = int(np.searchsorted(rest[1:], floor, side="left"))
    entries = [(lists["members"][starts[t]:starts[t + 1]], lists["impacts"][starts[t]:starts[t + 1]])
               for p in pairs[optional:] for t in set(queries.pairs[p])]
    places, where = np.unique(np.concatenate([docs for docs, _ in entries]), return_inverse=True)
    scores = np.zeros(len(places), dtype=np.int64)
    np.add.at(scores, where, np.concatenate([impacts for _, impacts in entries]))
    for left in range(optional, -1, -1):
        floor = max(floor, kth(scores))
        able = scores + rest[left] >= floor
        places, scores = places[able], scores[able]
        if left:
            for t in set(queries.pairs[pairs[left - 1]]):
                docs, impacts = lists["members"][starts[t]:starts[t + 1]], lists["impacts"][starts[t]:starts[t + 1]]
                if len(docs):
                    at = np.minimum(np.searchsorted(docs, places), len(docs) - 1)
                    scores += np.where(docs[at] == places, impacts[at], 0)
    return places, scores


def search_index(index: DataFrame, queries: QuerySet, k: int = RESULTS) -> DataFrame:
    """``query`` (its place in the set), ``rank``, ``doc_id`` and ``score`` of each query's ``k`` best documents."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lists = {name: batch[name].slice(i, 1).flatten() for name in LISTS}
                ids = lists.pop("ids")
                lists = {name: values.to_numpy() for name, values in lists.items()}
                # Documents without an id come last among equal scores.
                unnamed = ids.is_null().to_numpy(zero_copy_only=False)
                order = ids.fill_null(0).to_numpy()
                for query, pairs in enumerate(queries.pair_numbers):
                    places, scores = best_in_block(lists, pairs, queries, k)
                    best = np.lexsort((order[places], unnamed[places], -scores))[:k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), query, dtype=np.int32)), ids.take(pa.array(places[best])),
                         pa.array(scores[best])], ["query", "doc_id", "score"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (index.mapInArrow(search, HITS).withColumn("rank", F.row_number().over(ranked))
                 .where(F.col("rank") <= k).select("query", "rank", "doc_id", "score"))


def _passes(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, bytes | None]]]:
    """The queries in groups of bounded size."""
    held, size = [], 0
    for row in queries.select(id_col, F.col(text_col).cast("binary")).toLocalIterator():
        text = None if row[1] is None else bytes(row[1])
        if held and size + len(text or b"") > PASS_BYTES:
            yield held
            held, size = [], 0
        held.append((row[0], text))
        size += len(text or b"") + 100
    yield held


def search(docs: DataFrame, queries: DataFrame, k: int = RESULTS, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """The ``k`` best documents of every query: ``query_id_col``, ``rank`` from 1, ``doc_id`` and ``score``.

    Documents with a score of 0 are never results, so a query without terms (NULL
    included) has none.  Equal scores rank by id, documents without an id last;
    repeated documents each have their rank, and repeated queries their results.
    """
    found = None
    for group in _passes(queries, query_id_col, query_text_col):
        wanted = QuerySet.of(group)
        counts = term_counts(docs, wanted.numbers, id_col, text_col)
        documents, total = counts.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        # One row per term of this group of queries.
        holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        wanted.weigh(documents, {r["term"]: r["count"] for r in holding})
        hits = written(search_index(build_index(counts, wanted, documents, total, block_documents), wanted, k), "search-results")
        names = docs.sparkSession.createDataFrame(list(enumerate(wanted.ids)), f"query int, {query_id_col} {queries.schema[query_id_col].dataType.simpleString()}")
        ranked = hits.join(F.broadcast(names), "query").select(query_id_col, "rank", F.col("doc_id"), "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def benchmark_results(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_documents(spark, root), read_table(spark, root, "benchmark"))
