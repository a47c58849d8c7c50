"""Exact duplicates: full texts compared byte by byte in compressed radix tries.

1. Texts can only be equal when their length and content hash are, so a first
   pass counts those two numbers.  A text alone with its pair has no copy and
   never leaves its task.
2. The remaining texts are inserted into one trie per task.  A terminal node
   stores the copies it met and the smallest owner among them, so a group of
   copies leaves each task as one text, however large it is.  A trie that
   outgrows its budget spills its largest subtree: those terminals are written
   as they are, and later copies of them start new ones.
3. The terminals, partitioned by length and content hash, meet in one small
   trie for each such pair, which settles the owner of every text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import read_documents, written
from rentflow.operators.common import checked_broadcast

# Text bytes a task's trie may hold before it spills a subtree.
TRIE_BYTES = 64 << 20
ROWS_AT_ONCE = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# ``leaf`` names a terminal by the first row that reached it.
VISITS = pa.schema([("row", pa.int64()), ("leaf", pa.int64()), ("id", pa.int64()), ("copies", pa.int64()),
                    ("owner_row", pa.int64()), ("text", pa.binary())])
OWNERS = pa.schema([("leaf", pa.int64()), ("owner", pa.int64()), ("owner_row", pa.int64()), ("group_size", pa.int64()),
                    ("digest", pa.string())])


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def shared_prefix(a: bytes, b: bytes, start: int) -> int:
    """How many first bytes of ``a`` equal those of ``b`` from ``start``."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if b.startswith(a[low:middle], start + low):
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A trie node: the bytes that lead to it, its children by first byte, and what ends here."""

    __slots__ = ("label", "children", "entry")

    def __init__(self, label: bytes, entry=None):
        self.label, self.children, self.entry = label, {}, entry


class Trie:
    """A compressed radix trie from byte strings to entries, which knows the size of each subtree of its root."""

    def __init__(self):
        self.root = Node(b"")
        self.held: dict[int, int] = {}
        self.size = 0

    def terminal(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held[text[0]] = self.held.get(text[0], 0) + len(text) - at
                self.size += len(text) - at
                return child
            if not text.startswith(child.label, at):
                same = shared_prefix(child.label, text, at)
                fork = Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                node.children[text[at]] = child = fork
            node, at = child, at + len(child.label)
        return node

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, object]]:
        """Remove the subtree of a first byte (all without one) and yield its texts with their entries."""
        if first is None:
            top, self.root, self.held, self.size = self.root, Node(b""), {}, 0
        else:
            top = self.root.children.pop(first)
            self.size -= self.held.pop(first)
        stack = [(top, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.entry is not None:
                yield text, node.entry
            stack.extend((child, text) for child in node.children.values())


def _insert_texts(batches: Iterator[pa.RecordBatch], largest: bool, budget: int) -> Iterator[pa.RecordBatch]:
    """One row for every text, and one with the text itself for every terminal."""
    trie, row = Trie(), TaskContext.get().partitionId() << 33

    def terminals(first: int | None = None) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, (leaf, best, copies) in trie.take(first):
            rows.append({"leaf": leaf, "id": best[1], "owner_row": best[2], "copies": copies, "text": text})
            size += len(text)
            if size > budget // 8:
                yield pa.RecordBatch.from_pylist(rows, VISITS)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, VISITS)

    for batch in batches:
        visits = []
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
            node = trie.terminal((text or b"").lower())
            mine = _rank(doc_id, row, largest)
            if node.entry is None:
                node.entry = [row, mine, 1]
            else:
                node.entry[1] = min(node.entry[1], mine)
                node.entry[2] += 1
            visits.append((row, node.entry[0], doc_id))
            row += 1
            if trie.size > budget:
                yield from terminals(max(trie.held, key=trie.held.get))
        yield pa.RecordBatch.from_pylist([{"row": r, "leaf": leaf, "id": i} for r, leaf, i in visits], VISITS)
    yield from terminals()


def _rank(doc_id: int | None, row: int, largest: bool) -> tuple:
    """Sorts owners: the wanted end of the ids first, rows without an id last; ties by row."""
    order = (1, 0) if doc_id is None else (0, -doc_id if largest else doc_id)
    return order, doc_id, row


def _settle_owners(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """The owner of every terminal; terminals arrive sorted by length and content hash."""
    def rows():
        for batch in batches:
            yield from batch.to_pylist()

    out = []
    for _, bucket in groupby(rows(), key=lambda r: (r["n_bytes"], r["hash"])):
        trie = Trie()
        for r in bucket:
            node = trie.terminal(r["text"])
            mine = _rank(r["id"], r["owner_row"], largest)
            if node.entry is None:
                node.entry = [mine, 0, []]
            node.entry[0] = min(node.entry[0], mine)
            node.entry[1] += r["copies"]
            node.entry[2].append(r["leaf"])
        for text, ((_, owner, owner_row), size, leaves) in trie.take():
            digest = hashlib.sha256(text).hexdigest()
            out.extend({"leaf": leaf, "owner": owner, "owner_row": owner_row, "group_size": size, "digest": digest}
                       for leaf in leaves)
        if len(out) >= ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(out, OWNERS)
            out = []
    yield pa.RecordBatch.from_pylist(out, OWNERS)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", largest: bool = True,
                     trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per document with the owner of its text.

    Texts are equal when they are identical after lower-casing A-Z; a NULL
    text is empty.  The row with the largest id owns the text (the smallest
    with ``largest=False``).  Returns ``id_col``, ``keep_id`` (the owner's id),
    ``group_size``, ``kept`` (whether this row is the owner) and
    ``text_sha256`` of the lower-cased text.

    Exactly one row of a group is kept, also when ids repeat.  A row without
    an id owns a text only if none of its copies has one; ``keep_id`` is NULL then.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    pair = ["n_bytes", "hash"]
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"),
                         F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("hash"))
    prints = written(docs.select(F.col(id_col).cast("bigint").alias("id"), F.octet_length(text).alias("n_bytes"),
                                 F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256")), "text-prints")
    repeated = written(prints.groupBy(*pair).count().where("count > 1").select(*pair), "repeated-prints")
    # Copies are compared where they are read; only one text per task and group moves on.
    visits = written(source.join(checked_broadcast(repeated), pair, "left_semi").select("id", "text").mapInArrow(
        lambda batches: _insert_texts(batches, largest, trie_bytes),
        "row bigint, leaf bigint, id bigint, copies bigint, owner_row bigint, text binary"), "trie-visits")
    terminals = (visits.where("copies IS NOT NULL")
                       .select("leaf", "id", "owner_row", "copies", "text", F.octet_length("text").alias("n_bytes"),
                               F.xxhash64("text").alias("hash"))
                       .repartition(*pair).sortWithinPartitions(*pair))
    owners = written(terminals.mapInArrow(
        lambda batches: _settle_owners(batches, largest),
        "leaf bigint, owner bigint, owner_row bigint, group_size bigint, digest string"), "text-owners")
    copies = visits.where("copies IS NULL").select("row", "leaf", "id").join(checked_broadcast(owners), "leaf").select(
        F.col("id").alias(id_col), F.col("owner").alias("keep_id"), "group_size",
        (F.col("row") == F.col("owner_row")).alias("kept"), F.col("digest").alias("text_sha256"))
    single = prints.join(checked_broadcast(repeated), pair, "left_anti").select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    return single.unionByName(copies)


def document_owners(spark: SparkSession, root: str) -> DataFrame:
    """The owner of every document's text: the copy with the largest id."""
    return exact_duplicates(read_documents(spark, root))
