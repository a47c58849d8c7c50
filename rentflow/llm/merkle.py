"""A Merkle manifest of a dataset that stores every third level of its trees.

Rows are leaves.  Each group of rows (one tree per language, say) has its own
tree, in which every eight consecutive nodes become their parent; the trees'
tops are in turn the leaves of one last tree, whose top is the root.

Only every ``STORED_EVERY``-th level is written, as aligned blocks: one row
holds the up to 512 nodes under one node of the next stored level.  A proof
needs the siblings of all levels, so each block regenerates its missing
levels from the stored digests, hands every node its siblings, and discards
them.  Blocks are independent, so a lost executor costs only its own.

Digests are lowercase hex SHA-256, and a parent hashes its children's digests
as text, joined from left to right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.common import read_documents, written
from rentflow.llm.exact_duplicates import ascii_lower
from rentflow.operators.common import checked_broadcast

ARITY = 8
STORED_EVERY = 3
BLOCK = ARITY ** STORED_EVERY

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A path lists, from a node up to the root, the digests before and after it in its run.
PATH = "array<struct<before:string,after:string>>"
STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
PARENTS = f"tree string, block bigint, path {PATH}, subroot string, root string"
PROOFS = "id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes; NULL is ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def regenerate(nodes: list[str], count: int) -> list[list[str]]:
    """A block's levels from the stored one up to the node above it.

    ``count`` is the number of nodes in the whole stored level: a tree that fits
    in one block ends at its only node, any other block rises all levels.
    """
    levels = [nodes]
    while len(levels) <= STORED_EVERY and (count > BLOCK or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def siblings(level: list[str], at: int) -> tuple[str, str]:
    """The digests before and after a node among the run that shares its parent."""
    first = at - at % ARITY
    return "".join(level[first:at]), "".join(level[at + 1:first + ARITY])


def block_paths(levels: list[list[str]], above: list[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    """The path of every stored node of a block, given the path of the node above the block."""
    paths = [above]
    for level in reversed(levels[1:-1]):
        paths = [[siblings(level, i), *paths[i // ARITY]] for i in range(len(level))]
    if len(levels) == 1:
        yield above
        return
    for i in range(len(levels[0])):
        yield [siblings(levels[0], i), *paths[i // ARITY]]


@dataclass
class Manifest:
    """The stored levels of all trees, lowest first, and the top of every tree.

    A level has one row per block: ``tree``, ``block``, ``count`` (nodes of
    that tree's whole level) and the arrays ``id``, ``digest`` and ``claim``.
    ``tops`` has ``tree``, ``level`` (the stored level under the top) and ``digest``.
    """

    levels: list[DataFrame]
    tops: DataFrame


def in_order(leaves: DataFrame) -> DataFrame:
    """Number the leaves of every tree from 0, by id and then digest, as ``position``; add their ``count``.

    One sort over the cluster; only the number of rows per task and tree is combined.
    """
    numbered = leaves.withColumn("_row", F.monotonically_increasing_id())  # splits rows equal in all else
    order = ["tree", F.col("id").asc_nulls_first(), "digest", "_row"]
    rows = written(numbered.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
                           .withColumn("_at", F.monotonically_increasing_id())
                           .withColumn("_task", F.spark_partition_id()), "merkle-leaves")
    runs = rows.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(tree).alias("count"))
    return rows.join(checked_broadcast(written(runs, "merkle-runs")), ["tree", "_task"]).select(
        "tree", "id", "digest", "claim", (F.col("_at") + F.col("_shift")).alias("position"), "count")


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["count"].to_pylist()
        tops = [regenerate(nodes, n)[-1][0] for nodes, n in zip(batch["digest"].to_pylist(), counts)]
        yield pa.RecordBatch.from_arrays(
            [batch["tree"], batch["block"], pa.array([-(-n // BLOCK) for n in counts], pa.int64()), pa.array(tops, pa.string())],
            ["tree", "position", "count", "digest"])


def build(leaves: DataFrame) -> Manifest:
    """Store the trees over ``leaves``: ``tree`` (not NULL), ``id``, ``digest`` and ``claim``.

    ``claim`` is a digest to be checked later against the leaf's place in the tree.
    """
    nodes, levels, tops = in_order(leaves), [], None
    while True:
        node = F.struct("position", "id", "digest", "claim")
        blocks = (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"), "count")
                       .agg(F.array_sort(F.collect_list(node)).alias("nodes"))
                       .select("tree", "block", "count", "nodes.id", "nodes.digest", "nodes.claim"))
        levels.append(written(blocks, "merkle-level"))
        above = written(levels[-1].select("tree", "block", "count", "digest").mapInArrow(
            _climb, "tree string, position bigint, count bigint, digest string"), "merkle-nodes")
        done = above.where("count = 1").select("tree", F.lit(len(levels) - 1).alias("level"), "digest")
        tops = done if tops is None else tops.unionByName(done)
        unfinished = above.where("count > 1")
        if unfinished.isEmpty():
            return Manifest(levels, tops)
        nodes = unfinished.select("*", F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("claim"))


def _batches(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[list[tuple[str, str]]]]]:
    for batch in blocks:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            above = [(step["before"], step["after"]) for step in row["path"]]
            yield row, block_paths(regenerate(row["digest"], row["count"]), above)


def _steps(paths: Iterator[list[tuple[str, str]]]) -> pa.Array:
    return pa.array([[{"before": before, "after": after} for before, after in path] for path in paths], STEPS)


def _node_paths(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every stored node, for the blocks under it."""
    for row, paths in _batches(blocks):
        steps = _steps(paths)
        first = row["block"] * BLOCK
        yield pa.RecordBatch.from_pydict({
            "tree": [row["tree"]] * len(steps), "block": list(range(first, first + len(steps))), "path": steps,
            "subroot": [row["subroot"]] * len(steps), "root": [row["root"]] * len(steps)})


def _leaf_proofs(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per leaf: the hash of its proof, and the root that its claim leads to."""
    for row, paths in _batches(blocks):
        proofs, folded = [], []
        for claim, path in zip(row["claim"], paths):
            proofs.append(digest("".join([before + after for before, after in path])))
            for before, after in path:
                claim = digest(before + claim + after)
            folded.append(claim)
        yield pa.RecordBatch.from_pydict({
            "id": pa.array(row["id"], pa.int64()), "leaf": row["digest"], "subroot": [row["subroot"]] * len(folded),
            "root": [row["root"]] * len(folded), "proof_sha256": proofs, "folded_root": folded})


def descend(manifest: Manifest, tops: DataFrame, at_leaves: Callable, schema: str) -> DataFrame:
    """Carry paths from the trees' tops down to the leaves, one stored level at a time.

    ``tops`` has the path of every tree's top with its ``level``.
    """
    parents = None
    for number in reversed(range(len(manifest.levels))):
        ending = tops.where(F.col("level") == number).drop("level")
        parents = ending if parents is None else ending.unionByName(parents)
        blocks = manifest.levels[number].join(checked_broadcast(parents), ["tree", "block"])
        if number == 0:
            return blocks.mapInArrow(at_leaves, schema)
        parents = written(blocks.mapInArrow(_node_paths, PARENTS), "merkle-paths")


def _tree_paths(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every tree's top, from the last tree, whose leaves carry the trees' names."""
    for row, paths in _batches(blocks):
        steps = _steps(paths)
        yield pa.RecordBatch.from_pydict({
            "tree": row["id"], "block": [0] * len(steps), "path": steps, "subroot": row["digest"],
            "root": [row["root"]] * len(steps)})


def prove(manifest: Manifest) -> DataFrame:
    """One row per leaf: ``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` and ``folded_root``.

    ``proof_sha256`` hashes the leaf's siblings from its own level up to the
    root; ``folded_root`` is the root computed from the leaf's claim and these siblings.
    """
    none = F.lit(None).cast("string")
    forest = build(manifest.tops.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", none.alias("claim")))
    root = forest.tops.select("tree", F.lit(0).cast("bigint").alias("block"), F.array().cast(PATH).alias("path"),
                              none.alias("subroot"), F.col("digest").alias("root"), "level")
    tops = descend(forest, root, _tree_paths, PARENTS).join(manifest.tops.select("tree", "level"), "tree")
    return descend(manifest, written(tops, "merkle-tops"), _leaf_proofs, PROOFS)


def check_documents(docs: DataFrame, claimed_text: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check every row, with ``claimed_text`` as its text, against it.

    One tree per ``lang`` (NULL is one too), ordered by name; rows in order of
    ``doc_id``, those without one first, and rows that share one by digest.
    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``,
    ``folded_root`` and ``verified``, which is false where the claimed text
    differs from the stored one.  Columns other than the five of a leaf don't count.
    """
    fields = [F.col(name) for name in LEAF_FIELDS]
    # A mark before each name lets NULL be a key of its own, and the first one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = written(docs.select(tree.alias("tree"), F.col("doc_id").cast("bigint").alias("id"), leaf_digest(fields).alias("digest"),
                                 leaf_digest([*fields[:-1], claimed_text]).alias("claim")), "merkle-digests")
    return prove(build(leaves)).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Check all documents after a trial change: a third of them, by checksum of the id, have A-Z lower-cased."""
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    claimed = F.when(chosen, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    return check_documents(read_documents(spark, root), claimed)
