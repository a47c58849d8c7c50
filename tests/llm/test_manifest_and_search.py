"""Exact duplicates, the Merkle manifest and ranked search against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentflow.llm import exact_duplicates, merkle, ranked_search

WORDS = [a + b for a in ("ka", "Lo", "mi", "né", "ru", "ta") for b in ("den", "fil", "gor", "sam", "tul")]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, rank int, leaf string"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Invented rows: copies that differ in case, a hot text, long, empty and NULL texts, columns that clash."""
    texts = [prose(i, 5 + i % 60) for i in range(700)] + [prose(3, 8).upper(), prose(0, 30_000), "", None, " ", "É", "é"]
    texts += ["the same line"] * 300 + [prose(0, 30_000), prose(0, 30_000) + " end"]
    langs = ["en", "en", "fr", None, "", "zü"]
    return [{"doc_id": 5 * i, "source": "s" if i % 7 else None, "lang": langs[i % 5] if i else langs[5], "n_chars": len(t or ""),
             "text": t, "rank": 1, "leaf": "x"} for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


@pytest.mark.parametrize("trie_bytes", [1 << 20, 200])
def test_every_copy_names_one_owner(docs, empty, rows, trie_bytes):
    groups: dict[bytes, list[int]] = {}
    for r in rows:
        groups.setdefault(ascii_lower(r["text"]), []).append(r["doc_id"])
    for largest, owner in ((True, max), (False, min)):
        found = exact_duplicates.exact_duplicates(docs, largest=largest, trie_bytes=trie_bytes).collect()
        assert sorted(map(tuple, found)) == sorted(
            (i, owner(ids), len(ids), i == owner(ids), hashlib.sha256(text).hexdigest())
            for text, ids in groups.items() for i in ids)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_one_row_of_a_group_stays_whatever_the_ids(spark):
    rows = [(None, "a b"), (None, "A B"), (4, "c"), (4, "c"), (4, "d"), (None, "c"), (None, "e"), (2 ** 53 + 1, "f"), (None, "F")]
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    kept = {r.text_sha256: r.doc_id for r in found if r.kept}
    assert len(found) == len(rows) and sum(r.kept for r in found) == 5
    assert kept == {hashlib.sha256(t.encode()).hexdigest(): i for t, i in
                    (("a b", None), ("c", 4), ("d", 4), ("e", None), ("f", 2 ** 53 + 1))}


def test_trie_keeps_texts_apart_and_returns_them():
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b" * 5000, b"b" * 4999 + b"c", b"\x00", bytes(range(256))]
    trie = exact_duplicates.Trie()
    for text in texts * 2:
        node = trie.terminal(text)
        node.entry = (node.entry or 0) + 1
    assert dict(trie.take(ord("b"))) == {t: 2 for t in texts if t.startswith(b"b")}
    assert dict(trie.take()) == {t: 2 for t in texts if not t.startswith(b"b")} and trie.size == 0


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def manifest(rows: list[dict], changed: dict[int, str | None]) -> list[tuple]:
    """Every level of every tree in memory, and each row's proof folded step by step."""
    def leaf(row: dict, text: str | None) -> str:
        values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    langs = sorted({r["lang"] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in langs}
    trees = {lang: tree([leaf(r, r["text"]) for r in members[lang]]) for lang in langs}
    top, out = tree([trees[lang][-1][0] for lang in langs]), []
    for place, lang in enumerate(langs):
        for i, row in enumerate(members[lang]):
            node, siblings = leaf(row, changed.get(row["doc_id"], row["text"])), ""
            for levels, at in ((trees[lang], i), (top, place)):
                for level in levels[:-1]:
                    run, k = level[at - at % 8:][:8], at % 8
                    siblings += "".join(run[:k] + run[k + 1:])
                    node, at = digest("".join([*run[:k], node, *run[k + 1:]])), at // 8
            out.append((row["doc_id"], trees[lang][0][i], trees[lang][-1][0], top[-1][0], digest(siblings), node, node == top[-1][0]))
    return sorted(out)


def test_proofs_equal_those_of_whole_trees(spark, docs, empty, rows):
    changed = {r["doc_id"]: ascii_lower(r["text"]).decode() for r in rows
               if r["text"] and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0}
    claimed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, exact_duplicates.ascii_lower(F.col("text"))).otherwise(F.col("text"))
    found = sorted(map(tuple, merkle.check_documents(docs, claimed).collect()))
    assert found == manifest(rows, changed)
    assert 0 < sum(row[-1] for row in found) < len(rows)
    one = docs.where("doc_id = 0")
    assert [tuple(r) for r in merkle.check_documents(one, F.col("text")).collect()] == manifest(rows[:1], {})
    assert merkle.check_documents(empty, F.col("text")).count() == 0


def test_a_tree_of_more_than_one_block_and_rows_without_ids(spark):
    rows = [{"doc_id": i, "source": None, "lang": "en", "n_chars": 1, "text": str(i)} for i in range(merkle.BLOCK * 8 + 9)]
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], "doc_id long, source string, lang string, n_chars int, text string")
    assert sorted(map(tuple, merkle.check_documents(docs, F.col("text")).collect())) == manifest(rows, {})
    odd = docs.limit(20).withColumn("doc_id", F.when(F.col("doc_id") > 9, 7))
    checked = merkle.check_documents(odd.union(odd), F.col("text")).collect()
    assert len(checked) == 40 and all(r.verified for r in checked)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranking(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Every query's score against every document."""
    held = [(i, Counter(w.encode().lower() for w in TERM.findall(t or ""))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, holding = sum(sum(c.values()) for _, c in held), Counter(w for _, c in held for w in c)
    out = []
    for query_id, text in queries:
        scored = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in {w.encode().lower() for w in TERM.findall(text or "")} if c[w])
            if score:
                scored.append((-score, i))
        out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], start=1)]
    return sorted(out)


@pytest.mark.parametrize("block_documents", [ranked_search.BLOCK_DOCUMENTS, 37])
def test_search_finds_what_scoring_everything_finds(spark, docs, empty, rows, block_documents):
    queries = [(i, prose(i, 1 + i)) for i in range(1, 40)] + [
        (50, "the same LINE"), (51, None), (52, "?!"), (53, "absent"), (54, "é"), (55, "kaden kaden KADEN-lofil"), (56, prose(0, 3000))]
    table = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.search(docs, table, block_documents=block_documents)
    assert sorted(map(tuple, found.collect())) == ranking([(r["doc_id"], r["text"]) for r in rows], queries, 10)
    assert ranked_search.search(empty, table).count() == 0
    assert ranked_search.search(docs, table.limit(0)).count() == 0


def test_joint_maxima_leave_most_documents_unscored():
    """Two common terms that never meet: neither can bring in a document beside a rare one."""
    queries = ranked_search.QuerySet.of([(1, b"common usual rare rarest")])
    n = 3000
    queries.weigh(n, {0: n // 2, 1: n // 2, 2: 40, 3: 40})
    owners = [*range(0, n, 2), *range(1, n, 2), *range(40), *range(40)]
    terms = [0] * (n // 2) + [1] * (n // 2) + [2] * 40 + [3] * 40
    lists = ranked_search.index_block(np.full(n, 9), np.array(owners), np.array(terms), np.ones(len(terms), int), queries, n, 9 * n)
    assert lists["pair_maxima"][0] < lists["maxima"][0] + lists["maxima"][1]
    places, _ = ranked_search.best_in_block(lists, queries.pair_numbers[0], queries, 10)
    assert set(places) <= set(range(40))
