"""I-Match fingerprints: hashes of a text's informative terms.

Terms too common or too rare say little about a text, so only those within a
band of inverse document frequency are kept.  A text's distinct terms of that
lexicon are sorted and hashed, once for the whole lexicon and once for each of
several random subsets of it.  An edit changes only the hashes of the subsets
that hold a changed term; subsets range from the whole lexicon to a few
thousandths of it, so that short and long texts alike keep some after an edit.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.common import constant_array, let, read_documents, splits_at_or_below

# The lexicon: terms found in at least one document in a thousand and at most one in ten.
# At most (mean distinct terms per document) x 1000 terms pass, however large the corpus.
MIN_DOC_SHARE, MAX_DOC_SHARE = 0.001, 0.1
EMPTY = 0
# Random subsets of the lexicon: REPEATS of each share 1/2, 1/4, ... 1/2**HALVINGS.
HALVINGS, REPEATS = 10, 4
HASH_BITS = (1 << 28) - 1
BETWEEN_TERMS = r"[^\p{L}\p{N}]+"
# Documents per sorted range when each is paired with its neighbour.
DOCS_PER_RANGE, MAX_RANGES = 2_000, 4_096


def terms(text: Column | str) -> Column:
    """Hashes of a text's distinct lower-case terms; none for a NULL text."""
    text = F.col(text) if isinstance(text, str) else text
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_TERMS)
    return F.array_distinct(F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w)))


class Lexicon(NamedTuple):
    """A hash table of terms as one constant array; a term lies at most ``reach`` slots past its own."""

    slots: Column
    size: int
    reach: int

    @classmethod
    def of(cls, found: Iterable[int]) -> "Lexicon":
        found = set(found) - {EMPTY}
        size, reach = 1 << (4 * len(found) + 1).bit_length(), 1
        slots = [EMPTY] * size
        for term in sorted(found):
            at = term % size
            while slots[at] != EMPTY:
                at = (at + 1) % size
            slots[at] = term
            reach = max(reach, (at - term) % size + 1)
        return cls(constant_array(slots + slots[:reach], "bigint"), size, reach)

    def holds(self, slots: Column, term: Column) -> Column:
        """Whether the term is in the table: its slots are compared up to the first empty one.

        ``slots`` is the table bound by ``let``, so a plan holds the constant once.
        """
        own = F.pmod(term, F.lit(self.size)).cast("int")

        def look(at: Column, further: int) -> Column:
            slot = F.get(slots, at + further)
            if further + 1 == self.reach:
                return slot == term
            return (slot == term) | ((slot != EMPTY) & look(at, further + 1))

        return let(own, lambda at: look(at, 0))


def lexicon(docs: DataFrame, text_col: str = "text", min_share: float = MIN_DOC_SHARE,
            max_share: float = MAX_DOC_SHARE) -> Lexicon:
    """The terms found in at least ``min_share`` and at most ``max_share`` of the documents."""
    total = docs.count()
    counts = docs.select(F.explode(terms(text_col)).alias("term")).groupBy("term").count()
    kept = counts.where(F.col("count").between(min_share * total, max_share * total)).select("term")
    return Lexicon.of(row.term for row in kept.collect())  # bounded, see MIN_DOC_SHARE


def _hash(sorted_terms: Column) -> Column:
    return F.when(F.size(sorted_terms) > 0, F.xxhash64(sorted_terms).bitwiseAND(HASH_BITS).cast("int"))


def fingerprint(text: Column | str, known_terms: Lexicon) -> Column:
    """Hashes of the text's lexicon terms: one per subset, NULL where it has no term.

    A text without any lexicon term is described by all its terms instead.
    """
    def known(found: Column) -> Column:
        return let(known_terms.slots, lambda slots: F.filter(found, lambda t: known_terms.holds(slots, t)))

    def subsets(chosen: Column) -> Column:
        """The whole lexicon's hash, then those of each series of ever smaller subsets."""
        return F.concat(F.array(_hash(chosen)), F.flatten(F.transform(
            F.array(*[F.lit(1 << (15 * repeat)).cast("bigint") for repeat in range(REPEATS)]),
            lambda bit: F.aggregate(halvings, F.struct(chosen.alias("kept"), no_hashes.alias("hashes")),
                                    lambda so_far, scale: halved(so_far, bit * scale), lambda end: end["hashes"]))))

    def halved(so_far: Column, bit: Column) -> Column:
        """Keep the terms with this hash bit unset, and hash them."""
        kept = F.filter(so_far["kept"], lambda t: t.bitwiseAND(bit) == 0)
        return let(kept, lambda k: F.struct(k.alias("kept"), F.array_append(so_far["hashes"], _hash(k)).alias("hashes")))

    halvings = F.array(*[F.lit(1 << h).cast("bigint") for h in range(HALVINGS)])
    no_hashes = F.array().cast("array<int>")
    return let(terms(text), lambda found: let(known(found), lambda k: let(
        F.array_sort(F.when(F.size(k) > 0, k).otherwise(found)), subsets)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets in which either text has terms; 1 if neither has any."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), x.eqNullSafe(y))),
                     lambda e: e.isNotNull())
    return let(equal, lambda e: F.when(F.size(e) == 0, 1.0).otherwise(F.size(F.filter(e, lambda x: x)) / F.size(e)))


def as_text(hashes: Column | str) -> Column:
    """A fingerprint as a string: seven hex digits per subset, dashes where it has no term."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lower(F.lpad(F.hex(h), 7, "0")), F.lit("-" * 7))), "")


def ranged(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents dealt into ranges of ids, ready to be read in descending order of ``id_col``.

    Adds ``range`` and ``guest``.  The first row of each range also appears, as
    a guest, at the end of the range before it (the very first row at the end
    of the last range), so every row's successor is in its own range and no
    task needs more than one range.  Rows without an id come last.
    """
    count = docs.count()
    parts = min(MAX_RANGES, count // DOCS_PER_RANGE + 1)
    cuts = docs.agg(F.percentile_approx(id_col, [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    cuts = sorted(set(cuts)) if parts > 1 else []
    ranges = constant_array(cuts, "bigint")
    dealt = docs.withColumn("range", F.coalesce(splits_at_or_below(F.col(id_col), ranges, len(cuts)), F.lit(0)))
    tops = dict(dealt.groupBy("range").agg(F.max(id_col)).collect())  # one row per range
    held = sorted(tops)
    before = {r: held[(i + 1) % len(held)] for i, r in enumerate(held)}
    top = constant_array((tops.get(r) or 0 for r in range(len(cuts) + 1)), "bigint")
    host = constant_array((before.get(r, 0) for r in range(len(cuts) + 1)), "int")
    own = F.struct(F.col("range"), F.lit(0).alias("guest"))
    guest = F.struct(F.get(host, F.col("range")).alias("range"), F.lit(1).alias("guest"))
    is_top = F.col(id_col) == F.get(top, F.col("range"))
    if 0 in tops and tops[0] is None:  # the lowest range holds nothing but rows without an id
        is_top = F.when(F.col("range") == 0, F.lit(True)).otherwise(is_top)
    return (dealt.withColumn("place", F.explode(F.when(is_top, F.array(own, guest)).otherwise(F.array(own))))
                 .drop("range").select("*", "place.range", "place.guest").drop("place"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of the same text with its second half exchanged.

    ``docs`` has ``doc_id`` and ``text``.  The last half of a text's code points
    (rounded down) gives way to as many from the start of the next document in
    descending id order; the last document takes them from the first.  A NULL
    text is empty; among rows that share an id the order follows a hash of the
    text.  Also returns how like the fingerprint is to the edited text's and to
    the next document's.
    """
    known_terms = lexicon(docs)
    text = F.coalesce("text", F.lit(""))
    order = Window.partitionBy("range").orderBy("guest", F.col("doc_id").desc_nulls_last(), "tie")
    rows = (ranged(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie")))
            .withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit("")))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
    edited = F.expr("concat(substring(text, 1, int(n_chars - n_chars div 2)), substring(next_text, 1, int(n_chars div 2)))")
    hashed = (rows.select("doc_id", "range", "guest", "tie", "n_chars", "text", edited.alias("edited"))
                  .select("doc_id", "range", "guest", "tie", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                          fingerprint("text", known_terms).alias("own"), fingerprint("edited", known_terms).alias("changed"))
                  .withColumn("next", F.lead("own").over(order)).where("guest = 0"))
    return hashed.select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return edited_fingerprints(read_documents(spark, root).select("doc_id", "text"))
