"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before it kept and returns them
with its decisions applied; every stage but the last keeps the columns of the
``documents`` table.  ``run`` writes each stage's result to the shared work
folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm import byte_bpe, decontamination, secrets, simhash, toxicity
from rentflow.llm.common import read_documents, written
from rentflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity; empty texts stay."""
    scorer = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity("text", scorer) < 0.5)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, and the name of that column, which none of theirs has.

    Ids may be missing or repeat.  The rows are written once, since row numbers
    may differ when they are computed again.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    return written(docs.withColumn(name, F.monotonically_increasing_id()), "corpus"), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every SimHash group: the one with the smallest id.

    Documents without any word all have the same fingerprint, so one is kept.
    Only texts decide what is a duplicate: different texts that share an id all
    stay, and so do documents without an id, unless their group has one with an id.
    """
    rows, row = numbered(docs)
    groups = simhash.near_duplicates(rows, id_col=row).select(row, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row")))
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, each row judged by its own text whatever its id."""
    rows, row = numbered(docs)
    found = decontamination.contained_items(rows, read_table(spark, sf_dir, "benchmark"), id_col=row)
    return rows.join(found.select(row).distinct(), row, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their text replaced by a mark."""
    columns = docs.columns
    clean = docs.withColumn("text", secrets.redact("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The id of every document with its token ids (little-endian 32-bit integers) and their number."""
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), byte_bpe.ranks_path())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a source folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
