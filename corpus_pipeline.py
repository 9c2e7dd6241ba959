"""From crawled documents to token ids.

The stages run in order, each on what the one before it kept: texts in no known
language go, one document of each near-duplicate group stays, passages that occurred
earlier are cut out, documents that hold benchmark passages go, and the rest is encoded.

A document is told by its id and its text, so rows that share an id are judged one by
one.  Null texts are in no known language.  All stages pass on columns they do not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import bpe, decontaminate, language, repeats, simhash
from shopstream.llm.tables import read, small_side, stored
from shopstream.session import path_join, run_folder

ROW = "__row"


def _marked(docs: DataFrame) -> DataFrame:
    """Documents with a column that tells rows apart unless they are equal in id and text."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows named in ``rejected``."""
    return _marked(docs).join(small_side(stored(rejected.select(ROW).distinct())), ROW, "left_anti").drop(ROW)


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in a known language.

    If no document states its language, none is known, and only those without text go.
    """
    model = language.fit(docs, "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"(?U)\S"))
    texts = _marked(docs).select(ROW, "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = language.identify_languages(texts, model, [ROW])
    return _without(docs, found.where(F.col("language") == language.UNKNOWN))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = stored(simhash.near_duplicate_groups(_marked(docs), ROW))
    kept = _without(docs, groups.where(F.col(ROW) != F.col("component_id")))
    firsts = groups.where(F.col(ROW) == F.col("component_id")).select(ROW)
    # Rows that are equal in id and text lead their group together: one of them stays.
    return kept.dropDuplicates(["doc_id", "text"]) if firsts.count() > firsts.distinct().count() else kept


def first_occurrences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occurred earlier; a document of which nothing is left goes."""
    others = tuple(c for c in docs.columns if c != "text")
    cut = repeats.remove_repeats(docs, carry=others, characters=True)
    left = cut.select("carried.*", F.col("kept").cast("string").alias("text"), (F.size("spans") > 0).alias("__cut")) \
        .where(~F.col("__cut") | (F.trim("text") != ""))
    return left.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c
                         for c in docs.columns])


def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return _without(docs, decontaminate.find_contamination(_marked(docs), read(spark, root, "benchmark"), ROW))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(docs, bpe.load_definition())


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", first_occurrences),
    ("decontamination", uncontaminated),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each result is stored and read again."""
    folder, docs = run_folder(spark, "corpus"), read(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = path_join(folder, f"{number}_{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
