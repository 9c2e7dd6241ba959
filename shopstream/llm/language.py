"""Language identification that weighs a text against what surrounds it.

The evidence is fused by Bayes' rule: the likelihood of the text under a byte-trigram
model of each language, the language its markup declares, the suffix of its address,
and a prior for its host.  How far a declaration or a suffix can be trusted is counted
from all texts, as is the host prior.  That is smoothed in steps: a host with few pages
leans on its domain, a small domain on all texts.  A text's own vote is taken out of
these counts before they judge it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.bpe import rows_in_parts
from shopstream.llm.tables import in_small_batches, read, small_side, stored

BUCKETS = 1 << 16
# The text model is fitted on about this many labelled texts of each language, or on all if there are fewer.
TRAINING_ROWS = 20_000
# Trigrams of one text depend on each other: a text weighs as much as this many at most.
TEXT_WEIGHT = 40
SMOOTHING = 5.0
UNKNOWN = "und"
SEED = 7


def trigrams(text: str) -> np.ndarray:
    """Buckets of the byte trigrams of a lower-cased text without digits and line breaks."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        data = np.concatenate([data, np.full(3 - len(data), 32, np.uint32)]) if len(data) else data
    return ((data[:-2] * 40503 ^ data[1:-1] * 2654435 ^ data[2:] * 97) % BUCKETS).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of trigram buckets, one column per language and one for unknown text."""

    languages: tuple[str, ...]
    table: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray:
        found = trigrams(text)
        if not len(found):
            return np.zeros(self.table.shape[1])
        return self.table[found].mean(axis=0) * min(len(found), TEXT_WEIGHT)


def fit(texts: DataFrame, text_col: str, label_col: str, rows: int = TRAINING_ROWS) -> TextModel:
    """Count trigrams by label over a random sample of about ``rows`` texts of each label.

    A label with fewer texts is counted over all of them, so every label that has a text
    is a language of the model.
    """
    labelled = texts.where(F.col(label_col).isNotNull() & (F.trim(text_col) != "")) \
        .select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    chances = {label: min(1.0, rows / n) for label, n in labelled.groupBy("label").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                totals.setdefault(label, np.zeros(BUCKETS, np.int64))
                totals[label] += np.bincount(trigrams(text), minlength=BUCKETS)
        for label, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(used), pa.string()), pa.array(used),
                                              pa.array(counts[used])], names=["label", "bucket", "n"])

    counted = in_small_batches(labelled.sampleBy("label", chances, SEED)).mapInArrow(count, "label string, bucket long, n long") \
        .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counted["label"].unique()))
    counts = np.zeros((BUCKETS, len(languages) + 1))
    place = counted["label"].map({name: i for i, name in enumerate(languages)})
    counts[counted["bucket"], place] += counted["n"]
    # Smoothing adds half of a language's own count at most: more would make a language with
    # few texts a better match for random characters than unknown text is.
    counts += np.minimum(0.5, 0.5 * counts.sum(axis=0) / BUCKETS)
    # Unknown text: all buckets alike, but for a tenth that follows the languages' mean.
    shares = counts[:, :-1] / counts[:, :-1].sum(axis=0)
    common = shares.mean(axis=1) if languages else np.full(BUCKETS, 1 / BUCKETS)
    unknown = 0.9 / BUCKETS + 0.1 * common
    return TextModel(languages, np.log(np.column_stack([shares, unknown])))


def _totals(votes: DataFrame, key: str, n: int, name: str) -> DataFrame:
    """Summed votes for each value of ``key``, as an array with one number per language."""
    sums = votes.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{name}_key")) \
        .agg(*[F.sum(F.get("votes", F.lit(i))).alias(f"_{i}") for i in range(n)])
    return small_side(stored(sums.select(f"{name}_key", F.array(*[f"_{i}" for i in range(n)]).alias(name))))


def identify_languages(texts: DataFrame, model: TextModel, ids: list[str], text_col: str = "text",
                       declared_col: str = "declared", host_col: str = "host") -> DataFrame:
    """The most probable language of every text.

    ``declared_col`` is the language the source states and ``host_col`` the host name it
    came from; both may be null.  Returns the columns ``ids``, ``language`` (a label of the
    model, or ``und``), ``probability`` and ``text_language`` (by the text alone), one row
    per input row.  A null or blank text is ``und`` with probability 1; so is a text more
    like random characters than like any known language.
    """
    n, kinds = len(model.languages) + 1, texts.select(*ids).schema
    shipped = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in rows_in_parts(whole):
                found = [None if not (t or "").strip() else shipped.value.log_likelihoods(t)
                         for t in batch.column(batch.num_columns - 1).to_pylist()]
                shares = [None if f is None else np.exp(f - f.max()) / np.exp(f - f.max()).sum() for f in found]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *[pa.array(c, pa.list_(pa.float64())) for c in (found, shares)]],
                    names=[*names, "likelihood", "votes"])

    host = F.lower(host_col)
    labels = F.split(host, r"\.")
    source = texts.select(
        *[F.col(c).alias(f"id_{i}") for i, c in enumerate(ids)],
        F.lower(F.substring_index(declared_col, "-", 1)).alias("declared"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.when(F.size(labels) > 1, F.element_at(labels, -1)).alias("suffix"), F.col(text_col).alias("text"))
    names = source.columns[:-1]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema[:-1])
    scored = stored(in_small_batches(source).mapInArrow(score, f"{schema}, likelihood array<double>, votes array<double>"))

    everywhere = scored.agg(*[F.coalesce(F.sum(F.get("votes", F.lit(i))), F.lit(0.0)) for i in range(n)]).first()
    overall = [(v + 1.0) / (sum(everywhere) + n) for v in everywhere]
    base = F.array(*map(F.lit, overall))
    voters = scored.where("votes IS NOT NULL")
    known = scored
    for key in ("declared", "suffix", "domain", "host"):
        totals = _totals(voters, key, n, f"{key}_votes")
        known = known.join(totals, F.col(key) == F.col(f"{key}_votes_key"), "left").drop(f"{key}_votes_key")

    def others(name: str, i: int) -> Column:
        """Votes for language i that share this text's value, without its own."""
        return F.greatest(F.lit(0.0), F.coalesce(F.get(name, F.lit(i)) - F.get("votes", F.lit(i)), F.lit(0.0)))

    def prior(name: str, below: list[Column]) -> list[Column]:
        total = sum((others(name, i) for i in range(n)), F.lit(0.0))
        return [(others(name, i) + SMOOTHING * below[i]) / (total + SMOOTHING) for i in range(n)]

    def trust(name: str, i: int) -> Column:
        """How much more often language i comes with this value than languages do on the whole."""
        total = sum((others(name, j) for j in range(n)), F.lit(0.0))
        return F.log((others(name, i) + SMOOTHING * overall[i]) / ((total + SMOOTHING) * overall[i]))

    host_prior = prior("host_votes", prior("domain_votes", [F.get(base, F.lit(i)) for i in range(n)]))
    fused = F.array(*[F.get("likelihood", F.lit(i)) + F.log(host_prior[i]) + trust("declared_votes", i)
                      + trust("suffix_votes", i) for i in range(n)])
    names_of = F.array(*map(F.lit, [*model.languages, UNKNOWN]))

    def best(scores: str) -> Column:
        return F.get(names_of, F.array_position(scores, F.array_max(scores)).cast("int") - 1)

    out = known.withColumn("fused", fused)
    odds = sum((F.exp(F.get("fused", F.lit(i)) - F.array_max("fused")) for i in range(n)), F.lit(0.0))
    return out.select(
        *[F.col(f"id_{i}").alias(f.name) for i, f in enumerate(kinds)],
        F.when(F.col("likelihood").isNull(), UNKNOWN).otherwise(best("fused")).alias("language"),
        F.when(F.col("likelihood").isNull(), 1.0).otherwise(1 / odds).alias("probability"),
        F.when(F.col("likelihood").isNull(), UNKNOWN).otherwise(best("likelihood")).alias("text_language"))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, visible ``text``, ``declared`` language and ``host`` of web pages."""
    hidden = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;"
    return pages.select(
        "page_id", F.regexp_replace("html", hidden, " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")).alias("host"))


def document_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``declared`` language and source (as ``host``) of documents."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def page_and_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and every web page, judged together.

    A row has either a ``doc_id`` or a ``page_id``.
    """
    docs = read(spark, root, "documents")
    texts = document_texts(docs).unionByName(page_texts(read(spark, root, "pages")), allowMissingColumns=True)
    return identify_languages(texts, fit(docs, "text", "lang"), ["doc_id", "page_id"])
