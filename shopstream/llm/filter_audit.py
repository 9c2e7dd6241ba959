"""How quality filters interact: what each removes, in every order they can be applied in.

For each part of a corpus, its documents are counted by the combination of filters that they
fail.  The counts form a tensor with one axis per filter and two places on each: pass and
fail.  All figures of all orders are contractions of that tensor: along each axis a step
selects the documents that pass, those that fail, or both.  So the texts are read once, however
many orders there are, and the work after that does not depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import read, stored

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
MOST_FILTERS = 7
MIN_WORDS = 100
DISTINCT_PERCENT = 80
CAPITAL_PERCENT = 10


def steps(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All orders of ``n`` filters, and for each step what it keeps and removes on each axis.

    The last two have the shape (orders, steps, axes, 2).
    """
    orders = np.array(list(permutations(range(n))))
    kept = np.empty((len(orders), n, n, 2), np.int64)
    kept[:] = ALL
    rows = np.arange(len(orders))
    for step in range(n):
        kept[rows, step:, orders[:, step]] = PASS
    removed = kept.copy()
    for step in range(n):
        removed[rows, step, orders[:, step]] = FAIL
    return orders, kept, removed


def contract(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (one axis per filter, then one for what is counted) over the chosen places."""
    n = counts.ndim - 1
    flat = chosen.reshape(-1, n, 2)
    operands = [part for axis in range(n) for part in (flat[:, axis], [n + 1, axis])]
    out = np.einsum(counts, [*range(n + 1)], *operands, [n + 1, n], optimize=True)
    return out.reshape(*chosen.shape[:-2], counts.shape[-1])


def interactions(counts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The orders, and every measure as an array (orders, steps).

    The last axis of ``counts`` holds the numbers of all, good and toxic documents.
    """
    n = counts.ndim - 1
    orders, kept, removed = steps(n)
    only = np.where(np.eye(n, dtype=bool)[..., None], FAIL, PASS)
    fails = np.where(np.eye(n, dtype=bool)[..., None], FAIL, ALL)
    lost = contract(counts, removed)
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders, lost[..., 0])
    return orders, {
        "kept": contract(counts, kept)[..., 0], "removed": lost[..., 0],
        "redundant": contract(counts, fails)[orders, 0] - lost[..., 0],
        "unique_fails": contract(counts, only)[orders, 0],
        "good_lost": lost[..., 1], "toxic_lost": lost[..., 2], "shapley": shapley[orders]}


def audit_filters(marked: DataFrame, filters: Sequence[str], part_col: str = "part",
                  good_col: str = "good", toxic_col: str = "toxic") -> DataFrame:
    """What each filter removes in each part of a corpus, for every order of the filters.

    ``marked`` has a row per document; ``filters`` (up to seven) names its boolean columns that
    are true where the document fails.  Returns one row per part, ``filter_order`` (the names,
    applied left to right; joined by commas unless all are single letters) and ``step`` (from
    1), with these counts of documents:

    - ``kept`` after the step, and ``removed`` by it, of these ``good_lost`` and ``toxic_lost``;
    - ``redundant``: failing the step's filter, but removed before;
    - ``unique_fails``: failing no other filter;
    - ``shapley``: removed by the filter, summed over all orders.

    Null flags count as false.  A null part is a part of its own.  Repeated rows each count.
    An empty table has no parts and so no rows.
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} filters can be compared")
    flag = [F.coalesce(F.col(f), F.lit(False)).cast("int") for f in filters]
    cell = sum((f * (1 << i) for i, f in enumerate(reversed(flag))), F.lit(0))
    cells = marked.select(F.col(part_col).alias("part"), cell.alias("cell"), F.col(good_col).alias("good"),
                          F.col(toxic_col).alias("toxic")) \
        .groupBy("part", "cell").agg(F.count("*").alias("all"), F.count_if("good").alias("good"),
                                     F.count_if("toxic").alias("toxic")) \
        .groupBy("part").agg(F.collect_list(F.struct("cell", "all", "good", "toxic")).alias("cells"))
    joined = ("" if all(len(f) == 1 for f in filters) else ",").join

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts = np.zeros((1 << len(filters), 3), np.int64)
                for c in found:
                    counts[c["cell"]] = c["all"], c["good"], c["toxic"]
                orders, measures = interactions(counts.reshape(*[2] * len(filters), 3))
                labels = [joined([filters[i] for i in order]) for order in orders for _ in order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(labels), part.type), pa.array(labels),
                     pa.array(np.tile(np.arange(1, len(filters) + 1), len(orders)), pa.int32()),
                     *[pa.array(measures[m].ravel()) for m in MEASURES]],
                    names=["part", "filter_order", "step", *MEASURES])

    kind = cells.schema["part"].dataType.simpleString()
    return cells.mapInArrow(run, f"part {kind}, filter_order string, step int, "
                                 + ", ".join(f"{m} long" for m in MEASURES))


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text (not null) is short, repetitive, in capitals, or holds signs of markup or code."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": F.size(F.array_distinct(words)).cast("long") * 100 < F.size(words).cast("long") * DISTINCT_PERCENT,
        "C": F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 100 > F.length(text).cast("long") * CAPITAL_PERCENT,
        "D": text.rlike(r"[#$%&*|]"),
    }


def mark_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Flags A to E, ``part``, ``good`` and ``toxic`` of every document.

    E marks a text that a document with a smaller id has as well.  A null id is the smallest;
    rows that share an id and a text are equally early.  A null text is empty, and a null
    language is an empty part.  Labels of unknown documents count for nothing.
    """
    text = F.coalesce("text", F.lit(""))
    flags = stored(docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(text.cast("binary"), 256).alias("digest"), *[c.alias(n) for n, c in text_failures(text).items()]))
    # However many copies a text has, its smallest id is found before anything is shuffled.
    firsts = flags.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.where("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").cast("long").alias("id")) \
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return flags.join(firsts, ["digest", "id"], "left").join(known, "id", "left") \
        .withColumn("E", F.col("first").isNull())


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interaction of five common filters over all documents, by language."""
    return audit_filters(mark_documents(read(spark, root, "documents"), read(spark, root, "labels")), "ABCDE")
