"""Benchmark passages inside training documents, found even if some words were replaced.

Both sides are cut into windows of words.  A spaced seed hashes only the positions
its mask marks with 1, so a replaced word at a 0 does not hide the match.  Equal
hashes of document and benchmark windows give an alignment of the two texts; the
words around it are then compared one by one.  Everything runs as Spark SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import read, small_side, stored

# Windows of nine words, six of them hashed.  Of all pairs of such masks this one hits
# most texts of 24 words with a fifth of them replaced (96 %), and every text whose
# replaced words lie three to nine words apart.
MASKS = ("101110011", "101101101")
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = (r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{31F0}-\x{31FF}"
            r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9D}\x{20000}-\x{3FFFF}]")
MIN_OVERLAP = 12
MIN_SHARE = 0.6


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-cased words (runs of letters and digits) of a text.

    In scripts without spaces every letter is a word.
    """
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    words = F.array_remove(F.split(F.lower(F.coalesce(spaced, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def seed_hashes(words: Column, masks: tuple[str, ...]) -> Column:
    """Hashes of all windows of ``words``: those of the first mask, then those of the next."""
    span = len(masks[0])

    def of(number: int, mask: str) -> Column:
        kept = [i for i, mark in enumerate(mask) if mark == "1"]
        return F.transform(F.sequence(F.lit(0), F.size(words) - span),
                           lambda at: F.xxhash64(F.lit(number), *[F.get(words, at + i) for i in kept]))

    windows = F.concat(*[of(number, mask) for number, mask in enumerate(masks)])
    return F.when(F.size(words) >= span, windows)


def seeds(texts: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """``key``, ``seed`` and ``at`` (first word) for every window; ``texts`` has ``words``."""
    # The hashes are a column of their own, so that the explode is compiled.  It is an outer one
    # because Spark would put a filter below an inner one, which hashes all words once per window.
    hashed = texts.select(key, (F.size("words") - len(masks[0]) + 1).alias("windows"),
                          seed_hashes(F.col("words"), masks).alias("seeds"))
    return hashed.select(key, "windows", F.posexplode_outer("seeds").alias("at", "seed")) \
        .where("at IS NOT NULL").select(key, "seed", (F.col("at") % F.col("windows")).alias("at"))


def best_overlap(item: Column, doc: Column, shift: Column) -> Column:
    """Best stretch of two aligned word lists: equal words count 1, replaced ones -1."""
    first = F.greatest(F.lit(0), -shift)
    last = F.least(F.size(item), F.size(doc) - shift) - 1
    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(so_far: Column, at: Column) -> Column:
        gain = F.when(F.get(item, at) == F.get(doc, at + shift), 1).otherwise(-1)
        run = F.greatest(F.lit(0), so_far["run"] + gain)
        return F.struct(run.alias("run"), F.greatest(so_far["best"], run).alias("best"))

    return F.aggregate(F.sequence(first, last), start, step, lambda end: end["best"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", masks: tuple[str, ...] = MASKS,
                       min_overlap: int = MIN_OVERLAP, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that contain a passage of a benchmark item.

    Returns ``id_col``, ``item_col`` and ``overlap`` (equal minus replaced words of the
    best common stretch), one row per pair.  A pair is reported from ``min_overlap`` on,
    or from ``min_share`` of the item's words if that is less.  All masks have one
    length.  An item with fewer words than that is reported where all its words occur in a
    row; a document with fewer words matches no longer item, and null or empty texts match
    nothing.  Repeated rows count once, and a null id is an id like any other.
    """
    if len({len(mask) for mask in masks}) != 1:
        raise ValueError("all masks must have the same length")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("doc_text"))
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words")) \
        .distinct().withColumn("item_key", F.xxhash64("item", "words"))
    doc_words = texts.select("doc", word_hashes(F.col("doc_text")).alias("words"))

    def alignments(some_items: DataFrame, masks: tuple[str, ...]) -> DataFrame:
        item_seeds = small_side(stored(seeds(some_items, "item_key", masks).withColumnRenamed("at", "item_at")))
        return seeds(doc_words, "doc", masks).join(item_seeds, "seed") \
            .select("doc", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))

    hits = alignments(items, masks)
    # Items shorter than the masks: one seed over all their words.
    sizes = items.select(F.size("words").alias("n")).where(F.col("n").between(1, len(masks[0]) - 1)).distinct()
    for n in sorted(row.n for row in sizes.collect()):
        hits = hits.union(alignments(items.where(F.size("words") == n), ("1" * n,)))
    hits = stored(hits.distinct())
    found = texts.join(small_side(hits.withColumnRenamed("doc", "hit_doc")),
                       F.col("doc").eqNullSafe(F.col("hit_doc"))) \
        .select("doc", "item_key", "shift", word_hashes(F.col("doc_text")).alias("doc_words")) \
        .join(small_side(items), "item_key") \
        .where((F.size("words") + F.col("shift") > 0) & (F.size("doc_words") > F.col("shift"))) \
        .select("doc", "item", F.size("words").alias("item_words"),
                best_overlap(F.col("words"), F.col("doc_words"), F.col("shift")).alias("overlap"))
    enough = F.least(F.lit(min_overlap), F.ceil(F.col("item_words") * F.lit(min_share)))
    return found.where(F.col("overlap") >= enough).groupBy("doc", "item").agg(F.max("overlap").alias("overlap")) \
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "overlap")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
