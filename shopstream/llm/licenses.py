"""Licence notices in documents: an exact containment join with a few templates.

Every text is cut into overlapping blocks of words.  A template matches a block that
contains at least a threshold share of its distinct words.  The join is exact and
touches few blocks closely.  Template words are ordered by their frequency in the
corpus, rarest first.  A block that meets the threshold must hold one of the first few
(the prefix filter), must have enough distinct words (length) and, from the rarest
word they share on, enough template words must be left (position).  In the few blocks that
are left, the words must also come in the template's order: those of a phrase one right
after the other, those of a longer notice with few others between.

The templates are a short fixed list, so every task holds them all and the blocks are
never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.bpe import rows_in_parts
from shopstream.llm.tables import in_small_batches, read

# Phrases that name a licence; they count where their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

@dataclass(frozen=True)
class Notice:
    """A licence notice, with the words that tell it from similar ones.

    ``needs`` must stand in it, and none of ``excludes`` may.
    """

    label: str
    text: str
    needs: tuple[str, ...] = ()
    excludes: tuple[str, ...] = ()


CREATIVE_COMMONS = "licensed under a creative commons attribution {} 4 0 international license"
GNU = "under the terms of the gnu {} general public license as published by the free software foundation either version 3"
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files", excludes=("organization",)),
    Notice("apache-2", "licensed under the apache license version 2 0", needs=("apache", "2")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("gpl-3", GNU.format(""), ("gnu", "3"), ("lesser", "library", "affero")),
    Notice("lgpl-3", GNU.format("lesser"), ("gnu", "lesser", "3")),
    Notice("agpl-3", GNU.format("affero"), ("gnu", "affero", "3")),
    Notice("gpl-3", "licensed under the gnu general public license version 3", ("gnu", "3"), ("lesser", "library", "affero")),
    Notice("lgpl-3", "licensed under the gnu lesser general public license version 3", ("gnu", "lesser", "3")),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", ("gnu", "affero", "3")),
    Notice("cc-by", CREATIVE_COMMONS.format(""), ("attribution",), ("noncommercial", "sharealike", "noderivatives")),
    Notice("cc-by-nc", CREATIVE_COMMONS.format("noncommercial"), ("noncommercial",), ("sharealike", "noderivatives")),
    Notice("cc-by-sa", CREATIVE_COMMONS.format("sharealike"), ("sharealike",), ("noncommercial",)),
    Notice("cc-by-nd", CREATIVE_COMMONS.format("noderivatives"), ("noderivatives",), ("noncommercial",)),
    Notice("cc-by-nc-sa", CREATIVE_COMMONS.format("noncommercial sharealike"), ("noncommercial", "sharealike")),
    Notice("cc-by-nc-nd", CREATIVE_COMMONS.format("noncommercial noderivatives"), ("noncommercial", "noderivatives")),
)
THRESHOLD = 0.8
BLOCK_WORDS = 64


# Runs of ASCII letters and digits and of the bytes of other characters.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").findall
MATCH = pa.struct([("label", pa.string()), ("template", pa.string()), ("is_phrase", pa.bool_()),
                   ("first_word", pa.int64()), ("share", pa.float64())])
FOUND_DDL = ("n_words long, matches array<struct<label: string, template: string, is_phrase: boolean, "
             "first_word: long, share: double>>")


@dataclass(frozen=True)
class Template:
    """A template with its distinct words in the global order, rarest first."""

    words: tuple[bytes, ...]
    label: str
    is_phrase: bool
    ranked: tuple[bytes, ...]
    needed: int
    needs: frozenset[bytes] = frozenset()
    excludes: frozenset[bytes] = frozenset()

    @property
    def prefix(self) -> tuple[bytes, ...]:
        return self.ranked[:len(self.ranked) - self.needed + 1]

    def share(self, block: set[bytes]) -> float | None:
        """Share of the template's words in a block, if it reaches the threshold."""
        if len(block) < self.needed:
            return None
        rarest = next((i for i, word in enumerate(self.ranked) if word in block), len(self.ranked))
        if len(self.ranked) - rarest < self.needed:
            return None
        shared = len(block.intersection(self.ranked))
        return shared / len(self.ranked) if shared >= self.needed else None


    def in_order(self, block: list[bytes], threshold: float) -> tuple[int, float] | None:
        """Where the notice begins in a block, and the share of its words that follow in order.

        Other words may stand between, half as many as the notice has.  Of several places the
        one with the largest share counts, then the first.
        """
        size, best = len(self.words), None
        for start, word in enumerate(block):
            if word not in self.ranked:
                continue
            window = block[start:start + size + size // 2]
            # Longest common subsequence, with the words that it takes.
            row: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (len(window) + 1)
            for known in self.words:
                above, row = row, [(0, ())]
                for i, here in enumerate(window):
                    row.append((above[i][0] + 1, (*above[i][1], i)) if here == known else
                               max(above[i + 1], row[i], key=lambda r: r[0]))
            length, taken = row[-1]
            if length < threshold * size - 1e-9 or taken[0] or best and length / size <= best[1]:
                continue
            span = set(window[:taken[-1] + 1])
            if self.needs <= span and not self.excludes & span:
                best = start, length / size
        return best


def rank_templates(phrases: dict[str, str], notices: Sequence[Notice], threshold: float,
                   counts: dict[str, int]) -> list[Template]:
    """Templates with their words ordered by corpus frequency, then alphabetically."""
    out = []
    for notice in [*(Notice(label, text) for text, label in phrases.items()), *notices]:
        words, is_phrase = notice.text.split(), len(out) < len(phrases)
        ranked = sorted(set(words), key=lambda word: (counts.get(word, 0), word))
        # So many words may be missing, and each may be the only one of its kind.
        spare = 0 if is_phrase else len(words) - math.ceil(threshold * len(words) - 1e-9)
        needed = max(1, len(ranked) - spare)
        encoded = [tuple(word.encode() for word in group) for group in (words, ranked, notice.needs, notice.excludes)]
        out.append(Template(encoded[0], notice.label, is_phrase, encoded[1], needed, *map(frozenset, encoded[2:])))
    return out


def match_text(words: list[bytes], templates: list[Template], block_words: int, threshold: float) -> list[dict]:
    """All matches in one text, by their first word."""
    by_word: dict[bytes, list[Template]] = {}
    for template in templates:
        for word in template.prefix:
            by_word.setdefault(word, []).append(template)
    present = by_word.keys() & set(words)
    if not present:
        return []
    step, found, candidates = block_words // 2, {}, set()
    for at, word in enumerate(words):
        if word in present:
            last = at // step
            candidates |= {(block, t) for t in by_word[word] for block in (last - 1, last) if block >= 0}
    for block, template in candidates:
        start = block * step
        inside = words[start:start + block_words]
        share = template.share(set(inside))
        if share is None:
            continue
        if not template.is_phrase:
            place = template.in_order(inside, threshold)
            places, share = ([], share) if place is None else ([start + place[0]], place[1])
        else:
            n, head = len(template.words), template.words[0]
            places = [start + i for i, word in enumerate(inside)
                      if word == head and tuple(inside[i:i + n]) == template.words]
        for place in places:
            # Of two overlapping blocks one may hold only a part of the notice.
            if (place, template.words) in found and found[place, template.words]["share"] >= share:
                continue
            found[place, template.words] = {
                "label": template.label, "template": b" ".join(template.words).decode(),
                "is_phrase": template.is_phrase, "first_word": place, "share": share}
    return [found[key] for key in sorted(found)]


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES,
                 threshold: float = THRESHOLD, block_words: int = BLOCK_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document.

    ``phrases`` maps texts to labels; these and the notices are lower-case ASCII words
    separated by spaces.  Returns ``id_col``, ``n_words`` and ``matches``, one row per input
    row.  A match has its ``label`` and ``template``, ``first_word`` (where it starts, counted
    from 0) and ``share``, the part of the template's words that follow in its order: all of a
    phrase, at least ``threshold`` of a notice.  Similar notices are told apart by the words
    that they need and exclude.  Blocks overlap by half, so any stretch of up to half a block
    lies whole in one.  Null and empty texts have no words and no matches; a text of any length
    is read as a whole.
    """
    texts = [*phrases, *(n.text for n in notices)]
    if any(not 0 < len(t.split()) <= block_words // 2 for t in texts):
        raise ValueError("a template must have from 1 word to half a block's words")
    source = docs.select(id_col, text_col)
    vocabulary = sorted({word for t in texts for word in t.split()})
    words = F.split(F.lower(text_col), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    used = source.select(words.alias("words")).select(F.explode_outer("words").alias("word"))
    counts = used.where(F.col("word").isin(vocabulary)).groupBy("word").count().collect()
    templates = rank_templates(phrases, notices, threshold, {r[0]: r[1] for r in counts})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in rows_in_parts(whole):
                found = [WORDS((text or "").encode().lower()) for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(w) for w in found], pa.int64()),
                     pa.array([match_text(w, templates, block_words, threshold) for w in found], pa.list_(MATCH))],
                    names=[id_col, "n_words", "matches"])

    return in_small_batches(source).mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, {FOUND_DDL}")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases."""
    places = F.filter("matches", lambda m: m["is_phrase"])

    def labels(matches: str) -> Column:
        names = F.transform(matches, lambda m: m["label"])
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return find_notices(read(spark, root, "documents")).withColumn("places", places).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform("places", lambda m: m["first_word"])).alias("last_word"),
        labels("places").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))
