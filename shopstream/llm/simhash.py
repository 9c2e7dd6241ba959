"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where most hashes of the text's word shingles have it.
Two fingerprints within ``max_bits`` differing bits link their documents.

Candidates come from the pigeonring principle.  The 64 bits lie on a ring of
``max_bits + 1`` segments.  If two fingerprints differ in at most ``max_bits``
bits, then from some segment on every chain of l consecutive segments has at most
l - 1 differing bits.  So the first segment is equal and the second differs in at
most one bit: these two form the join key, with the one-bit variants listed on one
side only.  The longer chains and the whole distance are checked inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.bpe import rows_in_parts
from shopstream.llm.components import connected_components
from shopstream.llm.tables import in_small_batches, read, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space, A-Z count as a-z, and a text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = list(accumulate(len(w) + 1 for w in words))
    width = min(shingle_words, len(words))
    starts, ends = [0, *stops[:-width]], stops[width - 1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(line[a:b - 1], 42)
                  for a, b in zip(starts[part], ends[part], strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (signed long) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in rows_in_parts(whole):
                prints = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                                 names=[id_col, "fingerprint"])

    source = docs.select(id_col, text_col)
    return in_small_batches(source).mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, fingerprint long")


def _mask(start: int, stop: int) -> int:
    """Signed 64-bit mask of the ring positions from ``start`` up to ``stop``."""
    bits = sum(1 << (i % BITS) for i in range(start, stop))
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``u``, ``v`` of different fingerprints with at most ``max_bits`` differing bits.

    ``prints`` has distinct values in a column ``fingerprint``.
    """
    if not 1 <= max_bits < BITS // 2:
        raise ValueError("max_bits must be from 1 to 31")
    segments = max_bits + 1
    edges = [round(i * BITS / segments) for i in range(segments)]
    edges += [e + BITS for e in edges]
    value = F.col("fingerprint")

    def key(start: int, flipped: int = 0) -> Column:
        pair = value.bitwiseAND(F.lit(_mask(edges[start], edges[start + 2])))
        return F.struct(F.lit(start).alias("start"), pair.bitwiseXOR(F.lit(flipped)).alias("pair"),
                        F.lit(flipped != 0).alias("flipped"))

    def variants(start: int) -> Column:
        # Of two second segments that differ in one bit, one has an even bit count: only that one is varied.
        second = F.bit_count(value.bitwiseAND(F.lit(_mask(edges[start + 1], edges[start + 2]))))
        same = F.array(key(start))
        flips = [key(start, _mask(b, b + 1)) for b in range(edges[start + 1], edges[start + 2])]
        return F.when(second % 2 == 0, F.concat(same, F.array(*flips))).otherwise(same)

    index = prints.select(value.alias("v"), F.explode(F.array(*map(key, range(segments)))).alias("k")) \
        .select("v", "k.start", "k.pair")
    probe = prints.select(value.alias("u"), F.explode(F.concat(*map(variants, range(segments)))).alias("k")) \
        .select("u", "k.start", "k.pair", "k.flipped")
    differing = F.col("u").bitwiseXOR(F.col("v"))
    near = F.bit_count(differing) <= max_bits
    for length in range(3, segments):
        chains = F.array(*[F.lit(_mask(edges[s], edges[s + length] if s + length < len(edges)
                                       else edges[s + length - segments] + BITS)) for s in range(segments)])
        near &= F.bit_count(differing.bitwiseAND(F.element_at(chains, F.col("p.start") + 1))) < length
    same_key = (F.col("p.start") == F.col("i.start")) & (F.col("p.pair") == F.col("i.pair"))
    return probe.alias("p").join(index.alias("i"), same_key & near & (F.col("flipped") | (F.col("u") < F.col("v")))) \
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``id_col``, ``fingerprint`` (signed long) and ``component_id``, the smallest
    id in the group, one row per input row.  Texts without words, null ones included,
    share fingerprint 0 and so one group.  A group of rows whose ids are all null has a
    null ``component_id``.  Other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    # Copies share a fingerprint, so however many there are, one row stands for them from here on.
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    roots = stored(connected_components(linked_fingerprints(distinct, max_bits)))
    group = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = group.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(group.join(least, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    return near_duplicate_groups(read(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
