"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The merge loop keeps, for each short word, one array of its parts (a boundary lies
between each two neighbours) and one of the ranks of adjacent parts.  It scans the
ranks for the minimum, deletes the boundary between those two parts and refreshes
the two neighbouring ranks.  Words
longer than :data:`SHORT_WORD` characters use a heap instead, so that a text
without spaces does not cost quadratic time.

Spark splits the documents over tasks.  White space separates words under this
kind of vocabulary, so every white-space separated piece is encoded once per
worker and then looked up; the lookup tables have a fixed size.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import in_small_batches, read

SHORT_WORD = 200
NEVER = 1 << 60
WORDS_KEPT = 150_000
ENCODED = "ids array<int>, decoded string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def first_half(known: dict) -> dict:
    """The older half of a full lookup table: words met early are the frequent ones."""
    return dict(islice(known.items(), len(known) // 2))


class WordEncoder:
    """Encoder and decoder for a tokenizer file with lower-cased words and a word-end suffix."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        ids = self.vocab
        #: Rank of each mergeable pair of token ids, and the token that each rank makes.
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.made = [ids[a + b] for a, b in model["merges"]]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.vocab.items(), *self.added.items()]}
        self.split_added = regex.compile(
            f"({'|'.join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})").split
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.words = regex.compile(pattern).findall
        self.symbols = byte_symbols()
        self.by_word: dict[str, list[int]] = {}
        self.by_piece: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, given in byte symbols."""
        parts = [self.vocab[c] for c in word[:-1]]
        parts.append(self.vocab[word[-1] + self.suffix])
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank, made = self.ranks.get, self.made
        ranks = [rank(a << 32 | b, NEVER) for a, b in pairwise(parts)]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            parts[at] = new = made[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] << 32 | new, NEVER)
            if at < len(ranks):
                ranks[at] = rank(new << 32 | parts[at + 1], NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in a long word, the next one taken from a heap."""
        after = [*range(1, len(parts)), None]
        before = [None, *range(len(parts) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int | None) -> None:
            if left is not None and (right := after[left]) is not None:
                pair = parts[left] << 32 | parts[right]
                if (rank := self.ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, left, right, pair))

        for left in range(len(parts)):
            offer(left)
        while heap:
            rank, left, right, pair = heapq.heappop(heap)
            if after[left] != right or parts[left] << 32 | (parts[right] or 0) != pair:
                continue
            parts[left], parts[right] = self.made[rank], None
            after[left], after[right] = after[right], None
            if after[left] is not None:
                before[after[left]] = left
            offer(left)
            offer(before[left])
        return [p for p in parts if p is not None]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; strings of added tokens in it become those tokens."""
        ids: list[int] = []
        for i, part in enumerate(self.split_added(text)):
            if i % 2:
                ids.append(self.added[part])
                continue
            # Lower case goes character by character: no final form of sigma.
            plain = part.lower() if part.isascii() else \
                unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words(plain):
                if (known := self.by_word.get(word)) is None:
                    if len(self.by_word) >= WORDS_KEPT:
                        self.by_word = first_half(self.by_word)
                    known = self.merge("".join([self.symbols[b] for b in word.encode()]))
                    if len(word) <= SHORT_WORD:
                        self.by_word[word] = known
                ids += known
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens joined by spaces: the vocabulary defines no other decoder."""
        return " ".join([self.tokens[i] for i in ids])

    def pieces(self, text: str) -> list[tuple[bytes, str]]:
        """Ids (little-endian int32) and decoded text of every non-empty piece of a text."""
        known, out = self.by_piece, []
        for piece in text.replace("\n", " ").split(" "):
            if piece:
                found = known.get(piece)
                if found is None:
                    ids = self.encode(piece)
                    found = (pack(f"<{len(ids)}i", *ids), self.decode(ids))
                    if len(known) >= WORDS_KEPT:
                        known = self.by_piece = first_half(known)
                    if len(piece) <= SHORT_WORD:
                        known[piece] = found
                if found[0]:
                    out.append(found)
        return out


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The encoder for a tokenizer definition, built once per Python process."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def load_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word vocabulary in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def rows_in_parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that a worker holds few texts in Python at a time."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def list_column(parts: list[bytes]) -> pa.Array:
    """A list<int32> column from the little-endian ids of each row."""
    offsets = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype="i4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``id_col``, ``ids`` and ``decoded``, one row per input row; repeated
    rows and ids stay.  A null or empty text has no ids and decodes to an empty
    string.  Other columns of ``docs`` are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shipped.value)
        for whole in batches:
            for batch in rows_in_parts(whole):
                rows = [words.pieces(text or "") for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), list_column([b"".join([p[0] for p in row]) for row in rows]),
                     pa.array([" ".join([p[1] for p in row]) for row in rows], pa.string())],
                    names=[id_col, "ids", "decoded"])

    source = docs.select(id_col, text_col)
    kind = source.schema[0].dataType.simpleString()
    return in_small_batches(source).mapInArrow(run, f"`{id_col}` {kind}, {ENCODED}")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    encoded = encode_documents(read(spark, root, "documents"), load_definition())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
