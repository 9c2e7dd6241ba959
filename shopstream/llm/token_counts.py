"""Token counts of whole texts under a byte-level vocabulary, without building the tokens.

Texts are split into short pieces (words with the space before them, numbers, signs).  Those
of words that a worker has not met before are merged together: all their symbols lie in one
ragged array with the rank of each symbol's merge with its neighbour.  Every step applies, in
all pieces at once, each piece's lowest-ranked merge, wherever it occurs in the piece.  What
is left of a piece when no merge applies is its number of tokens.

A merge's result only takes part in later merges of the vocabulary, so a step never makes a
pair that should have come before it, and the order within a step does not matter.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shopstream.llm.bpe import byte_symbols, load_definition, rows_in_parts
from shopstream.llm.packing import PATTERN
from shopstream.llm.tables import in_small_batches, read

NEVER = np.int64(1 << 60)
# Longer pieces, such as embedded images in text form, are merged one by one.
LONG_PIECE = 1000
WORDS_KEPT = 400_000
WORDS_AT_ONCE = 1 << 16
TOKEN_LIMIT = 1024
WORDS = re.compile(r"\s*\S+|\s+")
# White space to Python's patterns, but not to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# A character that is neither letter, digit nor space under any version of Unicode.
SIGN = "\ue000"


def _every_second(places: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The first, third, fifth, ... of each run; ``follows`` says that a place overlaps the one before it."""
    first = np.concatenate([[True], ~follows])
    at = np.arange(len(places))
    return places[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]


class TokenCounter:
    """Counts tokens under a tokenizer file with byte-level merges."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.byte_ids = np.array([vocab[s] for s in byte_symbols()])
        parts = np.array([(vocab[a], vocab[b]) for a, b in merges]).reshape(-1, 2)
        self.made = np.array([vocab[a + b] for a, b in merges])
        keys = parts[:, 0] << 32 | parts[:, 1]
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        first_use = np.full(max(vocab.values()) + 1, len(merges))
        np.minimum.at(first_use, parts, np.arange(len(merges))[:, None])
        if (first_use[self.made] <= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that a later merge makes")
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added)) or "(?!)")
        self.split = regex.compile(PATTERN)
        #: Characters seen so far, and those that the tokenizer's version of Unicode does not know yet.
        self.seen = set(map(chr, range(128)))
        self.recent: dict[int, str] = {}
        self.counts: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two symbols, ``NEVER`` where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of[at], NEVER)

    def count_short(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece, all pieces merged in step."""
        sizes = np.array([len(p) for p in pieces])
        out = np.empty(len(pieces), np.int64)
        owner = np.repeat(np.arange(len(pieces)), sizes)
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full(len(owner), NEVER)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(owner):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(owner)))
            least = np.minimum.reduceat(ranks, starts)
            done = least == NEVER
            out[owner[starts[done]]] = sizes[done]
            least = np.repeat(least, sizes)
            going = least != NEVER
            owner, symbols, ranks, least = (c[going] for c in (owner, symbols, ranks, least))
            places = np.flatnonzero(ranks == least)
            if not len(places):
                break
            places = _every_second(places, np.diff(places) == 1)
            symbols[places] = self.made[ranks[places]]
            kept = np.ones(len(owner), bool)
            kept[places + 1] = False
            changed = np.cumsum(kept)[places] - 1
            owner, symbols, ranks = owner[kept], symbols[kept], ranks[kept]
            ranks[changed] = NEVER
            changed = np.concatenate([changed, changed - 1])
            changed = changed[(changed >= 0) & (changed < len(owner) - 1)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return out

    def count_long(self, piece: bytes) -> int:
        """Number of tokens of one long piece: each step looks only at the places of its merge."""
        symbols = self.byte_ids[np.frombuffer(piece, np.uint8)]
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        alive = np.ones(size, bool)
        places_of: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def offer(left: np.ndarray) -> None:
            left = left[left >= 0]
            left = left[after[left] < size]
            ranks = self.ranks(symbols[left], symbols[after[left]])
            left, ranks = left[ranks != NEVER], ranks[ranks != NEVER]
            order = np.argsort(ranks, kind="stable")
            found, starts = np.unique(ranks[order], return_index=True)
            for rank, places in zip(found.tolist(), np.split(left[order], starts[1:])):
                if rank not in places_of:
                    heapq.heappush(waiting, rank)
                places_of.setdefault(rank, []).append(places)

        offer(np.arange(size))
        while waiting:
            rank = heapq.heappop(waiting)
            left = np.unique(np.concatenate(places_of.pop(rank)))
            left = left[alive[left] & (after[left] < size)]
            left = left[self.ranks(symbols[left], symbols[after[left]]) == rank]
            if len(left):
                left = _every_second(left, left[1:] == after[left[:-1]])
                right = after[left]
                symbols[left], alive[right], after[left] = self.made[rank], False, after[right]
                inside = after[left] < size
                before[after[left[inside]]] = left[inside]
                offer(np.unique(np.concatenate([left, before[left]])))
        return int(alive.sum())

    def pieces(self, text: str) -> list[str]:
        """Split a text as the tokenizer does, by the version of Unicode that it knows."""
        for char in () if text.isascii() else set(text) - self.seen:
            probe = f"a{char}1 {char}{char}"
            spans = [span for _, span in ByteLevel(add_prefix_space=False).pre_tokenize_str(probe)]
            if spans != [m.span() for m in self.split.finditer(probe)]:
                self.recent[ord(char)] = SIGN
            self.seen.add(char)
        if text.isascii() or not self.recent:
            return self.split.findall(text)
        return [text[m.start():m.end()] for m in self.split.finditer(text.translate(self.recent))]

    def words(self, text: str) -> Iterator[list[str]]:
        """Words with the white space before them, some at a time; no piece crosses their edges."""
        if any(sign in text for sign in SEPARATORS):
            yield self.pieces(text)
        elif len(text) <= WORDS_AT_ONCE:
            yield WORDS.findall(text)
        else:
            found = WORDS.finditer(text)
            while part := [m.group() for m in islice(found, WORDS_AT_ONCE)]:
                yield part

    def learn(self, words: set[str]) -> None:
        """Count words that are not known yet."""
        if len(self.counts) + len(words) > WORDS_KEPT:
            # The words met first are the frequent ones.
            self.counts = dict(islice(self.counts.items(), WORDS_KEPT // 2))
        pieces_of = {word: self.pieces(word) for word in words}
        pieces = set().union(*pieces_of.values()).difference(self.counts)
        short = [p for p in pieces if len(p) <= LONG_PIECE]
        if short:
            self.counts.update(zip(short, self.count_short([p.encode() for p in short]).tolist(), strict=True))
        for piece in pieces.difference(short):
            self.counts[piece] = self.count_long(piece.encode())
        for word, parts in pieces_of.items():
            self.counts[word] = sum([self.counts[p] for p in parts])

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; an added token's string in a text is one token."""
        out, held, fresh = [0] * len(texts), [], set()

        def settle() -> None:
            self.learn(fresh)
            for number, unknown in held:
                out[number] += sum([self.counts[word] for word in unknown])
            held.clear()
            fresh.clear()

        for number, text in enumerate(texts):
            end = 0
            for match in [*self.added.finditer(text), None]:
                for words in self.words(text[end:match.start() if match else None]):
                    counts = [*map(self.counts.get, words)]
                    if None in counts:
                        unknown = [word for word, n in zip(words, counts, strict=True) if n is None]
                        counts = filter(None, counts)
                        held.append((number, unknown))
                        fresh.update(unknown)
                    out[number] += sum(counts)
                    if len(fresh) >= WORDS_AT_ONCE:
                        settle()
                if match:
                    out[number] += 1
                    end = match.end()
        settle()
        return out


@lru_cache(maxsize=1)
def counter(definition: str) -> TokenCounter:
    """The counter for a tokenizer definition, built once per Python process."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, one row per input row.

    No begin, end or other tokens are added.  Null and empty texts have no bytes and no
    tokens; repeated rows and null ids stay.  Texts may be of any length: their pieces are
    held in parts, and a piece without a break is merged in time near its length.  Other
    columns of ``docs`` are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(shipped.value)
        for whole in batches:
            for batch in rows_in_parts(whole):
                counts = tokens.count([text or "" for text in batch.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())],
                                                 names=[id_col, "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
    source = docs.select(id_col, size, text_col)
    return in_small_batches(source).mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    definition = load_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(read(spark, root, "documents"), definition) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
