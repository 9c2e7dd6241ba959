"""Packing tokenized documents into full-length training rows.

Each task fills its own rows, so no tokens are shuffled.  It gathers segments up
to a fixed number of tokens and places them by best-fit-decreasing: longest first,
each into the row with the least free space that still holds it.  A segment tree
over the free space finds that row in a logarithmic number of steps.  A document
longer than a row is first cut into row-length segments; no token is lost.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.bpe import rows_in_parts
from shopstream.llm.tables import in_small_batches, read

# How the byte-level vocabulary splits a text before it merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK_CHARS = 100_000
LONG_BLANK = regex.compile(rf"\s{{{BLANK_CHARS},}}")
ROW_TOKENS = 2048
BLOCK_TOKENS = 1 << 22
PACKED = pa.schema([
    ("ids", pa.binary()), ("positions", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("n_tokens", pa.int32())])
PACKED_DDL = ("ids binary, positions binary, cu_seqlens array<int>, doc_ids array<bigint>, "
              "doc_starts array<bigint>, n_tokens int")


def load_ranks(path: str | None = None) -> bytes:
    """A file of token ranks; by default the byte-level vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def byte_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a file of token ranks, built once per Python process."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text; very long runs of blanks, on which the library gives up, go round its pattern."""
    ids, end = [], 0
    for run in LONG_BLANK.finditer(text) if len(text) >= BLANK_CHARS else ():
        # The last blank belongs to the word that follows.
        stop = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[end:run.start()]) + encoding._encode_single_piece(text[run.start():stop])
        end = stop
    return ids + encoding.encode_ordinary(text[end:]) if ids else encoding.encode_ordinary(text)


class FreeSpace:
    """Open rows by free space, with a segment tree to find the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        node = space + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (free space, row) with the least space of at least ``least``."""
        node = least + self.leaves
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        space = node - self.leaves
        row = self.rows[space].pop()
        if not self.rows[space]:
            self.used[node] = 0
            while node > 1 and not self.used[node] and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return space, row


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of segment numbers; every size must be from 1 to ``capacity``."""
    free, rows = FreeSpace(capacity), []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = free.take(sizes[item])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        rows[found[1]].append(item)
        if found[0] > sizes[item]:
            free.add(found[0] - sizes[item], found[1])
    return rows


def pack_block(docs: list[tuple[int | None, bytes]], row_tokens: int, pad_id: int) -> pa.RecordBatch:
    """Packed rows for documents given as (id, little-endian int32 token ids)."""
    width = 4 * row_tokens
    segments = [(doc_id, at // 4, ids[at:at + width])
                for doc_id, ids in docs for at in range(0, len(ids), width)]
    columns: list[list] = [[] for _ in PACKED]
    for row in best_fit_decreasing([len(s[2]) // 4 for s in segments], row_tokens):
        parts = [segments[i] for i in row]
        lengths = [len(p[2]) // 4 for p in parts]
        n = sum(lengths)
        positions = np.concatenate([np.arange(k, dtype="<i4") for k in [*lengths, row_tokens - n]])
        values = (b"".join(p[2] for p in parts) + np.full(row_tokens - n, pad_id, "<i4").tobytes(),
                  positions.tobytes(), np.cumsum([0, *lengths], dtype="i4"),
                  [p[0] for p in parts], [p[1] for p in parts], n)
        for column, value in zip(columns, values, strict=True):
            column.append(value)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, PACKED, strict=True)], schema=PACKED)


def pack_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                   row_tokens: int = ROW_TOKENS, pad_id: int = 0) -> DataFrame:
    """Tokenize whole texts and pack them into rows of ``row_tokens`` ids.

    Every output row holds ``ids`` and ``positions`` (little-endian int32, one row of
    the id and position matrices; positions restart at 0 with every segment and in the
    padding), ``cu_seqlens`` (cumulative segment lengths from 0), ``doc_ids`` and
    ``doc_starts`` (each segment's document and its first token there) and
    ``n_tokens`` (ids before the padding).  Null and empty texts have no tokens and
    appear in no row.  Repeated rows are packed as often as they occur; a null id
    stays null.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, block, held = byte_encoding(shipped.value), [], 0
        for whole in batches:
            for batch in rows_in_parts(whole):
                for doc_id, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                    ids = np.array(encode_text(encoding, text or ""), "<i4").tobytes()
                    block.append((doc_id, ids))
                    held += len(ids) // 4
                    if held >= BLOCK_TOKENS:
                        yield from sliced(pack_block(block, row_tokens, pad_id))
                        block, held = [], 0
        if held:
            yield from sliced(pack_block(block, row_tokens, pad_id))

    def sliced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return rows_in_parts(batch, 256)

    return in_small_batches(docs).selectExpr(f"CAST(`{id_col}` AS BIGINT)", f"`{text_col}`").mapInArrow(run, PACKED_DDL)


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed training rows of 2,048 tokens."""
    return pack_documents(read(spark, root, "documents"), load_ranks())
