"""Removal of long byte strings that already occurred earlier in the corpus.

A byte goes if it lies in a string of ``least`` bytes that also starts at an earlier
place.  Sorting all suffixes of a large corpus is not affordable, so places that can
match are found first and only those enter a suffix array.

1. Every window of ``least`` bytes has an anchor: its substring of 32 bytes with the
   smallest hash.  Equal windows have equal anchors.  The windows of one anchor make
   one stretch of text; of equal stretches all but the first are repeats throughout.
2. Different stretches around equal anchors may still share windows.  Only they are
   read again.  An enhanced suffix array over them is scanned with a stack for its
   common-prefix intervals.  An interval whose occurrences differ in the byte before
   them is a maximal repeat, reported with all its occurrences.
3. An anchor with very many different stretches, such as a line that most documents
   hold, is split into its single windows, which spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.bpe import rows_in_parts
from shopstream.llm.tables import in_small_batches, read, small_side, stored

LEAST_BYTES = 100
ANCHOR_BYTES = 32
SPLIT_STRETCHES = 64
CHUNK_ROWS = 200_000
# A comparison takes up to some hundred times as much memory.
CHUNK_BYTES = 1 << 18
# Up to so many texts, the places to compare are sent to all tasks and no text is shuffled.
BROADCAST_TEXTS = 200_000

# What is to be done with a part of a text: nothing more, it is a repeat; compare it with
# others of its key; or compare its single windows.
REPEAT, COMPARE, SPLIT = 0, 1, 2

#: ``doc`` and ``version`` name a text, ``start`` and ``stop`` a part of its bytes.  ``key`` and
#: ``content`` are hashes of an anchor and its stretch; later ``content`` says what is to be done.
PARTS = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()),
                   ("version", pa.int32()), ("stop", pa.int32())])
PARTS_DDL = "key long, content long, doc long, start int, version int, stop int"
#: The same with the bytes to compare.  A single window needs none: its key tells it apart.
TEXTS = PARTS.append(pa.field("bytes", pa.binary()))
TEXTS_DDL = f"{PARTS_DDL}, bytes binary"


def anchored_stretches(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and stop of each stretch of windows that share an anchor."""
    if len(text) < least:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.frombuffer(text, np.uint8).astype(np.uint64)
    span = 1
    while span < ANCHOR_BYTES:
        hashes = hashes[:-span] * np.uint64(0x9E3779B97F4A7C15) + hashes[span:]
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        span *= 2
    lowest, at, span = hashes, np.arange(len(hashes)), 1
    choices = least - ANCHOR_BYTES + 1
    while span < choices:
        step = min(span, choices - span)
        right = lowest[step:] < lowest[:-step]
        lowest = np.where(right, lowest[step:], lowest[:-step])
        at = np.where(right, at[step:], at[:-step])
        span += step
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    stops = np.append(starts[1:], len(at)) - 1 + least
    return hashes[at[starts]].view(np.int64), starts, stops


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it in any column, and in the first row."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for column in columns:
        out[1:] |= column[1:] != column[:-1]
    return out


def _earliest(group: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True for rows at the place of their group's first row; groups begin where ``group`` is true."""
    first = np.maximum.accumulate(np.where(group, np.arange(len(group)), 0))
    return (doc == doc[first]) & (start == start[first])


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                      schema=schema)


def _repeats(doc: np.ndarray, start: np.ndarray, version: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Repeats as parts, those of a text joined where they overlap; the key only spreads them."""
    order = np.lexsort((stop, start, version, doc))
    doc, start, version, stop = (c[order].astype(np.int64) for c in (doc, start, version, stop))
    new = _changes(doc, version)
    new[1:] |= start[1:] > stop[:-1]
    begins = np.flatnonzero(new)
    ends = np.maximum.reduceat(stop, begins) if len(begins) else stop
    doc, start = doc[begins], start[begins]
    return _batch(PARTS, (doc * 1_000_003 + start) * 0x5851F42D4C957F2D, np.full(len(doc), REPEAT), doc, start,
                  version[begins], ends)


def _find_stretches(batches: Iterator[pa.RecordBatch], least: int, rows_held: int = CHUNK_ROWS,
                    piece_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts; those that repeat among the ``rows_held`` at hand are decided at once.

    Long texts are read in pieces that overlap, so that each window lies in one of them.
    """
    found: list[tuple[np.ndarray, ...]] = []
    held = 0

    def settle() -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        found.clear()
        order = np.lexsort(columns[4::-1])
        columns = [c[order] for c in columns]
        kept = _earliest(_changes(*columns[:2]), columns[2], columns[3])
        yield _batch(PARTS, *[c[kept] for c in columns])
        yield _repeats(*[c[~kept] for c in columns[2:]])

    for whole in batches:
        for batch in rows_in_parts(whole):
            for doc, version, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                data = (text or "").encode()
                for at in range(0, len(data) - least + 1, piece_bytes):
                    piece = data[at:at + piece_bytes + least - 1]
                    keys, starts, stops = anchored_stretches(piece, least)
                    digests = [xxhash.xxh3_64_intdigest(piece[a:b]) | 4
                               for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
                    found.append((keys, np.array(digests, np.uint64).view(np.int64), np.full(len(keys), doc),
                                  starts + at, np.full(len(keys), version), stops + at))
                    held += len(keys)
                    if held >= rows_held:
                        yield from settle()
                        held = 0
    if found:
        yield from settle()


def _whole_keys(batches: Iterator[pa.RecordBatch], limit: int, measure: str) \
        -> Iterator[tuple[pa.Table, bool, bool]]:
    """Tables of rows sorted by ``key``, cut between keys once they reach the limit.

    A key that fills a table by itself comes in pieces.  The flags say that a table begins
    with a further piece of the key before it, and that its last key goes on in the next.
    """
    held: list[pa.RecordBatch] = []
    continued = False
    for batch in batches:
        held.append(batch)
        if sum(getattr(b, measure) for b in held) >= limit:
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            yield table.slice(0, cut or len(keys)), continued, not cut
            held, continued = (table.slice(cut).to_batches(), False) if cut else ([], True)
    if held:
        yield pa.Table.from_batches(held), continued, False


def _compare_stretches(batches: Iterator[pa.RecordBatch], chunk_rows: int, split: int) -> Iterator[pa.RecordBatch]:
    """Repeats, and the stretches still to compare, from stretches sorted by all columns."""
    last: list[np.ndarray] | None = None
    for table, continued, goes_on in _whole_keys(batches, chunk_rows, "num_rows"):
        columns = [c.to_numpy() for c in table.columns]
        known = columns[1] == REPEAT
        yield _batch(PARTS, *[c[known] for c in columns])
        columns = [c[~known] for c in columns]
        if not len(columns[0]):
            continue
        carried = int(continued and last is not None)
        if carried:
            columns = [np.concatenate([a, b]) for a, b in zip(last, columns, strict=True)]
        group = _changes(*columns[:2])
        begin = int(np.flatnonzero(group)[-1])
        last = [c[begin:begin + 1] for c in columns]
        key = np.cumsum(_changes(columns[0])) - 1
        kinds = np.bincount(key, weights=group)
        kinds[0] += (split + 1) * continued
        kinds[-1] += (split + 1) * goes_on
        kept = _earliest(group, *columns[2:4])
        again = ~kept
        kept &= (kinds[key] > 1) & _changes(*columns)
        kept[:carried] = False
        columns[1] = np.where(kinds[key] > split, SPLIT, COMPARE)
        yield _batch(PARTS, *[c[kept] for c in columns])
        yield _repeats(*[c[again] for c in columns[2:]])


def _read_parts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the parts to compare; a part to be split gives one row per window."""
    for whole in batches:
        for batch in rows_in_parts(whole):
            stretches: list[tuple] = []
            windows: list[tuple] = []
            for doc, version, text, parts in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                data = (text or "").encode()
                for part in parts:
                    start, stop = part["start"], part["stop"]
                    if part["content"] == COMPARE:
                        stretches.append((part["key"], COMPARE, doc, start, version, stop, data[start:stop]))
                    else:
                        windows += [(xxhash.xxh3_64_intdigest(data[at:at + least]), doc, at, version)
                                    for at in range(start, stop - least + 1)]
            if stretches:
                yield _batch(TEXTS, *zip(*stretches, strict=True))
            if windows:
                hashes, *places = zip(*windows, strict=True)
                columns = [np.array(hashes, np.uint64).view(np.int64), *map(np.array, places)]
                order = np.lexsort(columns[::-1])
                key, doc, start, version = (c[order] for c in columns)
                kept = _earliest(_changes(key), doc, start)
                found = _batch(PARTS, key[kept], np.full(kept.sum(), SPLIT), doc[kept], start[kept], version[kept],
                               start[kept] + least)
                for part in (found, _repeats(doc[~kept], start[~kept], version[~kept], start[~kept] + least)):
                    yield part.append_column(TEXTS[-1], pa.nulls(part.num_rows, pa.binary()))


def maximal_repeats(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, opening: np.ndarray,
                    least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and occurrences (suffix numbers) of the maximal repeats of at least ``least`` bytes.

    Suffix i is ``data[starts[i]:stops[i]]``.  ``opening`` marks those with no byte before
    them, which cannot be extended to the left.
    """
    lengths = stops - starts
    width = int(lengths.max())
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    rows[np.arange(width) >= lengths[:, None]] = 0
    order = np.argsort(rows.view(f"V{width}").ravel(), kind="stable")
    rows, lengths = rows[order], lengths[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(lengths[1:], lengths[:-1]))
    # diverse[j] - diverse[i] > 0: the suffixes from i to j do not all follow the same byte.
    left = np.where(opening[order], -1, padded[starts[order] - 1].astype(np.int64))
    diverse = np.concatenate([[0], np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0))])
    near = common >= least
    stack: list[tuple[int, int]] = []
    for at in np.flatnonzero(near | np.concatenate([[False], near[:-1]])).tolist():
        depth, since = int(common[at]), at
        while stack and stack[-1][0] > depth:
            length, since = stack.pop()
            if diverse[at] > diverse[since]:
                yield length, order[since:at + 1]
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, since))
    while stack:
        length, since = stack.pop()
        if diverse[-1] > diverse[since]:
            yield length, order[since:]


def _compare_texts(batches: Iterator[pa.RecordBatch], least: int, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """The repeats among parts with their bytes, which come sorted by key and place."""
    last: list[np.ndarray] | None = None
    for table, continued, _ in _whole_keys(batches, chunk_bytes, "nbytes"):
        columns = [c.to_numpy() for c in table.columns[:-1]]
        task = columns[1]
        yield _batch(PARTS, *[c[task == REPEAT] for c in columns])
        windows = [c[task == SPLIT] for c in columns]
        if len(windows[0]):
            if continued and last is not None:
                windows = [np.concatenate([a, b]) for a, b in zip(last, windows, strict=True)]
            group = _changes(windows[0])
            begin = int(np.flatnonzero(group)[-1])
            last = [c[begin:begin + 1] for c in windows]
            again = ~_earliest(group, *windows[2:4])
            yield _repeats(*[c[again] for c in windows[2:]])
        rows = np.flatnonzero(task == COMPARE)
        if len(rows):
            texts = table.column("bytes").take(pa.array(rows)).to_pylist()
            yield _compare_bytes(texts, *[c[rows] for c in columns[2:5]], least)


def _compare_bytes(texts: list[bytes], doc: np.ndarray, start: np.ndarray, version: np.ndarray,
                   least: int) -> pa.RecordBatch:
    """All but the earliest occurrence of every maximal repeat in the given parts."""
    sizes = np.array([len(text) for text in texts])
    counts, ends = sizes - least + 1, np.cumsum(sizes)
    # One suffix for each window; the part it lies in, and how far.
    part = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
    doc, start, version = doc[part], start[part] + offset, version[part]
    order = np.lexsort((start, doc))
    place = np.empty(len(part), np.int64)
    place[order] = np.cumsum(_changes(doc[order], start[order]))
    members, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for length, found in maximal_repeats(np.frombuffer(b"".join(texts), np.uint8), (ends - sizes)[part] + offset,
                                         ends[part], offset == 0, least):
        later = found[place[found] > place[found].min()]
        members.append(later)
        lengths.append(np.full(len(later), length))
    at = np.concatenate(members)
    return _repeats(doc[at], start[at], version[at], start[at] + np.concatenate(lengths))


def _whole_characters(data: bytes, part: dict[str, int]) -> dict[str, int]:
    """``part`` of UTF-8 bytes, widened over the characters that its edges halve."""
    start, stop = part["start"], part["stop"]
    while data[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop += 1
    return {"start": start, "stop": stop}


def _cut(batches: Iterator[pa.RecordBatch], characters: bool) -> Iterator[pa.RecordBatch]:
    """Join the repeats of each text and take them out."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for whole in batches:
        for batch in rows_in_parts(whole):
            spans_of, kept_of = [], []
            for text, parts in zip(*map(pa.Array.to_pylist, batch.columns[2:]), strict=True):
                data, spans, kept, end = (text or "").encode(), [], [], 0
                for part in sorted(parts or [], key=lambda p: p["start"]):
                    if characters:
                        part = _whole_characters(data, part)
                    if spans and part["start"] <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(spans[-1]["stop"], part["stop"])
                    else:
                        spans.append(part)
                for span in spans:
                    kept.append(data[end:span["start"]])
                    end = span["stop"]
                spans_of.append(spans)
                kept_of.append(b"".join([*kept, data[end:]]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(spans_of, kind), pa.array(kept_of, pa.binary())],
                names=["id", "carried", "spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   least: int = LEAST_BYTES, split: int = SPLIT_STRETCHES, chunk_rows: int = CHUNK_ROWS,
                   chunk_bytes: int = CHUNK_BYTES, carry: tuple[str, ...] = (), characters: bool = False) -> DataFrame:
    """Take out every byte that lies in a repeated string of ``least`` bytes.

    Texts are UTF-8 bytes.  A string is a repeat if it also starts earlier: in a text with
    a smaller id (a long), or further ahead in the same text.  Returns ``id_col``, ``spans``
    (start and stop of the removed runs) and ``kept`` (the remaining bytes), one row per
    input row.  A null text is empty.  Repeated rows are one place, so neither is a repeat
    of the other; different texts with one id are ordered by start alone.  A null id comes
    before all others.  The columns in ``carry`` come back in a struct ``carried``; others
    are ignored.  With ``characters``, a character that a repeat begins or ends in goes as a
    whole, so that ``kept`` is UTF-8 again.

    An anchor with more than ``split`` different stretches is compared window by window.
    A task holds about ``chunk_rows`` stretches or ``chunk_bytes`` bytes at a time.  None of
    these changes the result.
    """
    if least < ANCHOR_BYTES:
        raise ValueError(f"least must be at least {ANCHOR_BYTES}")
    texts = in_small_batches(docs).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("doc"),
        # Tells different texts with one id apart.
        F.shiftright(F.xxhash64(text_col), 33).cast("int").alias("version"), F.col(text_col).alias("text"),
        F.struct(*[F.col(c) for c in carry or (id_col,)]).alias("carried"))
    place, order = ["doc", "version"], ["key", "content", "doc", "start", "version"]
    parts = stored(texts.select(*place, "text")
                   .mapInArrow(lambda b: _find_stretches(b, least, chunk_rows, chunk_bytes), PARTS_DDL)
                   .repartition("key").sortWithinPartitions(*order)
                   .mapInArrow(lambda b: _compare_stretches(b, chunk_rows, split), PARTS_DDL))
    wanted = stored(parts.where(F.col("content") != REPEAT).groupBy(*place)
                    .agg(F.collect_list(F.struct("key", "content", "start", "stop")).alias("parts")))
    compared = texts.join(small_side(wanted, BROADCAST_TEXTS), place).select(*place, "text", "parts") \
        .mapInArrow(lambda b: _read_parts(b, least), TEXTS_DDL) \
        .repartition("key").sortWithinPartitions(*order).mapInArrow(lambda b: _compare_texts(b, least, chunk_bytes), PARTS_DDL)
    spans = parts.where(F.col("content") == REPEAT).union(compared).groupBy(*place) \
        .agg(F.collect_list(F.struct("start", "stop")).alias("parts"))
    carried = texts.schema["carried"].dataType.simpleString()
    out = texts.join(spans, place, "left").select("id", "carried", "text", "parts").mapInArrow(
        lambda b: _cut(b, characters), f"id long, carried {carried}, spans array<struct<start: int, stop: int>>, kept binary")
    return out.select(F.col("id").alias(id_col), "spans", "kept", *["carried"] * bool(carry))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    docs = read(spark, root, "documents")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["stop"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
