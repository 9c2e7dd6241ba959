"""Packing: exact round trip, fits no worse than a plain search for the tightest row."""

import random

import numpy as np

from shopstream.llm import packing
from shopstream.llm.packing import best_fit_decreasing, byte_encoding, encode_text, load_ranks, pack_documents


def plain_best_fit(sizes, capacity):
    rows, free = [], []
    for size in sorted(sizes, reverse=True):
        fits = [(space, i) for i, space in enumerate(free) if space >= size]
        if fits:
            at = min(fits)[1]
        else:
            at = len(rows)
            rows.append([])
            free.append(capacity)
        rows[at].append(size)
        free[at] -= size
    return rows


def test_tree_search_finds_the_tightest_row():
    draw = random.Random(3)
    for capacity in (1, 7, 8, 64, 100):
        for _ in range(60):
            sizes = [draw.randint(1, capacity) for _ in range(draw.randrange(60))]
            rows = best_fit_decreasing(sizes, capacity)
            assert sorted(i for row in rows for i in row) == list(range(len(sizes)))
            assert all(sum(sizes[i] for i in row) <= capacity for row in rows)
            # Among rows with equal space either may be chosen; the filled lengths agree.
            assert sorted(sum(sizes[i] for i in row) for row in rows) == \
                sorted(map(sum, plain_best_fit(sizes, capacity)))


def test_every_token_comes_back(spark):
    draw, ranks = random.Random(4), load_ranks()
    texts = [" ".join(draw.choices(["alpha", "be", "gamma!", "42"], k=k)) for k in (0, 1, 3, 90, 500, 7, 7, 31)]
    rows = [*enumerate(texts), (90, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encode, found = byte_encoding(ranks).encode_ordinary, {}
    for row in pack_documents(docs, ranks, row_tokens=32, pad_id=9).collect():
        ids, positions = (np.frombuffer(row[c], "<i4") for c in ("ids", "positions"))
        assert len(ids) == len(positions) == 32 and row.cu_seqlens[-1] == row.n_tokens
        assert set(ids[row.n_tokens:]) <= {9}
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert list(positions[a:b]) == list(range(b - a))
            found.setdefault(doc, {})[start] = list(ids[a:b])
    assert {d: sum((p for _, p in sorted(parts.items())), []) for d, parts in found.items()} == \
        {d: ids for d, t in rows if (ids := encode(t or ""))}
    assert pack_documents(docs.limit(0), ranks).count() == 0


def test_long_runs_of_blanks(monkeypatch):
    encoding, draw = byte_encoding(load_ranks()), random.Random(5)
    text = "a" + " " * 2_000_000 + "b\n"
    assert encoding.decode(encode_text(encoding, text)) == text
    monkeypatch.setattr(packing, "BLANK_CHARS", 5)
    monkeypatch.setattr(packing, "LONG_BLANK", packing.regex.compile(r"\s{5,}"))
    for _ in range(500):
        text = "".join(draw.choices("ab1! \n\t\u3000", (1, 1, 1, 1, 9, 5, 2, 1), k=draw.randrange(60)))
        assert encode_text(encoding, text) == encoding.encode_ordinary(text)
