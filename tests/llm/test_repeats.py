"""Repeat removal against a search for every single window."""

import random

import pytest

from shopstream.llm import repeats


def plain_removal(rows, least):
    """Remaining bytes of each row; rows are (id, text)."""
    places = {}
    for doc, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - least + 1):
            key = data[at:at + least]
            places[key] = min(places.get(key, (1 << 70, 0)), (-1 if doc is None else doc, at))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - least + 1):
            if places[data[at:at + least]] < (-1 if doc is None else doc, at):
                gone[at:at + least] = [True] * least
        out.append((doc, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def corpus(seed, least):
    draw = random.Random(seed)
    pool = ["the", "of", "é", "and\n", *("".join(draw.choices("abcdefgh", k=draw.randint(3, 9))) for _ in range(400))]
    prose = lambda n: " ".join(draw.choices(pool, k=n))
    lines = [prose(least // 5 + 12) for _ in range(3)]
    texts = []
    for i in range(160):
        text = prose(draw.randrange(90))
        if i % 3 == 0:
            text += draw.choice(lines) + prose(draw.randrange(9))
        if i % 5 == 0 and texts:
            other = draw.choice(texts)
            a = draw.randrange(len(other) + 1)
            text = text[:50] + other[a:a + draw.randrange(least * 3)] + text[50:]
        if i % 11 == 0 and texts:
            text = draw.choice(texts)
        texts.append(text)
    texts += ["a" * 500, "ab" * 200, "x" + "ab" * 120, lines[0] * 3, lines[1][:least], lines[1][1:least]]
    draw.shuffle(texts)
    return [*enumerate(texts), (900, None), (901, ""), (5, texts[5]), (None, lines[2]), (7, lines[0] + texts[8])]


@pytest.mark.parametrize(("least", "split", "rows"), [(100, 64, 200_000), (100, 1, 5), (60, 2, 40), (40, 64, 300), (32, 3, 200_000)])
def test_equals_plain_search(spark, least, split, rows):
    options = {"split": split, "chunk_rows": rows, "chunk_bytes": rows * 20}
    data = corpus(least + split, least)
    docs = spark.createDataFrame([(*r, "x") for r in data], "doc_id long, text string, key string").repartition(5)
    found = [(r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs, least=least, **options).collect()]
    expected = plain_removal(data, least)
    order = lambda r: (str(r[0]), r[1])
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_one_line_over_many_small_batches(spark):
    """A key with more rows than a chunk holds arrives in pieces."""
    line = "a line that very many texts hold, long enough to be taken out wherever it comes again, they say; " * 2
    data = [(i, f"{i:05d} before " + line + f"after {i * 7919}") for i in range(300)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        docs = spark.createDataFrame(data, "doc_id long, text string").repartition(9)
        for split in (64, 10 ** 6):
            found = repeats.remove_repeats(docs, split=split, chunk_rows=10, chunk_bytes=10 ** 6 if split > 64 else 500)
            assert sorted((r.doc_id, bytes(r.kept)) for r in found.collect()) == plain_removal(data, 100)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeat_groups_list_all_occurrences():
    import numpy as np
    text = b"xxabcdeyyabcdezzabcdqq"
    at = np.arange(len(text))
    found = {(n, text[m[0]:m[0] + n], tuple(sorted(m.tolist()))) for n, m in repeats.maximal_repeats(
        np.frombuffer(text, np.uint8), at, np.full(len(text), len(text)), at == 0, 3)}
    assert found == {(5, b"abcde", (2, 9)), (4, b"abcd", (2, 9, 16))}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).count() == 0


def test_stretches_are_held_in_limited_numbers():
    import pyarrow as pa
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdefgh ", k=20_000)) for _ in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array([0] * 40, pa.int32()), pa.array(texts)],
                                       names=["doc", "version", "text"])
    sizes = [b.num_rows for b in repeats._find_stretches(iter([batch]), 100, 1000, 2000)]
    assert sum(sizes) > 10_000 and max(sizes) < 1200
