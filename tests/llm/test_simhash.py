"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from shopstream.llm.components import connected_components
from shopstream.llm.simhash import fingerprint, linked_fingerprints, near_duplicate_groups


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def plain_fingerprint(text, n=4):
    words = text.translate({i: i + 32 for i in range(65, 91)})
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return signed(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))


def test_fingerprint_definition():
    for text in ("", " \t", "One", "a b c", "A b\x0bc d É é f", "x y z w " * 9, "a\x85b c d \x1c e f"):
        assert fingerprint(text) == plain_fingerprint(text), repr(text)
    assert fingerprint(None) == 0


@pytest.mark.parametrize("max_bits", [1, 3, 4, 7])
def test_links_equal_all_pairs(spark, max_bits):
    draw, values = random.Random(max_bits), {0, (1 << 64) - 1}
    for _ in range(40):
        base = draw.getrandbits(64)
        values |= {base ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(9))) for _ in range(12)}
    values = sorted(map(signed, values))
    expected = {(a, b) for i, a in enumerate(values) for b in values[i + 1:]
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    found = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits)
    assert {tuple(r) for r in found.collect()} == expected


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (60, 50), (60, 70), (70, 80), (9, 9)] + \
        [(200, 200 + i) for i in range(1, 30)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 50 for i in (50, 60, 70, 80)}, **{200 + i: 200 for i in range(30)}}


def test_groups_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text + " more", "a"), (3, text + " more", "a"), (9, None, None), (8, "", "b"),
            (7, "something else entirely here", "b"), (None, text, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((str(r.doc_id), r.component_id) for r in near_duplicate_groups(docs).collect())
    assert found == [("3", 3), ("3", 3), ("5", 3), ("7", 7), ("8", 8), ("9", 8), ("None", 3)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
