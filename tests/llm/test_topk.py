"""Nearest vectors against a comparison with every vector."""

import random

import pytest

from shopstream.llm.topk import top_inner_products


@pytest.mark.parametrize("scale", [3, 200, 10 ** 9])
def test_equals_full_comparison(spark, scale):
    draw = random.Random(scale)
    vectors = {i: [draw.randint(-scale, scale) for _ in range(6)] for i in range(700)}
    vectors |= {i: [scale, 1, 0, 0, 0, -2] for i in range(700, 1000)}
    vectors |= {2000: [1, 2], 2001: [3, -4]}
    rows = [*vectors.items(), (5, vectors[5]), (3000, None), (None, vectors[5]), (3001, [1, None])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "id long, vector array<long>, floor string")
    found = top_inner_products(df, df.where("id % 25 = 0"), 4, shard_rows=150, query_rows=15).collect()
    expected = set()
    for q, own in vectors.items():
        if q % 25 == 0:
            others = [(-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors.items()
                      if i != q and len(v) == len(own)]
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(others)[:4], 1)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, [1, 2])], "id long, vector array<long>")
    assert top_inner_products(df, df, 3).count() == 0
    assert top_inner_products(df.limit(0), df.limit(0), 3).count() == 0
