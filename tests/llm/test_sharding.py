"""Shards: every record once, gapless slots, nearly equal sizes."""

import random
from collections import defaultdict

import pytest

from shopstream.llm.sharding import balanced_shards


def shards_of(df, **options):
    found = defaultdict(list)
    for row in balanced_shards(df, "id", "size", **options).collect():
        found[row.shard].append(row)
    return found


@pytest.mark.parametrize("hot", [False, True])
def test_balance_and_slots(spark, hot):
    draw = random.Random(1)
    rows = [(7 if hot and i % 3 else i, 16 + int(draw.paretovariate(1.3) * 100) % 20000, f"t{i}") for i in range(4000)]
    rows += [(None, 16, None), rows[0], rows[0]]
    found = shards_of(spark.createDataFrame(rows, "id long, size long, key string"), shards=10)
    assert sorted(map(str, ((r.id, r.size, r.key) for s in found.values() for r in s))) == sorted(map(str, rows))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in found.values())
    sizes = [sum(r.size for r in found[s]) for s in range(10)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 10


def test_few_and_no_records(spark):
    df = spark.createDataFrame([(1, 50), (2, 16), (3, 0)], "id long, size long")
    assert sorted(len(s) for s in shards_of(df, shards=4).values()) in ([1, 1, 1], [1, 2])
    assert not shards_of(df.limit(0), shards=4)
