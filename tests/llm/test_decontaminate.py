"""Planted benchmark passages against a comparison of every alignment."""

import random
import re

from shopstream.llm.decontaminate import find_contamination


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def plain_overlap(item, doc):
    best = 0
    for shift in range(-len(item), len(doc)):
        run = 0
        for at, word in enumerate(item):
            if 0 <= at + shift < len(doc):
                run = max(0, run + (1 if doc[at + shift] == word else -1))
                best = max(best, run)
    return best


def test_planted_passages(spark):
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)] + ["the", "of"] * 40
    prose = lambda n: draw.choices(vocabulary, k=n)
    items = {i: prose(draw.randint(17, 50)) for i in range(12)}
    docs, planted = [], set()
    for doc in range(120):
        body, item = prose(draw.randrange(5, 200)), doc % 12
        passage = list(items[item])
        if doc % 3 == 1:
            passage = [w if i % 6 else "changed" for i, w in enumerate(items[item])]
        if doc % 3:
            at = draw.randrange(len(body))
            body[at:at] = passage
            planted.add((doc, item))
        docs.append((doc, "  ".join(body).title() + ".", "x"))
    docs += [(500, None, None), (501, "", "x"), (None, " ".join(items[3]), "x"), docs[1], (502, "two words", "x")]
    bench = [(i, " ".join(w)) for i, w in items.items()] + [(0, " ".join(items[0])), (None, None), (77, "short one")]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                               spark.createDataFrame(bench, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id): r.overlap for r in found}
    assert len(got) == len(found) and got.keys() == planted | {(None, 3)}
    texts = {d: t for d, t, _ in docs}
    assert all(v == plain_overlap(items[i], words_of(texts[d])) for (d, i), v in got.items())


def test_replaced_words(spark):
    item = [f"w{i}" for i in range(40)]
    docs = [(step, " ".join("other" if i % step == step - 1 else w for i, w in enumerate(item)))
            for step in (2, 4, 5, 6, 9)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [4, 5, 6, 9]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m n")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert find_contamination(docs, items).count() == 1
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_short_items_and_unspaced_scripts(spark):
    chinese, thai = "春天来了花园里的花都开了小鸟在树上唱歌", "วันนี้อากาศดีมากเราไปเดินเล่นกัน"
    items = [(1, "What is a monad?"), (2, "Yes, we can"), (3, chinese), (4, thai), (5, "..."), (6, "花都开")]
    docs = [(1, "He asked: what is a MONAD, then?"), (2, "what is a big monad"), (3, "yes we can"), (4, "yes we"),
            (5, f"他说{chinese}然后走了"), (6, f"เขาพูดว่า{thai}แล้ว"), (7, "花园很大"), (8, None), (9, "...")]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2), (5, 3), (5, 6), (6, 4)]
    assert {r.overlap for r in found if r.item_id in (1, 2, 6)} == {3, 4}
