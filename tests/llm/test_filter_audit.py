"""The filter audit against filters that are really applied one after another."""

import random
from itertools import permutations

import numpy as np
import pytest

from shopstream.llm import filter_audit
from shopstream.llm.filter_audit import MEASURES


def plain_audit(rows, filters):
    """``rows`` are (part, set of failed filters, good, toxic); every order is played through."""
    out = {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        removed_in_all = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                removed_in_all[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[1] for r in mine) - len(gone),
                    sum(r[1] == {name} for r in mine), sum(r[2] for r in gone), sum(r[3] for r in gone), name]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = removed_in_all[row[-1]]
    return out


def found(audit):
    return {(r.part, r.filter_order, r.step): [r[m] for m in MEASURES] for r in audit.collect()}


def test_equals_filters_applied_in_turn(spark):
    draw = random.Random(11)
    rows = [(draw.choice(["x", "y", None]), {f for f in "ABC" if draw.random() < 0.4}, draw.random() < 0.3,
             draw.random() < 0.3) for _ in range(300)]
    table = [(part, *[True if f in failed else draw.choice([False, None]) for f in "ABC"], good, toxic or None, 7)
             for part, failed, good, toxic in rows]
    marked = spark.createDataFrame(table, "part string, A boolean, B boolean, C boolean, good boolean, "
                                          "toxic boolean, cell int")
    assert found(filter_audit.audit_filters(marked, "ABC")) == plain_audit(rows, "ABC")
    assert filter_audit.audit_filters(marked.limit(0), "ABC").count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(marked, "")


def test_one_filter_and_long_names(spark):
    marked = spark.createDataFrame([("p", True, False)], "part string, short boolean, loud boolean") \
        .selectExpr("*", "false good", "true toxic")
    assert found(filter_audit.audit_filters(marked, ["short"])) == {("p", "short", 1): [0, 1, 0, 1, 0, 1, 1]}
    assert {k[1] for k in found(filter_audit.audit_filters(marked, ["short", "loud"]))} == {"short,loud", "loud,short"}


def test_counts_beyond_double_precision():
    counts = np.full((2, 2, 3), 2 ** 55 + 1)
    orders, measures = filter_audit.interactions(counts)
    assert (measures["kept"] == [[2 ** 56 + 2, 2 ** 55 + 1]] * 2).all()


def words(text):
    return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]


def failed(number, docs):
    text = docs[number][1] or ""
    n = len(words(text))
    out = {"A"} if n < 100 else set()
    out |= {"B"} if 100 * len(set(words(text))) < 80 * n else set()
    out |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else set()
    out |= {"D"} if set(text) & set("#$%&*|") else set()
    # A null id counts as the smallest.
    place = [-1 if d[0] is None else d[0] for d in docs]
    return out | ({"E"} if any((d[1] or "") == text and p < place[number] for d, p in zip(docs, place)) else set())


def test_all_documents(spark, tmp_path):
    draw = random.Random(12)
    texts = [None, "", " \t\n", "One two", "A" * 12 + " b" * 98, "w\xa0w " * 100, "a|b", "É" * 9 + "E",
             " ".join(map(str, range(100))), " ".join(map(str, range(79))) + " x" * 21, " ".join(map(str, range(99))),
             "\x0b".join(["long"] * 50_000)]
    docs = [(i, draw.choice(texts), draw.choice(["en", "", None])) for i in range(80)]
    docs += [(None, "no id", "en"), (99, "no id", "de"), (3, "twice", "en"), (3, "twice", "en"), (98, "twice", "en")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 90, 2)] + [(500, 1, 1), (None, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 AS A", "2 AS part") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good, toxic = ({row[0] for row in labels if row[k] == 1 and row[0] is not None} for k in (1, 2))
    rows = [(lang or "", failed(n, docs), i in good, i in toxic) for n, (i, _, lang) in enumerate(docs)]
    assert found(filter_audit.document_filter_audit(spark, str(tmp_path))) == plain_audit(rows, "ABCDE")
