"""Licence matches against a comparison of every block with every template."""

import random
import re

import pytest

from shopstream.llm.licenses import NOTICES, PHRASES, THRESHOLD, find_notices, license_scan


def common(a, b):
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last, row = row, [0]
        for i, y in enumerate(b):
            row.append(last[i] + 1 if x == y else max(last[i + 1], row[i]))
    return row[-1]


def plain_labels(text):
    """Number of words, places of the phrases, and labels of notices found anywhere in the text."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                     if words[i:i + len(phrase.split())] == phrase.split())
    labels = set()
    for notice in NOTICES:
        parts = notice.text.split()
        for start in range(len(words)):
            for stop in range(start + 1, min(len(words), start + len(parts) * 3 // 2) + 1):
                # A span that begins and ends with words of the notice, none of them spare.
                span = words[start:stop]
                n = common(parts, span) if span[0] in parts and span[-1] in parts else 0
                if n >= THRESHOLD * len(parts) and n > common(parts, span[1:]) and n > common(parts, span[:-1]) \
                        and set(notice.needs) <= set(span) and not set(notice.excludes) & set(span):
                    labels.add(notice.label)
    return len(words), phrases, labels


def test_equals_comparison_of_all_blocks(spark):
    draw = random.Random(2)
    pool = ["word", "the", "License", "MIT", "under", "é", "apache", "version", "2", "of", "this", "work", "is"]
    templates = [*PHRASES, *(n.text for n in NOTICES)]
    rows = []
    for doc in range(150):
        words = draw.choices(pool, k=draw.randrange(200))
        for _ in range(doc % 4):
            notice = [w for w in draw.choice(templates).split() if draw.random() < 0.93]
            at = draw.randrange(len(words) + 1)
            words[at:at] = [w.upper() if doc % 2 else w for w in notice]
        rows.append((doc, draw.choice([" ", "\n", ", ", "-"]).join(words), None))
    rows += [(900, None, "x"), (900, None, "x"), (None, "CC BY-NC", "x"), (901, "", "x"),
             (902, "under the mit LİCENSE", "x"), (903, "under the mit license under the MIT License", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, matches string")
    got = sorted(((str(r.doc_id), r.n_words, sorted((m.first_word, m.label) for m in r.matches if m.is_phrase),
                   {m.label for m in r.matches if not m.is_phrase}) for r in find_notices(docs).collect()), key=str)
    assert got == sorted(((str(d), *plain_labels(t)) for d, t, _ in rows), key=str)
    assert sum(bool(m) for *_, m in got) > 30
    assert find_notices(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "labels"), [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "cc-by-nd"),
    ("Licensed under the GNU Lesser General Public License version 3", "lgpl-3"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
    ("licensed under the Eclipse Public License, Version 2.0", ""),
    ("Licensed under the Apache License, Version 2.0 (the License)", "apache-2"),
    ("2 0 version license apache the under licensed", ""),
    ("word " * 100_000 + "under the MIT license", "mit")])
def test_labels_of_common_notices(spark, tmp_path, text, labels):
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = license_scan(spark, str(tmp_path)).first()
    assert row.labels == labels and (row.score > 0) == bool(labels)
    assert row.base_labels == ",".join(sorted({label for _, label in plain_labels(text[-500:])[1]}))
