"""Token counts against the tokenizers library, on made-up odd texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shopstream.llm import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def counter(path):
    return token_counts.counter(token_counts.load_definition(path))


def expected(library, texts):
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_equals_library(library, counter):
    draw = random.Random(8)
    alphabet = "aaeeinrstT'.,!<|>0 19  \n\t\r\x0b\x1c\x85 　éßΣ字漢ำ한\U0001f600՘Ᲊ"
    texts = ["", " ", "a", "don't I'LL  we've\n\n x", "a<|endoftext|>b<|endoftext|><|endoftext|>", "<|endoftext",
             "aaaaaaaaa aaaa", "=" * 999, " " * 3000 + "x", "\n" * 1001]
    texts += ["".join(draw.choices(alphabet, k=draw.randrange(60))) for _ in range(4000)]
    assert counter.count(texts) == expected(library, texts)


def test_long_pieces_merge_alike(library, counter):
    draw = random.Random(9)
    pieces = ["".join(draw.choices("aeinrsth", k=draw.randrange(1, 400))).encode() for _ in range(200)]
    pieces += [b"a" * n for n in (1, 2, 3, 4, 5, 31, 64)]
    assert [counter.count_long(p) for p in pieces] == counter.count_short(pieces).tolist()
    image = "".join(draw.choices("ABCDEFGHIJKLMNOPabcdefghijklmnopqrstuvwxyz", k=300_000))
    assert counter.count([image]) == expected(library, [image])


def test_long_texts_in_parts(library, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(token_counts, "WORDS_KEPT", 20)
    draw = random.Random(10)
    texts = [" ".join(draw.choices(["one", "two2", "three!", "4", "é՘x"], k=k)) for k in (0, 1, 200, 30)]
    assert counter.count(texts) == expected(library, texts)


def test_later_merges_must_not_be_used_earlier():
    broken = {"a": 0, "b": 1, "ab": 2, "aba": 3}
    vocab = {s: 10 + i for i, s in enumerate(token_counts.byte_symbols())} | broken
    model = {"vocab": vocab, "merges": [["ab", "a"], ["a", "b"]]}
    with pytest.raises(ValueError, match="later merge"):
        token_counts.TokenCounter(token_counts.json.dumps({"model": model, "added_tokens": []}))


def test_documents_with_odd_rows(spark, library, path):
    rows = [(1, "Two words", "x"), (1, "Two words", "x"), (None, "no id é", "y"), (3, None, "z"), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    definition = token_counts.load_definition(path)
    out = sorted(map(tuple, token_counts.count_tokens(docs, definition).collect()), key=str)
    counts = expected(library, [text or "" for _, text, _ in rows])
    assert out == sorted(((i, len((t or "").encode()), n) for (i, t, _), n in zip(rows, counts)), key=str)
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


def test_every_document(spark, library, tmp_path):
    texts = ["word " * 1025, "word " * 1023, None]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: tuple(r)[1:] for r in token_counts.document_token_counts(spark, str(tmp_path)).collect()}
    counts = expected(library, [t or "" for t in texts])
    assert out == {i: (len(t or ""), n, n > 1024) for i, (t, n) in enumerate(zip(texts, counts))}
    assert {row[2] for row in out.values()} == {True, False}
