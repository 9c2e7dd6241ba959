"""The encoder against the tokenizers library, and the Spark operator on odd rows."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shopstream.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def definition():
    return bpe.load_definition()


def check(library, encoder, text):
    expected = library.encode(text, add_special_tokens=False).ids
    pieces = encoder.pieces(text)
    assert encoder.encode(text) == expected, repr(text)
    assert b"".join(p[0] for p in pieces) == b"".join(i.to_bytes(4, "little") for i in expected), repr(text)
    assert " ".join(p[1] for p in pieces) == library.decode(expected, skip_special_tokens=False), repr(text)


def test_equals_library(library, definition):
    encoder = bpe.encoder(definition)
    texts = ["", " ", "Hello, WORLD's  best\n\ttest 123", "a<|endoftext|>b <|startoftext|>", "<|endoftext",
             "ΣΑΣ σας ΑΣ", "İstanbul K Å é ñ", "x" * 700 + "é" * 300, "a\x1cb\x85c d​e",
             "½ ² Ⅷ ٣", "👍🏽 emoji", "don't I'LL we'Ve", "﻿bom", "inin" * 200]
    for text in texts:
        check(library, encoder, text)


def test_equals_library_on_random_text(library, definition):
    encoder, draw = bpe.encoder(definition), random.Random(5)
    alphabet = "aeinrst'.,!<|>THE 0 \n\t\r\x0b\x1c\x85  　éßΣσς́ͅǅﬁ字漢ำ한\U0001f600"
    for _ in range(3000):
        check(library, encoder, "".join(draw.choices(alphabet, k=draw.randrange(40))))


def test_long_words_merge_alike(definition):
    encoder, draw = bpe.encoder(definition), random.Random(6)
    for _ in range(300):
        word = "".join(draw.choices("aeinthrs", k=draw.randrange(2, 150)))
        parts = [encoder.vocab[c] for c in word[:-1]] + [encoder.vocab[word[-1] + encoder.suffix]]
        assert encoder._merge_long(parts) == encoder.merge(word)


def test_documents_with_odd_rows(spark, library, definition):
    rows = [(1, "Two words", "x"), (1, "Two words", "x"), (None, "no id", "y"), (3, None, "z"), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = sorted(map(tuple, bpe.encode_documents(docs, definition).collect()), key=str)
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert out == sorted(expected, key=str)
    assert bpe.encode_documents(docs.limit(0), definition).count() == 0
