"""The whole pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def words(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en' AND n_chars > 2000").limit(60).collect()
    return sorted({w for r in rows for w in r.text.split() if w.isalpha()})


def test_every_stage_takes_effect(spark, tmp_path, words):
    draw = random.Random(4)
    prose = lambda n=150: " ".join(draw.choices(words, k=n))
    texts = {i: prose() for i in range(1, 40)}
    passage, item = prose(60), prose(40)
    texts |= {40: texts[1], 41: texts[2] + " " + "end", 42: prose() + " " + passage, 43: passage + " " + prose(),
              44: prose(80) + " " + item + " " + prose(80), 45: "#9@kV!2^pW&8*Q7$zX" * 20, 46: None, 47: ""}
    rows = [(i, t, None if i == 45 else "en", f"src{i % 3}", len(t or ""), "extra") for i, t in texts.items()]
    rows += [rows[4], (None, prose(), "en", None, 1, None), (3, prose(), "en", "src1", 1, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert name == "token_ids" or docs.columns == [f.split()[0] for f in schema.split(", ")]
        kept[name] = docs.collect()
    ids = lambda name: sorted(str(r.doc_id) for r in kept[name])
    everything = [*map(str, texts), "None", "3", "5"]
    assert set(everything) - set(ids("language_id")) == {"45", "46", "47"}
    assert set(ids("language_id")) - set(ids("near_duplicates")) == {"40", "41"}
    assert ids("near_duplicates").count("5") == 1 and ids("near_duplicates").count("3") == 2
    cut = {r.doc_id: r.text for r in kept["repeated_passages"]}
    assert cut[42] == texts[42] and passage not in cut[43] and texts[43].endswith(cut[43].strip()[-200:])
    assert set(ids("repeated_passages")) - set(ids("decontamination")) == {"44"}
    assert ids("token_ids") == ids("decontamination") and all(r.ids for r in kept["token_ids"])


def test_documents_without_any_stated_language_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a"), (2, "more words", None, "b"), (3, None, None, "b"),
                                  (4, " \n", None, "b")], "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == [1, 2]


def test_cuts_leave_other_characters_alone(spark):
    # Made up for the test: the crawled text itself holds replacement characters, and the
    # repeat begins and ends within characters that share their first or last byte.
    passage = "".join(random.Random(1).choices("abcdefghij", k=150))
    rows = [(1, f"\u00e9{passage}\u00e9", "en"), (2, f"bad \ufffd byte \u0129{passage}\u00e8 end \ufffd", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r.doc_id: r.text for r in corpus_pipeline.first_occurrences(spark, docs, "").collect()}
    assert left == {1: f"\u00e9{passage}\u00e9", 2: "bad \ufffd byte  end \ufffd"}
