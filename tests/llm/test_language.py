"""Language identification: held-out accuracy, weight of the surroundings, odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from shopstream.llm import language


@pytest.fixture(scope="module")
def halves(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    return docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")


@pytest.fixture(scope="module")
def model(halves):
    return language.fit(halves[0], "text", "lang")


def test_held_out_accuracy(halves, model):
    texts = language.document_texts(halves[1]).withColumn("declared", F.lit(None).cast("string"))
    found = language.identify_languages(texts, model, ["doc_id"]).join(halves[1].select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.sum((F.col("language") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n == halves[1].count() and right / n > 0.97


def test_pages_keep_their_language(spark, sf001, model):
    pages = language.page_texts(spark.read.parquet(f"{sf001}/pages.parquet"))
    found = language.identify_languages(pages, model, ["page_id"]).join(pages.select("page_id", "declared"), "page_id")
    assert found.where("language = declared").count() > 0.95 * found.count()


def test_surroundings_decide_short_texts(spark, halves, model):
    texts = language.document_texts(halves[1]).withColumn("host", F.concat("declared", F.lit(".example.org")))
    unclear = spark.createDataFrame([(-1, "123", None, "de.example.org"), (-2, "123", "fr", "fr.example.org")], texts.schema)
    found = {r.doc_id: r.language for r in language.identify_languages(texts.union(unclear), model, ["doc_id"])
             .where("doc_id < 0").collect()}
    assert found == {-1: "de", -2: "fr"}


def test_odd_rows(spark, model):
    rows = [(1, None, None, None, "x"), (2, " \n", "en", "h.com", "x"), (None, "the of and that with", None, None, "x"),
            (3, "Q7$zX#9@kV!2^pW&8*" * 9, None, None, "x"), (3, "Q7$zX#9@kV!2^pW&8*" * 9, None, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, votes string")
    found = language.identify_languages(df, model, ["doc_id"]).collect()
    assert sorted((str(r.doc_id), r.language) for r in found) == \
        [("1", "und"), ("2", "und"), ("3", "und"), ("3", "und"), ("None", "en")]
    assert language.identify_languages(df.limit(0), model, ["doc_id"]).count() == 0


def test_rare_languages_are_known(spark, halves):
    rare = halves[0].where("lang = 'de' AND n_chars > 500").orderBy("doc_id").limit(3)
    unlabelled = halves[0].where("lang = 'fr'").withColumn("lang", F.lit(None).cast("string"))
    model = language.fit(halves[0].where("lang = 'en'").union(rare).union(unlabelled), "text", "lang", rows=30)
    assert model.languages == ("de", "en")
    german = language.document_texts(halves[1].where("lang = 'de'"))
    found = language.identify_languages(german, model, ["doc_id"])
    assert found.where("text_language = 'de'").count() > 0.9 * found.count()
    # Random characters made up for the test.
    draw = random.Random(3)
    junk = [(i, "".join(chr(draw.randrange(33, 127)) for _ in range(300)), None, None) for i in range(20)]
    found = language.identify_languages(spark.createDataFrame(junk, german.schema), model, ["doc_id"])
    assert found.where("language = 'und'").count() == 20
