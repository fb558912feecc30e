import math

import numpy as np

from rigsight.llm.language import code_lengths, learn_languages, predict_languages, predict_languages_job


def test_code_lengths_follow_escapes_by_hand():
    counts = np.zeros((2, 2))
    counts[0, 0], counts[1, 0] = 3, 1  # symbol 0 three times after 0 and once after 1; symbol 1 never
    bits = code_lengths(counts)
    shortest = 1 / 5 * 1 / 2  # symbol 1 without context: an escape after four bytes, then a half
    assert math.isclose(bits[0, 1], -math.log2(1 / 4 * shortest))
    assert math.isclose(bits[0, 0], -math.log2(3 / 4))
    assert math.isclose(bits[1, 1], -math.log2(1 / 2 * shortest))


def test_held_out_accuracy(spark, sf001):
    rows = predict_languages_job(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert len(rows) == 1000
    held_out = rows[rows.held_out]
    assert 150 < len(held_out) < 350
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert rows.score.between(0, 1).all()


def test_odd_texts(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(1, "the cat sat on the mat " * 9, "en", None), (2, "le chat est sur la table " * 9, "fr", None),
            (3, None, "en", None), (4, "123 !?", "fr", None), (5, "the", None, None), (None, "la table est", "", None),
            (7, "la table " * 300_000, None, None)]
    docs = spark.createDataFrame(rows, schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, learn_languages(docs.where("lang <> ''"))).collect()}
    assert got[3] == got[4] == ("und", 0.0)
    assert [got[n][0] for n in (1, 2, 5, None, 7)] == ["en", "fr", "en", "fr", "fr"]
    empty = spark.createDataFrame([], schema)
    assert predict_languages(docs, learn_languages(empty)).where("lang_pred = 'und'").count() == len(rows)
    assert predict_languages(empty, learn_languages(docs)).count() == 0
