import itertools

import numpy as np

from rigsight.llm.line_quality import FEATURES, LineModel, assess_quality, assess_quality_job, fit_line_model, learn_line_model


def test_best_labels_equal_a_full_search():
    rng = np.random.default_rng(3)
    for _ in range(50):
        model = LineModel(rng.normal(size=(FEATURES, 2)), rng.normal(size=(2, 2)))
        lines = rng.random((6, FEATURES))
        scores = lines @ model.weights

        def total(labels):
            return sum(scores[n, own] for n, own in enumerate(labels)) + sum(
                model.moves[a, b] for a, b in itertools.pairwise(labels))

        best = max(itertools.product((0, 1), repeat=6), key=total)
        assert total(model.labels(lines)) >= total(best) - 1e-9


def test_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_line_model(docs, labels.where("doc_id % 3 > 0"))
    rows = assess_quality(docs, model).join(labels.where("doc_id % 3 = 0").select("doc_id", "quality"), "doc_id").toPandas()
    rows = rows[~rows.base_failed]
    assert len(rows) > 80
    assert rows[rows.quality == 1].kept.mean() > 0.98
    assert rows[rows.quality == 0].kept.mean() < 0.2


def test_counts_by_hand(spark):
    twice = "one two three four five"
    rows = [
        (1, None, "x"), (2, "", "x"), (3, "short text", "x"), (4, f"{twice}\n{twice}\n\n\n #é* |\n a b", "x"),
        (5, "   word", "x"), (None, " ".join(f"w{n}" for n in range(20_000)), "x"), (1, None, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = assess_quality(docs, learn_line_model(docs, nothing)).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: tuple(r)[1:8] for r in got}
    assert found[1] == found[2] == (0, 0, 0, 0, 0, True, False)
    assert found[3] == (2, 9, 0, 0, 0, True, False)
    assert found[4] == (14, 38 + 4 + 2, 3, 1, 10, True, False)
    assert found[5] == (2, 6, 0, 0, 0, True, False)
    assert found[None][0] == 20_000 and found[None][6]
    assert assess_quality(docs.limit(0), fit_line_model([], [])).count() == 0


def test_one_row_per_document(spark, odd):
    assert assess_quality_job(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
