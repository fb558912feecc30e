import random

import numpy as np
import pyarrow as pa

from rigsight.llm import repeated_passages
from rigsight.llm.full_text_index import FullTextIndex
from rigsight.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, start string, content string"


def brute_force(rows):
    """(doc_id, words, removed words, text left), from a table of all windows."""
    seen, result = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        removed = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                removed.update(range(at, at + 20))
            seen.add(window)
        result.append((doc_id, len(words), len(removed), b" ".join(w for n, w in enumerate(words) if n not in removed).decode()))
    return result


def check(spark, rows):
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def corpus(rng):
    vocabulary = [f"w{n}" for n in range(400)]
    passages = [rng.choices(vocabulary, k=k) for k in (19, 20, 21, 50, 90)]
    rows = []
    for n in range(150):
        words = rng.choices(vocabulary, k=rng.choice([0, 5, 30, 200]))
        for passage in rng.sample(passages, rng.choice([0, 1, 2])):
            at = rng.randrange(len(words) + 1)
            cut = rng.choice([0, 0, 5])
            words[at:at] = passage[cut:]
        rows.append((n * 3, " ".join(words), "x", None))
    rows += [(1000, rows[-1][1], None, None), (1001, "a " * 700, None, None), (1002, "a b c " * 8, None, None), (1003, None, None, None),
             (1004, "a  b\n" * 300, None, None), (1005, "a " * 20, None, None), (-4, "É " * 21, None, None)]
    return rows


def test_words_left_equal_brute_force(spark):
    check(spark, corpus(random.Random(1)))


def test_frequent_keys_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", 9)
    check(spark, corpus(random.Random(2)))


def test_table_and_missing_ids(spark, odd):
    rows = [(r.doc_id, r.text, None, None) for r in spark.read.parquet(f"{odd}/documents.parquet").where("doc_id % 3 = 0").collect()]
    check(spark, rows)
    text = " ".join(map(str, range(40)))
    got = remove_repeated_passages(spark.createDataFrame([(None, text, None, None), (None, text, None, None), (1, text, None, None)], SCHEMA))
    assert [r.n_removed for r in got.collect()] == [0, 0, 0]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_of_one_id_are_judged_each_for_itself(spark):
    passage, own = " ".join(f"p{n}" for n in range(25)), " ".join(f"w{n}" for n in range(32))
    rows = [(1, passage, None, None), (2, f"{passage} a b c d e f g", None, None), (2, own, None, None), (3, own.replace(" ", "\n"), None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()) == [
        (1, 0, passage), (2, 0, own), (2, 25, "a b c d e f g"), (3, 32, "")]
    assert {r.text for r in remove_repeated_passages(docs.where("doc_id > 2"), keep_layout=True).collect()} == {rows[3][1]}


def test_shuffled_texts_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SENT_IDS", 0)
    check(spark, corpus(random.Random(3)))


def test_index_finds_every_window():
    rng = np.random.default_rng(4)
    text = rng.integers(1, 4, 3000)
    text[rng.integers(0, 3000, 20)] = text[-1] = 0
    index = FullTextIndex(text, 6)
    streamed = rng.integers(1, 4, 500)
    low, high = index.matches(streamed, np.array([0, 200]), np.array([150, 295]))
    starts = [*range(150), *range(200, 495)]
    for at, a, b in zip(starts, low, high):
        expected = [n for n in range(len(text) - 5) if (text[n:n + 6] == streamed[at:at + 6]).all()]
        assert sorted(index.rows[a:b].tolist()) == expected


def test_short_phrases_do_not_bring_texts_together():
    seen = []
    for n in range(40):
        text = " ".join(f"v{n}x{at} one of the w{n}x{at}" for at in range(20))
        batch = pa.RecordBatch.from_pydict({"text": [text]})
        seen += {key for found in repeated_passages._run_keys([batch]) for key in found["run_key"].to_pylist()}
    assert len(seen) == len(set(seen))
