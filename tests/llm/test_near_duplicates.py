import random

from rigsight.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, kept string"


def brute_force(rows, length, pct):
    """Smallest reachable id per document, from all pairs of shingle sets."""
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").encode().lower().split()
        size = max(1, min(length, len(words)))
        sets[doc_id] = {tuple(words[at:at + size]) for at in range(len(words) - size + 1)}
    label = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a, own in sets.items():
            for b, other in sets.items():
                if own and other and 100 * len(own & other) >= pct * len(own | other) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {doc_id: (len(own), label[doc_id], label[doc_id] == doc_id) for doc_id, own in sets.items()}


def edited(rng, words, share):
    return [f"new{rng.randrange(10**6)}" if rng.random() < share else word for word in words]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    rows, vocabulary = [], [f"w{n}" for n in range(300)]
    passage = rng.choices(vocabulary, k=40)
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 40, 120, 400]))
        for _ in range(rng.choice([1, 3, 25])):
            words = edited(rng, base, rng.choice([0, 0.01, 0.05, 0.1]))
            rows.append((len(rows) * 7, " ".join(words), "x"))
        rows.append((len(rows) * 7, " ".join(passage + rng.choices(vocabulary, k=60)), None))
    rows += [(9001, None, None), (9002, "", None), (9003, " \n\t", None), (9004, "One", None), (9005, "one ", None),
             (9006, "É one", None), (9007, "é one", None)]
    for length in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
               for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), length).collect()}
        assert got == brute_force(rows, length, 80)


def test_long_lists_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("rigsight.llm.near_duplicates.LIST_BLOCK", 7)
    monkeypatch.setattr("rigsight.llm.near_duplicates.GROUP_BLOCK", 6)
    rng = random.Random(6)
    base = [f"w{n}" for n in range(150)]
    rows = [(n, " ".join(edited(rng, base, 0.03)), None) for n in range(60)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), 2).collect()}
    assert got == brute_force(rows, 2, 80)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", "x"), (2, "a b c d e f", "x")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in got) == [
        ("1", 1, True), ("1", 1, True), ("2", 1, False), ("None", None, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
