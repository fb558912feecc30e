import re
from collections import Counter, defaultdict
from itertools import permutations

from rigsight.llm.filter_audit import audit_filters, audit_filters_job

FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def plain(docs, labels):
    """Apply the filters one after another to lists of documents."""
    quality = {doc_id for doc_id, good, _ in labels if good == 1 and doc_id is not None}
    toxic = {doc_id for doc_id, _, bad in labels if bad == 1 and doc_id is not None}
    smallest = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    parts = defaultdict(list)
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and smallest[text] < doc_id,
        }
        parts[source or ""].append((doc_id, "".join(name for name in "ABCDE" if fails[name])))
    found, totals = {}, Counter()
    for part, own in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                totals[part, name] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(name in failed for _, failed in own) - len(gone), sum(failed == name for _, failed in own),
                    sum(doc_id in quality for doc_id, _ in gone), sum(doc_id in toxic for doc_id, _ in gone)]
    return {(part, order, step): (*row, totals[part, order[step - 1]]) for (part, order, step), row in found.items()}


def report(rows):
    return {(r.part, r.filter_order, r.step): tuple(r[name] for name in FIGURES) for r in rows.collect()}


def test_figures_equal_filters_applied_in_turn(spark):
    prose = " ".join(f"word{n}" for n in range(60))
    docs = [
        (1, prose, "web"), (2, prose, "web"), (3, prose, "book"), (3, prose, "book"), (None, prose, "web"), (None, None, None), (4, None, ""),
        (5, "", "web"), (6, "same " * 80, "web"), (7, "A| " * 80, "book"), (8, "short", "book"), (9, prose.upper(), None),
        (10, prose + "\x1cé #", "web"), (0, "short", "web"), (11, " \n" + "a b\t" * 30, "web"), (12, "w " * 200_000, "long"),
    ]
    labels = [(2, 1, 0), (6, 0, 1), (7, None, 1), (7, 1, None), (8, 1, 0), (None, 1, 1), (99, 1, 1)]
    table = spark.createDataFrame([(*row, "x", 0) for row in docs], "doc_id long, text string, source string, part string, good int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = report(audit_filters(table, marks))
    assert got == plain(docs, labels)
    assert len(got) == 600 * 4
    assert audit_filters(table.limit(0), marks).count() == 0


def test_whole_table(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{odd}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    rows = audit_filters_job(spark, odd)
    assert report(rows) == plain(docs, labels)
    assert rows.count() == rows.select("part", "filter_order", "step").distinct().count()
