"""Show what each of several document filters does, alone and in every order.

Whether a document is removed by a filter depends on the filters before it.  Counting documents by
which filters they fail gives a table of 2 x 2 x 2 x 2 x 2 cells for each part of a corpus.  Every
figure of every order is a contraction of that table: along each filter's axis it takes the
documents that pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.session import ship_package, stored
from rigsight.sources.tables import read_table

FILTERS = "ABCDE"
COUNTS = ("documents", "good", "toxic")
_PASS, _FAIL, _ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def failed_text_filters(text: Column) -> list[Column]:
    """Whether a text fails each filter that looks at it alone.

    A: fewer than 50 words.  B: distinct words are fewer than 65 in a hundred.  C: more than five in
    a hundred characters are capitals A-Z.  D: holds a character of ``#$%&*|``.  A word is a longest
    run without ASCII white space, and case counts.
    """
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")
    n_words, capitals = F.size(words), F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [n_words < 50, 100 * F.size(F.array_distinct(words)) < 65 * n_words,
            100 * capitals.cast("long") > 5 * F.length(text), text.rlike("[#$%&*|]")]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part and set of failed filters: (part, failed, documents, good, toxic).

    ``failed`` has a bit for each filter, the highest for A.  E fails a document whose text a smaller doc_id has
    too; a row without doc_id has no smaller one.  A null text counts as empty, a null source is the part ``''``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = [F.when(failed, 1 << (4 - n)).otherwise(0) for n, failed in enumerate(failed_text_filters(F.col("_text")))]
    seen = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                    text.alias("_text"))
        .select("doc_id", "part", F.unhex(F.sha2("_text", 256)).alias("digest"), sum(bits).alias("failed")), "failures")
    # one pair of text and id for each text: the copies of one text spread over tasks by their ids
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (
        seen.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
        .groupBy("part", (F.col("failed") + copy.cast("int")).alias("failed"))
        .agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


def _taken(tensors: np.ndarray, axes: dict[str, np.ndarray]) -> np.ndarray:
    """Documents of each part and count, with the cells that ``axes`` names per filter and all cells of the others."""
    return np.einsum("pkabcde,a,b,c,d,e->pk", tensors, *(axes.get(name, _ALL) for name in FILTERS))


def every_order(tensors: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Figures of each part at each step of each order of the filters.

    ``tensors`` has the axes part, count (all, good, toxic), then one of length two for each filter: passes, fails.
    Returns the orders and an array (part, order, step, figure).
    """
    @cache
    def step(earlier: frozenset, own: str) -> np.ndarray:
        passed = dict.fromkeys(earlier, _PASS)
        others = [name for name in FILTERS if name != own]
        removed = _taken(tensors, passed | {own: _FAIL})
        kept = _taken(tensors, passed | {own: _PASS})[:, 0]
        failing = _taken(tensors, {own: _FAIL})[:, 0]
        alone = _taken(tensors, dict.fromkeys(others, _PASS) | {own: _FAIL})[:, 0]
        return np.stack([kept, removed[:, 0], failing - removed[:, 0], alone, removed[:, 1], removed[:, 2], over_orders(own)], axis=1)

    @cache
    def over_orders(own: str) -> np.ndarray:
        others = [name for name in FILTERS if name != own]
        return sum(
            factorial(size) * factorial(len(others) - size) * _taken(tensors, dict.fromkeys(earlier, _PASS) | {own: _FAIL})[:, 0]
            for size in range(len(FILTERS)) for earlier in combinations(others, size))

    orders = ["".join(order) for order in permutations(FILTERS)]
    figures = np.stack([np.stack([step(frozenset(order[:n]), own) for n, own in enumerate(order)], axis=1) for order in orders], axis=1)
    return orders, figures


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):  # a part has 600 rows of output
            parts = batch.slice(start, 64)
            cells = np.zeros((parts.num_rows, 32, len(COUNTS)), dtype=np.int64)
            for own, found in zip(cells, parts["cells"].to_pylist()):
                for cell in found:
                    own[cell["failed"]] = [cell[name] for name in COUNTS]
            orders, figures = every_order(np.moveaxis(cells, 2, 1).reshape(-1, len(COUNTS), 2, 2, 2, 2, 2))
            rows = len(orders) * len(FILTERS)
            columns = [
                parts["part"].take(np.repeat(np.arange(parts.num_rows), rows)),
                pa.array(np.tile(np.repeat(orders, len(FILTERS)), parts.num_rows).tolist(), pa.string()),
                pa.array(np.tile(np.arange(1, len(FILTERS) + 1), parts.num_rows * len(orders)), pa.int32()),
                *(pa.array(figure) for figure in figures.reshape(-1, figures.shape[-1]).T),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in _REPORT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (source), order of the five filters and step in that order.

    kept: documents left after the step.  removed: those it takes out.  redundant: those failing its filter that an earlier
    step took out.  unique_fails: those failing no other filter.  good_lost, toxic_lost: removed ones that ``labels``
    (doc_id, quality, toxic) marks 1; of repeated labels any mark counts.  shapley: what the filter removes, added up over all
    orders.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    cells = count_failures(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))  # 32 at most
    return cells.mapInArrow(_report, _REPORT)


def audit_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source of the documents, in each of their 120 orders."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
