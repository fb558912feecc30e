"""Language of a text by prediction by partial matching.

For each language, counts of byte contexts of every length up to ``ORDER`` form a
context tree.  A byte costs what the longest known context predicts for it; an unseen
byte costs an escape to the next shorter context.  The statistics stay frozen while
texts are scored, and the language with the shortest exact code length wins.

Rare byte values share one symbol, so the trees of a language fit in one dense table.
Inside that symbol bytes are coded uniformly, which costs the same in each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.session import ship_package
from rigsight.sources.tables import read_table

ORDER = 3
SYMBOLS = 40
#: Documents that each language learns from, about. They are chosen by a hash of their text.
LEARNED_DOCUMENTS = 3000
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_PIECE = 1 << 20


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the runs of ``ORDER`` + 1 bytes in each text, spaces before its start."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            data = np.frombuffer(b" " * ORDER + text.lower().encode(), dtype=np.uint8).astype(np.int64)
            codes = np.zeros(len(data) - ORDER, dtype=np.int64)
            for shift in range(ORDER + 1):
                codes = codes * 256 + data[shift : shift + len(codes)]
            grams, counts = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts.astype(np.int64))], schema=schema)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each full context, from counts of full contexts and symbols.

    A context seen T times with q distinct symbols gives a symbol seen n times n / (T + q),
    and leaves q / (T + q) for the others, which the next shorter context shares out.
    """
    order = counts.ndim - 1
    chance = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for length in range(order + 1):
        seen = counts.sum(axis=tuple(range(order - length)))
        total = seen.sum(axis=-1, keepdims=True)
        distinct = (seen > 0).sum(axis=-1, keepdims=True)
        known = np.where(seen > 0, seen, distinct * chance) / np.maximum(1, total + distinct)
        chance = np.where(total > 0, known, chance)
    return -np.log2(chance)


class LanguageModel:
    """Code lengths for every context and symbol, one column per language."""

    def __init__(self, grams: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(grams)
        used = np.zeros(256)
        for codes, counts in grams.values():
            used += np.bincount(codes % 256, counts, 256)
        common = [32, *(byte for byte in np.argsort(-used, kind="stable") if byte != 32 and used[byte])][: SYMBOLS - 1]
        self.symbol = np.full(256, SYMBOLS - 1, dtype=np.int32)
        self.symbol[common] = np.arange(len(common))
        table = []
        for lang in self.languages:
            codes, counts = grams[lang]
            cell = np.zeros(len(codes), dtype=np.int64)
            for shift in range(ORDER, -1, -1):
                cell = cell * SYMBOLS + self.symbol[codes >> (8 * shift) & 255]
            dense = np.bincount(cell, counts, SYMBOLS ** (ORDER + 1)).reshape([SYMBOLS] * (ORDER + 1))
            table.append(code_lengths(dense).astype(np.float32).ravel())
        self.table = np.ascontiguousarray(np.array(table, dtype=np.float32).T)

    def bits(self, text: str) -> np.ndarray:
        """Code length of the whole text under each language."""
        symbols = self.symbol[np.frombuffer(b" " * ORDER + text.lower().encode(), dtype=np.uint8)]
        total = np.zeros(len(self.languages))
        for start in range(0, len(symbols) - ORDER, _PIECE):
            part = symbols[start : start + _PIECE + ORDER]
            cells = np.zeros(len(part) - ORDER, dtype=np.int32)
            for shift in range(ORDER + 1):
                cells = cells * SYMBOLS + part[shift : shift + len(cells)]
            total += self.table[cells].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the likelihood; ties go to the first by name."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        bits = self.bits(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def learn_languages(labelled: DataFrame, documents: int = LEARNED_DOCUMENTS) -> LanguageModel:
    """Learn from rows (text, lang); rows without either are passed over.

    About ``documents`` whole texts per language are read, chosen by a hash of the text, so
    the model has a bounded size and equal tables give equal models.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, documents / size))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counted = (
        chosen.mapInArrow(_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    return LanguageModel({lang: (own["gram"].to_numpy(), own["n"].to_numpy()) for lang, own in counted.groupby("lang")})


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each whole text: one row (doc_id, lang_pred, score) per row of ``docs``.

    ``score`` is the language's share of the likelihood.  A text that is null or has no letter
    gets ``und`` and 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # size: languages times contexts
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")


def predict_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
