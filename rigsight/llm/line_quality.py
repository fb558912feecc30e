"""Keep documents whose lines are mostly content, not boilerplate.

A linear-chain conditional random field labels the lines of a text.  Viterbi decoding
finds the best labels for the whole text, and the share of words in content lines
decides.  Plain rules on length and repetition come first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigsight.llm.words import shingle_hashes, word_hashes
from rigsight.session import ship_package
from rigsight.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PCT = 20
REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: Share of a text's words that must lie in content lines.
CONTENT_SHARE = 0.5
#: Labelled documents that the model learns from, about, chosen by a hash of their text.
LEARNED_DOCUMENTS = 3000
#: Lines that training sees as one chain; longer texts give several chains.
CHAIN = 40
FEATURES = 12


def line_features(line: str, seen_before: bool) -> list[float]:
    """What a line looks like, whatever its language; all values lie between 0 and 1."""
    words = line.split()
    size, count = max(1, len(line)), max(1, len(words))
    letters = sum(map(str.isalpha, line))
    return [
        1.0,
        min(1.0, math.log1p(len(words)) / 5),
        sum(map(str.isupper, line)) / max(1, letters),
        max(0.0, 1 - (letters + line.count(" ")) / size),
        min(1.0, 2 * sum(map(line.count, "#*$%&<>{}=_")) / count),
        min(1.0, 2 * (line.count("|") + line.count("•") + line.count("»")) / count),
        min(1.0, line.count("!") / count),
        1 - len({*words}) / count,
        float(seen_before),
        float(line.rstrip().endswith((".", "!", "?", "…", ":", "。"))),
        sum(map(str.isdigit, line)) / size,
        float("http" in line or "www." in line or "©" in line),
    ]


def text_lines(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and word count of each line that has a word, and the number of repeated lines."""
    seen: set[str] = set()
    features, sizes, repeated = [], [], 0
    for line in text.split("\n"):
        words = len(line.encode().split())
        if words:
            features.append(line_features(line, line in seen))
            sizes.append(words)
            repeated += line in seen
            seen.add(line)
    return np.array(features).reshape(-1, FEATURES), np.array(sizes, dtype=np.int64), repeated


class LineModel:
    """Weights of the random field: label 1 is content, label 0 boilerplate."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The best label sequence (Viterbi); ties prefer content."""
        if not len(features):
            return np.empty(0, dtype=np.int64)
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        scores = (features @ self.weights).tolist()
        low, high = scores[0]
        back = []
        for score0, score1 in scores[1:]:
            leaves1, stays1 = high + to0 >= low + stay0, high + stay1 >= low + to1
            back.append((int(leaves1), int(stays1)))
            low, high = (score0 + (high + to0 if leaves1 else low + stay0),
                         score1 + (high + stay1 if stays1 else low + to1))
        found = np.empty(len(scores), dtype=np.int64)
        found[-1] = high >= low
        for at in range(len(back) - 1, -1, -1):
            found[at] = back[at][found[at + 1]]
        return found

    def content_share(self, features: np.ndarray, sizes: np.ndarray) -> float:
        return float(sizes[self.labels(features) == 1].sum() / sizes.sum()) if len(sizes) else 0.0


def fit_line_model(chains: list[np.ndarray], labels: list[np.ndarray], steps: int = 300, penalty: float = 1e-3) -> LineModel:
    """Maximum-likelihood weights by gradient ascent over whole chains."""
    weights, moves = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    if not chains:
        weights[0, 1] = 1.0  # nothing to learn from: every line counts as content
        return LineModel(weights, moves)
    length = max(map(len, chains))
    x = np.zeros((length, len(chains), FEATURES))
    y = np.zeros((length, len(chains), 2))
    real = np.zeros((length, len(chains), 1))
    for n, (chain, own) in enumerate(zip(chains, labels)):
        x[: len(chain), n], real[: len(chain), n] = chain, 1
        y[np.arange(len(own)), n, own] = 1
    observed_moves = np.einsum("tni,tnj->ij", y[:-1], y[1:])
    total = real.sum()
    momentum = [np.zeros_like(weights), np.zeros_like(moves)]
    scale = [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        score = np.exp(np.clip(x @ weights, -30, 30))
        step_matrix = np.exp(np.clip(moves, -30, 30))
        forward, backward = np.empty_like(score), np.ones_like(score)
        forward[0] = score[0] / score[0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            after = score[t] * (forward[t - 1] @ step_matrix)
            forward[t] = after / after.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            before = (score[t + 1] * backward[t + 1]) @ step_matrix.T
            before /= before.sum(axis=1, keepdims=True)
            backward[t] = np.where(real[t + 1] > 0, before, 1.0)
        chance = forward * backward
        chance /= chance.sum(axis=2, keepdims=True)
        joint = forward[:-1, :, :, None] * step_matrix * (score[1:] * backward[1:])[:, :, None, :]
        joint *= (real[1:] / joint.sum(axis=(2, 3))[..., None])[..., None]
        gradients = [np.einsum("tnf,tni->fi", x, (y - chance) * real) / total - penalty * weights,
                     (observed_moves - joint.sum(axis=(0, 1))) / total - penalty * moves]
        for n, (value, gradient) in enumerate(zip((weights, moves), gradients)):
            momentum[n] = 0.9 * momentum[n] + 0.1 * gradient
            scale[n] = 0.99 * scale[n] + 0.01 * gradient**2
            value += 0.1 * (momentum[n] / (1 - 0.9**step)) / (np.sqrt(scale[n] / (1 - 0.99**step)) + 1e-8)
    return LineModel(weights, moves)


def learn_line_model(docs: DataFrame, labels: DataFrame, documents: int = LEARNED_DOCUMENTS) -> LineModel:
    """Learn from documents with a quality label (doc_id, quality 0 or 1).

    About ``documents`` of them are read whole.  Lines take the label of their document at
    first; a second fit relabels the lines of poor documents, which hold good lines too.
    """
    rated = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    share = min(1.0, documents / max(1, rated.count()))
    rows = (
        rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
        .join(docs.where("text IS NOT NULL").select("doc_id", "text"), "doc_id").orderBy("doc_id", "text").toLocalIterator()
    )
    chains, marks = [], []
    for row in rows:
        features, _, _ = text_lines(row["text"])
        for start in range(0, len(features), CHAIN):
            chains.append(features[start : start + CHAIN])
            marks.append(np.full(len(chains[-1]), row["quality"]))
    model = fit_line_model(chains, marks)
    refined = [own if own[0] else np.where(model.labels(chain) == 1, 1, 0) for chain, own in zip(chains, marks)]
    return fit_line_model(chains, refined)


def repeated_words(text: str) -> tuple[int, int]:
    """Number of words, and of words inside a window of five words that occurs again."""
    hashes = word_hashes(text.encode().split())
    windows = shingle_hashes(hashes, REPEAT_WINDOW)
    if not len(windows):
        return len(hashes), 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    edge = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[which] > 1)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + REPEAT_WINDOW, -1)
    return len(hashes), int((np.cumsum(edge) > 0).sum())


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()),
    ("content_share", pa.float64())])


def assess_quality(docs: DataFrame, model: LineModel, content_share: float = CONTENT_SHARE, carried: str | None = None) -> DataFrame:
    """Judge each whole text: one row per row of ``docs``.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under ten words, or over a fifth of them repeated), kept and content_share (share of words in
    content lines).  A null text has no words, so it fails.  ``carried`` names a column of ``docs``
to return as it is.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py() or ""
                n_words, repeated = repeated_words(text)
                features, sizes, duplicates = text_lines(text)
                failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PCT * n_words
                share = model.content_share(features, sizes)
                rows.append((doc_id, n_words, len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS[1:-1])),
                             duplicates, repeated, failed, not failed and share >= content_share, share))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), _SCHEMA.types)] + batch.columns[2:],
                    names=_SCHEMA.names + batch.schema.names[2:])

    others = docs.select(*([carried] if carried else []))
    schema = StructType.fromDDL(
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *others.columns).mapInArrow(
        run, StructType(schema.fields + others.schema.fields))


def assess_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return assess_quality(docs, learn_line_model(docs, read_table(spark, tables_dir, "labels")))
