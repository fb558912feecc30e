"""Remove passages that occur earlier in the corpus, by full-text search.

Windows of 20 words that share their smallest seven-word hash form runs, and equal windows
always share it.  Runs whose hash occurs once in the corpus cannot repeat.  The distinct texts of the
others go to shards by that hash.  Each shard indexes them, streams them through the index, and
reports for each stretch of windows where it occurs first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigsight.llm.blocks import in_block_pairs
from rigsight.llm.full_text_index import FullTextIndex
from rigsight.llm.words import shingle_hashes, word_hashes
from rigsight.session import ship_package, stored
from rigsight.sources.tables import read_table

WINDOW = 20
#: Longer keys are seldom shared by chance, so fewer texts are looked at again; shorter ones make fewer runs.
KEY_WORDS = 7
#: Windows in a run at most; longer ones are continued in a further run.
RUN_WINDOWS = 256
#: Distinct passages that one shard indexes, about.
SHARD_PASSAGES = 20_000

#: Documents whose ids are sent to every task, 16 bytes each, so that only their texts are shuffled. With more, all texts are.
SENT_IDS = 2_000_000

_RUN = "run_key long, doc_id long, start int, windows int, content long, text_key long"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours, from those of 2, 4, 8 ... neighbours."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - size + reach], values[size - reach :])


def _cut_runs(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first window and number of windows of each run of a text with these hashes of ``KEY_WORDS`` words each."""
    keys = _smallest(shingles, WINDOW - KEY_WORDS + 1)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    starts, sizes = edges[:-1], edges[1:] - edges[:-1]
    if sizes.max() > RUN_WINDOWS:
        starts = np.concatenate([np.arange(a, a + n, RUN_WINDOWS) for a, n in zip(starts, sizes)])
        sizes = np.diff(np.r_[starts, len(keys)])
    return keys[starts].view(np.int64), starts, sizes


def _text_key(text: bytes) -> int:
    """Tells texts apart where a doc_id repeats."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(text)).astype(np.int64))


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))


def _content_hashes(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of the words from each start on, from running sums of one polynomial over the text."""
    reach = 1 << len(hashes).bit_length()  # texts of similar length share the powers
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(int(_BASE), reach)[: len(hashes)], out=sums[1:])
    back = _powers(int(_INVERSE), reach)
    found = (sums[starts + sizes] - sums[starts]) * back[starts] + sizes.astype(np.uint64)
    return (found ^ (found >> np.uint64(31))) * _BASE


def _run_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of every run, and once more if one of its windows occurs again in the same text."""
    schema = pa.schema([("run_key", pa.int64())])
    for batch in batches:
        for text in batch["text"]:
            hashes = word_hashes(text.as_py().encode().split())
            if len(hashes) >= WINDOW:
                shingles = shingle_hashes(hashes, KEY_WORDS)
                keys, starts, _ = _cut_runs(shingles)
                ordered = np.sort(shingles)
                if (ordered[1:] == ordered[:-1]).any():  # otherwise no window can occur twice
                    _, which, counts = np.unique(shingle_hashes(hashes, WINDOW), return_inverse=True, return_counts=True)
                    keys = np.concatenate([keys, keys[np.logical_or.reduceat(counts[which] > 1, starts)]])
                yield pa.RecordBatch.from_arrays([pa.array(keys)], schema=schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    schema = pa.schema([(part.split()[0], kind) for part, kind in zip(_RUN.split(", "), kinds)])
    for batch in batches:
        parts: list[list[np.ndarray]] = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            whole = text.as_py().encode()
            hashes = word_hashes(whole.split())
            if len(hashes) < WINDOW:
                continue
            keys, starts, sizes = _cut_runs(shingle_hashes(hashes, KEY_WORDS))
            parts.append([keys, np.full(len(starts), doc_id), starts, sizes,
                          _content_hashes(hashes, starts, sizes + WINDOW - 1).view(np.int64), np.full(len(starts), _text_key(whole))])
        if parts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column)).cast(kind) for column, kind in zip(zip(*parts), kinds)], schema=schema)


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each run that the documents' lists ask for."""
    schema = pa.schema([("run_key", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("doc_id", pa.int64()),
                        ("start", pa.int32()), ("words", pa.binary())])
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"].to_pylist()):
            whole = text.as_py().encode()
            words, text_key = whole.split(), _text_key(whole)
            rows += [(run["run_key"], run["content"], run["copies"], doc_id, run["start"],
                      b" ".join(words[run["start"] : run["start"] + run["windows"] + WINDOW - 1]))
                     for run in runs if run["text_key"] == text_key]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def _first_places(passages: pd.DataFrame) -> pd.DataFrame:
    """Where each stretch of windows of the passages occurs first, by search in their common index."""
    split = [words.split() for words in passages["words"]]
    sizes = np.array([len(words) for words in split])
    ids = pd.factorize(word_hashes(chain.from_iterable(split)))[0] + 1
    text = np.zeros(len(ids) + len(sizes), dtype=np.int64)  # a separator after each passage
    starts = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    text[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes)] = ids
    counts = sizes - WINDOW + 1
    index = FullTextIndex(text, WINDOW)
    low, high = index.matches(text, starts, counts)

    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(text)) - starts[owner] + passages["start"].to_numpy()[owner]
    doc = passages["doc_id"].to_numpy()[owner]
    order = np.lexsort((place, doc))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    rows, which = np.unique(low, return_inverse=True)
    edges = np.stack([rows, high[np.unique(low, return_index=True)[1]]], axis=1).ravel()
    earliest = np.minimum.reduceat(np.r_[rank[index.rows], len(rank)], edges)[::2][which]
    found_doc, found_place = doc[order[earliest]], place[order[earliest]]

    passage = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
    along = found_place - offset
    new = np.r_[True, (passage[1:] != passage[:-1]) | (found_doc[1:] != found_doc[:-1]) | (along[1:] != along[:-1])]
    begin = np.flatnonzero(new)
    found = pd.DataFrame({
        "run_key": passages["run_key"].to_numpy()[passage[begin]], "content": passages["content"].to_numpy()[passage[begin]],
        "offset": offset[begin], "windows": np.diff(np.r_[begin, len(passage)]),
        "first_doc": found_doc[begin], "first_start": found_place[begin]})
    own = passage[begin]
    itself = (found["first_doc"].to_numpy() == passages["doc_id"].to_numpy()[own]) & (
        found["first_start"].to_numpy() == passages["start"].to_numpy()[own] + found["offset"].to_numpy())
    return found[~itself | (passages["copies"].to_numpy()[own] > 1)]


def _without(keep_layout: bool):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            carried = batch.schema.names[3:]
            rows: list[tuple] = []
            for doc_id, text, stretches in zip(batch["doc_id"].to_pylist(), batch["text"], batch["stretches"]):
                text = text.as_py()
                whole = (text or "").encode()
                words = whole.split()
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                text_key = _text_key(whole) if stretches.is_valid else None
                for stretch in stretches.as_py() or ():
                    if stretch["text_key"] == text_key:
                        edge[stretch["start"]] += 1
                        edge[stretch["end"]] -= 1
                removed = np.cumsum(edge[:-1]) > 0
                kept = [words[at] for at in np.flatnonzero(~removed)] if removed.any() else words
                left = text if keep_layout and len(kept) == len(words) else b" ".join(kept).decode()
                rows.append((doc_id, len(words), len(words) - len(kept), left))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)] + batch.columns[3:],
                    names=schema.names + carried)

    return run


def _with_any(texts: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows that have (left_semi) or lack (left_anti) one of the ids, without moving a text."""
    return texts.join(F.broadcast(ids.select("doc_id")), "doc_id", how)  # SENT_IDS at most


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Word stretches (doc_id, text_key, start, end, first_doc, first_start) that occur earlier in ``docs``.

    Every window of 20 words in a stretch also starts earlier: in a document with a smaller
    doc_id, or before in the same one.  Stretches may overlap.  ``text_key`` tells texts of one doc_id apart.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    shared = texts.select("text").mapInArrow(_run_keys, "run_key long").groupBy("run_key").agg(
        F.count("*").alias("n")).where("n > 1").select("run_key")
    runs = stored(texts.mapInArrow(_runs, _RUN).join(shared, "run_key"), "runs")
    passages = runs.groupBy("run_key", "content").agg(
        F.min(F.struct("doc_id", "start", "windows", "text_key")).alias("first"), F.count("*").alias("copies"))
    asked = stored(passages.groupBy("first.doc_id").agg(F.collect_list(F.struct(
        "run_key", "content", "copies", "first.start", "first.windows", "first.text_key")).alias("runs")), "asked")
    holders = _with_any(texts, asked, "left_semi") if asked.count() <= SENT_IDS else texts
    passages = stored(
        holders.join(asked, "doc_id").select("doc_id", "text", "runs").mapInArrow(
            _cut_passages, "run_key long, content long, copies long, doc_id long, start int, words binary"), "passages")
    shards = max(1, -(-passages.count() // SHARD_PASSAGES))
    sizes = passages.groupBy("run_key").agg(F.count("*").alias("members"))
    # a frequent key has shards of its own, dealt in pairs of blocks
    found = (
        in_block_pairs(passages.join(sizes, "run_key").withColumn("alone", F.col("members") > SHARD_PASSAGES),
                       "members", SHARD_PASSAGES, by="content")
        .withColumn("shard", F.when(F.col("alone"), F.col("run_key")).otherwise(F.pmod("run_key", F.lit(shards))))
        .drop("alone").groupBy("shard", "low", "high")
        .applyInPandas(lambda rows: _first_places(rows),
                       "run_key long, content long, offset int, windows int, first_doc long, first_start int")
    )
    start = F.col("start") + F.col("offset")
    return runs.drop("windows").join(found, ["run_key", "content"]).where(
        (F.col("first_doc") < F.col("doc_id")) | ((F.col("first_doc") == F.col("doc_id")) & (F.col("first_start") < start))
    ).select("doc_id", "text_key", start.alias("start"), (start + F.col("windows") + WINDOW - 1).alias("end"), "first_doc", "first_start")


def remove_repeated_passages(docs: DataFrame, carried: str | None = None, keep_layout: bool = False) -> DataFrame:
    """Each whole text without the words of 20-word windows that occur earlier.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed and text, the kept words with one
    space between them.  With ``keep_layout``, a text that loses nothing stays as it is.  What is earlier is judged on
    the input, not on what is left.  A null text has no words.  A row without doc_id has no place in the order, so it
    loses nothing and takes nothing from others.  Texts that share a doc_id are judged each for itself; where
    both hold a passage at the same place, both keep it.
    ``carried`` names a column of ``docs`` to return as it is.
    """
    ship_package(docs.sparkSession)
    others = docs.select(*([carried] if carried else []))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *others.columns)
    stretches = stored(repeated_stretches(texts.select("doc_id", "text")).groupBy("doc_id").agg(
        F.collect_set(F.struct("text_key", "start", "end")).alias("stretches")), "stretches")
    if stretches.count() <= SENT_IDS:
        whole = _with_any(texts, stretches, "left_semi").join(stretches, "doc_id").unionByName(
            _with_any(texts, stretches, "left_anti"), allowMissingColumns=True)
    else:
        whole = texts.join(stretches, "doc_id", "left")
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, text string")
    return whole.select("doc_id", "text", "stretches", *others.columns).mapInArrow(
        _without(keep_layout), StructType(schema.fields + others.schema.fields))


def remove_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without repeated passages, and a digest of it."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
