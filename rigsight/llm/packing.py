"""Pack tokenized documents into training sequences of fixed length.

A document's ids end with a separator.  It is cut where it fills whole sequences, and
first-fit decreasing places what is left: the longest piece first, each in the first
sequence with room.  A tournament tree over the free room finds that sequence.  Random
groups of pieces are packed independently, so the work spreads over tasks.
"""

from __future__ import annotations

import binascii
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm.vocabulary import Vocabulary, byte_characters, opened, shared_file
from rigsight.session import ship_package, stored
from rigsight.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR = 1
#: Pieces packed together. A group leaves about one sequence partly empty.
GROUP_PIECES = 8192

_PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
_ENCODERS: dict[int, tiktoken.Encoding] = {}


def encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """An encoder that gives the vocabulary's own ids; special tokens in a text keep theirs."""
    if id(vocabulary) not in _ENCODERS:
        byte = {character: value for value, character in byte_characters().items()}
        ranks = {bytes(map(byte.__getitem__, token)): number
                 for token, number in vocabulary.ids.items() if token not in vocabulary.special}
        _ENCODERS.clear()
        _ENCODERS[id(vocabulary)] = tiktoken.Encoding(
            "vocabulary", pat_str=vocabulary.pattern.pattern, mergeable_ranks=ranks, special_tokens=vocabulary.special)
    return _ENCODERS[id(vocabulary)]


def token_ids(vocabulary: Vocabulary, text: str) -> np.ndarray:
    """The ids of a text, however long its white space is."""
    encoding = encoder(vocabulary)
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # tiktoken's pattern search gives up on a million white-space characters in a row
        ids: list[int] = []
        for part in vocabulary.special_pattern.split(text):
            if part in vocabulary.special:
                ids.append(vocabulary.special[part])
            else:
                for piece in vocabulary.pattern.findall(part):
                    ids += encoding._encode_single_piece(piece)
        return np.array(ids, dtype=np.uint32)


def _cut(content, sequence_tokens: int):
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = opened(content)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(vocabulary, text.as_py() or ""), SEPARATOR).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((doc_id, start, len(piece), binascii.crc32(piece.tobytes()), len(ids)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], schema=schema)

    return run


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; no length exceeds ``room``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)  # each node holds the most room in any bin below it
    filled = np.zeros(leaves, dtype=np.int64)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        own = node - leaves
        bins[item], offsets[item] = own, filled[own]
        filled[own] += length
        free[node] -= length
        while node > 1:
            node >>= 1
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def _pack(sequence_tokens: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), sequence_tokens)
        return pieces.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets).drop(columns="pack_group")

    return run


def pack_documents(docs: DataFrame, vocabulary_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every token of every document in a sequence of at most ``sequence_tokens``.

    Returns one row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 (of little-endian unsigned 32-bit ids), doc_tokens (with the separator),
    sequence_id and offset in that sequence.  A null or empty text is a separator alone.
    Each row of ``docs`` is packed, also rows that repeat a doc_id or have none.
    ``vocabulary_file`` is a byte-level JSON vocabulary, by default byte_bpe_50k.json in
    TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    content = shared_file(docs.sparkSession, vocabulary_file, "byte_bpe_50k.json")
    pieces = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_cut(content, sequence_tokens), _PIECE), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    return (
        pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
        .groupBy("pack_group").applyInPandas(_pack(sequence_tokens), _PIECE + ", sequence_id long, offset long")
    )


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens from all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
