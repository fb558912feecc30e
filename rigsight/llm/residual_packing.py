"""Pack tokenized documents into as few sequences as possible, keeping short documents whole.

Packing is hierarchical.  Pieces are dealt at random to groups, and each group packs its own by
best fit: the longest piece first, each into the fullest sequence with room for it.  A
group closes its nearly full sequences.  The emptiest ones move up a tree, where several groups
meet and their sequences are packed again, now as single items.  The tree ends in one group,
and each group holds a bounded number of sequences at every level.
"""

from __future__ import annotations

import binascii
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm.vocabulary import shared_file
from rigsight.llm.word_ids import StretchIds
from rigsight.session import ship_package, stored
from rigsight.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: Pieces packed together at the bottom of the tree.
GROUP_PIECES = 16384
#: Groups that meet one level up.  Each passes on this part of its sequences at most, so groups don't grow.
MEETING = 8

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACE = f"{_PIECE}, node long, sequence_id long, offset long"
_OPEN: dict[int, StretchIds] = {}


def _pieces(content, sequence_tokens: int):
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "node")
    schema = pa.schema([(name, pa.int32() if name == "piece" else pa.int64()) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, text_of_file = content.value
        if number not in _OPEN:
            _OPEN.clear()
            _OPEN[number] = StretchIds(text_of_file)
        ids_of = _OPEN[number].of
        deal = np.random.default_rng(TaskContext.get().partitionId())  # a task that runs again deals the same way
        end = np.array([SEPARATOR], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(ids_of(text.as_py() or b"") + end)
                for piece, start in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    part = ids[start : start + 4 * sequence_tokens]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, binascii.crc32(part)))
            if rows:
                columns = [*zip(*rows), deal.integers(0, 1 << 62, len(rows))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

    return run


def best_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, the longest placed first; no length exceeds ``room``.

    Each goes into the bin with the least free room that is enough, or else into a new one.
    """
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    with_free: list[list[int]] = [[] for _ in range(room + 1)]
    present = 0  # bit r is set while some bin has r free
    count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        enough = present >> length
        if enough:
            free = length + (enough & -enough).bit_length() - 1
            own = with_free[free].pop()
            if not with_free[free]:
                present ^= 1 << free
        else:
            free, own, count = room, count, count + 1
        bins[item], offsets[item] = own, room - free
        with_free[free - length].append(own)
        present |= 1 << (free - length)
    return bins, offsets


def _pack(level: int, top: bool, sequence_tokens: int, slack: int):
    """Pack the sequences of a group as items; those still worth filling come back with ``node`` set, others without."""

    def run(key: tuple, pieces: pa.Table) -> pa.Table:
        node = key[0].as_py()
        order = ["doc_id", "start", "ids_crc32"] if level == 0 else ["sequence_id", "offset"]
        pieces = pieces.sort_by([(name, "ascending") for name in order])
        length = pieces["length"].to_numpy()
        item = np.arange(len(length)) if level == 0 else np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
        bins, offsets = best_fit_decreasing(np.bincount(item, weights=length).astype(np.int64), sequence_tokens)
        own = bins[item]
        free = sequence_tokens - np.bincount(own, weights=length).astype(np.int64)
        passed_on = np.zeros(len(free), dtype=bool)
        if not top:
            passed_on[np.argsort(-free, kind="stable")[: max(1, len(free) // MEETING)]] = True
            passed_on &= free > slack
        placed = {"node": np.where(passed_on[own], node // MEETING, -1), "sequence_id": (level << 56) + (node << 24) + own,
                  "offset": pieces["offset"].to_numpy() + offsets[item]}
        return pa.table({name: placed.get(name, pieces[name]) for name in pieces.column_names})

    return run


def pack_whole_documents(docs: DataFrame, vocabulary_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                         group_pieces: int = GROUP_PIECES, slack: int = 16) -> DataFrame:
    """Place every document, with a separator after it, in sequences of at most ``sequence_tokens``.

    Only a document longer than a sequence is cut, into full sequences and a rest.  Returns one row
    per piece: doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32 (of
    little-endian unsigned 32-bit ids), sequence_id and offset in that sequence.  A null or empty text
    is a separator alone.  Each row of ``docs`` is packed, also rows that repeat a doc_id or have none;
    other columns are ignored.  A sequence with at most ``slack`` free places counts as full.
    ``vocabulary_file`` is a JSON vocabulary with word ends, by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    content = shared_file(docs.sparkSession, vocabulary_file, "word_bpe_49k.json")
    pieces = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
        .mapInArrow(_pieces(content, sequence_tokens), f"{_PIECE}, node long"), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    waiting = pieces.withColumns({
        "node": F.col("node") % groups, "sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    closed = []
    for level in range(64):
        placed = waiting.groupBy("node").applyInArrow(_pack(level, groups == 1, sequence_tokens, slack), _PLACE)
        if groups > 1:
            placed = stored(placed, "sequences")
        closed.append(placed.where("node < 0").drop("node"))
        if groups == 1:
            break
        waiting, groups = placed.where("node >= 0"), -(-groups // MEETING)
    return reduce(DataFrame.unionByName, closed)


def pack_whole_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As few training sequences of 2,048 tokens as possible from all documents."""
    return pack_whole_documents(read_table(spark, tables_dir, "documents"))
