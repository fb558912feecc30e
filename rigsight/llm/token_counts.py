"""Token counts of texts, by merging adjacent symbols without producing ids.

The symbols of a word form a linked list, and a heap holds its mergeable pairs.
The lowest-ranked pair is merged until none is left; the count is the number of
symbols at the start minus the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm.vocabulary import Vocabulary, opened, shared_file
from rigsight.session import ship_package
from rigsight.sources.tables import read_table

TOKEN_LIMIT = 512
#: Words whose counts a Python worker remembers; it starts afresh beyond that.
REMEMBERED = 1 << 20


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    size = count = len(symbols)
    following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], at, *pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    while heap:
        _, at, left, right = heappop(heap)
        after = following[at]
        if symbols[at] != left or after >= size or symbols[after] != right:
            continue  # one of the two has been merged since
        symbols[at], symbols[after] = left + right, ""
        count -= 1
        following[at] = after = following[after]
        if after < size:
            previous[after] = at
        for start, end in ((previous[at], at), (at, after)):
            if start >= 0 and end < size and (pair := (symbols[start], symbols[end])) in ranks:
                heappush(heap, (ranks[pair], start, *pair))
    return count


class _Counts(dict):
    """Tokens of each word met so far."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        count = count_after_merges(self.vocabulary.symbols(word), self.vocabulary.ranks)
        self[word] = count
        return count


_COUNTS: list[_Counts] = []


def _text_counts(content):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = opened(content)
        if not _COUNTS or _COUNTS[0].vocabulary is not vocabulary:
            _COUNTS[:] = [_Counts(vocabulary)]
        counts, split, special = _COUNTS[0], vocabulary.pattern.findall, vocabulary.special_pattern
        for batch in batches:
            found = []
            for value in batch["text"]:
                total = 0
                for part in special.split(value.as_py() or ""):
                    total += 1 if part in vocabulary.special else sum(map(counts.__getitem__, split(part)))
                found.append(total)
                if len(counts) > REMEMBERED:
                    counts.clear()
            n_bytes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n_bytes, pa.array(found, pa.int64())], schema=schema)

    return run


def token_counts(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Size of each whole text: one row (doc_id, n_bytes, n_tokens) per row of ``docs``.

    ``vocabulary_file`` is a byte-level JSON vocabulary; by default byte_bpe_50k.json in
    TOKENIZER_DIR.  Special tokens inside a text count as one.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    content = shared_file(docs.sparkSession, vocabulary_file, "byte_bpe_50k.json")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_text_counts(content), "doc_id long, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the token limit."""
    return token_counts(read_table(spark, tables_dir, "documents")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
