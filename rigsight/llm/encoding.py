"""Encode texts to token ids by pair merging, and decode ids to text.

A segment tree holds the ranks of a word's adjacent pairs.  Its root is the leftmost
pair of lowest rank; a merge changes three leaves and their ancestors.  Merging ends
when the root holds no mergeable pair.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm.vocabulary import Vocabulary, opened, shared_file
from rigsight.session import ship_package
from rigsight.sources.tables import read_table

#: Words, and stretches between spaces, whose ids a Python worker remembers; it starts afresh beyond that.
REMEMBERED = 1 << 19


def merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The symbols left after all merges, lowest rank first and leftmost among equals."""
    symbols = symbols[:]
    count = len(symbols)
    if count < 2:
        return symbols
    leaves = 1 << max(0, count - 2).bit_length()  # one for each pair
    none = len(ranks) * leaves
    rank_of = ranks.get
    following, previous = list(range(1, count + 1)), list(range(-1, count - 1))

    # a leaf holds its pair's rank and then its place, so the root is the leftmost pair of lowest rank
    tree = [none] * (2 * leaves)
    tree[leaves : leaves + count - 1] = [
        rank_of(pair, len(ranks)) * leaves + at for at, pair in enumerate(zip(symbols, symbols[1:]))]
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(at: int, value: int) -> None:
        node = leaves + at
        tree[node] = value
        while node > 1:
            beside = tree[node ^ 1]
            if beside < value:
                value = beside
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] < none:
        at = tree[1] % leaves
        gone = following[at]
        symbols[at] = joined = symbols[at] + symbols[gone]
        symbols[gone] = ""
        following[at] = after = following[gone]
        if after < count:
            previous[after] = at
            update(gone, none)
            update(at, rank_of((joined, symbols[after]), len(ranks)) * leaves + at)
        else:
            update(at, none)
        before = previous[at]
        if before >= 0:
            update(before, rank_of((symbols[before], joined), len(ranks)) * leaves + before)
    return [symbol for symbol in symbols if symbol]


class _WordIds(dict):
    """Ids of each word met so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        ids = self.vocabulary.ids
        found = [ids[token] for token in merged(self.vocabulary.symbols(word), self.vocabulary.ranks) if token in ids]
        self[word] = packed = np.array(found, dtype="<u4").tobytes()
        return packed


class _StretchIds(dict):
    """Ids of each stretch between two spaces met so far.  No word of the vocabulary holds a space."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.words = vocabulary, _WordIds(vocabulary)

    def __missing__(self, stretch: str) -> bytes:
        self[stretch] = packed = b"".join(map(self.words.__getitem__, self.vocabulary.pattern.findall(stretch)))
        return packed

    def forget(self) -> None:
        """Start afresh once too many are remembered."""
        if max(len(self), len(self.words)) > REMEMBERED:
            self.clear()
            self.words.clear()


def _normal(text: str, vocabulary: Vocabulary) -> str:
    """Composed characters in lower case, letter by letter, if the vocabulary folds case."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() if vocabulary.folds_case else text


def encoded(text: str, stretches: _StretchIds) -> bytes:
    vocabulary = stretches.vocabulary
    found = []
    for part in vocabulary.special_pattern.split(text):
        if part in vocabulary.special:
            found.append(np.array([vocabulary.special[part]], dtype="<u4").tobytes())
        else:
            found += map(stretches.__getitem__, _normal(part, vocabulary).split(" "))
    return b"".join(found)


def decoded(ids: bytes, vocabulary: Vocabulary) -> str:
    """The tokens of the ids with a space between each two, word-end marks included."""
    return " ".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_MET: list[_StretchIds] = []


def _encode_and_decode(content):
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = opened(content)
        if not _MET or _MET[0].vocabulary is not vocabulary:
            _MET[:] = [_StretchIds(vocabulary)]
        stretches = _MET[0]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # the output is several times the input
                part = batch.slice(start, 500)
                ids = [encoded(text.as_py() or "", stretches) for text in part["text"]]
                texts = [decoded(own, vocabulary) for own in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array(texts, pa.string())], schema=schema)
                stretches.forget()

    return run


def token_round_trip(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Encode each whole text and decode the ids again: (doc_id, ids, decoded) per row.

    ``ids`` holds little-endian unsigned 32-bit integers, without begin or end tokens.
    ``vocabulary_file`` is a JSON vocabulary with word ends and no decoder of its own; by
    default word_bpe_49k.json in TOKENIZER_DIR.  Such a vocabulary drops white space, so
    ``decoded`` shows the tokens with a space between them.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    content = shared_file(docs.sparkSession, vocabulary_file, "word_bpe_49k.json")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_encode_and_decode(content), "doc_id long, ids binary, decoded string")


def token_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return token_round_trip(read_table(spark, tables_dir, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
