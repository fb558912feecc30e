import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rigsight.llm.residual_packing import best_fit_decreasing, pack_whole_documents, pack_whole_documents_job
from rigsight.llm.word_ids import StretchIds

TEXTS = [
    None, "", " ", "a", "it's <|endoftext|>here<|startoftext|> WE'LL", "ΑΣ İstanbul é Å ͸ nul\0here", "日本語 🤖 1234",
    "word " * 5000, "x" * 9000, "a" + " " * 1_000_100 + "b", "Hello there. " * 700,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def ids_of(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, 0]


def check_pieces(rows, texts, library):
    """Pieces hold each document's ids in order, and sequences have neither gaps nor too many ids."""
    for number, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.array(ids_of(library, texts[number]), "<u4")
        assert own.piece.tolist() == list(range(-(-len(ids) // 2048)))
        for piece in own.itertuples():
            part = ids[piece.piece * 2048:][:2048]
            assert (piece.start, piece.length, piece.ids_crc32) == (piece.piece * 2048, len(part), zlib.crc32(part.tobytes()))
    assert set(rows.doc_id) == set(texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() <= 2048


def test_ids_equal_the_library(library):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        stretches = StretchIds(file.read())
    rng = np.random.default_rng(5)
    letters = [*"abcdest ABCKΣßéñ123½²!?.,'_#$\0\x1c\x85\t\ń日🤖͸", "<|endoftext|>", "'ll"]
    texts = TEXTS + ["".join(rng.choice(letters, rng.integers(1, 40))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(stretches.of((text or "").encode()), "<u4").tolist() == ids_of(library, text)[:-1], text[:80]


def test_documents_stay_whole_over_several_levels(spark, sf0001, library):
    own = spark.createDataFrame([(n, text, "x") for n, text in enumerate(TEXTS)], "doc_id long, text string, length string")
    table = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text", "lang AS length")
    docs = own.unionByName(table)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack_whole_documents(docs, group_pieces=15).toPandas()
    check_pieces(rows, texts, library)
    assert (rows.sequence_id // 2**56).nunique() > 1
    few = pack_whole_documents(docs).toPandas()
    check_pieces(few, texts, library)
    assert few.sequence_id.nunique() <= rows.sequence_id.nunique() <= 1.1 * few.sequence_id.nunique()


def test_few_sequences(spark, sf001):
    rows = pack_whole_documents_job(spark, sf001).toPandas()
    # no packing can do with fewer: pieces over half a sequence never share one
    least = max(-(-rows.length.sum() // 2048), (rows.length > 1024).sum())
    assert rows.sequence_id.nunique() <= 1.01 * least + 1


def test_best_fit_matches_a_plain_scan():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for item in np.argsort(-lengths, kind="stable"):
        fullest = min((free for free in room if free >= lengths[item]), default=100)
        if bins[item] == len(room):
            room.append(100)
        assert room[bins[item]] == fullest == 100 - offsets[item]
        room[bins[item]] -= lengths[item]


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (2**60 + 1, "b"), (7, "b"), (7, "c c")], "doc_id long, text string")
    assert 2**60 + 1 in [r.doc_id for r in pack_whole_documents(docs).collect()]
    rows = pack_whole_documents(docs).toPandas()
    assert len(rows) == 5 and rows.doc_id.isna().sum() == 2 and rows.sequence_id.nunique() == 1
    assert sorted(rows.offset) == [0, 3, 5, 7, 9]
    assert pack_whole_documents(docs.limit(0)).count() == 0
