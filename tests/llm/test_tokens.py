import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rigsight.llm.encoding import merged, token_round_trip, token_round_trip_job
from rigsight.llm.packing import first_fit_decreasing, pack_documents, token_ids
from rigsight.llm.token_counts import count_after_merges, token_counts
from rigsight.llm.vocabulary import Vocabulary

SCHEMA = "doc_id long, text string, n_tokens string"
TEXTS = [
    None, "", " ", "a", "Hello there, it's   a test\n\n\tof 12345 things!!", "<|endoftext|>x<|endoftext|> <|startoftext|>",
    "ΑΣ ΣΑΣ İstanbul ǅ ß é Å", "日本語のテキスト и русский текст 🤖🤖", "a\x1cb\x1fc\x85d e f​g",
    "x" * 3000, " " * 700 + "end", "''' don't WE'LL 'S", "\u0000� ½ ² Ⅷ ٣", "<|endoftext|", "ab" * 900 + " " + "!?" * 400,
]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    own = spark.createDataFrame([(n, text, None) for n, text in enumerate(TEXTS)], SCHEMA)
    table = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text", "lang AS n_tokens")
    return own.unionByName(table)


def test_counts_equal_the_library(docs):
    tokenizer = library("byte_bpe_50k.json")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs).collect()}
    assert got == {n: (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for n, t in texts.items()}


def test_ids_and_decoded_text_equal_the_library(docs):
    tokenizer = library("word_bpe_49k.json")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: (np.frombuffer(bytes(r.ids), "<u4").tolist(), r.decoded) for r in token_round_trip(docs).collect()}
    for number, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert got[number] == (ids, tokenizer.decode(ids, skip_special_tokens=False)), text[:80]


def test_digests(spark, sf0001):
    row = token_round_trip_job(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    ids = library("word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert row.n_tokens == len(ids)
    assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_equal_ranks_merge_from_the_left():
    ranks = {("a", "a"): 0, ("aa", "a"): 1}
    assert merged(["a"] * 5, ranks) == ["aa", "aa", "a"] or merged(["a"] * 5, ranks) == ["aa", "aaa"]
    assert count_after_merges(["a"] * 5, ranks) == len(merged(["a"] * 5, ranks))
    assert count_after_merges([], ranks) == 0


def test_sequences_hold_every_id_once(docs):
    tokenizer = library("byte_bpe_50k.json")
    rows = pack_documents(docs, group_pieces=60).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for number, own in rows.sort_values("start").groupby("doc_id"):
        ids = [*tokenizer.encode(texts[number], add_special_tokens=False).ids, 1]
        at = 0
        for piece in own.itertuples():
            part = np.array(ids[at:at + piece.length], "<u4")
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += piece.length
        assert at == len(ids)
    assert set(rows.doc_id) == set(texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() <= 2048


def test_long_white_space_is_packed(spark):
    text = "<|endoftext|>it's\n" + " " * 1_000_100 + "here  <|endoftext|>" + "\n" * 1_000_100
    ids = library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        assert token_ids(Vocabulary(file.read()), text).tolist() == ids
    rows = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sum(r.length for r in rows) == len(ids) + 1


def test_first_fit_decreasing_matches_a_plain_scan():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, offsets = first_fit_decreasing(lengths, 100)
    room: list[int] = []
    for item in np.argsort(-lengths, kind="stable"):
        own = next((n for n, free in enumerate(room) if free >= lengths[item]), len(room))
        if own == len(room):
            room.append(100)
        assert (bins[item], offsets[item]) == (own, 100 - room[own])
        room[own] -= lengths[item]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [f(empty).count() for f in (token_counts, token_round_trip, pack_documents)] == [0, 0, 0]
