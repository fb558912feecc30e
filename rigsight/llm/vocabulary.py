"""Vocabulary files of byte-level pair-merge tokenizers, read for use inside tasks.

The files are JSON as the ``tokenizers`` library writes them.  Their path is an
argument; a task reads the bytes that Spark sends along, not the path.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import regex
from pyspark.sql import SparkSession

#: Split pattern of byte-level vocabularies whose file names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


class Vocabulary:
    """Ids, merge ranks, split pattern and special tokens of one vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.merges = spec["model"]["merges"]
        self.word_end: str = spec["model"].get("end_of_word_suffix") or ""
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.folds_case = "Lowercase" in json.dumps(spec.get("normalizer"))
        parts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        own = [part["pattern"]["Regex"] for part in parts if part["type"] == "Split"]
        self.pattern = regex.compile(own[0] if own else BYTE_LEVEL_PATTERN)
        self._characters = byte_characters()

    @cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        pairs = (tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in self.merges)
        return {pair: rank for rank, pair in enumerate(pairs)}

    @cached_property
    def tokens(self) -> dict[int, str]:
        return {number: token for token, number in self.ids.items()} | {
            number: token for token, number in self.special.items()}

    @cached_property
    def special_pattern(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else regex.compile("((?!))")

    def symbols(self, word: str) -> list[str]:
        """One symbol for each byte of a word; the last carries the word-end mark, if there is one."""
        found = [*word.encode().decode("latin-1").translate(self._characters)]
        found[-1] += self.word_end
        return found


_OPEN: dict[int, Vocabulary] = {}


def opened(content) -> Vocabulary:
    """The vocabulary in a broadcast file, parsed once per Python worker."""
    if content.value[0] not in _OPEN:
        _OPEN.clear()
        _OPEN[content.value[0]] = Vocabulary(content.value[1])
    return _OPEN[content.value[0]]


def shared_file(spark: SparkSession, path: str | None, name: str):
    """Broadcast a vocabulary file, by default ``name`` in the folder that TOKENIZER_DIR names.

    Vocabulary files have a fixed size of a few megabytes, whatever the tables hold.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        content = file.read()
    return spark.sparkContext.broadcast((hash(content), content))
