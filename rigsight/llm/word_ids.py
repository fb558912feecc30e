"""Token ids of whole texts under a vocabulary with word ends, at the speed of its merge table.

Texts repeat their words, so a Python worker merges each stretch between white space once
and remembers its ids.  Stretches not met before are merged together, in one call.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from rigsight.llm.vocabulary import Vocabulary, byte_characters

#: Marks the end of a word while merging; stretches that hold it go to the library.
WORD_END = "\0"
#: Bytes of stretches, with about a hundred for each one's upkeep, that a Python worker remembers before it starts afresh.
REMEMBERED = 1 << 27


class StretchIds(dict):
    """Ids of each stretch met so far (UTF-8), as little-endian unsigned 32-bit integers."""

    def __init__(self, content: str):
        super().__init__()
        self.held = 0
        self.vocabulary = Vocabulary(content)
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        byte = {character: bytes([value]) for value, character in byte_characters().items()}
        end = self.vocabulary.word_end
        ranks = {}
        for token, number in self.vocabulary.ids.items():
            if token not in self.vocabulary.special:
                ended = token.endswith(end)
                spelled = b"".join(byte[character] for character in (token[: -len(end)] if ended else token))
                ranks[spelled + WORD_END.encode() * ended] = number
        # a bare mark is no token, but the merger wants a number for every single byte
        ranks[WORD_END.encode()] = free = max(ranks.values()) + len(self.vocabulary.special) + 1
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.closes_word = np.zeros(free + 1, dtype=bool)
        self.closes_word[[number for token, number in ranks.items() if token.endswith(WORD_END.encode())]] = True

    def _is_plain(self, stretch: str) -> bool:
        """Whether words can be found and merged here: the library alone knows what to do with the rest."""
        if WORD_END in stretch or any(token in stretch for token in self.vocabulary.special):
            return False
        return stretch.isascii() or all(unicodedata.category(character) != "Cn" for character in stretch)

    def learn(self, stretches: Iterable[bytes]) -> None:
        """Merge the stretches that are not known yet."""
        plain, counts, words = [], [], []
        for stretch in {stretch for stretch in stretches if stretch not in self}:
            self.held += len(stretch) + 100
            text = stretch.decode()
            if self._is_plain(text):
                if self.vocabulary.folds_case:
                    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
                found = self.vocabulary.pattern.findall(text)
                plain.append(stretch)
                counts.append(len(found))
                words += found
            else:
                self[stretch] = np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if not plain:
            return
        ids = self.merger.encode_to_numpy("".join(word + WORD_END for word in words), disallowed_special=())
        ends = np.concatenate([[0], np.flatnonzero(self.closes_word[ids]) + 1])[np.cumsum([0, *counts])] * 4
        packed = ids.astype("<u4").tobytes()
        for stretch, start, end in zip(plain, ends[:-1].tolist(), ends[1:].tolist()):
            self[stretch] = packed[start:end]

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text in UTF-8; white space separates words and has no ids."""
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        stretches = text.split()
        self.learn(stretches)
        return b"".join(map(self.__getitem__, stretches))
