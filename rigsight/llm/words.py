"""Words of a text and their 64-bit hashes, shared by the text operators.

A word is a longest run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left * _STEP + right
    return (both ^ (both >> np.uint64(29))) * _MIX


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, in text order (none if there are fewer).

    Runs are put together from runs of 1, 2, 4, 8 ... words, so long ones cost little more.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    power, size, done = hashes, 1, 0
    found = np.zeros(count, dtype=np.uint64)
    while done < length:
        if length & size:
            found = _joined(found, power[done : done + count])
            done += size
        if 2 * size <= length:
            power = _joined(power[:-size], power[size:])
        size *= 2
    return found ^ (found >> np.uint64(32))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, with A-Z lower-cased.

    A text with fewer words than ``length`` has one shingle, all its words; a text
    without words has none.
    """
    hashes = word_hashes((text or "").encode().lower().split())
    return np.unique(shingle_hashes(hashes, max(1, min(length, len(hashes)))))
