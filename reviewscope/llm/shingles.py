"""Word shingles of a text as sets of 64-bit numbers.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A
shingle is five consecutive words; a shorter text is one shingle of all its
words, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_PLACES = np.random.RandomState(5).randint(0, 1 << 62, SHINGLE_WORDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit depends on all of them."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    words = text.encode().lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(words))
    if not length:
        return hashes
    count = len(words) - length + 1
    total = np.full(count, length, np.uint64)
    for place in range(length):
        total += hashes[place : place + count] * _PLACES[place]
    return np.unique(mixed(total))
