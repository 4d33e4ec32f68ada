"""Sets of five-word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingles of a text, A to Z lower-cased and split at ASCII white space; a
    text with fewer than five words is one shingle, one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(len(words), WORDS)
    if not size:
        return hashes
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = mix(found * _ODD + hashes[k: k + len(found)])
    return np.unique(found)


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All sets one after another, and their sizes."""
    sets = [shingle_set(t) for t in texts]
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def set_numbers(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit number for the content of each set (0 for an empty one)."""
    numbers = np.zeros(len(sizes), np.uint64)
    filled = sizes > 0
    if filled.any():
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])[filled]
        numbers[filled] = mix(np.add.reduceat(mix(hashes), starts) + sizes[filled].astype(np.uint64))
    return numbers
