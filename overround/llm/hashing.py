"""Hashes of words in tasks."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """64-bit hashes of words, as bytes; keeps recent ones."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= 700_000:
            self.clear()
        found = self[word] = xxhash.xxh64_digest(word)
        return found


HASHES = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([HASHES[w] for w in words]), dtype=np.uint64)
