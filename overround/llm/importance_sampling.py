"""Draw documents that resemble a target text, by importance resampling on hashed n-grams.

Both corpora are described by how often the n-grams in each of a fixed number of
buckets occur.  A document's weight is the sum over its n-grams of how much more
likely their buckets are in the target; with noise from a Gumbel distribution
added, the highest scores are a sample without replacement in proportion to those
weights.

Tasks hold a portion's n-grams in an open-addressed table of NumPy arrays, so
that each different one is hashed to its bucket once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.operators.ordering import global_row_number, value_segment
from overround.session import checkpoint_root, ship_library

# Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z in
# lower case.  In UTF-8 that can be told byte by byte; all other bytes become spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
LONGEST = 3
# A table serves about this many words of text; a longer text gets a larger one.
WORDS_AT_ONCE = 1 << 14
# The primes of the XXH64 hash function.
P1, P2, P3, P4, P5 = (
    np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxhash64(values: np.ndarray) -> np.ndarray:
    """XXH64, with seed 0, of the 8 bytes of each number."""
    h = rotated(rotated(values * P2, 31) * P1 ^ (P5 + np.uint64(8)), 27) * P1 + P4
    h = (h ^ h >> np.uint64(33)) * P2
    h = (h ^ h >> np.uint64(29)) * P3
    return h ^ h >> np.uint64(32)


def shifted(checksums: np.ndarray, table: np.ndarray) -> np.ndarray:
    a, b, c, d = table
    return a[checksums & 255] ^ b[checksums >> 8 & 255] ^ c[checksums >> 16 & 255] ^ d[checksums >> 24]


def shift_tables() -> list[np.ndarray]:
    """What 2**j further zero bytes do to each byte of a CRC-32, for every j."""
    one = [[crc32(b"\0", byte << place) ^ crc32(b"\0") for byte in range(256)] for place in (0, 8, 16, 24)]
    tables = [np.array(one, np.uint32)]
    while len(tables) < 31:
        tables.append(shifted(tables[-1], tables[-1]))
    return tables


class WordList(dict):
    """Numbers words from 1 on, with the CRC-32 of each alone and with a space before it."""

    def __init__(self):
        super().__init__()
        self.alone, self.spaced, self.length = (np.zeros(1 << 16, t) for t in (np.uint32, np.uint32, np.int64))
        self.shifts = shift_tables()

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        if number == len(self.length):
            self.alone, self.spaced, self.length = (np.pad(x, (0, number)) for x in (self.alone, self.spaced, self.length))
        self.alone[number], self.spaced[number], self.length[number] = crc32(word), crc32(b" " + word), len(word) + 1
        return number

    def appended(self, checksums: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The CRC-32 of texts, given by theirs, with a space and a word after each."""
        length = self.length[words]
        for j in range(int(length.max(initial=0)).bit_length()):
            longer = np.flatnonzero(length >> j & 1)
            checksums[longer] = shifted(checksums[longer], self.shifts[j])
        return checksums ^ self.spaced[words]


@lru_cache(maxsize=1)
def known_words() -> WordList:
    """The words that this Python worker has met."""
    return WordList()


class NgramTable:
    """Interns the n-grams of a portion of text; a slot stands for one n-gram.

    An n-gram's entry is the slot of all its words but the last, and the number of
    the last word.  ``entries`` is searched from the XXH64 of those 8 bytes on,
    until the same 8 bytes or a free slot (0) are found.
    """

    def __init__(self, ngrams: int, buckets: int):
        size = 1 << max(2 * ngrams, 2).bit_length()
        self.last, self.buckets = size - 1, buckets
        self.entries = np.zeros(size, np.uint64)
        self.first = np.zeros(size, np.int64)
        self.checksums = np.zeros(size, np.uint32)
        self.counts = np.zeros(size, np.int64)

    def intern(self, before: np.ndarray | None, words: np.ndarray, known: WordList) -> np.ndarray:
        """The slot of each n-gram, given the slot of its words before the last (none for single words)."""
        prefix = 0 if before is None else before.astype(np.uint64) + np.uint64(1)
        entries = prefix << np.uint64(32) | words.astype(np.uint64) if before is not None else words.astype(np.uint64)
        slots = (xxhash64(entries) & np.uint64(self.last)).astype(np.int64)
        left = np.arange(len(entries))
        new = []
        while len(left):
            at = slots[left]
            free = np.flatnonzero(self.entries[at] == 0)
            if len(free):
                # Of the n-grams that want a free slot, the one written last gets it.
                wanted, by = at[free], left[free]
                self.entries[wanted] = entries[by]
                self.first[wanted] = by
                new.append(by[self.first[wanted] == by])
            left = left[self.entries[at] != entries[left]]
            slots[left] = slots[left] + 1 & self.last
        first = np.concatenate([*new, left])
        made = slots[first]
        last = words[first]
        self.checksums[made] = known.alone[last] if before is None else known.appended(self.checksums[before[first]], last)
        self.counts += np.bincount(slots, minlength=len(self.counts))
        return slots

    def bucket(self, slots: np.ndarray) -> np.ndarray:
        return self.checksums[slots] % self.buckets

    def totals(self) -> np.ndarray:
        """How many n-grams of the portion fell into each bucket."""
        used = np.flatnonzero(self.counts)
        return np.bincount(self.bucket(used), self.counts[used], self.buckets).astype(np.int64)


def portions(texts: Iterator[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of texts, in portions of about ``WORDS_AT_ONCE`` words."""
    found, size = [], 0
    for text in texts:
        found.append((text or "").encode().translate(LETTERS).split())
        size += len(found[-1])
        if size >= WORDS_AT_ONCE:
            yield found
            found, size = [], 0
    if found:
        yield found


def interned(texts: list[list[bytes]], buckets: int) -> tuple[NgramTable, list[tuple[np.ndarray, np.ndarray]]]:
    """A table of all n-grams of some texts, and per length the text and slot of each occurrence."""
    numbers = known_words()
    if len(numbers) > 1_000_000:
        known_words.cache_clear()
        numbers = known_words()
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    table = NgramTable(LONGEST * len(words), buckets)
    slots = table.intern(None, words, numbers)
    found = [(owner, slots)]
    for n in range(1, LONGEST):
        # An n-gram ends in the text that it starts in.
        whole = owner[n:] == owner[: len(owner) - n]
        longer = np.zeros(len(whole), np.int64)
        longer[whole] = table.intern(slots[: len(whole)][whole], words[n:][whole], numbers)
        found.append((owner[n:][whole], longer[whole]))
        slots = longer
    return table, found


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all ``texts`` (column text) fall into each bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in portions(batch["text"]):
                total += interned(words, buckets)[0].totals()
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    found = texts.select("text").mapInPandas(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much likelier it is in the target, smoothed and rounded down."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in pairs], np.int64)


def gumbel_noise(seed: int, doc_id: int) -> int:
    """A thousand times a Gumbel variate that depends on the seed and the document's id alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` (column text) and draw some of them.

    Columns doc_id, n_features (its n-grams of one to three words), weight, score
    and rank.  Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn, rounded down: those with the highest scores, and on ties the
    smaller doc_id.  They are ranked from 1; all others have no rank.

    Null and empty texts have no features and weight 0.  Rows that repeat a
    ``doc_id`` get a row each, and are drawn each for itself.  Empty tables give no
    rows, or weights against an empty target.  Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_library(spark)
    checkpoint_root(spark)
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, features, weights = [], [], []
            for words in portions(batch["text"]):
                table, found = interned(words, buckets)
                sizes += map(len, words)
                owner, slots = (np.concatenate(x) for x in zip(*found))
                features.append(np.bincount(owner, minlength=len(words)))
                # Sums of whole numbers this small are exact in doubles.
                weights.append(np.bincount(owner, gains[table.bucket(slots)], len(words)).astype(np.int64))
            if sizes:
                weight = np.concatenate(weights)
                noise = np.array([gumbel_noise(seed, i) for i in batch["doc_id"]])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"], "n_features": np.concatenate(features), "weight": weight,
                    "score": weight + noise, "eligible": np.array(sizes) >= min_words,
                })

    schema = "doc_id long, n_features long, weight long, score long, eligible boolean"
    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema).checkpoint()
    eligible = scored.where("eligible")
    drawn = eligible.count() * percent // 100
    falling = -F.col("score")
    ranked = global_row_number(eligible, [falling, F.col("doc_id")], "rank", bucket=value_segment(falling))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where("NOT eligible").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
