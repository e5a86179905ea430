"""Near-duplicates by SimHash fingerprints that differ in few bits.

Fingerprints within a radius of r bits agree on at least one of r + 1 parts, so
only those that share a part are compared.  They are compared bit-sliced: bit k
of many fingerprints is stored together as one plane, the differences of 8
pairs per byte are summed by carry-save counters, and bytes whose pairs are all
beyond the radius are abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.llm.components import connected_components
from overround.session import checkpoint_root, ship_library

BITS = 64
SEED = 42
# Fingerprints that share a part are compared in tiles of about this many.
TILE = 4096
LANES = 1 << 15
PLANES_BETWEEN_CHECKS = 8


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased.  A text of fewer than ``width`` words is one shingle,
    and one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[width - 1 :]) if len(words) >= width else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """The fingerprint of every whole text: doc_id, print."""
    ship_library(documents.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": [fingerprint(t, width) for t in batch["text"]]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, print long")


def close_pairs(prints: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints of one group within ``radius`` bits, as arrays of pairs.

    ``groups`` is sorted.  For each distance d, every fingerprint meets the one
    d places on, all at once: the planes are laid over themselves, d places
    shifted.
    """
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    size = n // 8 + 1
    # Shifts by whole bytes are slices; those by 1 to 7 places are made once.
    shifted = np.zeros((8, BITS, 2 * size), np.uint8)
    for k in range(8):
        moved = np.packbits(bits[:, k:], axis=1, bitorder="little")
        shifted[k, :, : moved.shape[1]] = moved
    counters = radius.bit_length()
    edges = np.flatnonzero(np.diff(groups)) + 1
    longest = int(np.diff(np.concatenate([[0], edges, [n]])).max())
    for d in range(1, longest):
        alive = np.zeros(size, np.uint8)
        paired = np.packbits(groups[:-d] == groups[d:], bitorder="little")
        alive[: len(paired)] = paired
        columns = np.flatnonzero(alive)
        alive = alive[columns]
        sums = [np.zeros(len(columns), np.uint8) for _ in range(counters)]
        for k in range(BITS):
            carry = shifted[0, k, columns] ^ shifted[d & 7, k, columns + (d >> 3)]
            for s in sums:
                carry, s[:] = s & carry, s ^ carry
            alive &= ~carry
            if k % PLANES_BETWEEN_CHECKS == PLANES_BETWEEN_CHECKS - 1:
                some = np.flatnonzero(alive)
                if len(some) < len(columns):
                    columns, alive, sums = columns[some], alive[some], [s[some] for s in sums]
                if not len(columns):
                    break
        if len(columns):
            row, bit = np.nonzero(np.unpackbits(alive[:, None], axis=1, bitorder="little"))
            first = columns[row] * 8 + bit
            near = np.bitwise_count((prints[first] ^ prints[first + d]).view(np.uint64)) <= radius
            yield first[near], first[near] + d


def local_stars(nodes: np.ndarray, prints: np.ndarray, groups: np.ndarray, radius: int) -> pd.DataFrame:
    """Link each node to the smallest one that it reaches inside its group."""
    root = np.arange(len(nodes))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for left, right in close_pairs(prints, groups, radius):
        apart = root[left] != root[right]
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            a, b = find(a), find(b)
            if a != b:
                low, high = (a, b) if nodes[a] < nodes[b] else (b, a)
                root[high] = low
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (node, print) within ``radius`` bits.

    Only what connects a group is returned, not each pair.
    """
    width = -(-BITS // (radius + 1))
    parts = F.array(
        *(
            F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("print", i * width).bitwiseAND((1 << width) - 1).alias("key"))
            for i in range(radius + 1)
        )
    )
    keyed = prints.select("node", "print", F.explode(parts).alias("p")).select("node", "print", "p.part", "p.key")
    shared = keyed.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1")
    # A large group is split into slots, and each two slots meet in a tile.
    slots = F.ceil(F.col("n") / TILE)
    slot = F.pmod(F.xxhash64("node"), slots)
    tiles = (
        keyed.join(shared, ["part", "key"])
        .select("node", "print", "part", "key", slot.alias("slot"), F.explode(F.sequence(F.lit(0).cast("long"), slots - 1)).alias("other"))
        .select("node", "print", "part", "key", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high"))
    )
    tile = ["part", "key", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compare the tiles of a partition, many small ones at once."""

        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            return local_stars(rows["node"].to_numpy(), rows["print"].to_numpy(), numbered(rows), radius)

        def numbered(rows: pd.DataFrame) -> np.ndarray:
            keys = rows[tile].to_numpy()
            return np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])

        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= LANES:
                rows = pd.concat(held, ignore_index=True)
                groups = numbered(rows)
                whole = int(np.searchsorted(groups, groups[-1]))
                if whole:
                    yield compare(rows[:whole])
                held = [rows[whole:]]
        if held and sum(map(len, held)):
            yield compare(pd.concat(held, ignore_index=True))

    return tiles.repartition(*tile).sortWithinPartitions(*tile).mapInPandas(run, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: its fingerprint and the smallest doc_id it reaches.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id along any chain of links, the
    document itself included.  Null texts and texts without words have
    fingerprint zero and are linked like any other.  Equal fingerprints are
    compared once, however many documents share them.  Rows that repeat a
    ``doc_id`` get a row each; an empty table gives no rows.  Other columns of
    the input are ignored.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents, width).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    components = connected_components(near_links(distinct, radius))
    groups = distinct.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(documents: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``documents``, all columns, that no smaller doc_id of their group stands for."""
    dropped = near_duplicates(documents, width, radius).where("doc_id <> component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
