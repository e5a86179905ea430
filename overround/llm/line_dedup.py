"""Remove lines that repeat an earlier line, word for word or but for one word.

Two lines are one edit apart if replacing, adding or dropping one word makes
them equal.  Each line emits the hashes of itself with any one word left out;
lines that meet in such a variant are compared in full.  A variant group only
needs its earliest line, so no pairs are made inside a group.

Lines one edit apart agree on their first or on their second half.  Only lines
that share a half with another emit variants, which is a small part of a corpus.
A bitmap of the shared halves tells tasks which lines these are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.llm.hashing import word_hashes
from overround.session import checkpoint_root, ship_library

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
GAP, WHOLE, SHORTENED = 0, 1, 2
# 8 MB of bits, whatever the size of the corpus.  More shared halves than that
# let more lines through, which costs time but changes no result.
FILTER_BITS = 26


def lines_of(text: str | None, min_words: int) -> Iterator[tuple[int, list[bytes]]]:
    """The number and the lower-case words of each line that has at least ``min_words``."""
    for number, line in enumerate((text or "").lower().encode("utf-8", "replace").split(b"\n")):
        words = line.split()
        if len(words) >= min_words:
            yield number, words


def half_keys(words: list[bytes]) -> list[int]:
    """Hashes of a line's halves, split as for its own length and for one word less.

    Of two lines one edit apart, with m words in the shorter one, the first m // 2
    words are equal or the last m - m // 2 are.
    """
    n, key = len(words), xxhash.xxh64_intdigest
    long, short = n // 2, (n - 1) // 2
    return [
        key(b" ".join(words[:long]), 2 * n), key(b" ".join(words[long:]), 2 * n + 1),
        key(b" ".join(words[:short]), 2 * n - 2), key(b" ".join(words[short + 1 :]), 2 * n - 1),
    ]


def line_digests(documents: DataFrame, near_words: int) -> DataFrame:
    """Every line that has a word: its place and digest, and its half keys if it may have near variants."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, keys = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for number, words in lines_of(text, 1):
                    near = len(words) >= near_words - 1
                    places.append((doc_id, number, near))
                    keys.append((xxhash.xxh64_intdigest(b" ".join(words)), *(half_keys(words) if near else NO_HALVES)))
            columns = np.array(keys, dtype=np.uint64).reshape(-1, 5).view(np.int64)
            yield pd.concat(
                [pd.DataFrame(places, columns=["doc_id", "line_no", "near"]), pd.DataFrame(columns, columns=["digest", *HALVES])], axis=1
            )

    return documents.mapInPandas(run, "doc_id long, line_no int, near boolean, digest long, " + ", ".join(f"{h} long" for h in HALVES))


HALVES = ("half0", "half1", "half2", "half3")
NO_HALVES = (0, 0, 0, 0)


def shared_halves(lines: DataFrame) -> np.ndarray:
    """A bitmap of the half keys that different lines share."""
    halves = lines.where("near").select("digest", F.explode(F.array(*HALVES)).alias("half"))
    shared = halves.groupBy("half").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a <> b")
    slot = F.col("half").bitwiseAND((1 << FILTER_BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    rows = shared.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"]
    return bitmap.view(np.uint8)


def variants(line: str, near_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line with one word left out, and what each stands for.

    GAP keys remember where the word was, so lines that share one differ in that
    word alone.  A SHORTENED key equals the WHOLE key of the line that is left.
    A line under ``near_words`` words has its WHOLE key only.
    """
    with np.errstate(over="ignore"):
        hashes = word_hashes(line.encode().split(b" "))
        n = len(hashes)
        powers = np.cumprod(np.full(n, BASE, np.uint64), dtype=np.uint64)
        upto = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers, dtype=np.uint64)])
        rest = (upto[-1] - upto[1:]) * np.uint64(INVERSE)
        gap = (upto[:-1] * np.uint64(3) ^ (rest + np.uint64(0xD6E8FEB86659FD93))) * powers
        keys = np.concatenate([gap ^ (gap >> np.uint64(32)), upto[-1:], upto[:-1] + rest])
    used = slice(n, n + 1) if n < near_words else slice(None)
    return keys.view(np.int64)[used], np.repeat([GAP, WHOLE, SHORTENED], [n, 1, n])[used]


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether adding, dropping or replacing at most one word makes the lines equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def near_lines(documents: DataFrame, lines: DataFrame, near_words: int) -> DataFrame:
    """The first of each set of equal lines, if it is one edit from an earlier line, and that line."""
    spark = documents.sparkSession
    bitmap = spark.sparkContext.broadcast(shared_halves(lines))

    def hopeful(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lines that seem to share a half with another."""
        bits, mask = bitmap.value, (1 << FILTER_BITS) - 1
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for number, words in lines_of(text, near_words - 1):
                    if any(bits[(k & mask) >> 3] >> (k & 7) & 1 for k in half_keys(words)):
                        rows.append((doc_id, number, b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "line_no", "line"])

    # A rank in the order of places is a single number, which is cheap to compare.
    texts = (
        documents.mapInPandas(hopeful, "doc_id long, line_no int, line string")
        .groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("place"))
        .orderBy("place")
        .select(F.monotonically_increasing_id().alias("rank"), "place", "line")
        .checkpoint()
    )

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch[at : at + 1000]
                made = [variants(line, near_words) for line in part["line"]]
                sizes = [len(keys) for keys, _ in made]
                keys, kinds = (np.concatenate(x) for x in zip(*made))
                yield pd.DataFrame({"rank": np.repeat(part["rank"].to_numpy(), sizes), "key": keys, "kind": kinds})

    emitted = texts.select("rank", "line").mapInPandas(emit, "rank long, key long, kind int")
    emitted = emitted.withColumn("gap", F.col("kind") == GAP)
    # Of lines with the same gap, the first is one edit from all others; a whole
    # line is one edit from each line that it is left of.
    groups = (
        emitted.groupBy("gap", "key")
        .agg(
            *(F.min(F.when(F.col("kind") == k, F.col("rank"))).alias(f"first{k}") for k in (GAP, WHOLE, SHORTENED)),
            F.max("rank").alias("last"),
        )
        .where("last <> first0 OR (first1 IS NOT NULL AND first2 IS NOT NULL)")
    )
    partner = (
        F.when(F.col("kind") == GAP, F.col("first0")).when(F.col("kind") == WHOLE, F.col("first2")).otherwise(F.col("first1"))
    )
    links = (
        emitted.join(groups, ["gap", "key"])
        .select("rank", partner.alias("earlier"))
        .where("earlier < rank")
        .groupBy("rank")
        .agg(F.min("earlier").alias("earlier"))
    )

    @F.pandas_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_one_edit(x.split(" "), y.split(" ")) for x, y in zip(a, b)], dtype=bool)

    earlier = texts.select(
        F.col("rank").alias("earlier"), F.col("place").alias("earlier_place"), F.col("line").alias("earlier_line")
    )
    return (
        links.join(texts, "rank")
        .join(earlier, "earlier")
        .where(verified("line", "earlier_line"))
        .select("place", F.col("earlier_place").alias("earlier"))
    )


def repeated_lines(documents: DataFrame, near_words: int = 3) -> DataFrame:
    """The lines to drop: doc_id, line_no (from 0), and the earlier line that each repeats.

    Lines are ordered by doc_id and line number; their words are compared in
    lower case.  A line goes if an earlier line equals it (``edits`` 0) or is one
    word edit away (``edits`` 1), be that one dropped itself or not.  Equal lines
    count at any length.  For one edit, the longer line has at least ``near_words``
    words (at least 2): two lines of one word are always one edit apart, and two
    of two words may have only half in common.

    Lines without a word are left alone; null and empty texts have no lines.  Rows that repeat a ``doc_id`` count as
    one document.  An empty table gives no rows.  Other columns of the input
    are ignored.
    """
    checkpoint_root(documents.sparkSession)
    ship_library(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    lines = line_digests(documents, near_words).checkpoint()
    places = lines.select("digest", F.struct("doc_id", "line_no").alias("place"))
    repeated = places.groupBy("digest").agg(F.min("place").alias("repeats"), F.count("*").alias("n")).where("n > 1")
    equal = places.join(repeated, "digest").where("place <> repeats").select("place", "repeats", F.lit(0).alias("edits"))
    near = near_lines(documents, lines, near_words).select("place", F.col("earlier").alias("repeats"), F.lit(1).alias("edits"))
    return equal.unionByName(near).select("place.*", "repeats", "edits")


def line_report(documents: DataFrame, near_words: int = 3) -> DataFrame:
    """One row per document: its lines, how many go, and their numbers in order."""
    dropped = (
        repeated_lines(documents, near_words)
        .groupBy("doc_id")
        .agg(F.sum("edits").alias("n_near"), F.array_sort(F.collect_set("line_no")).alias("dropped_lines"))
    )
    n_lines = F.when(F.length("text") > 0, F.size(F.split("text", "\n"))).otherwise(0)
    return (
        documents.select(F.col("doc_id").cast("long"), F.coalesce(n_lines, F.lit(0)).cast("long").alias("n_lines"))
        .join(dropped, "doc_id", "left")
        .select(
            "doc_id", "n_lines",
            F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"),
        )
    )


def without_repeated_lines(documents: DataFrame, near_words: int = 3) -> DataFrame:
    """The documents, all columns, with repeated lines cut from ``text``."""
    report = line_report(documents, near_words).where("n_dropped > 0").select("doc_id", "dropped_lines").distinct()
    text, dropped = F.col("d.text"), F.col("r.dropped_lines")
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(dropped, i))
    cut = F.when(dropped.isNull(), text).otherwise(F.array_join(left, "\n")).alias("text")
    return (
        documents.alias("d")
        .join(report.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left")
        .select(*(cut if name == "text" else F.col(f"d.`{name}`") for name in documents.columns))
    )
