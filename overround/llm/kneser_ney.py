"""Score texts with an interpolated modified Kneser-Ney n-gram model.

Counting runs in Spark.  Words are counted first and numbered, so that an n-gram is a
few small numbers.  Tasks then add up the n-grams of their texts, and the sums are
shuffled by context, which is all words but the last.  Each n-gram then adds to its last
words, which are a gram of the next lower order.  Sums move as compressed blocks.

The model is a set of hash tables, one per order and share of the contexts, in a folder
that all workers mount; each worker maps the files into memory and reads only the pages
that its texts touch.

A word's probability after its context is its discounted share of what follows
the context, plus the mass freed by the discounts times its probability after
the context without its first word.  Below the highest order, a gram counts the
different words that it follows.  The order of one word is smoothed with a
uniform share for unknown words.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.llm.hashing import word_hashes
from overround.llm.storage import new_folder
from overround.session import ship_library, shuffles_removed

# Words that no text can hold, as they would be split: before the first word and after the last.
START, END = b"\n<", b"\n>"
# Numbers of the start mark and of words that training lacks; those of other words follow.
START_ID, UNKNOWN_ID, FIRST_ID = 0, 1, 2
GRAMS_AT_ONCE = 1 << 21
CHARACTERS_AT_ONCE = 1 << 23
GRAMS_PER_BUCKET = 16
BLOCK = "shard int, size int, packed binary"
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def split_texts(batches: Iterator[pd.DataFrame], order: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: these rows, the hashes of their different words, each token's place there, and tokens per text.

    A text's tokens are the start marks, its words with A-Z lower-cased, and the end mark.
    """
    marks = word_hashes([START, END])
    for batch in batches:
        part = np.cumsum([len(t or "") for t in batch["text"]]) // CHARACTERS_AT_ONCE
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(part)) + 1) if len(batch) else []:
            texts = batch.iloc[rows]
            lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(pa.array(texts["text"], pa.large_string()), "")))
            found = lists.flatten().dictionary_encode()
            words = found.dictionary.cast(pa.large_binary()).to_pylist()
            place, text = found.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
            # White space at either end of a text leaves an empty word.
            if b"" in words:
                real = place != words.index(b"")
                place, text = place[real], text[real]
            sizes = np.bincount(text, minlength=len(rows)) + order
            tokens = np.zeros(sizes.sum(), np.int64)
            tokens[np.cumsum(sizes) - 1] = 1
            tokens[np.arange(len(place)) + text * order + order - 1] = place + len(marks)
            yield texts, np.concatenate([marks, word_hashes(words)]), tokens, sizes


def longer_hash(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of each gram with one more word."""
    x = (hashes * np.uint64(0x9E3779B97F4A7C15)) ^ (word + (hashes >> np.uint64(31)))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def gram_hash(words: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per gram, from the numbers of its words."""
    return reduce(longer_hash, words, np.zeros(len(words[0]), np.uint64))


def scaled(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The range of hashes, of ``parts`` equal ones, that each falls in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def shard_of(context: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each gram, from the hash of its context, or of itself if it is a single word."""
    # Another product of the hash, as its own upper and lower half place a gram within the shard.
    return scaled(context * np.uint64(0xD6E8FEB86659FD93), shards)


def shared_path(folder: str) -> str:
    """The mounted path of a shared folder, which workers can map files from."""
    place = urlparse(folder)
    if place.scheme not in ("", "file"):
        raise ValueError(f"the model needs a shared folder that workers mount as a file system, not {folder}")
    return place.path


def save(folder: str, name: str, shard: int, columns: dict[str, np.ndarray]) -> None:
    """Write one shard; a repeated or parallel attempt replaces it by the same content."""
    for column, values in columns.items():
        part = os.path.join(folder, f".{uuid.uuid4().hex}")
        with open(part, "wb") as f:
            np.save(f, values)
        os.replace(part, os.path.join(folder, f"{name}.{column}.{shard}.npy"))


def smallest(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def save_table(folder: str, name: str, shard: int, hashes: np.ndarray, stats: list[np.ndarray]) -> None:
    """Write a shard's grams as a hash table.

    The upper half of a hash gives its bucket, and the lower half is stored.  Few
    different statistics occur, so that each gram only refers to its own.
    """
    buckets = len(hashes) // GRAMS_PER_BUCKET + 1
    bucket = scaled(hashes, buckets)
    order = np.argsort((bucket << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF)))
    _, first, kind = np.unique(gram_hash([s.astype(np.uint64) for s in stats]), return_index=True, return_inverse=True)
    save(folder, name, shard, {
        "starts": np.concatenate([[0], np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))]).astype(np.uint32),
        "kind": smallest(kind[order]), "stats": np.stack([s[first] for s in stats]).astype(float), "key": hashes[order].astype(np.uint32),
    })


class Shards:
    """Arrays in files, mapped into memory when first touched."""

    def __init__(self, folder: str, name: str, columns: tuple[str, ...]):
        self.folder, self.name, self.columns = folder, name, columns
        self.maps: dict[int, list[np.ndarray] | None] = {}

    def open(self, shard: int) -> list[np.ndarray] | None:
        """The arrays of a shard, or none if it is missing or empty."""
        if shard not in self.maps:
            paths = [os.path.join(self.folder, f"{self.name}.{c}.{shard}.npy") for c in self.columns]
            arrays = [np.load(p, mmap_mode="r").view(np.ndarray) for p in paths] if os.path.exists(paths[-1]) else [()]
            self.maps[shard] = arrays if len(arrays[-1]) else None
        return self.maps[shard]


def by_shard(shard: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The number of each shard that occurs, and the positions that hold it."""
    shard = smallest(shard)
    order = np.argsort(shard, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []
    return [(int(shard[rows[0]]), rows) for rows in parts]


class Vocabulary(Shards):
    """The numbers of words and how often training has them."""

    def __init__(self, folder: str, pieces: int):
        super().__init__(folder, "words", ("id", "tokens", "hash"))
        self.pieces = pieces

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = np.full(len(words), UNKNOWN_ID, np.uint32), np.zeros(len(words))
        for piece, rows in by_shard(scaled(words, self.pieces)):
            if opened := self.open(piece):
                numbers, known, hashes = opened
                at = np.minimum(np.searchsorted(hashes, words[rows]), len(hashes) - 1)
                found = hashes[at] == words[rows]
                ids[rows[found]], counts[rows[found]] = numbers[at[found]], known[at[found]]
        ids[words == word_hashes([START])[0]] = START_ID
        return ids, counts


class Grams(Shards):
    """The statistics of grams."""

    def __init__(self, folder: str, name: str):
        super().__init__(folder, name, ("starts", "kind", "stats", "key"))

    def find(self, hashes: np.ndarray, parts: list[tuple[int, np.ndarray]], size: int = 1) -> np.ndarray:
        """``size`` statistics per hash; 0 where it is not listed.  ``parts`` are the positions by shard."""
        found = np.zeros((size, len(hashes)))
        for shard, rows in parts:
            if opened := self.open(shard):
                starts, kind, stats, keys = opened
                wanted = hashes[rows]
                bucket, key = scaled(wanted, len(starts) - 1).astype(np.int64), wanted.astype(np.uint32)
                at, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
                # A binary search in all buckets at once passes over the smaller keys.
                for k in reversed(range(int((end - at).max()).bit_length())):
                    ahead = at + (1 << k)
                    at = np.where((ahead <= end) & (keys.take(ahead - 1, mode="clip") < key), ahead, at)
                listed = np.flatnonzero((at < end) & (keys.take(at, mode="clip") == key))
                found[:, rows[listed]] = stats[:, kind[at[listed]]]
        return found


def discounts(counts_of_counts: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2 and more, from how many n-grams occur 1 to 4 times.

    A corpus too small to have each of these uses fixed discounts.
    """
    n1, n2, n3, n4 = counts_of_counts
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return found if all(0 < d < k for k, d in enumerate(found, 1)) else FALLBACK_DISCOUNTS


def windows(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """The first, second, ... words of all runs of ``order`` tokens."""
    return [tokens[k : len(tokens) - order + 1 + k] for k in range(order)]


def blocks(shard: np.ndarray, columns: list[np.ndarray]) -> pd.DataFrame:
    """One row per shard with its part of the columns.  The bytes of equal weight lie together, which compresses best."""
    rows = []
    for number, own in by_shard(shard):
        part = np.stack([c[own] for c in columns])
        planes = part.view(np.uint8).reshape(*part.shape, -1).transpose(0, 2, 1)
        rows.append((number, len(own), pa.compress(planes.tobytes(), codec="zstd", asbytes=True)))
    return pd.DataFrame(rows, columns=["shard", "size", "packed"])


def unpacked(size: int, packed: bytes, columns: int, kind: type) -> np.ndarray:
    """The columns of one block."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, columns * size * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, width, size).transpose(0, 2, 1)).view(kind)[:, :, 0]


def summed(columns: np.ndarray | list[np.ndarray], key: np.ndarray) -> np.ndarray:
    """The rows in the order of their keys; neighbours that differ only in the last column, a count, become one."""
    order = np.argsort(key)
    *words, count = (c[order] for c in columns)
    starts = np.flatnonzero(np.concatenate([[True], np.any([w[1:] != w[:-1] for w in words], axis=0)])) if len(count) else order
    return np.stack([*(w[starts] for w in words), np.add.reduceat(count, starts, dtype=count.dtype) if len(count) else count])


def shard_sums(batches: Iterator[pd.DataFrame], columns: int, kind: type, key) -> Iterator[tuple[int, np.ndarray]]:
    """Per shard the sums of all its blocks.  Adding up on the way, memory only has to hold different grams."""
    held = defaultdict(list)
    for batch in batches:
        for shard, size, packed in zip(batch["shard"], batch["size"], batch["packed"]):
            held[shard].append((size, packed))
    for shard in sorted(held):
        parts, rows, most = [], 0, GRAMS_AT_ONCE
        for size, packed in held.pop(shard):
            parts.append(unpacked(size, packed, columns, kind))
            rows += size
            if rows > most:
                parts = [summed(np.concatenate(parts, axis=1), key(np.concatenate(parts, axis=1)))]
                rows = parts[0].shape[1]
                most = max(GRAMS_AT_ONCE, 2 * rows)
        whole = np.concatenate(parts, axis=1)
        yield shard, summed(whole, key(whole))


def gram_blocks(words: list[np.ndarray], count: np.ndarray, shards: int) -> pd.DataFrame:
    """The sums of each gram's counts by shard, with like grams side by side."""
    first, second = (w.astype(np.uint64) for w in (words[0], words[:2][-1]))
    key = (first << np.uint64(32)) | ((second & np.uint64(0xFFFF)) << np.uint64(16)) | (gram_hash(words) >> np.uint64(48))
    *words, count = summed([*words, count], key)
    return blocks(shard_of(gram_hash(words[:-1] or words), shards), [*words, count])


class NgramModel:
    """A trained model: files in ``folder``, and the totals that smoothing needs."""

    def __init__(self, folder: str, pieces: int, shards: int, order: int, tokens: int):
        self.folder, self.pieces, self.shards, self.order, self.tokens = folder, pieces, shards, order, tokens

        def total(size: int) -> list[int]:
            paths = [os.path.join(folder, f"grams{size}.totals.{i}.npy") for i in range(shards)]
            return sum((np.load(p) for p in paths if os.path.exists(p)), np.zeros(6, np.int64)).tolist()

        totals = [total(size) for size in range(1, order + 1)]
        self.discounts = [np.array([0, *discounts(exact)]) for _, _, *exact in totals]
        self.words, self.pairs, *exact = totals[0]
        d1, d2, d3 = self.discounts[0][1:]
        freed = d1 * exact[0] + d2 * exact[1] + d3 * (self.words - exact[0] - exact[1])
        # What the discounts free is shared by all words and one unknown word.
        self.unknown = (freed / self.pairs if self.pairs else 1.0) / (self.words + 1)

    def delete(self) -> None:
        """Remove the model's own files."""
        shutil.rmtree(self.folder)


@lru_cache(maxsize=1)
def tables_of(folder: str, pieces: int, order: int) -> tuple[Vocabulary, list[Grams], list[Grams]]:
    """The words, the counts of the grams of each order, and what follows them."""
    counts = [Grams(folder, f"grams{k}") for k in range(1, order + 1)]
    return Vocabulary(folder, pieces), counts, [Grams(folder, f"contexts{k}") for k in range(1, order)]


def number_words(texts: DataFrame, folder: str, pieces: int) -> int:
    """Write the vocabulary of all texts, in which frequent words have small numbers, and return the number of tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words, tokens, _ in split_texts(batches, 1):
            counts = np.bincount(tokens, minlength=len(words)).astype(np.uint64)
            used = np.flatnonzero(counts)
            yield blocks(scaled(words[used], pieces), [words[used], counts[used]])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece, (words, counts) in shard_sums(batches, 2, np.uint64, lambda columns: columns[0]):
            rank = np.empty(len(words), np.int64)
            rank[np.argsort(-counts.astype(np.int64), kind="stable")] = np.arange(len(words))
            ids = (FIRST_ID + rank * pieces + piece).astype(np.uint32)
            save(folder, "words", piece, {"id": ids, "tokens": smallest(counts), "hash": words})
            yield pd.DataFrame({"tokens": [int(counts.sum())]})

    counted = texts.select("text").mapInPandas(count, BLOCK).repartition(pieces, "shard").mapInPandas(write, "tokens long")
    return counted.agg(F.sum("tokens")).first()[0] or 0


def train(texts: DataFrame, order: int) -> NgramModel:
    """Count all texts and write the model to a new folder in the shared storage."""
    if order < 2:
        raise ValueError("the model needs an order of 2 or more")
    spark = texts.sparkSession
    ship_library(spark)
    folder = shared_path(new_folder(spark, "ngrams"))
    os.makedirs(folder)
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_removed(spark):
        tokens = number_words(texts, folder, pieces)
        # A task holds the grams of a shard in memory.
        shards = max(pieces, tokens // GRAMS_AT_ONCE)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            vocabulary, held = Vocabulary(folder, pieces), []

            def add_up() -> pd.DataFrame:
                words = windows(np.concatenate(held), order)
                within = words[-1] != START_ID
                return gram_blocks([w[within] for w in words], np.ones(within.sum(), np.uint32), shards)

            for _, words, tokens, _ in split_texts(batches, order):
                held.append(vocabulary.find(words)[0][tokens])
                if sum(map(len, held)) >= GRAMS_AT_ONCE:
                    yield add_up()
                    held.clear()
            if held:
                yield add_up()

        def writer(size: int):
            """Writes whole shards of grams of ``size`` words and of their contexts, and passes on their last words."""

            def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for shard, (*words, count) in shard_sums(batches, size + 1, np.uint32, lambda columns: gram_hash(list(columns[:-1]))):
                    count = count.astype(np.int64)
                    save(folder, f"grams{size}", shard, {"totals": np.array([len(count), count.sum(), *((count == k).sum() for k in range(1, 5))])})
                    save_table(folder, f"grams{size}", shard, gram_hash(words), [count])
                    if size > 1:
                        save_contexts(folder, f"contexts{size - 1}", shard, words[:-1], count)
                        yield gram_blocks(words[1:], np.ones(len(count), np.uint32), shards)

            return run

        grams = texts.select("text").mapInPandas(count, BLOCK)
        for size in range(order, 0, -1):
            grams = grams.repartition(shards, "shard").mapInPandas(writer(size), BLOCK)
        grams.count()
    return NgramModel(folder, pieces, shards, order, tokens)


def save_contexts(folder: str, name: str, shard: int, context: list[np.ndarray], count: np.ndarray) -> None:
    """Write, of the counts of what follows each context, their sum and how many are 1, 2, and more.

    Most contexts are followed by one word, once.  These are left out, as they are
    known from being grams themselves, which start marks alone are not.
    """
    hashes = gram_hash(context)
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    stats = [np.add.reduceat(s[order].astype(np.int64), starts) for s in (count, count == 1, count == 2, count > 2)]
    one = order[starts]
    listed = (stats[0] > 1) | (context[-1][one] == START_ID)
    save_table(folder, name, shard, hashes[one[listed]], [s[listed] for s in stats])


def token_scores(model: NgramModel, words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the last token of each window: its count in training and the log10 probability.

    ``tokens`` are places in ``words``, the hashes of the different words.
    """
    vocabulary, counts, contexts = tables_of(model.folder, model.pieces, model.order)
    ids, known = vocabulary.find(words)

    def discounted(count: np.ndarray, size: int) -> np.ndarray:
        return count - model.discounts[size - 1][np.minimum(count, 3).astype(int)]

    # What depends on one word is looked up once for each.
    hashes = gram_hash([ids])
    parts = by_shard(shard_of(hashes, model.shards))
    places = windows(tokens, model.order)
    count = counts[0].find(hashes, parts)[0][places[-1]]
    followers = contexts[0].find(hashes, parts, 4)[:, places[-2]]
    numbers = windows(ids[tokens], model.order)
    chance = discounted(count, 1) / max(model.pairs, 1) + model.unknown
    for size in range(2, model.order + 1):
        context = gram_hash(numbers[-size:-1])
        parts = by_shard(shard_of(context, model.shards))
        after, once, twice, more = followers if size == 2 else contexts[size - 2].find(context, parts, 4)
        # The context is the gram that ends one token earlier.
        single = (after == 0) & (np.concatenate([[0], count[:-1]]) > 0)
        after[single] = once[single] = 1
        d1, d2, d3 = model.discounts[size - 1][1:]
        freed = np.where(after > 0, (d1 * once + d2 * twice + d3 * more) / np.maximum(after, 1), 1.0)
        count = counts[size - 1].find(longer_hash(context, numbers[-1]), parts)[0]
        chance = discounted(count, size) / np.maximum(after, 1) + freed * chance
    return known[places[-1]], np.log10(chance)


def score(documents: DataFrame, model: NgramModel) -> DataFrame:
    """The log10 probability of every whole text, next to that of an add-one unigram model."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, tokens, sizes in split_texts(batches, model.order):
            starts = np.cumsum(sizes) - sizes
            known, logs = token_scores(model, words, tokens)
            base = np.log10((known + 1) / (model.tokens + model.words + 1))
            # Windows that end in a start mark, the first of the different words, reach from one text into the next.
            between = tokens[model.order - 1 :] == 0
            for values in (known, base, logs):
                values[between] = 0
            add = np.add.reduceat
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "n_tokens": sizes - model.order + 1, "n_known": add((known > 0).astype(np.int64), starts),
                "train_tokens": model.tokens, "base_score": add(base, starts), "score": add(logs, starts),
            })

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)


def score_held_out(documents: DataFrame, folds: int = 7, held_out: int = 2, order: int = 3) -> DataFrame:
    """Train on all documents but one fold, and score every document.

    A word's probability depends on the ``order - 1`` words before it.

    A document's fold is the CRC-32 of its doc_id as text, modulo ``folds``.
    ``n_known`` counts the tokens that training has; the perplexity of a text is
    ``10 ** (-score / n_tokens)``.

    The closing mark of a text is a token, so null and empty texts have one.
    Rows that repeat a ``doc_id`` get a row each; an empty table gives no rows.
    Without training texts every token has probability 1.  Other columns of the
    input are ignored.  The scores are written to the shared checkpoint folder,
    and the model's files are then removed.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    model = train(documents.where(fold != held_out), order)
    scores = score(documents, model).withColumn("held_out", fold == held_out).checkpoint()
    model.delete()
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
