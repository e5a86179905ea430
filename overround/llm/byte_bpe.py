"""Encode texts with a byte-level merge tokenizer exactly, and decode ids to text.

Texts are split into words by the tokenizer's pattern, and each word walks through
the automaton of ``merge_automaton``.  Decoding emits the labels of its arcs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.llm.merge_automaton import MergeAutomaton, Walker, compile_merges
from overround.session import ship_library

# How byte-level tokenizers split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONGEST_KEPT = 40
# Ids are handed to Spark in portions of about this many.
IDS_AT_ONCE = 1 << 18


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a tokenizer file.

    Printable Latin-1 characters stand for themselves; the other bytes are
    numbered from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_automaton(tokenizer_file: str) -> tuple[MergeAutomaton, dict[str, int]]:
    """The automaton of a tokenizer file, and the ids of its special strings."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
        raise ValueError("only byte-level tokenizers that keep the text as it is are supported")
    if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
        raise ValueError("only plain merge models are supported")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("special strings that depend on the text around them are not supported")
    special = {t["content"]: t["id"] for t in added}
    byte_of, ids = byte_characters(), model["vocab"]
    labels = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        labels[i] = bytes([byte_of[c] for c in token])
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    automaton = compile_merges(labels, [(ids[a], ids[b], ids[a + b]) for a, b in pairs])
    for text, i in special.items():
        labels[i] = text.encode()
    return automaton.spelling(labels), special


class Encoder(dict):
    """Encodes texts; as a dictionary, it holds the ids (as bytes) of recent short words."""

    def __init__(self, automaton: MergeAutomaton, special: dict[str, int], keep: int = 700_000):
        super().__init__()
        self.automaton, self.walker, self.keep = automaton, Walker(automaton), keep
        self.decimals = [b"%d" % i for i in range(len(automaton.labels))]
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        # Of special strings that start together, the longest is meant.
        found = sorted(special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, found)) + ")") if found else None

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.walker.path(word.encode()), "<u4").tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.keep:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        # Every other part is a special string.
        parts = self.specials.split(text) if self.specials else [text]
        ids = [self.special[part] if i % 2 else b"".join([self[w] for w in WORD.findall(part)]) for i, part in enumerate(parts)]
        return np.frombuffer(b"".join(ids), "<u4")


@lru_cache(maxsize=1)
def encoder_for(compiled: Broadcast) -> Encoder:
    """One encoder per Python worker, whose known words serve its later tasks too."""
    return Encoder(*compiled.value)


def encode_texts(documents: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """Encode every whole text, special strings included, and decode the ids again.

    One row per document: ``n_tokens``, ``ids_sha256`` (over the decimal ids,
    joined by commas), ``decoded_sha256`` (over the decoded text in UTF-8), and
    the ``ids`` themselves on demand.

    Null texts count as empty and have no tokens.  Rows that repeat a ``doc_id``
    get a row each; an empty table gives no rows.  Other columns of the input are
    ignored.  Only Spark's driver reads ``tokenizer_file``; the compiled table,
    whose size depends on the vocabulary alone, is broadcast.
    """
    spark = documents.sparkSession
    ship_library(spark)
    compiled = spark.sparkContext.broadcast(load_automaton(tokenizer_file))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(compiled)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "")
                listed = ids.tolist()
                row = [
                    doc_id, len(listed), hashlib.sha256(b",".join([encoder.decimals[i] for i in listed])).hexdigest(),
                    hashlib.sha256(encoder.automaton.decode(listed).encode()).hexdigest(),
                ]
                rows.append([*row, ids.astype("int32")] if with_ids else row)
                size += len(ids) * with_ids
                if size >= IDS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)
