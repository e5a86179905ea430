"""Encode texts to SentencePiece ids exactly, and decode ids to text.

A text is encoded from left to right without a merge queue.  At each position
the longest piece is tried that an Aho-Corasick automaton finds there; it
stands if merging it anew with the piece before it gives the same two pieces.
Otherwise shorter pieces are tried, and then the piece before is taken back.  A
bit field of positions that led nowhere keeps this linear.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.llm.pieces import MARKER, Merger, Pieces, load_pieces
from overround.session import ship_library

# No piece has a space after another character, or a line end, so a text can be
# cut there: each word with the spaces before it is encoded alone.
SEGMENT = re.compile(r" *[^ \n]+| +|\n")
LONGEST_KEPT = 40
# Ids are handed to Spark in portions of about this many.
IDS_AT_ONCE = 1 << 18

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Codec(dict):
    """Encodes and decodes; as a dictionary, it holds the ids (as bytes) of recent short segments."""

    def __init__(self, pieces: Pieces, keep: int = 550_000):
        super().__init__()
        self.joints = {piece[i : i + 2] for piece in pieces.ids for i in range(len(piece) - 1)}
        self.pieces, self.keep = pieces, keep
        self.merger = Merger(pieces)
        self.ids_with_space = {i for piece, i in pieces.ids.items() if piece[0] == " "}
        self.automaton = ahocorasick.Automaton()
        for piece in pieces.ids:
            self.automaton.add_word(piece, len(piece))
        # The next shorter piece that each piece starts with.
        self.shorter = {
            piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in pieces.ids or n == 1), None)
            for piece in pieces.ids
        }
        self.automaton.make_automaton()

    def __missing__(self, segment: str) -> bytes:
        if len(segment) > LONGEST_KEPT:
            return self.packed(segment)
        # Two characters that no piece joins are never merged, so the parts
        # before and after them are encoded alone.
        for i in range(len(segment) - 1, 0, -1):
            if segment[i - 1 : i + 1] not in self.joints:
                return self[segment[:i]] + self[segment[i:]]
        if len(self) >= self.keep:
            self.clear()
        ids = self[segment] = self.packed(segment)
        return ids

    def packed(self, segment: str) -> bytes:
        ids = self.encode_segment(segment)
        return struct.pack(f"<{len(ids)}I", *ids)

    def split(self, segment: str) -> list[str]:
        """The pieces of a segment, and single characters that no piece has."""
        n, shorter, pairs, fits = len(segment), self.shorter, self.merger.pairs, self.merger.fits
        longest = list(range(1, n + 1))
        for last, size in self.automaton.iter(segment):
            longest[last - size + 1] = last + 1
        failed = 0
        found: list[str] = []
        at, left, piece = 0, "", segment[: longest[0]]
        while True:
            while piece:
                end = at + len(piece)
                if not (failed and failed >> end & 1):
                    known = pairs.get((left, piece))
                    if fits(left, piece) if known is None else known:
                        break
                piece = shorter.get(piece)
            if piece:
                found.append(piece)
                if end == n:
                    return found
                at, left, piece = end, piece, segment[end : longest[end]]
            else:
                failed |= 1 << at
                last_piece = found.pop()
                at -= len(last_piece)
                left, piece = found[-1] if found else "", shorter.get(last_piece)

    def encode_segment(self, segment: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(segment):
            known = self.pieces.ids.get(piece)
            ids += [self.pieces.byte_ids[b] for b in piece.encode()] if known is None else [known]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin and end."""
        if not text:
            return np.empty(0, "<u4")
        segments = SEGMENT.findall(" " + text.replace(MARKER, " "))
        return np.frombuffer(b"".join([self[s] for s in segments]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; begin, end and the space that encoding put first are left out."""
        spellings, listed = self.pieces.spellings, ids.tolist()
        spelt = b"".join([spellings[i] for i in listed])
        first = next((i for i in listed if spellings[i]), None)
        if first in self.ids_with_space:
            spelt = spelt[1:]
        return spelt.decode("utf-8", "each_byte")


@lru_cache(maxsize=2)
def codec_for(model_file: str, version: float, load=load_pieces) -> Codec:
    return Codec(load(model_file))


def encode_texts(documents: DataFrame, model_file: str, with_ids: bool = False) -> DataFrame:
    """Encode every whole text with begin and end ids, and decode the ids again.

    One row per document: ``n_tokens`` with begin and end, ``ids_sha256`` (over
    the ids as little-endian 32-bit integers), ``decoded_sha256`` (over the
    decoded text in UTF-8), and the ``ids`` themselves on demand.

    Null texts count as empty and give begin and end alone.  Rows that repeat a
    ``doc_id`` get a row each; an empty table gives no rows.  Other columns of
    the input are ignored.  ``model_file`` must be readable on every worker.
    """
    ship_library(documents.sparkSession)
    version = os.path.getmtime(model_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_for(model_file, version)
        begin, end = (np.array([i], "<u4") for i in (codec.pieces.begin, codec.pieces.end))
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.concatenate([begin, codec.encode(text or ""), end])
                row = [
                    doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                    hashlib.sha256(codec.decode(ids).encode()).hexdigest(),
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
