"""Count the tokens of a merge model with a finite-state transducer.

After any prefix of a text, what later characters can still change is small:
the longest end of the prefix that some piece continues, with the piece that
the prefix ends in and the number of pieces at each position of that end.
These are the transducer's states.  Reading a character leads to the next state
and emits the change in the number of tokens.  States are compiled when a text
first reaches them and then shared by all texts.

The start of a word resets the machine, so what a chunk of text does to any
incoming state is a short head to be read from that state, followed by a fixed
count and a fixed state.  Such chunk maps compose in any grouping, so a long
text is counted chunk by chunk and its maps are folded in a tree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.llm.pieces import MARKER, Merger, Pieces, load_pieces
from overround.session import ship_library

CHUNK = 1 << 16
# A segment is a word with the spaces before it, a run of spaces, or a line end:
# no piece crosses from one segment into the next.
SEGMENT = re.compile(r" *[^ \n]+| +|\n")
LONGEST_KEPT = 40


class State:
    """``tail``: the open end of what was read.  ``ends``: for each position in it, first to
    last, the piece that the text up to there ends in, and its token count less the last one."""

    __slots__ = ("tail", "ends", "steps")

    def __init__(self, tail: str, ends: tuple[tuple[str, int], ...]):
        self.tail, self.ends = tail, ends
        self.steps: dict[str, tuple[State, int]] = {}


class Transducer(dict):
    """Counts tokens; as a dictionary, it holds the counts of recent short segments."""

    def __init__(self, pieces: Pieces, keep_segments: int = 1_200_000, keep_states: int = 400_000):
        super().__init__()
        self.ids, self.merger = pieces.ids, Merger(pieces)
        self.openings = {piece[:n] for piece in pieces.ids for n in range(1, len(piece))}
        self.keep_segments, self.keep_states = keep_segments, keep_states
        self.states: dict[tuple, State] = {}
        self.start = State("", (("", 0),))

    def compile(self, state: State, character: str) -> tuple[State, int]:
        """The transition for a character: the next state and the tokens emitted."""
        text, ends = state.tail + character, state.ends
        for at, (before, count) in enumerate(ends):
            piece = text[at:]
            if (piece in self.ids or len(piece) == 1) and self.merger.fits(before, piece):
                break
        # A character that no piece has is spelt in bytes.
        emitted = count + (1 if piece in self.ids else len(piece.encode()))
        ends = (*((p, n - emitted) for p, n in ends), (piece, 0))
        first = next((i for i in range(len(text)) if text[i:] in self.openings), len(text))
        tail, ends = text[first:], ends[first:]
        if len(self.states) >= self.keep_states:
            self.states.clear()
            self.start.steps.clear()
        following = self.states.setdefault((tail, ends), State(tail, ends))
        step = state.steps[character] = (following, emitted)
        return step

    def read(self, state: State, text: str) -> tuple[State, int]:
        """The state after a text without a segment start inside, and the tokens emitted."""
        total = 0
        for character in text:
            state, emitted = state.steps.get(character) or self.compile(state, character)
            total += emitted
        return state, total

    def __missing__(self, segment: str) -> int:
        count = self.read(self.start, segment)[1]
        if len(segment) <= LONGEST_KEPT:
            if len(self) >= self.keep_segments:
                self.clear()
            self[segment] = count
        return count

    def chunk_map(self, chunk: str) -> ChunkMap:
        segments = SEGMENT.findall(chunk)
        if len(segments) == 1:
            return ChunkMap(segments[0], 0, None)
        return ChunkMap(segments[0], sum([self[s] for s in segments[1:-1]]), segments[-1])

    def compose(self, first: ChunkMap, then: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks: the open segment between them is read as one."""
        if first.last is None:
            between, count, head = SEGMENT.findall(first.head + then.head), then.count, None
        else:
            between, count, head = SEGMENT.findall(first.last + then.head), first.count + then.count, first.head
        last = then.last
        if head is None:
            head = between.pop(0)
        if last is None and between:
            last = between.pop()
        return ChunkMap(head, count + sum([self[s] for s in between]), last)

    def count(self, text: str) -> int:
        """The tokens of a whole text, without begin and end."""
        if not text:
            return 0
        text = " " + text.replace(MARKER, " ")
        if len(text) <= CHUNK:
            return sum([self[s] for s in SEGMENT.findall(text)])
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self[whole.head] + whole.count + (0 if whole.last is None else self[whole.last])


class ChunkMap:
    """What a chunk does to an incoming state.

    ``head`` is read from that state; ``count`` tokens follow whatever the state
    was; ``last`` is the segment still open at the end, read from the start
    state.  It is None if the chunk has a single segment.
    """

    __slots__ = ("head", "count", "last")

    def __init__(self, head: str, count: int, last: str | None):
        self.head, self.count, self.last = head, count, last


@lru_cache(maxsize=2)
def transducer_for(model_file: str, version: float) -> Transducer:
    return Transducer(load_pieces(model_file))


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Token counts of whole texts: doc_id, n_bytes, n_tokens, and whether they exceed ``limit``.

    Begin and end tokens are not counted.  Null texts count as empty: no bytes,
    no tokens.  Rows that repeat a ``doc_id`` get a row each; an empty table
    gives no rows.  Other columns of the input are ignored.  ``model_file``
    must be readable on every worker.
    """
    ship_library(documents.sparkSession)
    version = os.path.getmtime(model_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = transducer_for(model_file, version)
        for batch in batches:
            counts = [transducer.count(text or "") for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = rows.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
