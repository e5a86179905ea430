"""A deterministic automaton over tokens that accepts exactly the tokenisations a merge list gives.

It starts with one state and an arc per byte.  Each merge of ``left`` and
``right`` then adds a gadget, in order of priority: wherever an arc for ``left``
leads to one for ``right``, an arc for the joined token runs beside the two, and
the state after ``left`` loses its arc for ``right``.  A state that other tokens
lead to as well is first split, so that only they keep the arc.

Where an arc leads depends on its token alone.  So a state needs one bit per arc,
and tokens that leave the same states by the same right share a column of bits: a
vocabulary of 50,000 tokens has about 15,000 states and 11,000 columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import ahocorasick
import numpy as np


class Classes:
    """Tokens that share a row or column, until one of them changes."""

    def __init__(self, tokens: int):
        self.of, self.members, self.count = np.full(tokens, -1), [0], 1

    def add(self, token: int, place: int) -> None:
        self.of[token] = place
        self.members[place] += 1

    def alone(self, token: int) -> tuple[int, int]:
        """Give a token a class of its own; returns its class before and after."""
        before = self.of[token]
        if self.members[before] > 1:
            self.members[before] -= 1
            self.members.append(0)
            self.add(token, self.count)
            self.count += 1
        return before, self.of[token]


@dataclass(frozen=True)
class MergeAutomaton:
    """The compiled table; about 20 MB for 50,000 tokens.

    ``labels`` spell the tokens in bytes.  The arc for token t leaves the start,
    and every state s with bit ``columns[t]`` set in row s; it leads to
    ``states[t]``.  Tokens that no text gives have column and state -1.
    """

    labels: tuple[bytes, ...]
    states: tuple[int, ...]
    columns: tuple[int, ...]
    table: bytes
    width: int

    def spelling(self, labels: list[bytes]) -> MergeAutomaton:
        """The same automaton with other labels, for tokens that no merge makes."""
        return replace(self, labels=tuple(labels))

    def decode(self, ids: list[int]) -> str:
        """The text that the labels of the arcs spell; broken characters become replacement signs."""
        labels = self.labels
        return b"".join([labels[i] for i in ids]).decode("utf-8", "replace")


def compile_merges(labels: list[bytes], merges: list[tuple[int, int, int]]) -> MergeAutomaton:
    """Compile merges (left, right, joined token) in order of priority.

    Tokens that are neither a byte nor joined by a merge get no arc.  Raises
    ValueError if two merges give the same token, or one uses a token before it
    has been made.
    """
    made = {i for i, label in enumerate(labels) if len(label) == 1}
    states, columns = Classes(len(labels)), Classes(len(labels))
    for i in made:
        states.add(i, 0)
        columns.add(i, 0)
    table = np.ones((1024, 1024), bool)
    for left, right, joined in merges:
        if joined in made or left not in made or right not in made:
            raise ValueError("merges must make each token once, from bytes and tokens made before")
        made.add(joined)
        if min(states.of[left], states.of[right]) < 0 or not table[states.of[left], columns.of[right]]:
            continue  # the two never stand side by side
        if max(states.count, columns.count) >= len(table):
            table = np.pad(table, (0, len(table)))
        # The joined token leaves the states that ``left`` left, and leads where ``right`` led.
        states.add(joined, states.of[right])
        if left != right:
            columns.add(joined, columns.of[left])
        before, state = states.alone(left)
        table[state] = table[before]
        before, column = columns.alone(right)
        table[:, column] = table[:, before]
        if left == right:
            # Of three in a row the first two merge, so the joined token can't follow a single one.
            columns.add(joined, column)
        table[state, column] = False
    packed = np.packbits(table[: states.count, : columns.count], axis=1, bitorder="little")
    return MergeAutomaton(tuple(labels), tuple(states.of.tolist()), tuple(columns.of.tolist()), packed.tobytes(), packed.shape[1])


class Walker:
    """Finds the one path through the automaton that spells a word."""

    def __init__(self, automaton: MergeAutomaton):
        self.automaton = automaton
        self.arcs = ahocorasick.Automaton()
        for i, label in enumerate(automaton.labels):
            column = automaton.columns[i]
            if column >= 0:
                self.arcs.add_word(label.decode("latin-1"), (i, len(label), column >> 3, column & 7))
        self.arcs.make_automaton()

    def path(self, word: bytes) -> list[int]:
        """The token ids of a word.

        Every beginning of a word has one path.  Its last token is, of the tokens
        that end there, the one whose arc leaves the state that the path before it
        leads to.
        """
        states, table, width = self.automaton.states, self.automaton.table, self.automaton.width
        tokens, rows = [-1], [-1]
        for last, (token, size, byte, bit) in self.arcs.iter(word.decode("latin-1")):
            if len(tokens) == last + 2:
                continue  # the path to this place is known
            row = rows[last + 1 - size]
            if row < 0 or table[row + byte] >> bit & 1:
                tokens.append(token)
                rows.append(states[token] * width)
        labels, at, found = self.automaton.labels, len(word), []
        while at:
            found.append(tokens[at])
            at -= len(labels[tokens[at]])
        return found[::-1]
