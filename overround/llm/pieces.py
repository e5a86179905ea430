"""The vocabulary of a SentencePiece merge model, and how it merges.

The marker that such a model puts for a space is a plain space here.
"""

from __future__ import annotations

from dataclasses import dataclass

from sentencepiece import sentencepiece_model_pb2

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NEVER = float("-inf")


@dataclass(frozen=True)
class Pieces:
    """What encoding and decoding need of a model file; small, and sent with the tasks."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    begin: int
    end: int
    spellings: tuple[bytes, ...]


def load_pieces(model_file: str) -> Pieces:
    """Read a merge (BPE) model with byte fallback and no text normalisation."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    rules, trainer = model.normalizer_spec, model.trainer_spec
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback:
        raise ValueError("only merge models with byte fallback are supported")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("only models that keep the text and put a space before it are supported")
    kinds = [p.type for p in model.pieces]
    if set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError("user-defined and unused pieces are not supported")
    plain = {p.piece.replace(MARKER, " "): i for i, p in enumerate(model.pieces) if p.type == NORMAL}
    if any("\n" in p or " " in p.lstrip(" ") for p in plain):
        raise ValueError("pieces may have spaces at their start only, and no line ends")
    return Pieces(
        ids=plain,
        scores={p: model.pieces[i].score for p, i in plain.items()},
        byte_ids=tuple(i for i, k in enumerate(kinds) if k == BYTE),
        begin=trainer.bos_id,
        end=trainer.eos_id,
        spellings=tuple(
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
            else p.piece.replace(MARKER, " ").encode() if p.type == NORMAL
            else trainer.unk_surface.encode() if p.type == UNKNOWN
            else b""
            for p in model.pieces
        ),
    )


class Merger:
    """Merges characters into pieces, and knows which pieces can stand side by side."""

    def __init__(self, pieces: Pieces, keep_pairs: int = 500_000):
        self.scores = pieces.scores
        self.keep_pairs = keep_pairs
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Join the adjacent pair with the best score, the leftmost on ties, until none joins."""
        parts = list(text)
        score = self.scores.get
        joined = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > NEVER:
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the two pieces anew gives the same two (or one, with ``left`` empty)."""
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= self.keep_pairs:
                self.pairs.clear()
            # Two pieces that join can't be left standing.
            known = left + right not in self.scores if left else True
            known = known and self.merge(left + right) == ([left, right] if left else [right])
            self.pairs[pair] = known
        return known
