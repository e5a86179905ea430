"""Importance resampling against a plain version of its definition.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import xxhash

from overround.llm import importance_sampling as IS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(g.encode()) % 10_000 for g in grams]


def drawn(docs: list[tuple], target: list[tuple], percent: int) -> list[tuple]:
    found = [(i, *features(text)) for i, text, *_ in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text, in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    rows = []
    for i, n, f in found:
        weight, h = sum(gain[b] for b in f), int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    best = sorted((-r[3], r[0], at) for at, r in enumerate(rows) if r[4] >= 20)
    rank = {at: i + 1 for i, (*_, at) in enumerate(best[: percent * len(best) // 100])}
    return [(*r[:4], rank.get(at)) for at, r in enumerate(rows)]


def test_hashes_and_checksums():
    numbers = np.random.default_rng(3).integers(0, 2**63, 500).astype(np.uint64)
    assert IS.xxhash64(numbers).tolist() == [xxhash.xxh64_intdigest(n.tobytes()) for n in numbers]
    known = IS.WordList()
    words = [b"a", b"word", "größe".encode(), b"x" * 70_000]
    ids = np.array([known[w] for w in words])
    after = known.appended(np.full(len(words), crc32(b"before"), np.uint32), ids)
    assert after.tolist() == [crc32(b"before " + w) for w in words]


def test_weights_scores_and_ranks(spark, monkeypatch):
    rng = random.Random(10)
    words = "River stone lamp OVER under green 12 the of and, end. café größe 東京 x-ray".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(80)]
    texts += [None, "", " .,\n", "long " * 40_000, "y" * 9_000, texts[0], texts[0]]
    docs = [(i, t, "x", 1, True) for i, t in enumerate(texts)]
    docs += [docs[2], docs[2]]  # one row three times
    target = [(" ".join(rng.choices(words[:6], k=40)),) for _ in range(5)] + [(None,)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string, rank int, eligible boolean")
    goal = spark.createDataFrame(target, "text string")
    for size in (1 << 14, 50):  # whole batches at once, and in many portions
        monkeypatch.setattr(IS, "WORDS_AT_ONCE", size)
        found = IS.resample(frame, goal, percent=30).collect()
        assert sorted(map(tuple, found), key=str) == sorted(drawn(docs, target, 30), key=str)
    assert IS.resample(frame.limit(0), goal).count() == 0
    assert {r.rank for r in IS.resample(frame, goal.limit(0), percent=0).collect()} == {None}


def test_a_full_table_still_tells_ngrams_apart():
    table, known = IS.NgramTable(6, 10), IS.WordList()
    words = np.array([known[w] for w in (b"a", b"b", b"a", b"c", b"d", b"e", b"f", b"b")])
    slots = table.intern(None, words, known)
    assert slots[0] == slots[2] and slots[1] == slots[7] and len(set(slots.tolist())) == 6
    assert table.totals().sum() == 8
