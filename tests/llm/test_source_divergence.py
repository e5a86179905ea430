"""The divergence audit against a plain version of its definition.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pandas as pd

from overround.llm import source_divergence as SD

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n string, rank int"


def difference(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def audited(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    groups, langs, used = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        used[lang or ""].update(set(terms))
    found = set()
    for lang, total in langs.items():
        kept = [t for t, n in used[lang].items() if n >= min_documents]

        def shares(counts: Counter) -> dict[str, int]:
            whole = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // whole for t in kept}

        p, q = {s: shares(c) for (name, s), c in groups.items() if name == lang}, shares(total)
        for s in p:
            pairs = [(-sum(difference(p[s][t], p[o][t]) for t in kept), o.encode()) for o in p if o != s]
            terms = [(-difference(p[s][t], q[t]), t.encode()) for t in kept if groups[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    words = [a + b for a in ("ar", "Be", "ço", "dé", "京", "fo") for b in ("la", "Mi", "no", "ß", "p", "", "qu")]
    rows = []
    for i in range(150):
        source = rng.choice(["a", "b", "b", "b", "é", None])
        start = {"a": 0, "b": 10, "é": 15}.get(source, 5)
        text = " ".join(rng.choices(words[start : start + 25], k=rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "en", None]), source, "x", "y", 1))
    rows += [(200, None, "en", "silent", "x", "y", 1), (201, "12 ?! [`]", "xx", "only", "x", "y", 1), (202, "rare", "xx", "other", "x", "y", 1)]
    rows += [(203, "wordy " * 50_000, "en", "a", "x", "y", 1), rows[3], rows[3]]
    return rows


def test_distances_and_terms(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in SD.source_divergence(docs, 5, 4).collect()} == audited(rows, 5, 4)
    # The same with the terms dealt into several blocks.
    monkeypatch.setattr(SD, "SHARES_AT_ONCE", 20)
    found = SD.source_divergence(docs, 2, 3).collect()
    assert {tuple(r) for r in found} == audited(rows, 2, 3) and len(found) == len(set(found))
    assert SD.source_divergence(docs.limit(0)).count() == 0


def test_the_skyband_holds_every_term_that_fewer_than_k_dominate():
    rng = random.Random(9)
    rows = pd.DataFrame({"term": [f"{i:05d}" for i in rng.sample(range(99_999), 3_000)]})
    rows["n"], rows["lang_n"] = rng.choices(range(30), k=3_000), rng.choices(range(40), k=3_000)
    rows = rows.sort_values(["n", "lang_n", "term"], ascending=[False, True, True])
    want = {
        r.term for r in rows.itertuples()
        if ((rows["n"] >= r.n) & (rows["lang_n"] <= r.lang_n) & (rows["term"] < r.term)).sum() < 3
    }
    band = SD.extend(SD.extend(rows[:0], rows[:1_100], 3), rows[1_100:], 3)
    assert set(band["term"]) == want and len(want) < 1_000
