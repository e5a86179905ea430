"""Each corpus operator against a plain version of its definition, on small rows that hold
nulls, empty and long texts, ties, repeated rows and columns with clashing names.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash

from overround.llm import simhash, token_counts
from overround.llm.exact_dedup import DigestIndex, exact_duplicates, keep_distinct, text_digests
from overround.llm.kneser_ney import discounts, score_held_out, train
from overround.llm.line_dedup import line_report, repeated_lines, within_one_edit, without_repeated_lines
from overround.llm.mixing import mix_sources, take_mix
from overround.llm.quality_rules import keep_good_lines, quality_rules
from overround.llm.sentencepiece_codec import Codec, encode_texts
from overround.llm.simhash import close_pairs, keep_one_of_each, near_duplicates
from overround.llm.storage import new_folder
from overround.llm.token_counts import Transducer, count_tokens
from overround.llm.pieces import load_pieces
from overround.llm.toxicity import classify, train_chain, train_with_predictions
from overround.llm.url_filter import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n long, kept string, digest string, print long, size string"
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    words = "river stone Lamp over under green 12 the of and, end. café größe 東京".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(40)]
    texts += ["\n".join(rng.sample(texts, 3)) for _ in range(10)]
    return [*texts, None, "", " \n\t", texts[0], texts[0], texts[1] + " end", "word " * 30_000, "x" * 5_000]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    found = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "x", "y", 2, "z") for i, t in enumerate(texts)]
    return [*found, found[3]]  # one row twice


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_text_statistics_and_base_rules(docs, rows, none):
    found = by_id(quality_rules(docs))
    for doc_id, text, *_ in rows:
        w = WORD.findall(text or "")
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        n = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if n[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars) == (len(w), sum(map(len, w)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert quality_rules(docs).count() == len(rows)
    assert quality_rules(none).count() == 0


def test_documents_of_boilerplate_alone_are_depleted(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    menu = [" ".join(f"menu{m}item{k}" for k in range(20)) for m in range(4)]
    texts = ["\n".join([*menu, own(i)]) for i in range(8)] + ["\n".join([*menu, f"page {i}"]) for i in range(3)]
    pages = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    kept = {k for k, r in by_id(quality_rules(pages, max_documents=5)).items() if r.kept}
    assert kept == set(range(8))
    assert set(by_id(keep_good_lines(pages, max_documents=5))) == kept
    assert all(r.kept for r in by_id(quality_rules(pages, max_documents=50)).values())


def test_long_notices_deplete_pages_but_near_copies_leave_one(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    notice = own("notice", 90)
    texts = [f"{notice}\nshort"] * 2 + [f"{notice}\n{own(i, n)}" for i in range(2, 9) for n in (5, 80)] + [notice[:60]]
    pages = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)] + [(4, own("other", 70), None)] * 2, "doc_id long, text string, source string")
    found = quality_rules(pages, max_documents=5).collect()
    # The first text and its copy stay, and so do pages with enough of their own; id 4 has two texts.
    assert sorted(r.doc_id for r in found if r.kept) == sorted([0, 1, 4, 4, *range(3, 16, 2)])
    assert {r.n_removed_words for r in found if r.doc_id == 3} == {90}


def test_boilerplate_lines_are_cut_from_kept_documents(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    texts = ["Menu 7"] + [f"Menu {i}\n \n{own(i)}\nrare" for i in range(1, 8)]
    texts += [texts[1], texts[2]]  # copies of the first text that stays, and of another
    pages = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(texts)], "doc_id long, text string, source string, lines long")
    found = {i: r.text for i, r in by_id(keep_good_lines(pages, max_documents=7)).items()}
    want = {i: t if t == texts[1] else t.split("\n", 1)[1] for i, t in enumerate(texts) if i}
    # The rare line is in seven texts, which is not over the limit; the menu is in eight, one of them rejected.
    assert found == want
    assert {i: r.text for i, r in by_id(keep_good_lines(pages, max_documents=8)).items()} == {i: t for i, t in enumerate(texts) if i}


def test_fingerprints_and_groups(docs, rows, none):
    found = by_id(near_duplicates(docs))
    prints = {}
    for doc_id, text, *_ in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = WORD.findall(w)
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert found[doc_id].fingerprint == f"{prints[doc_id]:016x}"
    reach = {i: i for i in prints}
    for _ in prints:
        reach = {i: min(reach[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r.component_id for i, r in found.items()} == reach
    assert set(by_id(keep_one_of_each(docs))) == set(reach.values())
    assert near_duplicates(none).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_pairs(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(-(2**63), 2**63, 6, dtype=np.int64)
    flips = np.array([[np.int64(1) << np.int64(b) for b in rng.integers(0, 64, 2)] for _ in range(300)])
    prints = centres[rng.integers(0, 6, 300)] ^ flips[:, 0] ^ flips[:, 1]
    groups = np.sort(rng.integers(0, 4, 300))
    got = {(int(i), int(j)) for a, b in close_pairs(prints, groups, radius) for i, j in zip(a, b)}
    near = lambda i, j: ((int(prints[i]) ^ int(prints[j])) & (2**64 - 1)).bit_count() <= radius
    assert got == {(i, j) for j in range(300) for i in range(j) if groups[i] == groups[j] and near(i, j)}


def test_large_groups_are_compared_in_tiles(docs, monkeypatch):
    whole = {i: r.component_id for i, r in by_id(near_duplicates(docs)).items()}
    monkeypatch.setattr(simhash, "TILE", 2)
    assert {i: r.component_id for i, r in by_id(near_duplicates(docs)).items()} == whole


def test_repeated_lines(spark, none):
    rng = random.Random(2)
    texts = ["\n".join(" ".join(rng.choice("abc") for _ in range(rng.randint(1, 7))) for _ in range(3)) for _ in range(90)]
    texts += [None, "", "\n\n"]
    lines = [(i, k, x.split()) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if x.split()]
    want = {}
    for n, (i, k, w) in enumerate(lines):
        before = [v for *_, v in lines[:n] if v == w or max(len(v), len(w)) > 3 and within_one_edit(v, w)]
        if before:
            want[i, k] = int(w not in before)
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, line_no long")
    assert {(r.doc_id, r.line_no): r.edits for r in repeated_lines(frame, 4).collect()} == want
    report = by_id(line_report(frame, 4))
    assert sum(r.n_dropped for r in report.values()) == len(want) and len(report) == len(texts)
    left = by_id(without_repeated_lines(frame, 4))
    assert all(left[i].text == "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in want) for i, t in enumerate(texts) if t)
    assert repeated_lines(none).count() == 0


def test_short_lines_repeat_too(spark):
    texts = ["Read more\na b c d e f g h", "read  MORE\na b c d e f g", "home\nRead this", "Home\nnext page", "next page now"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.line_no): (tuple(r.repeats), r.edits) for r in repeated_lines(frame).collect()}
    assert found == {(1, 0): ((0, 0), 0), (1, 1): ((0, 1), 1), (3, 0): ((2, 0), 0), (4, 0): ((3, 1), 1)}


def test_one_edit():
    a = "one two three four".split()
    assert within_one_edit(a, a) and within_one_edit(a, a[1:]) and within_one_edit(a[:2] + a[3:], a)
    assert within_one_edit(a, ["one", "2", "three", "four"])
    assert not within_one_edit(a, a[2:]) and not within_one_edit(a, ["two", "one", "three", "four"])


def test_equal_texts_and_lasting_index(spark, docs, rows, none):
    groups: dict = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    index = DigestIndex(spark, new_folder(spark, "test-digests"), buckets=3)
    found = by_id(exact_duplicates(docs, index))
    for doc_id, text, *_ in rows:
        own, r = groups[text or ""], found[doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    # A later batch brings one new text; the old ones keep their documents.
    later = spark.createDataFrame([(900, rows[0][1]), (901, "new text"), (902, "new text")], "doc_id long, text string")
    assert {i: r.keep_id for i, r in by_id(exact_duplicates(later, index)).items()} == {900: found[0].keep_id, 901: 902, 902: 902}
    size = index.entries().count()
    index.add(text_digests(later))
    assert index.entries().count() == size == len(groups) + 1
    assert set(by_id(keep_distinct(docs))) == {max(g) for g in groups.values()}
    assert exact_duplicates(none).count() == 0


def test_codec_and_counts_equal_the_library(docs, rows, none):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    ids, counts = by_id(encode_texts(docs, PIECES, with_ids=True)), by_id(count_tokens(docs, PIECES, limit=100))
    for doc_id, text, *_ in rows:
        want = library.encode(text or "", add_bos=True, add_eos=True)
        r, c = ids[doc_id], counts[doc_id]
        assert r.ids == want and r.n_tokens == len(want) == c.n_tokens + 2
        assert r.decoded_sha256 == hashlib.sha256(library.decode(want).encode()).hexdigest()
        assert (c.n_bytes, c.over_limit) == (len((text or "").encode()), c.n_tokens > 100)
    assert encode_texts(none, PIECES).count() == count_tokens(none, PIECES).count() == 0


def test_odd_strings_and_chunks(monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    pieces = load_pieces(PIECES)
    codec, transducer = Codec(pieces), Transducer(pieces)
    rng = random.Random(9)
    letters = "abcdeghinorst    \n\r;(){}.,<>é語😀▁"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(800)]
    monkeypatch.setattr(token_counts, "CHUNK", 13)
    for text in [*texts, " ", "  \n ", "<s></s><0x0A>", " " * 40 + "x"]:
        want = library.encode(text)
        ids = codec.encode(text)
        assert ids.tolist() == want and codec.decode(ids) == library.decode(want)
        assert transducer.count(text) == len(want)


def test_language_model(docs, rows, none):
    found = by_id(score_held_out(docs))
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, *_ in rows}
    tokens = {i: [*WORD.findall((t or "").lower()), "\n"] for i, t, *_ in rows}
    count = Counter(w for i, *_ in rows if not held[i] for w in tokens[i])
    n, v = sum(count.values()), len(count)
    for i, w in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(w), sum(count[x] > 0 for x in w), n)
        assert r.base_score == pytest.approx(sum(np.log10((count[x] + 1) / (n + v + 1)) for x in w))
        assert r.score <= 0
    seen = [r for r in found.values() if r.n_tokens < 1000]
    assert sum(r.score for r in seen) > sum(r.base_score for r in seen)
    assert score_held_out(none).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_uses_its_whole_context(docs, rows, order):
    grams = lambda t: [tuple(w[i : i + order]) for w in [["<"] * (order - 1) + WORD.findall((t or "").lower()) + ["\n"]] for i in range(len(w) - order + 1)]
    counts = {order: Counter(g for i, t, *_ in rows if zlib.crc32(str(i).encode()) % 7 != 2 for g in grams(t))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    cut = {k: (0, *discounts([sum(n == j for n in c.values()) for j in range(1, 5)])) for k, c in counts.items()}
    sums, freed = Counter(), Counter()
    for k, c in counts.items():
        for g, n in c.items():
            sums[k, g[:-1]] += n
            freed[k, g[:-1]] += cut[k][min(n, 3)]

    def chance(g: tuple) -> float:
        k, n = len(g), counts[len(g)][g]
        lower = chance(g[1:]) if k > 1 else 1 / (len(counts[1]) + 1)
        total = sums[k, g[:-1]]
        return (n - cut[k][min(n, 3)] + freed[k, g[:-1]] * lower) / total if total else lower

    found = by_id(score_held_out(docs, order=order))
    for i, t, *_ in rows:
        assert found[i].score == pytest.approx(sum(np.log10(chance(g)) for g in grams(t)))


def test_language_model_files_are_compact(spark):
    # Made-up words, so that almost every pair and triple is a new one.
    texts = spark.range(2000).selectExpr("concat_ws(' ', transform(sequence(1, 100), i -> hash(id, i) % 5000)) AS text")
    model = train(texts.coalesce(1), 3)
    size = sum(f.stat().st_size for f in Path(model.folder).iterdir())
    model.delete()
    assert size < 15 * model.tokens


def test_mix_meets_its_targets(spark, docs, rows, none):
    texts = [(i, "w " * (1 + i % 9), "abcd"[i % 4] if i % 2 else "a") for i in range(3000)] + [(3000, None, None)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = mix_sources(frame).collect()
    sources = {i: s for i, _, s in texts}
    taken, target, size = Counter(), {}, {}
    for r in found:
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]], size[sources[r.doc_id]] = r.target, r.source_size
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 9 and target[s] <= 2 * size[s] for s in target)
    # Where a source is below twice its size, its target follows its weight (a, b, d: 3, 1, 3).
    free = {s: target[s] / {"a": 3, "b": 1, "d": 2}[s] for s in ("a", "b", "d") if s in target and target[s] < 2 * size[s]}
    assert max(free.values(), default=0) == pytest.approx(min(free.values(), default=0))
    assert sorted(found) == sorted(mix_sources(frame).collect())
    assert take_mix(frame).count() == sum(r.taken // r["size"] for r in found if r["size"])
    assert mix_sources(docs).count() == len(rows) and mix_sources(none).count() == 0


def test_url_verdicts(spark):
    rules = [("allow", "org/"), ("block", "example.org/en/"), ("block", "com/de/")]
    cases = {
        "https://A.example.org/en/1?x": ("a.example.org", "/en/1", "example.org/en/", "block"),
        "http://example.org/fr": ("example.org", "/fr", "org/", "allow"),
        "http://notorg/x": ("notorg", "/x", None, "allow"),
        "http://www.shop.com/a/?utm_source=feed#top": ("www.shop.com", "/a/", None, "block"),
        "http://shop.com/b": ("shop.com", "/b", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("https://shop.com/a",), ("https://shop.com/a/",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, rules).collect()}
    assert found == dict(enumerate(cases.values()))
    assert judge_urls(pages, listed.limit(0), rules).where("rule IS NULL AND verdict = 'block'").count() == 0
    assert judge_urls(pages.limit(0), listed, rules).count() == 0


def test_toxic_words_are_learnt(spark, none):
    rng = random.Random(3)
    plain = [f"w{k}" for k in range(60)]

    def text(i: int) -> str:
        return " ".join([*(rng.choice(plain) for _ in range(40)), *(["grumble" + rng.choice("abcd")] if i % 5 == 0 else [])])

    frame = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0), int(i % 5 == 0)) for i in range(400)] + [(599, None, 1)], "doc_id long, rude int, toxic int")
    found = by_id(classify(frame, train_chain(frame, labels, ["rude", "toxic"])))
    assert len(found) == 602
    assert all(found[i].toxic == (i % 5 == 0) for i in range(400, 600)) and not found[600].toxic
    untrained = classify(frame, train_chain(frame, labels.limit(0), ["toxic"]))
    assert {r.p_toxic for r in untrained.collect()} == {0.5}
    assert classify(none, train_chain(none, labels, ["toxic"])).count() == 0


def test_predictions_out_of_fold_do_not_know_their_labels(spark):
    rng = random.Random(8)
    # Few labels, given at random: many rare words go with them by chance.
    texts = [(i, " ".join(f"{rng.randrange(20_000)}w" for _ in range(300))) for i in range(500)]
    labels = [(i, int(i % 20 == 0), int(i % 20 == 1)) for i in range(500)]
    _, found = train_with_predictions(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, a int, b int"), ["a", "b"]
    )
    assert len(found) == 500
    for c in "ab":
        place = found[f"p_{c}"].rank()
        assert 0.3 < (place[found[c] == 1].mean() - 13) / 475 < 0.7
