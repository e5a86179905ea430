"""The byte-level encoder against the tokenizer library.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from overround.llm.byte_bpe import Encoder, encode_texts, load_automaton
from overround.llm.merge_automaton import Walker, compile_merges

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def merged(word: bytes, ranks: dict[tuple[bytes, bytes], int]) -> list[bytes]:
    """Join the adjacent pair of the best rank, the leftmost first, until none joins."""
    parts = [word[i : i + 1] for i in range(len(word))]
    while pairs := [(ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_automaton_gives_what_merging_gives():
    rng = random.Random(5)
    for _ in range(60):
        labels, merges = [bytes([b]) for b in b"abc"], []
        for _ in range(12):
            left, right = rng.choice(labels), rng.choice(labels)
            if left + right not in labels:
                merges.append((left, right))
                labels.append(left + right)
        number = {label: i for i, label in enumerate(labels)}
        walker = Walker(compile_merges(labels, [(number[a], number[b], number[a + b]) for a, b in merges]))
        ranks = {pair: i for i, pair in enumerate(merges)}
        for _ in range(60):
            word = bytes(rng.choices(b"abc", k=rng.randint(0, 14)))
            assert [labels[i] for i in walker.path(word)] == merged(word, ranks)


def test_merges_that_make_a_token_twice_are_refused():
    with pytest.raises(ValueError):
        compile_merges([b"a", b"aa"], [(0, 0, 1), (0, 0, 1)])


def test_ids_and_decoded_texts_equal_the_library_s(library):
    automaton, special = load_automaton(FILE)
    encoder, rng = Encoder(automaton, special), random.Random(6)
    texts = ["".join(rng.choices("aabnne thi  sr\n\t'éß京12.,<|endoftext|> ", k=rng.randint(1, 40))) for _ in range(5_000)]
    texts += ["<|endoftext|><|endoftext|> it's", " " * 3_000, "x" * 50_000, "ab" * 9_000, "é \U0001f600\U0001f600"]
    for text in texts:
        ids = encoder.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert automaton.decode(ids) == text == library.decode(ids, skip_special_tokens=False)
    for _ in range(500):
        broken = rng.choices(range(50_257), k=6)
        assert automaton.decode(broken) == library.decode(broken, skip_special_tokens=False)


def test_a_row_for_every_document(spark, library):
    texts = [None, "", "Some text, and more.", "Some text, and more.", "word " * 20_000]
    docs = spark.createDataFrame([(i % 4, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")
    found = encode_texts(docs, FILE, with_ids=True).collect()
    want = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        want.append((i % 4, len(ids), *digests, ids))
    assert sorted(map(tuple, found)) == sorted(want)
    assert encode_texts(docs.limit(0), FILE).count() == 0
