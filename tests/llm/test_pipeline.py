"""The whole pipeline, and the steps that drop rows, on rows with repeated ids, nulls and clashing columns.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece

import corpus_pipeline
from overround.llm.exact_dedup import DigestIndex, exact_duplicates, keep_distinct
from overround.llm.line_dedup import without_repeated_lines
from overround.llm.mixing import take_mix

CLASHING = ["whole", "edge0", "edge1", "copy_of_mix", "dropped_lines", "row", "kept", "known_id", "count", "target"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0, *CLASHING) for i, t, s in rows], SCHEMA)


def test_each_text_stays_once_whatever_its_ids(spark):
    # Row 1 stands twice; 2 has two texts, one of them a copy of 3.
    rows = [(1, "a", "s"), (1, "a", "s"), (2, "only here", "s"), (2, "b", "s"), (3, "b", "s"), (4, None, "s"), (5, "", "s")]
    left = keep_distinct(frame(spark, rows))
    assert left.columns == frame(spark, rows).columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, "a"), (2, "only here"), (3, "b"), (5, "")]
    assert keep_distinct(frame(spark, [])).count() == 0


def test_indexes_in_folders_of_like_names_stay_apart(spark, tmp_path):
    first, other = (DigestIndex(spark, f"{tmp_path}/{name}", buckets=2) for name in ("idx-a", "idx_a"))
    assert exact_duplicates(frame(spark, [(1, "a", "s")]), first).first().kept
    assert exact_duplicates(frame(spark, [(2, "a", "s")]), other).first().kept
    assert not exact_duplicates(frame(spark, [(3, "a", "s")]), first).first().kept


def test_columns_of_any_name_pass_through(spark):
    rows = [(i, f"line {i} of some words\nthe same line everywhere", f"s{i % 2}") for i in range(6)]
    docs = frame(spark, rows)
    mixed = take_mix(docs, weights=(1,), share=2, max_repeats=2)
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in mixed.collect()) == {i: 2 for i in range(6)}
    cut = without_repeated_lines(docs, 9)
    assert cut.columns == docs.columns and {r.text.count("\n") for r in cut.collect() if r.doc_id} == {0}


def test_pipeline_from_documents_to_ids(spark, tmp_path):
    rng = random.Random(11)
    words = [a + b for a in "bdfglmnprst" for b in ("ane", "ilo", "ur", "esk", "omba")]
    own = {i: " ".join(rng.choices(words, k=120)) for i in range(12)}
    rows = [(i, t, f"s{i % 3}") for i, t in own.items()]
    rows += [(20, own[3], "s0"), (20, own[3], "s0"), (21, None, None), (22, "", "s1"), (23, "too short", "s1"), (24, own[4] + " more", None)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {tuple(r.ids): r.doc_id for r in found}
    known = {tuple(library.encode(t, add_bos=True, add_eos=True)): i for i, t, _ in rows if t and len(t.split()) > 50}
    # Whole texts only, each under one id; the copy with the larger id stands for text 3.
    assert texts.items() <= known.items() and known[tuple(library.encode(own[3], add_bos=True, add_eos=True))] == 20
    assert len(texts) >= 8 and max(Counter(r.doc_id for r in found).values()) <= 2
