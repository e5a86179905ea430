"""Global numbering, segmented scans, AUC and KS statistics against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from overround.operators.ordering import exact_quantiles, global_row_number, segmented_scan


def test_global_row_number_is_a_dense_total_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 30), f"id{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, id string")
    got = global_row_number(df, [F.col("k"), F.col("id")], "n", bucket=F.col("k"), start=100).collect()
    want = {r: i + 101 for i, r in enumerate(sorted(rows))}
    assert sorted(r.n for r in got) == list(range(101, 2101))
    assert all(want[(r.k, r.id)] == r.n for r in got)


def test_segmented_scan_products_and_peaks(spark):
    rng = random.Random(9)
    rows = [(g, t, rng.choice([0.5, 0.9, 1.0, 1.1, 1.7])) for g in ("a", "b") for t in range(400)]
    df = spark.createDataFrame(rows, "g string, t int, f double")
    out = segmented_scan(df, ["g"], ["t"], "f", segment=(F.col("t") / 37).cast("int")).collect()
    by = {(r.g, r.t): r for r in out}
    for g in ("a", "b"):
        prod, peak = 1.0, float("-inf")
        for t in range(400):
            r = by[(g, t)]
            assert r.seq == t + 1
            assert r.prod_before == pytest.approx(prod, rel=1e-9)
            prod *= next(x[2] for x in rows if x[0] == g and x[1] == t)
            peak = max(peak, prod)
            assert r.prod_peak == pytest.approx(peak, rel=1e-9)


def _brute_auc(ys, ps):
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def test_exact_quantiles_equal_the_built_in_percentile(spark):
    rng = random.Random(6)
    rows = [("wide", rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 6)) for _ in range(501)]
    rows += [("ties", float(rng.randint(-2, 2))) for _ in range(200)] + [("one", 7.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.2, 0.5, 0.77, 1.0]
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, probs))).alias("q")).collect()}
    got = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert got.keys() == want.keys()
    assert all(got[g] == pytest.approx(want[g]) for g in want)
    assert exact_quantiles(df.where("false"), [], "v", [0.5]).first().quantiles == [None]
