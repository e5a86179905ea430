"""Models against the market, and the gap between two books, on made-up rows worked out by hand."""

from __future__ import annotations

import math

import pytest
from overround.plans import jobs


def test_divergence_summary_equals_its_rows(spark, small):
    rows = jobs.bookmaker_prob_divergence(spark, small).toPandas()
    r = jobs.divergence_summary(spark, small).first()
    gap = rows["divergence"].astype(float) * 100
    assert r.n == len(rows) and r.max_pp == pytest.approx(gap.max()) and r.mean_pp == pytest.approx(gap.mean())
    assert [r.median_pp, r.p90_pp, r.p99_pp] == pytest.approx(gap.quantile([0.5, 0.9, 0.99]).tolist())
    assert r.n_high == jobs.high_divergence_matches(spark, small).count()
