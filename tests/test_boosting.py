"""Boosted trees learn what can be learned, from the rows of their own fold only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from overround.operators import modeling as MO


def _matches(spark, changed_from: str = "9"):
    """Made-up matches over three seasons: overs follow x, and z says nothing; some x are missing."""
    rng = np.random.default_rng(12)
    rows = []
    for i in range(900):
        season = f"202{i % 3}/2{i % 3 + 1}"
        x, z = rng.random(), rng.random()
        over = bool(rng.random() < (0.9 if x > 0.6 else 0.2))
        rows.append((f"M{i:03d}", season, None, None if i % 50 == 0 else x, z, over != (season >= changed_from)))
    return spark.createDataFrame(rows, "match_id string, season string, kickoff_utc timestamp, x double, z double, over_25 boolean")


def test_recalibration_never_falls_as_the_score_rises(spark, monkeypatch):
    monkeypatch.setattr(MO, "GBT_TREES", 8)
    monkeypatch.setattr(MO, "ALL_FEATURES", ["x", "z"])
    frame = _matches(spark).withColumn("kickoff_utc", F.expr("timestamp'2020-01-01' + make_interval(0, 0, 0, int(substring(match_id, 2)))"))
    rows = MO.isotonic_recalibration(frame).collect()
    assert len(rows) == 600 and all(0.01 <= r.y_prob_calibrated <= 0.99 for r in rows)
    for season in ("2021/22", "2022/23"):
        fold = sorted((r.y_prob_raw, r.y_prob_calibrated) for r in rows if r.test_season == season)
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(fold, fold[1:]))
