"""Laws of the walk-forward models: out-of-fold only, probabilities in range, monotone market fit."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from overround.operators import features as FE
from overround.operators import modeling as MO
from overround.plans import jobs
from overround.sources.tables import Tables


def test_market_logistic_is_out_of_fold_and_monotone(spark, small):
    preds = jobs.walk_forward_market_logistic(spark, small)
    feats = jobs.market_features(spark, small).select("match_id", "pin_implied_prob_over")
    seasons = sorted(r[0] for r in jobs.build_matches(spark, small).select("season").distinct().collect())
    got = preds.join(feats, "match_id").persist()
    assert got.where("y_prob <= 0 OR y_prob >= 1").count() == 0
    assert {r[0] for r in got.select("test_season").distinct().collect()} <= set(seasons[1:])
    w = Window.partitionBy("test_season").orderBy("pin_implied_prob_over")
    drops = got.withColumn("prev", F.lag("y_prob").over(w)).where("y_prob < prev - 1e-12").count()
    rises = got.withColumn("prev", F.lag("y_prob").over(w)).where("y_prob > prev + 1e-12").count()
    assert drops == 0 or rises == 0
    assert got.select("match_id").distinct().count() == got.count()


def test_naive_base_rate_uses_only_earlier_seasons(spark, small):
    preds = jobs.naive_base_rate(spark, small)
    played = jobs.build_matches(spark, small).where("total_goals IS NOT NULL")
    per = {r.season: (r.n, r.o) for r in played.groupBy("season").agg(F.count("*").alias("n"), F.sum(F.col("over_25").cast("int")).alias("o")).collect()}
    seasons = sorted(per)
    for r in preds.select("test_season", "y_prob").distinct().collect():
        earlier = [s for s in seasons if s < r.test_season]
        assert abs(r.y_prob - sum(per[s][1] for s in earlier) / sum(per[s][0] for s in earlier)) < 1e-12


def test_recency_weights_sum_to_fold_size(spark, small):
    w = jobs.recency_weights(spark, small)
    for r in w.groupBy("test_season", "alpha").agg(F.sum("weight").alias("s"), F.count("*").alias("n"), F.max_by("weight", "match_id").alias("last")).collect():
        assert abs(r.s - r.n) < 1e-6 * r.n


def test_form_model_ignores_later_results(spark, small):
    t = Tables(spark, small)
    seasons = sorted(r[0] for r in t.matches.select("season").distinct().collect())
    cutoff = seasons[-1]
    altered = Tables(spark, small, feed=FE.perturb_results_from(t.match_feed, cutoff))
    base = MO.form_logistic(t.feature_frame)[0].where(F.col("test_season") < cutoff)
    moved = MO.form_logistic(altered.feature_frame)[0].where(F.col("test_season") < cutoff)
    a = {r.match_id: r.y_prob for r in base.collect()}
    b = {r.match_id: r.y_prob for r in moved.collect()}
    assert a and a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)
    later_a = MO.form_logistic(t.feature_frame)[0].where(F.col("test_season") == cutoff)
    later_b = MO.form_logistic(altered.feature_frame)[0].where(F.col("test_season") == cutoff)
    la = {r.match_id: r.y_true for r in later_a.collect()}
    lb = {r.match_id: r.y_true for r in later_b.collect()}
    assert any(la[k] != lb.get(k) for k in la)  # the perturbation did change later outcomes


def _priced(spark, flip: bool):
    # Made-up matches: overs go with the price in the first season if flipped.
    rows = [
        (f"M{s}{i}", f"202{s}/2{s + 1}", None, i % 10 / 10, (i % 10 > 4) if flip and s == 0 else i % 3 == 0)
        for s in (0, 1) for i in range(60)
    ]
    return spark.createDataFrame(rows, "match_id string, season string, kickoff_utc timestamp, pin_implied_prob_over double, over_25 boolean")


def test_new_rows_lead_to_new_predictions(spark):
    before, after = ({r.match_id: r.y_prob for r in MO.market_logistic(_priced(spark, x))[0].collect()} for x in (False, True))
    assert before.keys() == after.keys() and all(k.startswith("M1") for k in before)
    assert max(abs(before[k] - after[k]) for k in before) > 0.1


def test_weights_move_the_market_model_and_equal_ones_do_not(spark):
    frame = _priced(spark, False)
    train = frame.where("season = '2020/21'").withColumn("test_season", F.lit("2021/22"))

    def run(weight):
        preds = MO.weighted_market_logistic(frame, train.select("test_season", "match_id", weight.alias("weight")))
        return {r.match_id: r.y_prob for r in preds.collect()}

    plain = {r.match_id: r.y_prob for r in MO.market_logistic(frame)[0].collect()}
    even, overs = run(F.lit(1.0)), run(F.when(F.col("over_25"), 3.0).otherwise(1.0))
    assert plain.keys() == even.keys() == overs.keys() and len(plain) == 60
    assert all(abs(plain[m] - even[m]) < 1e-6 and overs[m] > plain[m] + 0.1 for m in plain)


def test_model_matrix_keeps_or_drops_matches_without_a_price(spark):
    frame = _priced(spark, False).withColumn("pin_implied_prob_over", F.expr("nullif(pin_implied_prob_over, 0.0)"))
    whole = MO.prepare_model_matrix(frame, "market_only")
    assert whole.count() == 108 and whole.where("label NOT IN (0, 1)").isEmpty()
    filled = {r.match_id: r.features[0] for r in MO.prepare_model_matrix(frame, "market_only", drop_incomplete=False).collect()}
    assert len(filled) == 120 and filled["M00"] == MO.MISSING and filled["M03"] == 0.3


def test_comparison_ranks_models_per_season_and_overall(spark):
    def preds(*probs):
        rows = [(f"M{i}", f"202{i // 2}/2{i // 2 + 1}", i % 2, p) for i, p in enumerate(probs)]
        return spark.createDataFrame(rows, "match_id string, test_season string, y_true int, y_prob double")

    got = MO.model_comparison({"market_lr": preds(0.6, 0.4, 0.4, 0.6), "sure": preds(0.1, 0.9, 0.2, 0.8)}).collect()
    rows = {(r.model, r.test_season): r for r in got}
    assert {k: (r.n, r.auc) for k, r in rows.items()} == {
        ("market_lr", "2020/21"): (2, 0.0), ("market_lr", "2021/22"): (2, 1.0), ("market_lr", "ALL"): (4, 0.5),
        ("sure", "2020/21"): (2, 1.0), ("sure", "2021/22"): (2, 1.0), ("sure", "ALL"): (4, 1.0),
    }
    assert [rows["sure", s].auc_lift_vs_market for s in ("2020/21", "2021/22", "ALL")] == [1.0, 0.0, 0.5]
    assert all(r.is_best == (r.model == "sure") for r in got)
