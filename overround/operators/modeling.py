"""Season-by-season walk-forward modelling.

For each test season s after the first, a model is fitted on all earlier
seasons only and predicts every match of s.  Logistic models are MLlib
estimators; their few folds (one per season) are fitted concurrently from a small
thread pool, each as its own set of Spark jobs.  Boosted trees of all folds and
variants grow together (``boosting``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Callable

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overround.operators.boosting import TreeModel, fit_boosted_trees
from overround.operators.features import ALL_FEATURES, FORM_FEATURES, XG_FEATURES, family_of
from overround.operators.metrics import binary_metrics
from overround.operators.ordering import segmented_scan

MARKET = ["pin_implied_prob_over"]
FEATURE_SETS = {
    "market_only": MARKET,
    "form_only": FORM_FEATURES,
    "all": ALL_FEATURES,
}
# The model matrix shows a missing value as this sentinel, below every real feature value.
MISSING = -1.0e9
GBT_TREES = 300
GBT_STEP = 0.05
GBT_DEPTH = 4
GBT_MIN_LEAF = 10
RECENCY_ALPHAS = (0.3, 0.5, 0.7)
CALIBRATION_SHARE = 0.2
CLAMP = (0.01, 0.99)


def labelled_frame(frame: DataFrame, features: list[str], drop_incomplete: bool) -> DataFrame:
    """Played matches with their features (as doubles) and the 0/1 label."""
    df = frame.where(F.col("over_25").isNotNull()).select(
        "match_id", "season", "kickoff_utc",
        *[F.col(c).cast("double").alias(c) for c in features],
        F.col("over_25").cast("double").alias("label"),
    )
    if drop_incomplete:
        df = df.dropna(subset=features)
    return df


def prepare_model_matrix(frame: DataFrame, feature_set: str = "all", drop_incomplete: bool = True) -> DataFrame:
    """match_id, season, kickoff_utc, label and the assembled ``features`` vector."""
    cols = FEATURE_SETS[feature_set]
    df = labelled_frame(frame, cols, drop_incomplete)
    if not drop_incomplete:
        df = df.fillna(MISSING, subset=cols)
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df).select(
        "match_id", "season", "kickoff_utc", "label", "features"
    )


def seasons_of(df: DataFrame) -> list[str]:
    # A handful of season labels, bounded by the calendar.
    return sorted(r[0] for r in df.select("season").distinct().collect())


def logistic_pipeline(features: list[str], total_weight: float, weight_col: str | None = None) -> Pipeline:
    """Standardise, then L2 logistic regression with inverse strength C = 1.

    C * sum(loss) + ||w||^2 / 2 has the same minimiser as
    mean(loss) + (1 / (C * n)) * ||w||^2 / 2, so regParam = 1 / n, where n is the
    number of rows or the sum of their weights.
    """
    lr = LogisticRegression(
        featuresCol="scaled", labelCol="label", regParam=1.0 / max(total_weight, 1.0), elasticNetParam=0.0,
        standardization=False, maxIter=200, tol=1e-6,
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
        lr,
    ])


def predict(model, rows: DataFrame, season: str) -> DataFrame:
    """match_id, test_season, y_true and y_prob of rows that a fitted pipeline scores."""
    return model.transform(rows).select(
        "match_id", F.lit(season).alias("test_season"), F.col("label").cast("int").alias("y_true"),
        vector_to_array("probability")[1].alias("y_prob"),
    )


def all_predictions(seasons: list[DataFrame], spark) -> DataFrame:
    none = spark.createDataFrame([], "match_id string, test_season string, y_true int, y_prob double")
    return reduce(DataFrame.unionByName, seasons, none)


def walk_forward(
    data: DataFrame, make_pipeline: Callable[[int], Pipeline], score: DataFrame | None = None
) -> tuple[DataFrame, dict]:
    """Out-of-fold predictions (match_id, test_season, y_true, y_prob) and the fitted models per season.

    ``make_pipeline`` takes the number of training rows.  ``score`` names other
    rows to predict than those with a known outcome.
    """
    score = data if score is None else score
    sizes = {r.season: r.n for r in data.groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()}
    earlier = {s: sum(n for t, n in sizes.items() if t < s) for s in seasons_of(score)}

    def fit(s: str):
        return make_pipeline(earlier[s]).fit(data.where(F.col("season") < s))

    folds = [s for s, n in earlier.items() if n]
    with ThreadPoolExecutor(max_workers=4) as pool:
        models = dict(zip(folds, pool.map(fit, folds)))
    preds = [predict(m, score.where(F.col("season") == s), s) for s, m in models.items()]
    return all_predictions(preds, data.sparkSession), models


def naive_base_rate(played: DataFrame) -> DataFrame:
    """Each test season predicted at the over rate of all earlier seasons (pooled)."""
    per = played.groupBy("season").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("over_25"), 1)).alias("o"))
    # One row per season: the cumulative window is tiny.
    prior = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    rates = per.select("season", (F.sum("o").over(prior) / F.sum("n").over(prior)).alias("y_prob")).where(
        F.col("y_prob").isNotNull()
    )
    return played.join(F.broadcast(rates), "season").select(
        "match_id", F.col("season").alias("test_season"), F.col("over_25").cast("int").alias("y_true"), "y_prob"
    )


def market_logistic(frame: DataFrame, score: DataFrame | None = None):
    return walk_forward(labelled_frame(frame, MARKET, True), lambda n: logistic_pipeline(MARKET, n), score)


def price_unplayed(frame: DataFrame, unplayed: DataFrame) -> DataFrame:
    """Market-model probabilities, fair odds and edges at the first book's prices of matches without a result.

    ``unplayed`` holds the market columns of those matches.  The model of a
    season is fitted on earlier seasons; without any, its matches are left out.
    """
    rows = unplayed.where(F.col(MARKET[0]).isNotNull()).withColumn("label", F.lit(None).cast("double"))
    p = market_logistic(frame, rows)[0].select("match_id", F.col("y_prob").alias("prob_over"), (1 - F.col("y_prob")).alias("prob_under"))
    return rows.join(p, "match_id").select(
        "match_id", "season", "kickoff_utc", "prob_over", "prob_under",
        *[(1 / F.col(f"prob_{side}")).alias(f"fair_odds_{side}") for side in ("over", "under")],
        *[(F.col(f"prob_{side}") * F.col(f"b365_odds_{side}") - 1).alias(f"edge_{side}") for side in ("over", "under")],
    )


def weighted_market_logistic(frame: DataFrame, weights: DataFrame) -> DataFrame:
    """Market-model predictions with each fold's training rows weighted.

    ``weights`` has test_season, match_id and weight.
    """
    data = labelled_frame(frame, MARKET, True)
    preds = []
    for s in seasons_of(data)[1:]:
        w = weights.where(F.col("test_season") == s).select("match_id", "weight")
        train = data.where(F.col("season") < s).join(w, "match_id")
        # Rows without a sharp price have dropped out, so the weights no longer sum to their count.
        total = train.agg(F.sum("weight")).first()[0]
        if total:
            model = logistic_pipeline(MARKET, total, "weight").fit(train)
            preds.append(predict(model, data.where(F.col("season") == s), s))
    return all_predictions(preds, data.sparkSession)


def form_logistic(frame: DataFrame):
    return walk_forward(labelled_frame(frame, FORM_FEATURES, True), lambda n: logistic_pipeline(FORM_FEATURES, n))


def boosted_trees(frame: DataFrame, variants: dict[str, dict]) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold predictions and importances of several boosted-tree variants, all fitted together.

    A variant names its ``features`` and may set ``min_leaf``.  Predictions have a
    column ``variant``; importances also a fold, and sum to 1 in it.
    """
    features = sorted({c for v in variants.values() for c in v["features"]})
    data = labelled_frame(frame, features, False)
    seasons = seasons_of(data)
    later = F.filter(F.array(*[F.lit(s) for s in seasons]).cast("array<string>"), lambda s: s > F.col("season"))
    rows = data.withColumns({"trained_in": later, "scored_in": F.array("season")})
    models = [
        TreeModel(name, s, tuple(features.index(c) for c in v["features"]), GBT_DEPTH, v.get("min_leaf", GBT_MIN_LEAF))
        for name, v in variants.items() for s in seasons[1:]
    ]
    found, gains = fit_boosted_trees(rows, features, models, GBT_TREES, GBT_STEP)
    labels = data.select("match_id", F.col("label").cast("int").alias("y_true"))
    preds = found.join(labels, "match_id").select("variant", "match_id", F.col("fold").alias("test_season"), "y_true", "y_prob")
    return preds, fold_importances(models, gains, features, frame.sparkSession)


def choose_variant(preds: DataFrame, order: list[str]) -> DataFrame:
    """Predictions of tree variants with their Brier skill; the variant with the best mean over seasons is chosen."""
    folds = fold_metrics(preds, ["variant", "test_season"]).groupBy("variant").agg(F.avg("bss").alias("mean_bss"))
    pooled = fold_metrics(preds, ["variant"]).select("variant", F.col("bss").alias("pooled_bss"))
    place = F.array_position(F.array(*[F.lit(v) for v in order]), F.col("variant"))
    # One row per variant.
    best = Window.orderBy(F.desc_nulls_last("mean_bss"), place)
    scores = folds.join(pooled, "variant").withColumn("chosen", F.row_number().over(best) == 1)
    return preds.join(F.broadcast(scores), "variant").select(
        "variant", "match_id", "test_season", "y_true", "y_prob", "pooled_bss", "mean_bss", "chosen"
    )


def fold_importances(models: list[TreeModel], gains: np.ndarray, features: list[str], spark) -> DataFrame:
    """Each model's importances: the features' shares of all gain."""
    rows = [
        (m.variant, m.fold, features[i], float(gain[i] / (gain.sum() or 1.0))) for m, gain in zip(models, gains) for i in m.features
    ]
    return spark.createDataFrame(rows, "variant string, fold string, feature string, importance double")


def feature_importance(importances: DataFrame, features: list[str]) -> DataFrame:
    """Mean and population std of per-fold importances, ranks and top-20 family shares."""
    df = importances
    fam = F.create_map(*[x for f in features for x in (F.lit(f), F.lit(family_of(f) or "other"))])
    agg = df.groupBy("feature").agg(F.avg("importance").alias("mean_importance"), F.stddev_pop("importance").alias("std_importance"))
    # One row per feature: windows over the feature list.
    ranked = agg.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_importance"), "feature")).cast("int")).withColumn(
        "family", F.element_at(fam, F.col("feature"))
    )
    top = ranked.where(F.col("rank") <= 20)
    share = top.groupBy("family").agg((F.count(F.lit(1)) / F.lit(float(min(20, len(features))))).alias("top20_family_share"))
    return ranked.join(F.broadcast(share), "family", "left").select(
        "feature", "family", "mean_importance", "std_importance", "rank",
        F.coalesce("top20_family_share", F.lit(0.0)).alias("top20_family_share"),
    )


def fold_metrics(preds: DataFrame, group: list[str]) -> DataFrame:
    return binary_metrics(preds.select(*group, F.col("y_true").cast("double").alias("y"), F.col("y_prob").alias("p")), group, digits=None)


def xg_ablation(with_xg: DataFrame, without_xg: DataFrame) -> DataFrame:
    a = fold_metrics(with_xg, ["test_season"]).select("test_season", "n", F.col("auc").alias("auc_with"), F.col("brier").alias("brier_with"))
    b = fold_metrics(without_xg, ["test_season"]).select("test_season", F.col("auc").alias("auc_without"), F.col("brier").alias("brier_without"))
    return a.join(b, "test_season").select(
        "test_season", "n", "auc_with", "auc_without", "brier_with", "brier_without",
        (F.col("auc_with") - F.col("auc_without")).alias("delta_auc"),
    )


def training_order(data: DataFrame, seasons: list[str]) -> DataFrame:
    """Each played row once per later test season, numbered in (kickoff, match_id) order within that fold."""
    later = F.filter(F.array(*[F.lit(s) for s in seasons]), lambda t: t > F.col("season"))
    rows = data.select("*", F.explode(later).alias("test_season")).withColumn("__one", F.lit(1.0))
    scanned = segmented_scan(rows, ["test_season"], ["kickoff_utc", "match_id"], "__one", segment=F.to_date("kickoff_utc"))
    # Fold sizes: one row per test season.
    sizes = rows.groupBy("test_season").agg(F.count(F.lit(1)).alias("n_train"))
    return (
        scanned.drop("__one", "prod_before", "prod_peak")
        .join(F.broadcast(sizes), "test_season")
        .withColumn("i", F.col("seq") - 1)
    )


def recency_weights(played: DataFrame, alphas=RECENCY_ALPHAS) -> DataFrame:
    """w_i = exp(-alpha (N-1-i)/N) scaled so the N weights of a fold sum to N."""
    seasons = seasons_of(played)
    ordered = training_order(played.select("match_id", "season", "kickoff_utc"), seasons)
    a = F.col("alpha")
    N = F.col("n_train").cast("double")
    raw = F.exp(-a * (N - 1 - F.col("i")) / N)
    # sum_{k=0}^{N-1} exp(-alpha k / N), a geometric series.
    total = (1 - F.exp(-a)) / (1 - F.exp(-a / N))
    return ordered.select("test_season", F.explode(F.array(*[F.lit(x) for x in alphas])).alias("alpha"), "match_id", "i", "n_train").select(
        "test_season", "alpha", "match_id", (raw * N / total).alias("weight")
    )


def isotonic_recalibration(frame: DataFrame) -> DataFrame:
    """Boosted trees fitted on the first 80% of each training window, with an isotonic map from the last 20%."""
    data = labelled_frame(frame, ALL_FEATURES, False)
    seasons = seasons_of(data)
    none = frame.sparkSession.createDataFrame([], "match_id string, test_season string, y_true int, y_prob_raw double, y_prob_calibrated double")
    if len(seasons) < 2:
        return none
    early = F.col("i") < F.floor(F.col("n_train") * (1 - CALIBRATION_SHARE))
    folds = training_order(data.select("match_id", "season", "kickoff_utc"), seasons).groupBy("match_id").agg(
        F.collect_list(F.when(early, F.col("test_season"))).alias("trained_in"),
        F.collect_list(F.when(~early, F.col("test_season"))).alias("held_back"),
    )
    empty = F.array().cast("array<string>")
    rows = data.join(folds, "match_id", "left").withColumns({
        "trained_in": F.coalesce("trained_in", empty), "scored_in": F.array_append(F.coalesce("held_back", empty), F.col("season")),
    })
    models = [TreeModel("all", s, tuple(range(len(ALL_FEATURES))), GBT_DEPTH, GBT_MIN_LEAF) for s in seasons[1:]]
    found, _ = fit_boosted_trees(rows, ALL_FEATURES, models, GBT_TREES, GBT_STEP)
    scored = found.join(data.select("match_id", "season", "label"), "match_id").withColumnRenamed("y_prob", "score").checkpoint()

    def fold(s: str) -> DataFrame | None:
        part = scored.where(F.col("fold") == s)
        held_back = part.where(F.col("season") < s)
        if held_back.isEmpty():
            return None
        iso = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="cal", isotonic=True).fit(held_back)
        return iso.transform(part.where(F.col("season") == s)).select(
            "match_id", F.lit(s).alias("test_season"), F.col("label").cast("int").alias("y_true"),
            F.col("score").alias("y_prob_raw"),
            F.least(F.lit(CLAMP[1]), F.greatest(F.lit(CLAMP[0]), F.col("cal"))).alias("y_prob_calibrated"),
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return reduce(DataFrame.unionByName, [o for o in pool.map(fold, seasons[1:]) if o is not None], none)


def model_comparison(preds: dict[str, DataFrame]) -> DataFrame:
    """Per model: per-fold metrics and pooled (ALL) metrics of out-of-fold predictions."""
    allp = None
    for name, p in preds.items():
        q = p.select(F.lit(name).alias("model"), "test_season", F.col("y_true").cast("double").alias("y"), F.col("y_prob").alias("p"))
        allp = q if allp is None else allp.unionByName(q)
    per_fold = binary_metrics(allp, ["model", "test_season"])
    pooled = binary_metrics(allp, ["model"]).withColumn("test_season", F.lit("ALL"))
    out = per_fold.unionByName(pooled)
    lift = Window.partitionBy("test_season")
    market_auc = F.max(F.when(F.col("model") == "market_lr", F.col("auc"))).over(lift)
    # Windows over one row per model and fold.
    return out.withColumn("auc_lift_vs_market", F.col("auc") - market_auc).withColumn(
        "is_best", F.col("bss") == F.max("bss").over(lift)
    )
