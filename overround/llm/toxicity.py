"""Label documents with a chain of linear classifiers.

Categories are predicted one after the other.  Each model sees which telling
words a text has and the probabilities of the categories before it.  In
training those probabilities are out-of-fold predictions, so that a model
learns how far it can trust them on new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.session import checkpoint_root, ship_library

WORD = re.compile(r"\w+")
# Stems tell inflected words apart less than the words themselves do.
STEMS = (4, 5, 6)
FOLDS = 4
RIDGE = 1.0


def marks(text: str | None) -> set[str]:
    """The different words of a text in lower case, and their stems (marked by a hyphen)."""
    found = set(WORD.findall((text or "").lower()))
    return found.union(*({w[:n] + "-" for w in found if len(w) >= n} for n in STEMS))


@dataclass(frozen=True)
class Linear:
    """A logistic regression: weights with the constant last."""

    weights: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 25) -> Linear:
    """Ridge logistic regression by Newton's method; the constant carries no penalty."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        bend = (x * (p * (1 - p))[:, None].astype(x.dtype)).T @ x + np.diag(penalty)
        move = np.linalg.solve(bend, slope)
        weights = weights + move * min(1.0, 5 / max(np.abs(move).max(), 1e-12))
        if np.abs(move).max() < 1e-4:
            break
    return Linear(weights)


@dataclass(frozen=True)
class Chain:
    """The fitted models in the order of their categories, over the presence of ``vocabulary``."""

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    models: tuple[Linear, ...]

    def presence(self, texts: Sequence[str | None]) -> np.ndarray:
        return presence(texts, self.vocabulary)

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """One column of probabilities per category."""
        x = self.presence(texts)
        for model in self.models:
            x = np.hstack([x, model.predict(x)[:, None]])
        return x[:, len(self.vocabulary) :]


def presence(texts: Sequence[str | None], vocabulary: dict[str, int]) -> np.ndarray:
    """1 where a text has a mark of the vocabulary."""
    x = np.zeros((len(texts), len(vocabulary)), np.float32)
    stems = [(n, {m[:-1]: i for m, i in vocabulary.items() if m[-1] == "-" and len(m) == n + 1}) for n in STEMS]
    whole = {m: i for m, i in vocabulary.items() if m[-1] != "-"}
    for row, text in zip(x, texts):
        words = set(WORD.findall((text or "").lower()))
        row[[whole[w] for w in whole.keys() & words]] = 1
        for n, known in stems:
            row[[known[w] for w in known.keys() & {w[:n] for w in words}]] = 1
    return x


def fit_chain(
    x: np.ndarray, labels: np.ndarray, folds: np.ndarray, known: dict[int | None, np.ndarray]
) -> tuple[tuple[Linear, ...], np.ndarray]:
    """Fit the models in turn; later ones see out-of-fold probabilities of the earlier ones, which are returned too.

    ``known`` holds the columns of ``x`` that a model fitted without a fold may use,
    and under None those of the final models.
    """
    models, unseen = [], np.zeros((len(x), 0), x.dtype)
    for y in labels.T:
        found = np.zeros(len(x), x.dtype)
        for fold in np.unique(folds):
            out, seen = folds == fold, np.hstack([x[:, known[fold]], unseen])
            found[out] = fit_linear(seen[~out], y[~out]).predict(seen[out]) if (~out).any() else y.mean()
        models.append(fit_linear(np.hstack([x[:, known[None]], unseen]), y))
        unseen = np.hstack([unseen, found[:, None]])
    return tuple(models), unseen


def telling_marks(labelled: DataFrame, categories: Sequence[str], size: int, min_documents: int = 5) -> dict[int | None, list[str]]:
    """The marks whose presence goes most clearly with some category, ``size`` for each at most.

    They are chosen from all documents (under None), and for every fold from the
    documents of the others, so that no prediction out of fold rests on its own label.
    """
    flags = ("n", *categories)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, str], Counter] = {}
        for batch in batches:
            for text, fold, *values in zip(batch["text"], batch["fold"], *(batch[c] for c in categories)):
                found = marks(text)
                for name, flag in zip(flags, (1, *values)):
                    if flag:
                        sums.setdefault((fold, name), Counter()).update(found)
        for fold in {f for f, _ in sums}:
            total = [sums.get((fold, name), Counter()) for name in flags]
            yield pd.DataFrame([(m, fold, *(t[m] for t in total)) for m in total[0]], columns=["mark", "fold", *flags])

    def by_fold(c: str) -> list:
        return [F.sum(F.when(F.col("fold") == f, F.col(c)).otherwise(0)).alias(f"{c}_{f}") for f in range(FOLDS)]

    schema = "mark string, fold int, " + ", ".join(f"`{c}` long" for c in flags)
    sums = [total for c in flags for total in by_fold(c)]
    counts = labelled.select("text", "fold", *categories).mapInPandas(count, schema).groupBy("mark").agg(*sums).checkpoint()
    totals = labelled.withColumn("n", F.lit(1)).agg(*sums).first()

    def choose(left_out: int | None) -> list[str]:
        folds = [f for f in range(FOLDS) if f != left_out]
        held = {c: sum(F.col(f"{c}_{f}") for f in folds) for c in flags}
        total = {c: sum(totals[f"{c}_{f}"] or 0 for f in folds) for c in flags}
        chosen: dict[str, None] = {}
        for c in categories:
            with_it, without_it = total[c], total["n"] - total[c]
            if not with_it or not without_it:
                continue
            share = held["n"] / total["n"]
            gap = held[c] / with_it - (held["n"] - held[c]) / without_it
            z = F.abs(gap) / F.sqrt(share * (1 - share) * (1 / with_it + 1 / without_it) + 1e-12)
            top = counts.where(held["n"] >= min_documents).select("mark", z.alias("z")).where("z > 4").orderBy(F.desc("z"), "mark").limit(size)
            chosen |= dict.fromkeys(r["mark"] for r in top.collect())
        return list(chosen)

    return {left_out: choose(left_out) for left_out in (None, *range(FOLDS))}


def train_chain(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_labelled: int = 10_000, size: int = 120
) -> Chain:
    """Fit a chain on up to ``max_labelled`` labelled documents, chosen by a hash of their doc_id.

    ``labels`` has a 0/1 column per category; rows with a null label are left
    out.  Only the presence of the telling marks, at most ``size`` per category
    and fold, comes to the driver.
    """
    return train_with_predictions(documents, labels, categories, max_labelled, size)[0]


def train_with_predictions(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_labelled: int = 10_000, size: int = 120
) -> tuple[Chain, pd.DataFrame]:
    """The chain of ``train_chain``, and the labels and out-of-fold probabilities of its documents."""
    ship_library(documents.sparkSession)
    checkpoint_root(documents.sparkSession)
    categories = tuple(categories)
    chosen = (
        labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)).dropna()
        .groupBy("doc_id").agg(F.min(F.struct(*categories)).alias("flags")).select("doc_id", "flags.*")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    # Copies of a text would make its rare words look telling; the one with the smallest doc_id is enough.
    labelled = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy(F.xxhash64("text"))
        .agg(F.min(F.struct("doc_id", *categories, "text")).alias("row"))
        .select("row.*", F.pmod(F.xxhash64("row.doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))
        .checkpoint()
    )
    telling = telling_marks(labelled, categories, size)
    vocabulary = {m: i for i, m in enumerate(dict.fromkeys(m for found in telling.values() for m in found))}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.packbits(presence(batch["text"].tolist(), vocabulary).astype(bool), axis=1)
            yield batch.drop(columns="text").assign(bits=[b.tobytes() for b in bits])

    schema = "doc_id long, fold int, " + ", ".join(f"`{c}` int" for c in categories) + ", bits binary"
    rows = (
        labelled.select(F.col("doc_id").cast("long"), "fold", *categories, "text").mapInPandas(pack, schema)
        .toPandas().sort_values("doc_id", ignore_index=True)
    )
    probabilities = [f"p_{c}" for c in categories]
    if rows.empty:
        untrained = Chain(categories, {}, tuple(Linear(np.zeros(i + 1)) for i in range(len(categories))))
        return untrained, pd.DataFrame(columns=["doc_id", *categories, *probabilities])
    bits = np.array([np.frombuffer(b, np.uint8) for b in rows["bits"]]).reshape(len(rows), -1)
    x = np.unpackbits(bits, axis=1, count=len(vocabulary)).astype(np.float32)
    known = {fold: np.array([vocabulary[m] for m in found], int) for fold, found in telling.items()}
    models, unseen = fit_chain(x, rows[list(categories)].to_numpy(np.float32), rows["fold"].to_numpy(), known)
    chain = Chain(categories, {m: i for i, m in enumerate(telling[None])}, models)
    return chain, rows[["doc_id", *categories]].join(pd.DataFrame(unseen, columns=probabilities))


def classify(documents: DataFrame, chain: Chain) -> DataFrame:
    """One row per document: per category its probability ``p_<category>`` and whether it is 0.5 or more.

    Null and empty texts have no marks and get the probabilities of such texts.
    Rows that repeat a ``doc_id`` get a row each; an empty table gives no rows.
    Without labels every probability is 0.5.  Other columns of the input are
    ignored.
    """
    ship_library(documents.sparkSession)
    columns = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(chain.predict(batch["text"].tolist()), columns=columns, dtype=float)
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    schema = "doc_id long, " + ", ".join(f"`{c}` double" for c in columns)
    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)
    return scored.select("*", *((F.col(f"p_{c}") >= 0.5).alias(c) for c in chain.categories))
