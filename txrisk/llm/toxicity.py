"""Scoring toxicity categories with a chain of linear classifiers.

The categories are predicted one after another, and each classifier also sees
the probabilities of the categories before it. In training these come from
models that haven't seen the document, as they will when new text is scored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.sources.staging import Staging


@dataclass(frozen=True)
class ChainSettings:
    """``max_labelled`` bounds the rows that the models are fitted on, and so
    the memory of a fitting task; of more rows, an evenly spread part is taken."""

    max_labelled: int = 20_000
    folds: int = 3
    hash_bits: int = 18
    penalty: float = 1e-3
    steps: int = 80


@dataclass(frozen=True)
class LinearModel:
    """``weights`` by hashed word, ``earlier`` by category before in the chain."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, words: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        sums = np.array([self.weights[w].sum() for w in words], np.float64)
        return _sigmoid(sums + earlier @ self.earlier + self.bias)


def word_features(text: str | None, hash_bits: int) -> np.ndarray:
    """Hashes of the different words of a text, without case and without
    punctuation at the ends of words."""
    words = {w.strip(".,;:!?|\"'()[]*#$%&-") for w in set((text or "").lower().split())} - {""}
    hashes = (xxhash.xxh32_intdigest(w.encode("utf-8", "surrogatepass")) >> (32 - hash_bits) for w in words)
    return np.unique(np.fromiter(hashes, np.int32, len(words)))


def fit_linear(
    words: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, settings: ChainSettings
) -> LinearModel:
    """Logistic regression in which a word counts by how much more often it
    stands in documents with the label than in those without."""
    size = 1 << settings.hash_bits
    lengths = np.array([len(w) for w in words])
    flat = np.concatenate([*words, np.zeros(0, np.int32)])
    owner = np.repeat(np.arange(len(words)), lengths)
    with_label = np.bincount(flat, weights=labels[owner], minlength=size)
    without = np.bincount(flat, minlength=size) - with_label
    n_with = labels.sum()
    ratio = np.log((with_label + 1) / (n_with + 2)) - np.log((without + 1) / (len(labels) - n_with + 2))
    # words equally common in both say nothing, and those seen once or twice little
    ratio *= np.minimum(1, (with_label + without) / 5)

    scale = ratio[flat]
    theta = np.zeros(size + earlier.shape[1] + 1)
    theta[-1] = np.log((n_with + 1) / (len(labels) - n_with + 1))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, settings.steps + 1):
        score = np.bincount(owner, weights=theta[flat] * scale, minlength=len(words))
        error = (_sigmoid(score + earlier @ theta[size:-1] + theta[-1]) - labels) / len(labels)
        gradient = np.concatenate(
            [np.bincount(flat, weights=error[owner] * scale, minlength=size), error @ earlier, [error.sum()]]
        )
        gradient[:-1] += settings.penalty * theta[:-1]
        # Adam: steps of about equal size in every direction
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LinearModel((theta[:size] * ratio).astype(np.float32), theta[size:-1], float(theta[-1]))


@dataclass
class ToxicityChain:
    """Fitted models and decision limits by category, in the chain's order."""

    settings: ChainSettings
    models: dict[str, LinearModel] = field(default_factory=dict)
    limits: dict[str, float] = field(default_factory=dict)

    def probabilities(self, text: Column) -> Column:
        """A struct with the probability of every category."""
        models, hash_bits = self.models, self.settings.hash_bits

        @F.pandas_udf(", ".join(f"`{c}` double" for c in models))
        def of_batch(texts: pd.Series) -> pd.DataFrame:
            words = [word_features(t, hash_bits) for t in texts]
            found = np.zeros((len(words), 0))
            for model in models.values():
                found = np.column_stack([found, model.probabilities(words, found)])
            return pd.DataFrame(found, columns=list(models))

        return of_batch(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``p_CATEGORY`` and ``is_CATEGORY`` for every category. A text
        without words, or a null one, is judged by the bias alone. Existing
        columns of these names are replaced."""
        row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
        scored = docs.select(row.alias("row"), self.probabilities(F.col("text")).alias("p"))
        added = {f"p_{c}": F.col("p").getField(c) for c in self.models}
        added |= {f"is_{c}": F.col("p").getField(c) >= self.limits[c] for c in self.models}
        kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in added]
        return scored.select(*kept, *[value.alias(name) for name, value in added.items()])


def choose_labelled(labels: DataFrame, settings: ChainSettings = ChainSettings()) -> DataFrame:
    """At most ``max_labelled`` rows of labels, those with the smallest hashes,
    so that only their texts have to be read for training."""
    return labels.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(settings.max_labelled)


def fit_chain(labelled: DataFrame, categories: list[str], settings: ChainSettings = ChainSettings()) -> ToxicityChain:
    """Fit the chain on rows with ``doc_id``, ``text`` and one 0/1 column per
    category. Rows with a null text or label are left out. Without any rows the
    chain gives every text the probability 0.

    Each category is one Spark job with a task per fold: it fits a model on
    the other folds and predicts its own, and one more task fits the final
    model on all. The limit for a category is the probability that gives the
    best F1 on these predictions.
    """
    staging = Staging(labelled.sparkSession, "toxicity")
    order = F.xxhash64("doc_id", "text")
    known = labelled.select("text", order.alias("id"), *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    known = known.orderBy("id", *categories).limit(settings.max_labelled)
    hash_bits = settings.hash_bits

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([word_features(t, hash_bits) for t in texts])

    fold = F.pmod(F.xxhash64("id"), F.lit(settings.folds)).cast("int")
    known = staging.table(known.select("id", fold.alias("fold"), features("text").alias("words"), *categories))
    chain = ToxicityChain(settings)
    for i, category in enumerate(categories):
        fit = _fold_fitter(category, [f"p_{c}" for c in categories[:i]], settings)
        each = known.withColumn("model", F.explode(F.array(*map(F.lit, range(settings.folds + 1)))))
        fitted = staging.table(each.groupBy("model").applyInPandas(fit, "id long, p double, weights binary, rest array<double>"))
        final = fitted.filter("weights is not null").first()
        if final is None:
            model = LinearModel(np.zeros(1 << hash_bits, np.float32), np.zeros(i), -np.inf)
        else:
            rest = final["rest"]
            model = LinearModel(np.frombuffer(final["weights"], np.float32), np.array(rest[:-1]), rest[-1])
        chain.models[category] = model
        unseen = fitted.filter("weights is null").groupBy("id").agg(F.first("p").alias(f"p_{category}"))
        known = staging.table(known.join(unseen, "id"))
        chain.limits[category] = _best_limit(known, category)
    return chain


def _fold_fitter(category: str, earlier: list[str], settings: ChainSettings):
    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        held = (rows["fold"] == key[0]).to_numpy()
        probabilities = rows[earlier].to_numpy(np.float64)
        labels = rows[category].to_numpy(np.float64)
        words = rows["words"].tolist()
        seen = np.flatnonzero(~held)
        model = fit_linear([words[i] for i in seen], probabilities[seen], labels[seen], settings)
        if key[0] == settings.folds:
            rest = [*model.earlier, model.bias]
            return pd.DataFrame({"id": [0], "p": [0.0], "weights": [model.weights.tobytes()], "rest": [rest]})
        predicted = model.probabilities([words[i] for i in np.flatnonzero(held)], probabilities[held])
        return pd.DataFrame({"id": rows["id"][held], "p": predicted, "weights": None, "rest": None})

    return fit


def _best_limit(known: DataFrame, category: str, steps: int = 200) -> float:
    counts = (
        known.groupBy(F.floor(F.col(f"p_{category}") * steps).alias("step"))
        .agg(F.count("*").alias("n"), F.sum(category).alias("positive"))
        .orderBy(F.desc("step"))
        .collect()
    )
    positives = sum(r["positive"] for r in counts)
    best, limit, taken, right = 0.0, 0.5, 0, 0.0
    for r in counts:
        taken, right = taken + r["n"], right + r["positive"]
        f1 = 2 * right / (taken + positives)
        if f1 > best:
            best, limit = f1, r["step"] / steps
    return limit


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))
