"""Document quality by co-training on two views.

One classifier reads the text, the other what is known about the document.
Each labels the unlabelled documents it is surest of for the other (Blum and
Mitchell, 1998), round after round.  The scores of both are calibrated on
labelled documents that took no part, and their odds are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.shingles import mixed, word_hashes
from ridelake.llm.workspace import send_package

#: Labelled and unlabelled documents that training uses at most; all documents are scored.
LABELLED_ROWS, UNLABELLED_ROWS = 8_000, 8_000
ROUNDS = 5
#: Share of the unlabelled documents that a classifier labels for the other in each round.
SHARE = 0.05
_HASHED = 64


def text_view(texts: list[str | None]) -> np.ndarray:
    """Features of each text: its make-up of characters, repetition, and its words hashed into a few shares."""
    words, counts = word_hashes(texts)
    rows = np.zeros((len(texts), 10 + _HASHED))
    ends = np.cumsum(counts)
    for i, (text, start, end) in enumerate(zip(texts, ends - counts, ends)):
        codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
        if not len(codes):
            continue
        own = words[start:end]
        n, unique = len(codes), len(np.unique(own))
        upper = ((codes >= 65) & (codes <= 90)).sum()
        lower = ((codes >= 97) & (codes <= 122)).sum()
        other = (codes >= 128).sum()
        digits = ((codes >= 48) & (codes <= 57)).sum()
        space = (codes <= 32).sum()
        signs = n - upper - lower - other - digits - space
        rows[i, :10] = [
            upper / n, lower / n, other / n, digits / n, space / n, signs / n,
            unique / max(1, len(own)), np.log1p(len(own)) / 10, min(1, n / max(1, len(own)) / 20), (codes == 10).sum() / n * 10,
        ]
        if len(own):
            rows[i, 10:] = np.bincount((mixed(own) % np.uint64(_HASHED)).astype(int), minlength=_HASHED) / len(own)
    return rows


def metadata_view(frame: pd.DataFrame) -> np.ndarray:
    """Features of ``lang``, ``source`` and ``n_chars``; NULL is a value of its own."""
    rows = np.zeros((len(frame), 2 + 2 * _HASHED))
    size = pd.to_numeric(frame["n_chars"]).astype(float)
    rows[:, 0], rows[:, 1] = np.log1p(size.fillna(0).clip(lower=0)) / 10, size.isna()
    for k, name in enumerate(("lang", "source")):
        hashes = word_hashes([f"{name}{value}".encode().hex() for value in frame[name]])[0]
        rows[np.arange(len(frame)), 2 + k * _HASHED + (hashes % np.uint64(_HASHED)).astype(int)] = 1
    return rows


@dataclass
class Logistic:
    """A logistic regression on standardised features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        return self.weights[0] + ((features - self.centre) / self.spread) @ self.weights[1:]


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Logistic:
    """Fit by Newton's method, with a penalty on large weights."""
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    design = np.column_stack((np.ones(len(features)), (features - centre) / spread))
    weights = np.zeros(design.shape[1])
    ridge = np.diag(np.r_[1e-3, np.full(features.shape[1], penalty)])
    for _ in range(steps):
        chance = _chance(design @ weights)
        slope = design.T @ (labels - chance) - ridge @ weights
        weights += np.linalg.solve((design * (chance * (1 - chance))[:, None]).T @ design + ridge, slope)
    return Logistic(centre, spread, weights)


@dataclass
class QualityModel:
    """A classifier for each view, and how their calibrated odds add up."""

    views: list[Logistic]
    calibration: list[Logistic]
    prior: float

    def score(self, frame: pd.DataFrame) -> np.ndarray:
        """Chance of good quality by text, by metadata, and by both."""
        features = text_view(frame["text"].tolist()), metadata_view(frame)
        odds = [c.margin(v.margin(x)[:, None]) for v, c, x in zip(self.views, self.calibration, features)]
        return np.column_stack([_chance(odds[0]), _chance(odds[1]), _chance(odds[0] + odds[1] - self.prior)])


def co_train(labelled: pd.DataFrame, unlabelled: pd.DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Train on ``labelled`` rows, of which a quarter of each label is kept for calibration, and the ``unlabelled`` ones."""
    features = [np.concatenate(pair) for pair in zip(*((text_view(f["text"].tolist()), metadata_view(f)) for f in (labelled, unlabelled)))]
    truth = labelled["quality"].to_numpy(float)
    held = labelled.groupby("quality").cumcount().to_numpy() % 4 == 3
    labels = np.concatenate((np.where(held, np.nan, truth), np.full(len(unlabelled), np.nan)))
    known = [labels.copy(), labels.copy()]
    free = np.arange(len(labels)) >= len(truth)
    step = max(1, int(SHARE * len(unlabelled)))
    good = truth[~held].mean() if (~held).any() else 0.5

    def fit(view: int) -> Logistic:
        use = ~np.isnan(known[view])
        return fit_logistic(features[view][use], known[view][use])

    for _ in range(rounds if len(unlabelled) else 0):
        margins = [fit(view).margin(features[view]) for view in (0, 1)]
        for view, margin in enumerate(margins):
            other = known[1 - view]
            open_rows = np.flatnonzero(free & np.isnan(other))
            order = open_rows[np.argsort(margin[open_rows], kind="stable")]
            # as many of each label as the labelled documents have, and only where the classifier is confident
            low, high = order[: round(step * (1 - good))], order[len(order) - round(step * good) :]
            other[low[_chance(margin[low]) < 0.1]] = 0
            other[high[_chance(margin[high]) > 0.9]] = 1
    views = [fit(view) for view in (0, 1)]
    at = np.flatnonzero(held) if held.any() else np.arange(len(truth))
    calibration = [fit_logistic(v.margin(x[at])[:, None], truth[at]) for v, x in zip(views, features)]
    share = np.clip(truth.mean(), 0.01, 0.99)
    return QualityModel(views, calibration, float(np.log(share / (1 - share))))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text_score, metadata_score, score)``: the chance of good quality of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1; a NULL label counts as none.
    Training takes a bounded sample, in an order that only depends on the ids.
    Without labels every score is NULL.  A NULL text is scored like an empty one.
    Rows without a ``doc_id`` are scored, but never learned from.
    """
    send_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    labels = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    order = F.xxhash64("doc_id", F.lit(3))
    chosen = labels.orderBy(order, "doc_id").limit(LABELLED_ROWS).unionByName(
        docs.select("doc_id").join(labels, "doc_id", "left_anti").orderBy(order, "doc_id").limit(UNLABELLED_ROWS)
        .withColumn("quality", F.lit(None).cast("int"))
    )
    sample = docs.join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
    marked = sample["quality"].notna()
    # as text, since pandas would turn ids beside a NULL into floating-point numbers
    schema = "doc_id string, text_score double, metadata_score double, score double"
    if not marked.any():
        return docs.selectExpr("doc_id", *(f"CAST(NULL AS DOUBLE) AS {c}" for c in ("text_score", "metadata_score", "score")))
    model = co_train(sample[marked].reset_index(drop=True), sample[~marked].reset_index(drop=True))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.score(batch)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_score": scores[:, 0], "metadata_score": scores[:, 1], "score": scores[:, 2]})

    scored = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(score, schema)
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))
