"""Document quality by pairwise ranking: a Bradley-Terry model over text features.

Every pair of a good and a bad labelled document says "this one is better". The model gives each
document a score, linear in its features, such that the better one wins with the logistic of the
score difference; it is fitted by logistic loss over all such pairs. The score that tells the labels
apart best then becomes the threshold, to which the 0-to-1 scale is aligned.

Scores read nothing but the text. Null texts count as empty, and empty ones get a score as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starforge.llm.texts import run_starts
from starforge.sources.tables import materialize

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_PLAIN = _LETTERS + b"0123456789 \t\r\n\x0b\x0c.,;:'\"-()"
#: Lines of fewer words say little about repetition or capitals.
_LINE_WORDS = 5


def text_features(text: bytes) -> list[float]:
    """Capitals, unusual symbols and repeated words: in the whole text and in its worst line."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * 12
    shares = np.zeros(4)
    worst = np.zeros(4)
    odd_lines = total = 0.0
    for line in text.split(b"\n"):
        own = line.split()
        if not own:
            continue
        letters = len(line) - len(line.translate(None, _LETTERS)) or 1
        here = np.array([
            (len(line) - len(line.translate(None, _UPPER))) / letters,
            len(line.translate(None, _PLAIN)) / len(line),
            1 - len(set(own)) / len(own),
            sum(map(bytes.__eq__, own, own[1:])) / len(own),
        ])
        shares += here * len(own)
        total += len(own)
        if len(own) >= _LINE_WORDS:
            worst = np.maximum(worst, here)
            odd_lines += len(own) * float(here[0] > 0.5 or here[1] > 0.1 or here[3] > 0.3)
    return [*(shares / total), *worst, odd_lines / total, float(odd_lines > 0), np.log1p(n) / 10, len(set(words)) / n]


@F.pandas_udf(ArrayType(DoubleType()))
def features(text: pd.Series) -> pd.Series:
    return text.map(lambda t: text_features((t or "").encode()))


@dataclass(frozen=True)
class Ranker:
    """Weights of the fitted score, and the score that stands for ``threshold`` on the 0-to-1 scale."""

    weights: np.ndarray
    cut: float
    threshold: float = 0.3

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = rows @ self.weights - self.cut + np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def column(self, feature_column: str | Column) -> Column:
        """The score as a column, from a column of features."""
        @F.pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.stack(rows)) if len(rows) else np.zeros(0))

        return scored(feature_column)


def score_bins(x: np.ndarray, label: np.ndarray, weights: np.ndarray, middle: float, width: float, reach: int, moments: bool) -> pd.DataFrame:
    """Rows by label and bin of their score: how many, least and greatest score, sums of features and of their products.

    Bins are ``width`` wide and counted from ``middle``; those beyond ``reach`` bins share the last one.
    """
    score = x @ weights
    place = np.clip(np.floor((score - middle) / width), -reach, reach).astype(np.int64)
    order = np.lexsort((score, place, label))
    x, label, place, score = x[order], label[order], place[order], score[order]
    at = run_starts(label, place)
    ends = np.append(at[1:], len(x))
    found = pd.DataFrame({"label": label[at], "place": place[at], "n": ends - at, "least": score[at], "most": score[ends - 1]})
    if not moments:
        return found
    i, j = np.triu_indices(x.shape[1])
    sums = np.add.reduceat(np.hstack([x, x[:, i] * x[:, j]]), at) if len(at) else np.zeros((0, x.shape[1] + len(i)))
    return pd.concat([found, pd.DataFrame(sums, columns=[f"m{k}" for k in range(sums.shape[1])])], axis=1)


def fit_binned(bins: Callable[..., pd.DataFrame], size: int, steps: int = 30, ridge: float = 1e-3, threshold: float = 0.3) -> Ranker:
    """Fit the ranking by Newton steps over all pairs of a good and a bad row.

    ``bins`` gives ``score_bins`` of all rows for its last five arguments. How a pair counts depends only on its
    two scores, so bins of good rows meet bins of bad rows, and a step reads each row once.
    """
    i, j = np.triu_indices(size)

    def sums(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        m = rows[[f"m{k}" for k in range(size + len(i))]].to_numpy()
        products = np.zeros((len(rows), size, size))
        products[:, i, j] = products[:, j, i] = m[:, size:]
        return rows["n"].to_numpy(dtype=float), m[:, :size] / spread, products / np.outer(spread, spread)

    w, spread = np.zeros(size), np.ones(size)
    found = bins(w, 0.0, 1.0, 0, True)
    if found["label"].nunique() < 2:  # nothing to compare: every document is like the labelled ones
        return Ranker(w, 5.0 if (found["label"] == 0).any() else -5.0, threshold)
    n, total, products = (part.sum(axis=0) for part in sums(found))
    mean = total / n
    spread_of = products / n - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(spread_of), 0)) + 1e-6

    def scale(weights: np.ndarray) -> tuple[float, float]:
        """Middle and standard deviation of the scores."""
        return float(mean @ weights), float(np.sqrt(max(weights @ spread_of @ weights, 1e-12)))

    for _ in range(steps):
        (n1, x1, xx1), (n0, x0, xx0) = (sums(found[found["label"] == k]) for k in (1, 0))
        lost = 1 / (1 + np.exp(np.clip((x1 @ w / n1)[:, None] - (x0 @ w / n0)[None, :], -30, 30)))
        open_ = lost * (1 - lost)
        pairs = n1.sum() * n0.sum()
        slope = ((n1 @ lost) @ x0 - (lost @ n0) @ x1) / pairs + ridge * w
        crossed = x1.T @ open_ @ x0
        curve = (np.tensordot(open_ @ n0, xx1, 1) + np.tensordot(n1 @ open_, xx0, 1) - crossed - crossed.T) / pairs + ridge * np.eye(size)
        step = np.linalg.solve(curve, slope)
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
        middle, deviation = scale(w / spread)
        found = bins(w / spread, middle, deviation / 100, 1_000, True)

    # The threshold lies between the two neighbouring bins that tell the labels apart best.
    w = np.round(w / spread, 8)
    middle, deviation = scale(w)
    found = bins(w, middle, deviation / 1000, 10_000, False)
    good = found["n"].where(found["label"] == 1, 0)
    found = found.assign(good=good, bad=found["n"] - good).groupby("place").agg({"good": "sum", "bad": "sum", "least": "min", "most": "max"})
    below = found.cumsum().shift(fill_value=0)
    best = int(np.argmax(below["bad"] / found["bad"].sum() - below["good"] / found["good"].sum()))
    cut = found["least"].iloc[best]
    return Ranker(w, float((cut + found["most"].iloc[best - 1]) / 2 if best else cut), threshold)


def fit_pairs(good: np.ndarray, bad: np.ndarray, threshold: float = 0.3) -> Ranker:
    """Fit on features that are in memory."""
    x, label = np.concatenate([good, bad]), np.repeat([1, 0], [len(good), len(bad)])
    return fit_binned(lambda *how: score_bins(x, label, *how), x.shape[1], threshold=threshold)


def fit_ranker(labelled: DataFrame, threshold: float = 0.3) -> Ranker:
    """Fit on all (features, label) rows, inside Spark tasks. Labels other than 0 and 1 are left out."""
    size = len(text_features(b""))
    rows = materialize(labelled.where(F.col("label").isin(0, 1)).select("features", F.col("label").cast("bigint").alias("label")))

    def bins(*how) -> pd.DataFrame:
        names = [f"m{k}" for k in range(size + size * (size + 1) // 2)] if how[-1] else []

        def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield score_bins(np.stack(batch["features"]), batch["label"].to_numpy(), *how)

        parts = rows.mapInPandas(tally, ", ".join(["label bigint, place bigint, n bigint, least double, most double", *[f"{m} double" for m in names]]))
        return parts.groupBy("label", "place").agg(
            F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"), *[F.sum(m).alias(m) for m in names]
        ).toPandas()

    return fit_binned(bins, size, threshold=threshold)


def in_training(fold: int = 0, folds: int = 5, doc_id: str = "doc_id") -> Column:
    """Whether a row's labels may be learned: all folds but one, by crc32 of the id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds != fold


def train_on(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Ranker]:
    """Features of every document by doc_id, and a ranker fitted on the training folds' labels."""
    found = materialize(docs.select("doc_id", features("text").alias("features")))
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    return found, fit_ranker(found.where(in_training()).join(known, "doc_id"))
