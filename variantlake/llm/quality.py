"""Document quality by a regularised quadratic discriminant.

Each text is turned into a few statistics, transformed so that their
distributions are closer to normal. Each class is a normal distribution whose covariance is
shrunk towards the pooled one and towards a diagonal, so that it stays invertible. The score is the
difference of the two log densities, each a Mahalanobis distance computed with
a Cholesky factor that is worked out once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "words", "word_length", "distinct_words", "top_word", "repeated_word", "upper_case",
    "digits", "symbols", "stops", "repeated_lines", "symbol_ends", "entropy",
)
# A text of this many words is judged half by its statistics, half by the prior.
FEW_WORDS = 20
_UPPER = np.arange(65, 91)
_DIGITS = np.arange(48, 58)
_STOPS = np.frombuffer(b".,;:?", np.uint8)
_SYMBOLS = np.setdiff1d([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], _STOPS)


def _logit(part: float, of: float) -> float:
    """Log odds of a share, finite at 0 and 1 and steadier for short texts."""
    return float(np.log((part + 0.5) / (max(of - part, 0) + 0.5)))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text; null counts as empty."""
    raw = (text or "").encode()
    words = (text or "").split()
    lines = [x for x in (text or "").split("\n") if x]
    counts, n = Counter(words), len(words)
    histogram = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = histogram[histogram > 0] / max(1, len(raw))
    ends = sum(c for w, c in counts.items() if not (w[-1].isalnum() or w[-1] in ".,;:?"))
    return [
        float(np.log1p(n)),
        float(np.log1p(len(raw) / max(1, n))),
        # Distinct words grow roughly as a power of the length.
        float(np.log1p(len(counts)) - 0.8 * np.log1p(n)),
        _logit(max(counts.values(), default=0), n),
        _logit(sum(map(eq, words, words[1:])), n),
        _logit(int(histogram[_UPPER].sum()), len(raw)),
        _logit(int(histogram[_DIGITS].sum()), len(raw)),
        _logit(int(histogram[_SYMBOLS].sum()), len(raw)),
        _logit(int(histogram[_STOPS].sum()), len(raw)),
        _logit(len(lines) - len(set(lines)), len(lines)),
        _logit(ends, n),
        float(-(shares * np.log2(shares)).sum()),
    ]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, x) with ``x`` the statistics of every row's whole text."""
    def measure(batches):
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(rows, pa.list_(pa.float64()))], ["id", "x"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(measure, f"id {id_type}, x array<double>")
            .withColumnRenamed("id", id_col))


@dataclass
class Discriminant:
    means: np.ndarray  # per class
    factors: np.ndarray  # inverse Cholesky factors of the covariances
    constants: np.ndarray  # log prior less half the log determinant
    prior: float  # log odds of class 1 before a text is seen

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability-like score of class 1, from 0 to 1, for rows of statistics.

        A text of a few words says little about itself, so its evidence counts
        in part and the prior makes up the rest.
        """
        away = [((x - m) @ f.T) for m, f in zip(self.means, self.factors, strict=True)]
        log = self.constants - 0.5 * np.stack([(a * a).sum(1) for a in away], 1)
        n = np.expm1(x[:, 0])
        weight = n / (n + FEW_WORDS)
        odds = weight * (log[:, 1] - log[:, 0]) + (1 - weight) * self.prior
        return 1 / (1 + np.exp(-np.clip(odds / len(STATISTICS) ** 0.5, -500, 500)))


def fit(labelled: DataFrame, label_col: str = "label", x_col: str = "x",
        pooled: float = 0.1, diagonal: float = 0.05) -> Discriminant | None:
    """A discriminant from all rows with label 0 or 1; None unless both occur.

    Only sums, sums of products and counts per class leave the tasks.
    """
    d = len(STATISTICS)

    def moments(batches):
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            y = batch.column("y").to_numpy()
            x = batch.column("x").flatten().to_numpy().reshape(-1, d)
            for k in (0, 1):
                own = x[y == k]
                total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array([0, 1], pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
            ["y", "m"])

    sums = (labelled.select(F.col(label_col).cast("int").alias("y"), F.col(x_col).alias("x"))
            .filter("y IN (0, 1)").mapInArrow(moments, "y int, m array<double>")
            .select("y", F.posexplode("m")).groupBy("y", "pos").agg(F.sum("col").alias("v"))
            .collect())
    total = np.zeros((2, 1 + d + d * d))
    for r in sums:
        total[r["y"], r["pos"]] = r["v"]
    n = total[:, 0]
    if n.min() < 2:
        return None
    means = total[:, 1:1 + d] / n[:, None]
    own = total[:, 1 + d:].reshape(2, d, d) / n[:, None, None] - means[:, :, None] * means[:, None]
    common = np.tensordot(n / n.sum(), own, 1)
    factors, constants = [], []
    for k in (0, 1):
        cov = (1 - pooled) * own[k] + pooled * common
        cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(cov)) + 1e-4 * np.eye(d)
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(n[k] / n.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(constants), float(np.log(n[1] / n[0])))


def score(measured: DataFrame, model: Discriminant | None, x_col: str = "x") -> DataFrame:
    """``measured`` with ``score`` in place of the statistics; 0.5 without a model."""
    rest = [c for c in measured.columns if c != x_col]

    def judge(batches):
        for batch in batches:
            x = batch.column(x_col).flatten().to_numpy().reshape(-1, len(STATISTICS))
            s = model.score(x) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(s)],
                                             [*rest, "score"])

    schema = measured.select(*rest, F.lit(0.0).alias("score")).schema
    return measured.select(*rest, x_col).mapInArrow(judge, schema)
