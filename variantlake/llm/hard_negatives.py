"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Rows are found by the threshold algorithm. Each dimension has a list of the rows by that
component. An anchor reads all its lists in step, from the top where its own component is
positive and from the bottom where it is negative, and scores every row it meets in full.
No row further down can score more than the anchor's product with the components last read.
Reading stops once that threshold is below the k-th score of every window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import vectors

FIRST_READ = 32  # entries of each list read before the first look at the threshold


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                   vec_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of the components floor(scale * x) with the anchor's. An anchor's
    positives are its first other rows of the same label. For each of them, negatives are the
    first rows of another label whose score is within ``window`` percent of the
    positive's. Higher scores come first, ties by smaller id; where there are too few, all are
    returned. A positive with a score below zero has an empty window. Rows without an id,
    label or vector, or with a null or non-finite component, take no part. Repeated anchors ask
    once, other repeated rows count each. Empty tables give an empty result.
    """
    rows, anchors = (vectors.usable(t, id_col, vec_col, label_col).filter("label is not null")
                     for t in (rows, anchors))
    asked = vectors.asking(anchors)
    slots = vectors.ranked(rows, asked.count())
    alike = vectors.search(asked, slots, positives, lambda a, s: scan(a, s, positives, scale, None))
    alike = alike.withColumn("win", F.row_number().over(
        Window.partitionBy(*vectors.KEY).orderBy("rank", "vec_id")).cast("int"))
    windows = alike.groupBy(*vectors.KEY).agg(F.collect_list(F.struct("win", "score")).alias("windows"))
    near = vectors.search(asked.join(windows, vectors.KEY), slots, negatives,
                          lambda a, s: scan(a, s, negatives, scale, window))
    pairs = alike.select(*vectors.KEY, "win", F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return near.join(pairs, [*vectors.KEY, "win"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank",
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def scan(anchors: pa.Table, slot: pa.Table, k: int, scale: int,
         percent: tuple[int, int] | None) -> pa.Table:
    """The first ``k`` rows of one slot for each anchor and window; without ``percent``, its positives."""
    found = []
    if anchors.num_rows and slot.num_rows:
        rows = vectors.integers(slot["vec"], scale)
        asked = vectors.integers(anchors["vec"], scale, rows.shape[1])
        lists = SortedLists(np.pad(rows, ((0, 0), (0, asked.shape[1] - rows.shape[1]))))
        ids, labels = slot["vec_id"].to_numpy(), slot["label"].to_numpy()
        columns = ["query_id", "label", "floors", *(["windows"] if percent else [])]
        for i, a in enumerate(anchors.select(columns).to_pylist()):
            floors = {f["win"]: f["floor"] for f in a["floors"] or ()}
            if percent:
                allowed = labels != a["label"]
                spans = [(w["win"], -(-percent[0] * w["score"] // 100), percent[1] * w["score"] // 100)
                         for w in a["windows"]]
            else:
                allowed = (labels == a["label"]) & (ids != a["query_id"])
                spans = [(0, -2**63, 2**63 - 1)]
            spans = [(w, max(low, floors.get(w, low)), high) for w, low, high in spans]
            found += [(i, w, int(ids[r]), s) for w, r, s in lists.first(asked[i], allowed, ids, spans, k)]
    at, win, vec_id, score = zip(*found, strict=True) if found else [()] * 4
    keys = anchors.select(vectors.KEY).take(pa.array(at, pa.int64()))
    return pa.table({"query_id": keys[0], "query_hash": keys[1], "win": pa.array(win, pa.int32()),
                     "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.int64())})


class SortedLists:
    """The rows of a slot, listed by each component from high to low."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.lists = np.argsort(-rows.T, axis=1, kind="stable")
        self.values = np.take_along_axis(rows.T, self.lists, axis=1)

    def first(self, anchor: np.ndarray, allowed: np.ndarray, ids: np.ndarray,
              spans: list[tuple[int, int, int]], k: int) -> list[tuple[int, int, int]]:
        """(window, row, score) of the first ``k`` allowed rows within each (window, low, high)."""
        n, up, down = len(self.rows), anchor > 0, anchor < 0
        spans = [s for s in spans if s[1] <= s[2]]
        unseen, depth, step = allowed.copy(), 0, FIRST_READ
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while spans:
            end = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.lists[up, depth:end]] = True
            met[self.lists[down, n - end:n - depth]] = True
            if end == n:  # an anchor of zeros reads no list
                met[:] = True
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, vectors.inner(
                np.broadcast_to(anchor, (len(new), len(anchor))), self.rows[new])])
            last = np.where(up, self.values[:, end - 1], self.values[:, n - end])
            threshold = int(vectors.inner(anchor[None], last[None])[0])
            if end == n or all(threshold < self._kth(scores, span, k) for span in spans):
                break
            depth, step = end, 2 * step
        best = []
        for win, low, high in spans:
            within = np.flatnonzero((scores >= low) & (scores <= high))
            order = within[np.lexsort((ids[rows[within]], ~scores[within]))][:k]
            best += [(win, int(rows[i]), int(scores[i])) for i in order]
        return best

    @staticmethod
    def _kth(scores: np.ndarray, span: tuple[int, int, int], k: int) -> int:
        """The k-th score within a window so far; its lower end while there are fewer."""
        within = scores[(scores >= span[1]) & (scores <= span[2])]
        return int(np.partition(within, len(within) - k)[len(within) - k]) if len(within) >= k else span[1]
