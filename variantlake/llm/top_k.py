"""Exact search for the vectors with the largest inner products.

Vectors are taken by descending length, so a search ends once even a parallel vector of the
next length would score too little. Before that, vectors are rotated onto their singular
directions, where the first few coordinates hold most of a product. By Cauchy-Schwarz the rest
adds at most the product of the two remaining lengths. Only pairs that can still
reach the query's k-th best score are multiplied out, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import vectors

ENERGY = 0.75  # share of the squared lengths that the first coordinates hold
PAIRS = 1 << 15  # pairs multiplied out at once
NO_FLOOR = -2**63


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
          id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best candidates, all if there are fewer.

    The score is the inner product of the components floor(scale * x); ties go to the smaller
    vec_id. Rows with the query's id are not its candidates. Rows without an id or vector, or with a null or
    non-finite component, take no part. Equal queries ask once, repeated candidates count
    each. A shorter vector counts as ending in zeros. Components are held within 2^62 and scores within
    a long. Empty tables give an empty result; other columns are ignored.
    """
    asked = vectors.asking(vectors.usable(queries, id_col, vec_col))
    slots = vectors.ranked(vectors.usable(candidates, id_col, vec_col), asked.count())
    found = vectors.search(asked, slots, k, lambda q, v: scan(q, v, k, scale))
    return found.select("query_id", "rank", "vec_id", "score")


def scan(queries: pa.Table, slot: pa.Table, k: int, scale: int) -> pa.Table:
    """The best rows of one slot for each of ``queries``."""
    found = []
    if queries.num_rows and slot.num_rows:
        ids = slot["vec_id"].to_numpy()
        rows = vectors.integers(slot["vec"], scale)
        asked = vectors.integers(queries["vec"], scale, rows.shape[1])
        rows = np.pad(rows, ((0, 0), (0, asked.shape[1] - rows.shape[1])))
        order = np.argsort(-np.linalg.norm(rows, axis=1), kind="stable")
        searched = _Slot(ids[order], rows[order])
        own = queries["query_id"].to_numpy()
        floors = np.array([f[0]["floor"] if f else NO_FLOOR for f in queries["floors"].to_pylist()])
        for at in range(0, len(asked), 1024):
            part = slice(at, at + 1024)
            q, v, score = searched.best(asked[part], own[part], floors[part], k)
            found.append((q + at, v, score))
    q, v, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, int)] * 3
    keys = queries.select(vectors.KEY).take(pa.array(q))
    return pa.table({"query_id": keys[0], "query_hash": keys[1], "win": pa.array(0 * q, pa.int32()),
                     "vec_id": v, "score": score})


class _Slot:
    """Vectors by descending length, and the same rotated."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.lengths = np.linalg.norm(rows, axis=1)
        energy, directions = np.linalg.eigh(rows.T @ rows)
        self.directions = directions[:, ::-1]
        held = np.cumsum(energy[::-1])
        self.cut = int(np.searchsorted(held, ENERGY * held[-1])) + 1 if len(held) else 0
        self.head, self.rest = self._split(rows)

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first rotated coordinates, and the length of what is left."""
        turned = rows @ self.directions
        return turned[:, :self.cut], np.linalg.norm(turned[:, self.cut:], axis=1)

    def best(self, asked: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int,
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of ``asked``, vec_id, score) of each query's ``k`` best vectors here."""
        head, rest = self._split(asked)
        lengths = np.linalg.norm(asked, axis=1)
        kept = tuple(np.zeros(0, np.int64) for _ in range(3))
        floors, at, size = floors.copy(), 0, 32
        while at < len(self.ids):
            # Rounding errors of a rotated product are far below this part of the lengths.
            reach = lengths * self.lengths[at] * (1 + 1e-9) + 1
            live = np.flatnonzero(reach >= floors)
            if not len(live):
                break
            part = slice(at, at + size)
            bound = (head[live] @ self.head[part].T + np.outer(rest[live], self.rest[part])
                     + 1e-9 * np.outer(lengths[live], self.lengths[part]) + 1)
            q, v = np.nonzero((bound >= floors[live, None]) & (own[live, None] != self.ids[part]))
            q, v = live[q], v + at
            score = np.concatenate([np.zeros(0, np.int64), *(
                vectors.inner(asked[q[i:i + PAIRS]], self.rows[v[i:i + PAIRS]])
                for i in range(0, len(q), PAIRS))])
            good = score >= floors[q]
            kept = tuple(np.concatenate([old, new[good]]) for old, new in
                         zip(kept, (q, self.ids[v], score), strict=True))
            kept, full, lowest = leading(*kept, k)
            floors[full] = np.maximum(floors[full], lowest)
            at, size = at + size, min(2 * size, 2048)
        return kept


def leading(group: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int):
    """Each group's first ``k`` rows by score and id; the groups that have k, and their lowest scores."""
    order = np.lexsort((ids, ~score, group))  # ~score falls as the score rises, without overflow
    group, ids, score = group[order], ids[order], score[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    place = np.arange(len(group)) - np.repeat(starts, np.diff(starts, append=len(group)))
    last = place == k - 1
    return tuple(x[place < k] for x in (group, ids, score)), group[last], score[last]
