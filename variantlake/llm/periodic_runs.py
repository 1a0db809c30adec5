"""Periodic runs of words: stretches that repeat themselves at least twice in a row.

Every run holds a Lyndon root, a word sequence smaller than its own later suffixes, under the
order of the words or its reverse. The longest such sequence at each position comes from
the first phase of Baier's suffix sorting: positions are grouped by it, from the highest group down, and
each group lengthens the sequences that end where its own begin. Each root is then
extended to both sides by the common extensions of its two copies.

A run of ``least`` words repeats some sequence of half as many words, so only the parts
of a document that such repeats cover are grouped. No run reaches outside them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every document.

    ``runs`` lists every run of at least ``least`` words and two periods by start and
    period. Words are what white space (space, tab to carriage return) separates, numbered from 0.
    ``collapsed`` is the text without the words that repeat a run's first period, its words joined by
    one space. A null, empty or blank text has no runs and collapses to "". Rows
    count each for itself, whatever their ids; an empty table gives an empty result.
    """
    def found(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield _of_batch(part, least)

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(found, f"id {id_type}, runs {RUNS}, collapsed string")
            .withColumnRenamed("id", id_col))


def _of_batch(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    # bytes.split() cuts at exactly space, tab, LF, VT, FF and CR.
    words = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
    ends = np.cumsum([len(w) for w in words])
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for doc in words for w in doc),
                        np.int64, int(ends[-1]))
    runs = [[] for _ in words]
    for a, b in repeated_parts(codes, ends, (least + 1) // 2):
        doc = int(np.searchsorted(ends, a, "right"))
        first = int(a - ends[doc] + len(words[doc]))
        runs[doc] += [(first + s, n, p) for s, n, p in runs_of(codes[a:b], least)]
    texts = []
    for doc, own in zip(words, runs, strict=True):
        if own:
            kept = np.ones(len(doc), bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            doc = [doc[i] for i in np.flatnonzero(kept)]
        texts.append(b" ".join(doc))
    flat = np.array([r for own in runs for r in own], np.int64).reshape(-1, 3)
    lists = pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
        pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"]))
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), lists, pa.array(texts, pa.binary()).cast(pa.string())],
        ["id", "runs", "collapsed"])


def repeated_parts(codes: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches covered by sequences of ``size`` words that their document holds again.

    Sequences are compared by hash. A collision adds a stretch, which costs time but no run.
    """
    n = len(codes) - size + 1
    if n < 2:
        return []
    doc = np.searchsorted(ends, np.arange(n), "right")
    mixed = doc.astype(np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = np.flatnonzero(np.arange(n) + size <= ends[doc])
    order = inside[np.argsort(mixed[inside], kind="stable")]
    same = mixed[order[1:]] == mixed[order[:-1]]
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    if not len(again):
        return []
    # Sequences that touch make one stretch, unless a document ends between them.
    new = np.flatnonzero((np.diff(again) > size) | (np.diff(doc[again]) > 0)) + 1
    return list(zip(again[np.append(0, new)].tolist(),
                    (again[np.append(new, len(again)) - 1] + size).tolist(), strict=True))


def runs_of(codes: np.ndarray, least: int = 2) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words, by start and period."""
    _, ranks = np.unique(codes, return_inverse=True)
    forward, backward = ranks.astype(np.int32), ranks[::-1].astype(np.int32)
    right, left, n = forward.tobytes(), backward.tobytes(), len(ranks)
    found, last = set(), {}
    for order in (ranks, ranks.max(initial=0) - ranks):
        last.clear()
        for a, period in enumerate(lyndon_lengths(order.tolist())):
            b = a + period
            if b < last.get(period, 0):  # another root of the run found before
                continue
            after = common_prefix(right, a, b, n) if b < n else 0
            before = common_prefix(left, n - b, n - a, n) if a else 0
            if before + after >= period:
                last[period] = b + after
                if before + period + after >= least:
                    found.add((a - before, before + period + after, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def common_prefix(text: bytes, a: int, b: int, n: int) -> int:
    """How many 4-byte codes from ``a`` on equal those from ``b`` > ``a`` on; ``n`` is the end."""
    done, step = 0, 1
    while done < n - b:
        step = min(step, n - b - done)
        at, to = 4 * (a + done), 4 * (b + done)
        if text[at:at + 4 * step] == text[to:to + 4 * step]:
            done, step = done + step, 2 * step
        elif step > 1:
            step //= 2
        else:
            break
    return done


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon sequence that starts at each position.

    ``codes`` are small whole numbers. Groups start with one code each and are taken
    from the highest down. The nearest open position before a member is the one whose
    sequence ends where the member's begins: it grows by the member's, and
    moves to a new group just above its old one, higher the more it grew.
    """
    n, top = len(codes), max(codes, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(top)]
    for i, c in enumerate(codes):
        members[c].append(i)
    group, length = codes[:], [1] * n
    below, above = list(range(-1, top - 1)), list(range(1, top + 1))
    open_before = list(range(-1, n - 1))  # for closed positions, a step towards the nearest open one
    closed = [False] * n
    current = top - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        for i in own:
            closed[i] = True
        grown: dict[int, int] = {}
        for i in own:
            j = open_before[i]
            if j >= 0 and closed[j]:
                path = [i]
                while j >= 0 and closed[j]:
                    path.append(j)
                    j = open_before[j]
                for k in path:
                    open_before[k] = j
            if j >= 0:
                grown[j] = grown.get(j, 0) + 1
        if grown:
            size = length[own[0]]
            moved: dict[tuple[int, int], list[int]] = {}
            for j, times in grown.items():
                length[j] += times * size
                moved.setdefault((-times, group[j]), []).append(j)
            for (_, old), those in sorted(moved.items()) if len(moved) > 1 else moved.items():
                new = len(members)
                members.append(those)
                for j in those:
                    group[j] = new
                below.append(old)
                above.append(above[old])
                below[above[old]] = above[old] = new
        current = below[current]
    return length
