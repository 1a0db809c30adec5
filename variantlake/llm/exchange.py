"""Finding fingerprints that several senders hold, by compressed lists and bitmaps.

A sender splits its sorted distinct fingerprints by owner and Golomb-codes each part.
An owner answers every list with a bitmap of the fingerprints that another list has too.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

LIST_TYPES = "owner long, sender long, n int, width int, unary binary, rest binary"
ANSWER_TYPES = "to long, owner long, bitmap binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct integers as (bits per remainder, unary quotients, remainders).

    The gaps between neighbours are coded with a power-of-two divisor near
    their mean. Quotients and remainders are kept apart so that both decode
    without a loop.
    """
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    width = max(0, int(math.log2(max(1.0, float(gaps.mean()) * 0.69)))) if len(gaps) else 0
    ends = np.cumsum((gaps >> np.uint64(width)) + np.uint64(1)).astype(np.int64)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    places = np.arange(width - 1, -1, -1, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(n: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``n`` integers that ``golomb_encode`` packed."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n] + 1
    gaps = (np.diff(ends, prepend=0) - 1).astype(np.uint64) << np.uint64(width)
    if width:
        bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * width)
        places = np.uint64(1) << np.arange(width - 1, -1, -1, dtype=np.uint64)
        gaps += bits.reshape(n, width).astype(np.uint64) @ places
    return np.cumsum(gaps, dtype=np.uint64)


def lists(sender: int, prints: np.ndarray, shift: int) -> pa.RecordBatch:
    """One coded list for each owner of some of the sorted distinct ``prints``."""
    owners = prints >> np.uint64(shift)
    starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1])[:len(prints)])
    rows = [(int(owners[a]), sender, int(b - a),
             *golomb_encode(prints[a:b] - (owners[a] << np.uint64(shift))))
            for a, b in pairwise([*starts, len(prints)])]
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
        ["owner", "sender", "n", "width", "unary", "rest"])


def answer(received: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmap for each list it received."""
    decoded = [golomb_decode(r.n, r.width, r.unary, r.rest) for r in received.itertuples()]
    every = np.sort(np.concatenate(decoded))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    return pd.DataFrame({
        "to": received["sender"], "owner": received["owner"],
        "bitmap": [np.packbits(np.isin(d, shared)).tobytes() for d in decoded]})


def shared(prints: np.ndarray, shift: int, answers: list[tuple[int, bytes]]) -> np.ndarray:
    """Which of a sender's sorted distinct ``prints`` its (owner, bitmap) answers mark."""
    owners, marked = prints >> np.uint64(shift), np.zeros(len(prints), bool)
    for owner, bitmap in answers:
        a, b = np.searchsorted(owners, np.array([owner, owner + 1], np.uint64))
        marked[a:b] = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=b - a)
    return marked
