"""Removing repeated passages with a distributed sort of suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one. Every occurrence but
the first is found, exactly and to the byte.

Sorting the suffixes at all positions would write a hundred times the corpus. Instead each window
of ``LENGTH`` bytes is represented by an anchor in it, chosen by the window's content alone, so that
equal windows have their anchors at equal distances. Only suffixes at anchors are sorted:

1. Documents are dealt into blocks. An exchange of fingerprints tells each block which of its
   anchors' first ``GRAM`` bytes occur in another block.
2. Each block settles repeats within itself, sorts the suffixes still in question and sends
   them, front-coded, as one run for each range of the alphabetical order.
3. Each range merges its runs with a loser tree that compares two suffixes only beyond the prefix they
   are known to share. The merge yields the common prefixes of neighbours, which tell the
   windows apart; all but the first of equal windows are cut.

A passage that a third of all documents share is sent once per block for each distinct context. All
those suffixes start alike and would meet in one range. Ranges that hold too many are divided by
more of the bytes that equal windows share: by the anchor's gram, and where one gram alone is too
common, by the whole window. Windows that no other block has are then left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import exchange
from .common import stored

LENGTH = 100
GRAM = 37
# Distances from a window's start to its anchor; a set of them is a 64-bit mask.
SPAN = LENGTH - GRAM + 1
BLOCK_BYTES = 8 << 20
SPARE_BITS = 14
# The most suffixes of a range, or with the same gram, that one task merges.
CROWDED = 500_000
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_ONE = np.uint64(1)


def _mixed(sums: np.ndarray) -> np.ndarray:
    sums ^= sums >> np.uint64(32)
    sums *= np.uint64(0xD6E8FEB86659FD93)
    sums ^= sums >> np.uint64(32)
    return sums


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, fingerprint of the gram there, mask of distances) for the anchors of some texts.

    ``data`` has the texts one after another, ``bounds`` where each starts and ends. A window's anchor is the gram
    with the smallest hash, the leftmost of equals.
    """
    n = len(data) - LENGTH + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    power = np.full(len(data), _FACTOR, np.uint64)
    power[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(data * np.cumprod(power), dtype=np.uint64))
    power[1:] = _INVERSE
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * np.cumprod(power)[:len(data) - GRAM + 1])
    low = np.uint64(0xFFFFFFFF)
    least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-step], least[step:])
    at = (least[:n] & low).astype(np.int64)
    # Windows that lie within one text.
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, bounds[:-1], 1)
    np.add.at(edge, np.maximum(bounds[:-1], bounds[1:] - LENGTH + 1), -1)
    window = np.flatnonzero(np.cumsum(edge[:n]))
    at = at[window]
    new = np.append(True, (at[1:] != at[:-1]) | (window[1:] != window[:-1] + 1))[:len(at)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    far, near = (at[i] - window[i] for i in (first, last))
    full = ~np.uint64(0)
    mask = full >> (63 - far + near).astype(np.uint64) << near.astype(np.uint64)
    # Anchors have small hashes; another product spreads them over the owners of fingerprints.
    return at[first], grams[at[first]] * np.uint64(_FACTOR), mask


def _common(rows: np.ndarray) -> np.ndarray:
    """The length of the prefix that each row shares with the one before; 0 for the first."""
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return np.append(0, shared)[:len(rows)]


def _sorted(rows: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


def first_windows(shared: np.ndarray, left: np.ndarray, mask: np.ndarray,
                  turn: np.ndarray) -> np.ndarray:
    """The part of each mask whose windows occur at no anchor with an earlier turn.

    Anchors are given in the order of their suffixes, ``shared`` being the
    prefix each has in common with the one before. ``left`` has the bytes before each anchor, the
    nearest first. ``turn`` numbers the anchors by place in the corpus.
    """
    by_left = _sorted(left)
    shared_left = _common(left[by_left])
    by_turn = np.argsort(turn)
    kept = np.zeros(len(mask), np.uint64)
    for far in range(SPAN):
        # Windows are equal if the bytes before the anchor are, and those from it on.
        here = by_turn[(mask[by_turn] >> np.uint64(far) & _ONE).astype(bool)]
        if not len(here):
            continue
        before = np.empty(len(mask), np.int64)
        before[by_left] = np.cumsum(shared_left < far)
        after = np.cumsum(shared < LENGTH - far)
        _, first = np.unique(after[here] << 32 | before[here], return_index=True)
        kept[here[first]] |= _ONE << np.uint64(far)
    return kept


def cuts(at: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the bytes start and end that the windows in each mask cover; masks must not be 0.

    The windows of one anchor overlap, so they cover one run.
    """
    far = np.frexp((gone >> np.uint64(32)).astype(float))[1] + 31
    far = np.where(gone >> np.uint64(32), far, np.frexp((gone & np.uint64(0xFFFFFFFF)).astype(float))[1] - 1)
    near = np.frexp((gone & (~gone + _ONE)).astype(float))[1] - 1
    return at - far, at - near + LENGTH


def merge(runs: list[tuple[list[bytes], list[int]]]):
    """Merge sorted runs of equally long strings: (run, index, prefix shared with the one before).

    A run has its strings and the prefix each shares with its predecessor. Inner nodes of the tree keep
    the loser of their last match and the prefix it shares with the winner. Of two strings
    that share different lengths with the last output the longer one comes first, unread.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    texts = [r[0] for r in runs] + [[]] * (size - len(runs))
    heads = [t[0] if t else b"" for t in texts]
    index = [0] * size

    def play(a, known_a, b, known_b):
        """(winner, its prefix, loser, its prefix); -1 stands for the end of a run."""
        if known_a != known_b:
            return (a, known_a, b, known_b) if known_a > known_b else (b, known_b, a, known_a)
        if known_a < 0:
            return a, known_a, b, known_b
        x, y = heads[a][known_a:], heads[b][known_a:]
        if x == y:
            return a, known_a, b, known_a + len(x)
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        both = known_a + len(x) - (differ.bit_length() + 7) // 8
        return (a, known_a, b, both) if x < y else (b, known_b, a, both)

    losers, known = [0] * size, [0] * size
    level = [(i, 0 if texts[i] else -1) for i in range(size)]
    node = size
    while len(level) > 1:
        node //= 2
        winners = []
        for i in range(0, len(level), 2):
            w, kw, lost, kl = play(*level[i], *level[i + 1])
            losers[node + i // 2], known[node + i // 2] = lost, kl
            winners.append((w, kw))
        level = winners
    winner, shared = level[0]
    while shared >= 0:
        i = index[winner]
        yield winner, i, shared
        index[winner] = i = i + 1
        if i < len(texts[winner]):
            heads[winner], shared = texts[winner][i], runs[winner][1][i]
        else:
            shared = -1
        node = winner + size >> 1
        while node:
            if shared <= known[node]:
                winner, shared, losers[node], known[node] = play(
                    winner, shared, losers[node], known[node])
            node >>= 1


class Block:
    """The texts of one block in the order of their ids, as one run of bytes."""

    def __init__(self, table: pa.Table):
        # Rows that repeat an id are told apart by their texts; null ids come last.
        table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table.column("id")
        texts = [t.as_py() or b"" for t in table.column("text")]
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def anchors(self, most: int = 1 << 20):
        """Anchors of all texts, worked out over about ``most`` bytes at a time."""
        parts, start = [], 0
        while start < len(self.bounds) - 1:
            end = int(np.searchsorted(self.bounds, self.bounds[start] + most, "right")) - 1
            end = max(end, start + 1)
            a, b = self.bounds[start], self.bounds[end]
            at, prints, mask = anchors(self.data[a:b], self.bounds[start:end + 1] - a)
            parts.append((at + a, prints, mask))
            start = end
        return [np.concatenate(x) for x in zip(*parts, strict=True)]

    def contexts(self, at: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes from each anchor on, and those before it, nearest first; unneeded ones are 0."""
        before = SPAN - 1
        padded = np.concatenate([np.zeros(before, np.uint8), self.data, np.zeros(LENGTH, np.uint8)])
        rows = sliding_window_view(padded, before + LENGTH)[at]
        end, start = cuts(at, mask)[1] - at, at - cuts(at, mask)[0]
        right = rows[:, before:] * (np.arange(LENGTH) < end[:, None])
        left = rows[:, :before][:, ::-1] * (np.arange(before) < start[:, None])
        return right, left


def _cut_rows(block, start, end):
    return {"kind": -1, "block": block, "a": start.astype("<i8").tobytes(),
            "b": end.astype("<i8").tobytes()}


RUN_TYPES = "kind int, block long, a binary, b binary, ids binary, mask binary, shared binary, " \
            "tails binary, lefts binary"
RUN_NAMES = [x.split()[0] for x in RUN_TYPES.split(", ")]
_RUN_SCHEMA = pa.schema([("kind", pa.int32()), ("block", pa.int64()),
                         *((n, pa.binary()) for n in RUN_NAMES[2:])])


def _runs(number: int, target: np.ndarray, which: np.ndarray, mask: np.ndarray, at: np.ndarray,
          ids: np.ndarray, right: np.ndarray, left: np.ndarray) -> list[dict]:
    """A front-coded run for each value of the sorted ``target``.

    ``which`` tells the suffix that goes there, in the order of suffixes for each target, and ``mask``
    its windows that do.
    """
    rows = []
    for r in np.unique(target):
        a, b = np.searchsorted(target, [r, r + 1])
        some = which[a:b]
        texts = right[some]
        shared = _common(texts)
        rows.append({
            "kind": int(r), "block": number, "a": at[some].astype("<i8").tobytes(),
            "ids": ids[some].astype("<i8").tobytes(), "mask": mask[a:b].tobytes(),
            "shared": shared.astype(np.uint8).tobytes(),
            "tails": texts[np.arange(LENGTH) >= shared[:, None]].tobytes(),
            "lefts": left[some].tobytes()})
    return rows


def _strings(run: dict) -> list[bytes]:
    """The suffixes of a front-coded run."""
    tails, text, strings, at = run["tails"], b"", [], 0
    for s in run["shared"]:
        text = text[:s] + tails[at:at + LENGTH - s]
        at += LENGTH - s
        strings.append(text)
    return strings


def _settle(block: Block, number: int, prints_shared, bits: int, ranges: np.ndarray) -> list[dict]:
    """Cuts that a block finds by itself, and its runs of suffixes for the ranges."""
    at, prints, mask = block.anchors()
    unique, which, times = np.unique(prints >> np.uint64(64 - bits), return_inverse=True,
                                     return_counts=True)
    elsewhere = prints_shared(unique)
    rows, asked = [], []
    again = np.flatnonzero(times[which] > 1)
    again = again[np.argsort(which[again], kind="stable")]
    # Equal grams stay together; runs of them are settled some at a time to bound memory.
    edges = np.flatnonzero(np.append(True, np.diff(which[again]) > 0)[:len(again)])
    start = 0
    while start < len(again):
        later = edges[np.searchsorted(edges, start + 150_000):]
        end = int(later[0]) if len(later) else len(again)
        part = again[start:end]
        right, left = block.contexts(at[part], mask[part])
        order = _sorted(right)
        part = part[order]
        kept = first_windows(_common(right[order]), left[order], mask[part], at[part])
        gone = mask[part] & ~kept
        mask[part] = kept
        lost = gone > 0
        rows.append(_cut_rows(number, *cuts(at[part][lost], gone[lost])))
        start = end
    asked = np.flatnonzero(elsewhere[which] & (mask > 0))
    if len(asked):
        at, mask = at[asked], mask[asked]
        right, left = block.contexts(at, mask)
        order = _sorted(right)
        right, left, at, mask = right[order], left[order], at[order], mask[order]
        document = np.searchsorted(block.bounds, at, "right") - 1
        ids = block.ids.fill_null(np.iinfo(np.int64).max).to_numpy()[document]
        heads = np.ascontiguousarray(right[:, :8]).view(">u8").ravel()
        target = np.searchsorted(ranges, heads, "right")
        rows += _runs(number, target, np.arange(len(at)), mask, at, ids, right, left)
    return rows


def _merged(runs: pa.Table) -> list[dict]:
    """Cuts found by merging the runs of one range."""
    columns, texts = [], []
    for row in runs.to_pylist():
        shared = list(row["shared"])
        texts.append((_strings(row), shared))
        n = len(shared)
        columns.append((np.full(n, row["block"]), np.frombuffer(row["a"], "<i8"),
                        np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["mask"], np.uint64),
                        np.frombuffer(row["lefts"], np.uint8).reshape(n, SPAN - 1)))
    starts = np.cumsum([0, *(len(t[0]) for t in texts)]).tolist()
    order, shared = np.array([(starts[r] + i, s) for r, i, s in merge(texts)], np.int64).T
    block, at, ids, mask, left = (np.concatenate(c)[order] for c in zip(*columns, strict=True))
    turn = np.empty(len(at), np.int64)
    turn[np.lexsort((at, block, ids))] = np.arange(len(at))
    gone = mask & ~first_windows(shared, left, mask, turn)
    lost = np.flatnonzero(gone)
    lost = lost[np.argsort(block[lost], kind="stable")]
    start, end = cuts(at[lost], gone[lost])
    return [_cut_rows(int(b), start[x:y], end[x:y]) for b in np.unique(block[lost])
            for x, y in [np.searchsorted(block[lost], [b, b + 1])]]


class Suffixes:
    """The suffixes that one block has in some ranges, in order, with fingerprints of their windows."""

    def __init__(self, runs: pa.Table):
        runs = runs.sort_by("kind").to_pylist()

        def column(name, kind):
            return np.frombuffer(b"".join(r[name] for r in runs), kind)
        self.at, self.ids = column("a", "<i8"), column("ids", "<i8")
        self.left = column("lefts", np.uint8).reshape(-1, SPAN - 1)
        self.right = np.frombuffer(b"".join(t for r in runs for t in _strings(r)),
                                   np.uint8).reshape(-1, LENGTH)
        mask = column("mask", np.uint64)
        power, back = (np.cumprod(np.array([1, *[f] * (SPAN + LENGTH - 2)], np.uint64))
                       for f in (_FACTOR, _INVERSE))
        parts = []
        for start in range(0, len(mask), 10_000):
            some = slice(start, start + 10_000)
            rows = np.hstack([self.left[some, ::-1], self.right[some]])
            sums = np.pad(np.cumsum(rows * power, 1, np.uint64), ((0, 0), (1, 0)))
            row, far = np.nonzero(mask[some, None] >> np.arange(SPAN, dtype=np.uint64) & _ONE)
            first = SPAN - 1 - far
            windows = (sums[row, first + LENGTH] - sums[row, first]) * back[first]
            grams = (sums[:, SPAN - 1 + GRAM] - sums[:, SPAN - 1]) * back[SPAN - 1]
            parts.append((_mixed(grams), (row + start).astype(np.int32), far.astype(np.uint8),
                          _mixed(windows)))
        # One gram for each suffix; suffix, distance and fingerprint for each window.
        self.grams, self.row, self.far, self.prints = (
            np.concatenate(x) for x in zip(*parts, strict=True))

    def divided(self, number: int, prints_shared, bits: int, common: np.ndarray, first: int,
                groups: int) -> list[dict]:
        """Runs of the windows that other blocks may have, for groups numbered from ``first`` on.

        A window goes to the group of its gram, or to one of its own if the gram is in ``common``.
        """
        unique, which = np.unique(self.prints >> np.uint64(64 - bits), return_inverse=True)
        asked = prints_shared(unique)[which]
        row, far = self.row[asked], self.far[asked].astype(np.uint64)
        key = np.where(np.isin(self.grams, common)[row], self.prints[asked], self.grams[row])
        target = first + (key % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((row, target))
        target, row, far = target[order], row[order], far[order]
        new = np.flatnonzero(np.append(True, (np.diff(target) > 0) | (np.diff(row) > 0))[:len(row)])
        mask = np.bitwise_or.reduceat(_ONE << far, new) if len(new) else far
        return _runs(number, target[new], row[new], mask, self.at, self.ids, self.right, self.left)


def _spread(runs: DataFrame, bits: int, shift: int, first: int, most: int) -> DataFrame:
    """``runs`` with those for ranges of over ``most`` suffixes divided into groups from ``first`` on."""
    sizes = (runs.groupBy("kind").agg(F.sum(F.octet_length("a") / 8).alias("n"))
             .filter(F.col("n") > most).collect())
    if not sizes:
        return runs
    crowded = F.col("kind").isin([r["kind"] for r in sizes])
    blocks = runs.filter(crowded).groupBy("block")
    # An anchor has some 32 windows, which may all go to different groups.
    groups = math.ceil(sum(r["n"] for r in sizes) * 32 / most)

    def count(table):
        grams, times = np.unique(Suffixes(table).grams, return_counts=True)
        return pa.table({"gram": grams.view(np.int64), "n": times.astype(np.int64)})

    common = np.array([r["gram"] for r in blocks.applyInArrow(count, "gram long, n long")
                       .groupBy("gram").agg(F.sum("n").alias("n")).filter(F.col("n") > most)
                       .collect()], np.int64).view(np.uint64)

    def send(key, table):
        prints = np.unique(Suffixes(table).prints >> np.uint64(64 - bits))
        return pa.Table.from_batches([exchange.lists(key[0].as_py(), prints, shift)])

    def divide(key, table, answers):
        replies = list(zip(answers.column("owner").to_pylist(),
                           answers.column("bitmap").to_pylist(), strict=True))
        return pa.Table.from_pylist(Suffixes(table).divided(
            key[0].as_py(), lambda p: exchange.shared(p, shift, replies), bits, common, first,
            groups), _RUN_SCHEMA)

    answers = (blocks.applyInArrow(send, exchange.LIST_TYPES).groupBy("owner")
               .applyInPandas(exchange.answer, exchange.ANSWER_TYPES))
    return runs.filter(~crowded).union(
        blocks.cogroup(answers.groupBy("to")).applyInArrow(divide, RUN_TYPES))


def _splitters(docs: DataFrame, id_col: str, text_col: str, n: int) -> np.ndarray:
    """Bounds of ``n`` ranges, from the text at one place in each of some documents.

    Two documents are drawn for a range, or some thousand if that is more: a few bytes for
    each block of text, whatever the corpus holds.
    """
    total = docs.count()
    part = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / (1 << 20)
    place = F.pmod(F.xxhash64(text_col), F.greatest(F.length(text_col), F.lit(1))) + 1
    heads = (docs.filter(F.length(text_col) > 0).filter(part < max(5000, 2 * n) / max(1, total))
             .select(F.substring(F.col(text_col), place.cast("int"), F.lit(8)).alias("h")).collect())
    values = np.sort(np.array([int.from_bytes(r["h"].encode()[:8].ljust(8, b"\0")) for r in heads],
                              np.uint64))
    return np.unique(values[np.arange(1, n) * len(values) // n]) if len(values) else values


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: id, kept (binary), n_bytes, n_removed, n_spans.

    ``kept`` is the text's UTF-8 without the removed bytes and may end within a character. ``n_spans`` counts maximal runs of
    removed bytes. Null texts are empty, and texts under 100 bytes are kept whole. Ids must be
    integers; rows with a null id come after all others, and rows that repeat an id follow each other
    by text. An empty table gives an empty result.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    bits = min(62, math.ceil(math.log2(max(2, total))) + SPARE_BITS)
    shift = bits - max(0, math.ceil(math.log2(blocks)))
    ranges = _splitters(docs, id_col, text_col, blocks)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(blocks)).alias("block"),
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def send(key, table):
        prints = np.unique(Block(table).anchors()[1] >> np.uint64(64 - bits))
        return pa.Table.from_batches([exchange.lists(key[0].as_py(), prints, shift)])

    def settle(key, table, answers):
        replies = list(zip(answers.column("owner").to_pylist(),
                           answers.column("bitmap").to_pylist(), strict=True))
        return pa.Table.from_pylist(_settle(
            Block(table), key[0].as_py(), lambda p: exchange.shared(p, shift, replies), bits,
            ranges), _RUN_SCHEMA)

    def merged(table):
        return pa.Table.from_pylist(_merged(table), _RUN_SCHEMA)

    def apply(key, table, found):
        block = Block(table)
        edge = np.zeros(len(block.data) + 1, np.int32)
        for name, step in (("a", 1), ("b", -1)):
            for places in found.column(name).to_pylist():
                np.add.at(edge, np.frombuffer(places, "<i8"), step)
        gone = np.cumsum(edge[:-1]) > 0
        kept, removed, spans = [], [], []
        for a, b in zip(block.bounds, block.bounds[1:], strict=False):
            own = gone[a:b]
            kept.append(block.data[a:b][~own].tobytes())
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
        return pa.table({"id": block.ids, "kept": pa.array(kept, pa.binary()),
                         "n_bytes": np.diff(block.bounds), "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(spans, pa.int64())})

    grouped = texts.groupBy("block")
    answers = (grouped.applyInArrow(send, exchange.LIST_TYPES).groupBy("owner")
               .applyInPandas(exchange.answer, exchange.ANSWER_TYPES))
    settled = stored(grouped.cogroup(answers.groupBy("to")).applyInArrow(settle, RUN_TYPES))
    runs = _spread(settled.filter("kind >= 0"), bits, shift, len(ranges) + 1, CROWDED)
    found = (runs.groupBy("kind").applyInArrow(merged, RUN_TYPES)
             .union(settled.filter("kind < 0")).select("block", "a", "b"))
    return (grouped.cogroup(found.groupBy("block"))
            .applyInArrow(apply, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_col))
