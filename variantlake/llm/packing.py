"""Packing tokenised documents into sequences of fixed length by minimum bin slack.

Documents are tokenised once, in parallel. What decides the packing is only how
many pieces there are of each length, a table that has at most ``capacity``
rows whatever the corpus holds. For each new sequence, subset sums over the
lengths still there, held as the bits of one integer, give the fullest
feasible combination. It is taken as often as the counts allow, so the number
of steps depends on the number of lengths and not on the number of documents.

Pieces find their places by rank within their length. Ranks are counted over
hashed buckets, so a length that many documents share is spread over tasks.
"""

from __future__ import annotations

import os
import string
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import checkpointed

PIECE_TYPES = "piece int, start long, length int, ids binary"
# Words whose ids a worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 300_000
ROWS_A_BUCKET = 200_000


# Stands for a letter that can't be looked at alone; no tokenizer's letters map to it.
CONTEXTUAL = "\0"


class _Letters(dict):
    """What a tokenizer turns each letter into before its model sees it, filled on demand.

    A letter that the tokenizer splits off, or joins with a neighbour, is ``CONTEXTUAL``. The
    neighbours tried are a Latin letter and two Korean ones, which are all that letters compose with.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def _pieces(self, text: str) -> list[str]:
        text = self.tokenizer.normalizer.normalize_str(text)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def __missing__(self, code: int) -> str:
        alone = "".join(self._pieces(chr(code)))
        for before in "a\u1100\uac00":
            first, last = "".join(self._pieces(before)), "".join(self._pieces("a"))
            if self._pieces(f"{before}{chr(code)}a") != [first + alone + last]:
                alone = CONTEXTUAL
        self[code] = alone
        return alone


class WordIds(dict):
    """The token ids of single words as packed 32-bit integers, worked out on demand.

    The tokenizer must split text at white space and between letters and punctuation. Then the ids of a
    word are those of its letters and those of the punctuation that follows, so far fewer different
    strings need encoding. Words of any other make, and words with a letter that the tokenizer
    doesn't treat alike wherever it stands, are encoded whole.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.letters = _Letters(self.tokenizer)
        self.parts: dict[str, bytes] = {}

    def _known(self, key: str, text: str | None = None) -> bytes:
        """The ids of ``text``, or of letters as the model sees them."""
        known = self.parts.get(key)
        if known is None:
            ids = ([t.id for t in self.tokenizer.model.tokenize(key)] if text is None else
                   self.tokenizer.encode(text, add_special_tokens=False).ids)
            known = self.parts[key] = struct.pack(f"<{len(ids)}I", *ids)
        return known

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(string.punctuation)
        letters = stem.translate(self.letters) if stem.isalpha() else CONTEXTUAL
        if CONTEXTUAL in letters:
            ids = self._known(" " + text, text)
        elif len(stem) == len(text):
            ids = self._known(letters)
        else:
            end = text[len(stem):]
            ids = self._known(letters) + self._known(" " + end, end)
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        ids = b"".join(map(self.__getitem__, text.split()))
        for known in (self, self.parts):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        return ids


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of (id, piece, start, length, ids): each text's token ids, cut at ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``end_id`` ends each
    document; a null or empty text is that one id. ``WordIds`` says which
    tokenizers this works for.
    """
    def tokenize(batches):
        ids_of = WordIds(tokenizer_path).of
        end = struct.pack("<I", end_id)
        for batch in batches:
            out = [[], [], [], [], []]
            names, texts = batch.column("id"), batch.column("text").cast(pa.binary())
            for i in range(batch.num_rows):
                ids = ids_of(texts[i].as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    for column, value in zip(out, (i, piece, at // 4, len(part) // 4, part),
                                             strict=True):
                        column.append(value)
                if len(out[0]) >= 1000:
                    yield _pieces(names, out)
                    out = [[], [], [], [], []]
            yield _pieces(names, out)

    def _pieces(names, out):
        types = (pa.int32(), pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [names.take(pa.array(out[0], pa.int32())),
             *(pa.array(c, t) for c, t in zip(out[1:], types, strict=True))],
            ["id", "piece", "start", "length", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(tokenize, f"id {id_type}, {PIECE_TYPES}")
            .withColumnRenamed("id", id_col))


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths, longest first, that fill one sequence best.

    The longest piece is always taken, since it is the hardest to place later.
    Long pieces fill the rest before short ones do.
    """
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    taken, room = [lengths[0]], capacity - lengths[0]
    mask = (1 << (room + 1)) - 1
    # sums[i]: bit s is set if the first i copies in `steps` can add up to s.
    steps, sums = [], [1]
    for n in lengths:
        if n > room:
            continue
        for _ in range(min(counts[n] - (n == lengths[0]), room // n)):
            more = (sums[-1] | sums[-1] << n) & mask
            if more == sums[-1]:
                break
            steps.append(n)
            sums.append(more)
        if sums[-1] >> room:
            break
    total = sums[-1].bit_length() - 1
    for i in range(len(steps), 0, -1):
        if not sums[i - 1] >> total & 1:
            taken.append(steps[i - 1])
            total -= steps[i - 1]
    return sorted(taken, reverse=True)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots (length, first rank, last rank, sequence of the first, offset) for all pieces."""
    left, used = dict(counts), dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    while left:
        chosen = fullest(left, capacity)
        need = {n: chosen.count(n) for n in chosen}
        times = min(left[n] // k for n, k in need.items())
        for n, offset in zip(chosen, accumulate(chosen, initial=0), strict=False):
            slots.append((n, used[n], used[n] + times - 1, sequence, offset))
            used[n] += times
        for n, k in need.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return slots


def pack(pieces: DataFrame, capacity: int = 4096, length_col: str = "length",
         order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences as the method finds.

    ``order`` names columns that tell the pieces apart. Rows equal in all of
    them get places of their own. An empty table gives an empty result.
    """
    # Ranks come from two reads of the pieces, so they must not change between them.
    pieces = checkpointed(pieces)
    buckets = max(1, pieces.count() // ROWS_A_BUCKET)
    placed = pieces.withColumn("bucket__", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = placed.groupBy(length_col, "bucket__").agg(F.count("*").alias("n__"))
    before = Window.partitionBy(length_col).orderBy("bucket__")
    starts = sizes.withColumn("before__", F.sum("n__").over(before) - F.col("n__")).drop("n__")
    counts = {r[0]: r[1] for r in sizes.groupBy(length_col).agg(F.sum("n__")).collect()}
    slots = plan_sequences(counts, capacity)
    # Slots by length, then rank. Their number follows from the lengths, not from the corpus.
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 5)
    key = table[:, 0] << 44 | table[:, 1]

    def place(batches):
        for batch in batches:
            n = batch.column(length_col).to_numpy().astype(np.int64)
            rank = batch.column("rank__").to_numpy().astype(np.int64)
            slot = table[np.searchsorted(key, n << 44 | rank, "right") - 1]
            arrays = [c for c, f in zip(batch.columns, batch.schema, strict=True)
                      if f.name != "rank__"]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])],
                [*(f.name for f in batch.schema if f.name != "rank__"), "sequence_id", "offset"])

    within = Window.partitionBy(length_col, "bucket__").orderBy(*order)
    ranked = (placed.withColumn("row__", F.row_number().over(within) - 1)
              .join(starts, [length_col, "bucket__"])
              .withColumn("rank__", F.col("before__") + F.col("row__"))
              .select(*pieces.columns, "rank__"))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
