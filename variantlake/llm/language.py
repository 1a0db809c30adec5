"""Language identification with one Bloom filter for all languages.

The filter's slots hold a bit per language. Looking up an n-gram returns, in one
pass, the set of all languages that use it. A text's n-grams are counted per
language, the counts are corrected for the filter's false positives, and the
highest corrected count decides.

A language uses an n-gram when it makes up at least ``min_share`` of the
language's n-grams and is at least ``min_ratio`` times as frequent there as in the
language that uses it most. The first rule bounds the filter's size whatever the
corpus holds (at most 1 / min_share n-grams a language); the second keeps words quoted
from another language out.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpointed, slices, text_buffer

HASHES = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
UNKNOWN = "und"

# Bytes as the n-grams see them: letters in lower case, all other ASCII as a space.
_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[128:] = np.arange(128, 256)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)


@dataclass
class LanguageFilter:
    languages: list[str]
    planes: list[np.ndarray]  # slots; plane p has the bits of languages 64p to 64p+63
    false_rate: np.ndarray  # per language, of one lookup


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every 4-byte n-gram as an integer, and where each text's n-grams start.

    A space is set before each text and two after it, so that the words at its ends count too.
    """
    padded = pc.binary_join_element_wise(
        pa.scalar("", column.type), column.fill_null(""), pa.scalar(" ", column.type),
        pa.scalar(" ", column.type))
    data, bounds = text_buffer(padded)
    folded = _FOLDED[data].astype(np.uint32)
    grams = folded[:-3] << 24
    grams |= folded[1:-2] << 16
    grams |= folded[2:-1] << 8
    grams |= folded[3:]
    return grams, bounds


def _slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    # The product's high bits depend on all four bytes.
    return [(grams * np.uint32(h)) >> np.uint32(32 - bits) for h in HASHES]


def count_grams(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """How often each language's texts hold each n-gram: (lang, gram, n)."""
    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                langs = part.column("lang").dictionary_encode()
                grams, bounds = _grams(part.column("text"))
                owner = np.repeat(langs.indices.to_numpy(), np.diff(bounds))[:len(grams)]
                # An n-gram that runs into the next text counts for neither.
                inside = np.ones(len(grams), bool)
                for back in (1, 2, 3):
                    at = bounds[1:-1] - back
                    inside[at[(at >= 0) & (at < len(grams))]] = False
                pairs, n = np.unique(owner[inside].astype(np.int64) << 32 | grams[inside],
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(pairs >> 32)),
                     pa.array(pairs & 0xFFFFFFFF), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return (rows.filter("lang IS NOT NULL AND text IS NOT NULL")
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
        max_docs: int = 6000, min_share: float = 2e-5, min_ratio: float = 0.1) -> LanguageFilter:
    """A filter learnt from about ``max_docs`` whole texts of each language.

    The texts are chosen by the hash of their id, the same ones on every run.
    """
    known = (docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                         F.col(text_col).alias("text")).filter("lang IS NOT NULL AND text IS NOT NULL"))
    # A count per language is all the driver needs; texts are chosen where they are read.
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    size = F.element_at(F.from_json(F.lit(json.dumps(sizes)), "map<string, bigint>"), F.col("lang"))
    chosen = known.filter(share * size < max_docs)
    counts = checkpointed(count_grams(chosen))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    most = Window.partitionBy("gram")
    used = (counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total"))
            .filter(F.col("share") >= min_share)
            .withColumn("most", F.max("share").over(most))
            .filter(F.col("share") >= min_ratio * F.col("most"))
            .select("lang", "gram").toPandas())
    languages = sorted(r[0] for r in totals.select("lang").collect())
    bits = max(12, int(np.ceil(np.log2(10 * max(1, used["gram"].nunique())))))
    planes, rates = [], []
    for first in range(0, len(languages), 64):
        own = languages[first:first + 64]
        width = next(w for w in (8, 16, 32, 64) if len(own) <= w)
        plane = np.zeros(1 << bits, f"u{width // 8}")
        for i, lang in enumerate(own):
            grams = used.loc[used["lang"] == lang, "gram"].to_numpy().astype(np.uint32)
            for slots in _slots(grams, bits):
                plane[slots] |= plane.dtype.type(1 << i)
            rates.append(float((plane >> i & 1).mean()) ** len(HASHES))
        planes.append(plane)
    return LanguageFilter(languages, planes, np.array(rates))


def _hits(model: LanguageFilter, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the number of its n-grams, and of those that each language uses."""
    grams, bounds = _grams(column)
    n = np.maximum(np.diff(bounds) - 3, 0)
    hits = np.zeros((len(column), len(model.languages)))
    if len(grams):
        slots = _slots(grams, int(np.log2(len(model.planes[0]))))
        # Each text has at least three bytes of padding, so every start is in range but for
        # empty texts at the end.
        starts = np.minimum(np.stack([bounds[:-1], bounds[:-1] + n], 1).ravel(), len(grams))
        for p, plane in enumerate(model.planes):
            found = plane[slots[0]] & plane[slots[1]] & plane[slots[2]]
            for i in range(64 * p, min(64 * p + 64, len(model.languages))):
                bit = np.append((found >> (i - 64 * p)).astype(np.uint8) & 1, np.uint8(0))
                hits[:, i] = np.add.reduceat(bit, starts, dtype=np.int64)[::2]
        hits[n == 0] = 0
    return n, hits


def predict(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``, judged on the whole text.

    The score is the chosen language's part of all corrected counts. A text
    that is null or has no letter gets ``und`` and 0, as does every text when no language
    was learnt. Equal counts go to the first language in alphabetical order, with
    score 0 where no n-gram is known.
    """
    def judge(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                text = part.column("text")
                letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False)
                letters = letters.to_numpy(zero_copy_only=False) & bool(model.languages)
                best, score = np.zeros(len(text), int), np.zeros(len(text))
                if model.languages:
                    n, hits = _hits(model, text)
                    true = np.maximum(hits - n[:, None] * model.false_rate, 0)
                    best = true.argmax(1)
                    score = true.max(1) / np.maximum(true.sum(1), 1e-9)
                names = np.array([*model.languages, UNKNOWN], object)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[np.where(letters, best, -1)], pa.string()),
                     pa.array(np.where(letters, score, 0.0))], ["id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(judge, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
