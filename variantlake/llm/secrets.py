"""Secret scanning with a random forest that removes false positives.

Any long run of key-like characters is a candidate. A random forest, trained on labelled
findings, decides which are secrets. It sees the candidate's length, how likely its
character transitions are in ordinary words, how much of it common words cover,
and how often earlier findings with the same path or neighbouring words were real.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpointed

# A candidate holds a digit, or changes to upper case inside.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|[A-Za-z]*[a-z][A-Z])"
                       r"[A-Za-z0-9+/_-]{12,}={0,2}")
WORD = re.compile(r"(?<![^\W\d_])[a-z]{4,}(?![^\W\d_])")
FEATURES = ("length", "transition", "changes", "digits", "coverage", "path_rate", "before_rate",
            "after_rate")
# Findings with average luck that each path or word starts with.
PRIOR_FINDINGS = 4.0


def common_words(docs: DataFrame, min_share: float = 1e-5, text_col: str = "text") -> list[str]:
    """Words of four letters or more that make up at least ``min_share`` of all such words.

    At most 1 / ``min_share`` words are common, whatever the corpus holds. Only words of the letters a
    to z count, since candidates have no others.
    """
    def count(batches):
        for batch in batches:
            words = Counter()
            for text in batch.column("text"):
                words.update(WORD.findall((text.as_py() or "").lower()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())],
                ["word", "n"])

    counts = checkpointed(docs.select(F.col(text_col).alias("text"))
                          .mapInArrow(count, "word string, n long")
                          .groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return sorted(r["word"] for r in counts.filter(F.col("n") >= min_share * total).collect())


def _transitions(words: list[str]) -> np.ndarray:
    """Log probability of each letter after another in ``words``; row and column 0 are other signs."""
    counts = np.ones((27, 27))
    for w in words:
        codes = [0, *(ord(c) - 96 for c in w), 0]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(1, keepdims=True))


def candidates(docs: DataFrame, dictionary: list[str], id_col: str = "doc_id",
               text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate with its place (code points, end excluded), neighbours and features.

    Null and empty texts have none; repeated rows have theirs each. A null path is a path of its
    own. An empty table gives an empty result, and other columns are ignored.
    """
    known, likely = set(dictionary), _transitions(dictionary)
    longest = max(map(len, dictionary), default=0)

    def covered(value: str) -> float:
        """The part of the characters that lies in common words, the longest taken first."""
        total = 0
        for run in re.findall("[a-z]{4,}", value.lower()):
            at = 0
            while at <= len(run) - 4:
                size = next((n for n in range(min(longest, len(run) - at), 3, -1)
                             if run[at:at + n] in known), 0)
                total += size
                at += size or 1
        return total / len(value)

    def find(batches):
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                for m in CANDIDATE.finditer(text):
                    value = m[0]
                    codes = [ord(c) - 96 if "a" <= c <= "z" else 0 for c in value.lower()]
                    kinds = ["A" if c.isupper() else "a" if c.isalpha() else "0" for c in value]
                    before = re.findall(r"\w+", text[max(0, m.start() - 40):m.start()])
                    after = re.findall(r"\w+", text[m.end():m.end() + 40])
                    rows.append((
                        i, m.start(), m.end(), before[-1].lower() if before else "",
                        after[0].lower() if after else "", float(len(value)),
                        float(likely[codes[:-1], codes[1:]].mean()),
                        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(value),
                        kinds.count("0") / len(value), covered(value)))
            columns = list(zip(*rows, strict=True)) or [[]] * 10
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), *[pa.float64()] * 5]
            at = pa.array(columns[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("path").take(at),
                 *(pa.array(c, t) for c, t in zip(columns[1:], types, strict=True))],
                ["id", "path", "start", "end", "before", "after", *FEATURES[:5]])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"),
        F.col(text_col).alias("text")).mapInArrow(
        find, f"id {id_type}, path string, start long, end long, before string, after string, "
        + ", ".join(f"{f} double" for f in FEATURES[:5])).withColumnRenamed("id", id_col)


# A provider's prefix of a key; the name of a secret before an assigned value; any assignment;
# random-looking text.
PREFIXED = (r"^(A[KS]IA[A-Z0-9]{16}$|gh[opsur]_|github_pat_|glpat-|[rs]k_(live|test)_|xox[abeprs]-|"
            r"AIza)")
NAMED = (r"(?i)(pass(word|wd|phrase)?|pwd|token|secret|credentials?|"
         r"(api|access|account|auth|client|encryption|private|secret|signing)[_-]?key)"
         r"[\"']? ?[=:] ?[\"']?$")
ASSIGNED = r"[=:] ?[\"']?$"
RANDOM = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).{20,}$|^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{32,}$"


def label_by_rule(value: Column, before: Column) -> Column:
    """Whether a candidate is a secret, by itself and the text before it; null if doubtful.

    Stands in for findings that people have judged. A key with a provider's prefix or a value assigned
    to a password, token, secret or key is a secret. Other assigned values and random-looking ones
    are doubtful; every other candidate is a false alarm.
    """
    return (F.when(value.rlike(PREFIXED) | before.rlike(NAMED), True)
            .when(~(before.rlike(ASSIGNED) | value.rlike(RANDOM)), False))


def findings_by_rule(found: DataFrame, docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, start, secret) for the candidates of ``docs``, labelled by rule."""
    places = found.select(id_col, "start", "end").join(docs.select(id_col, F.col(text_col).alias("text")), id_col)
    start, size = F.col("start").cast("int"), (F.col("end") - F.col("start")).cast("int")
    before = F.substring("text", F.greatest(start - 23, F.lit(1)), F.least(F.lit(24), start))
    return places.select(id_col, "start", label_by_rule(F.substring("text", start + 1, size), before)
                         .alias("secret"))


def secrets(found: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
            max_training: int = 50_000) -> DataFrame:
    """Candidates that the forest takes for secrets: (id, start, end, score).

    ``found`` comes from ``candidates``. ``labelled`` has (id, start, secret) for
    findings that someone has judged; those with a null are ignored, and of repeated ones any
    positive counts. The forest learns from about ``max_training`` of them. Where
    they are not of both kinds nothing can be told apart and every candidate is returned
    with score 1. Null and empty texts have no candidates.
    """
    judged = (labelled.filter(F.col("secret").isNotNull() & F.col(id_col).isNotNull())
              .groupBy(id_col, "start").agg(F.max(F.col("secret").cast("int")).alias("label")))
    known = checkpointed(found.join(judged, [id_col, "start"]))
    n, positive = known.agg(F.count("*"), F.sum("label")).first()
    if not n or positive in (0, n):
        return found.select(id_col, "start", "end", F.lit(1.0).alias("score"))
    mean = positive / n

    def rated(rows: DataFrame, own: bool) -> DataFrame:
        """Adds the rates of real findings; a training row doesn't count its own label."""
        for name in ("path", "before", "after"):
            rates = (known.groupBy(F.col(name).alias("key")).agg(
                F.sum("label").alias("real"), F.count("*").alias("all")))
            label, one = (F.col("label"), 1) if own else (F.lit(0), 0)
            rows = (rows.join(rates, rows[name].eqNullSafe(rates["key"]), "left")
                    .withColumn(f"{name}_rate",
                                (F.coalesce("real", F.lit(0)) - label + PRIOR_FINDINGS * mean)
                                / (F.coalesce("all", F.lit(0)) - one + PRIOR_FINDINGS))
                    .drop("key", "real", "all"))
        return rows

    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    part = F.pmod(F.xxhash64(id_col, "start"), F.lit(1 << 20)) / (1 << 20)
    training = checkpointed(assembled.transform(rated(known.filter(part < max_training / n), True))
                            .select("features", F.col("label").cast("double").alias("label")))
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7).fit(training)
    return (forest.transform(assembled.transform(rated(found, False)))
            .withColumn("score", vector_to_array("probability")[1]).filter("score >= 0.5")
            .select(id_col, "start", "end", "score"))
