"""Exact duplicates through an exchange of compressed fingerprints.

1. Every partition sorts the fingerprints of its texts, drops repeats and sends
   each owner of a fingerprint range its part as a Golomb-coded list.
2. An owner compares the lists and answers each sender with a bitmap of the
   fingerprints that another partition holds too.
3. Only documents behind a set bit, or repeated within their partition, are
   suspects. Their texts are grouped byte for byte.

A fingerprint crosses the network once per partition that holds it, however
many copies there are, so a text that fills a third of the corpus makes no hot
task. Fingerprints are as short as the corpus allows: a false suspect costs one
needless comparison and never changes a result.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import exchange
from .common import checkpointed

# Bits of a fingerprint beyond those that number the rows: one text in 2^14 is
# suspected without cause.
SPARE_BITS = 14


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _shortened(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes.astype(np.int64).view(np.uint64) >> np.uint64(64 - bits)


def suspects(digests: DataFrame, bits: int, owner_bits: int) -> DataFrame:
    """The ids whose fingerprint occurs more than once.

    ``digests`` is a checkpointed table of ``sender`` (the partition that read
    the row), ``id`` and ``hash``.
    """
    shift = bits - owner_bits

    def send(batches):
        held = defaultdict(list)
        for batch in batches:
            sender = batch.column("sender").to_numpy(zero_copy_only=False)
            hashes = batch.column("hash").to_numpy(zero_copy_only=False)
            for s in np.unique(sender):
                held[int(s)].append(np.unique(_shortened(hashes[sender == s], bits)))
        for sender, parts in held.items():
            yield exchange.lists(sender, np.unique(np.concatenate(parts)), shift)

    def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        prints, at, times = np.unique(_shortened(rows["hash"].to_numpy(), bits),
                                      return_inverse=True, return_counts=True)
        replies = list(zip(answers["owner"], answers["bitmap"], strict=True))
        found = exchange.shared(prints, shift, replies) | (times > 1)
        return rows.loc[found[at], ["id"]]

    sent = digests.select("sender", "hash").mapInArrow(send, exchange.LIST_TYPES)
    answers = sent.groupBy("owner").applyInPandas(exchange.answer, exchange.ANSWER_TYPES)
    id_type = digests.schema["id"].dataType.simpleString()
    return (digests.select("sender", "id", "hash").groupBy("sender").cogroup(answers.groupBy("to"))
            .applyInPandas(mark, f"id {id_type}"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after each run of ASCII white space becomes
    one space; null counts as empty. Of equal texts the smallest id stays. Rows
    that repeat an id are counted in ``group_size`` and share one decision. A
    null id stays only where all ids of its group are null. An empty table
    gives an empty result; other columns are ignored.
    """
    text = normalised(F.col(text_col))
    digests = checkpointed(
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .select(F.spark_partition_id().cast("long").alias("sender"), "id",
                F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("sha")))
    rows, senders = digests.agg(F.count("*"), F.countDistinct("sender")).first()
    owner_bits = max(0, math.ceil(math.log2(max(1, senders))))
    bits = min(63, max(owner_bits, math.ceil(math.log2(max(2, rows)))) + SPARE_BITS)

    found = suspects(digests, bits, owner_bits).select(F.col("id").alias("suspect"))
    groups = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(found, F.col("id").eqNullSafe(F.col("suspect")), "left_semi")
              .select("id", normalised(F.col("text")).alias("text"))
              .groupBy("text", F.sha2("text", 256).alias("same"))
              .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1").drop("text"))
    return (digests.join(groups, digests["sha"] == groups["same"], "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("same").isNotNull(), F.col("first"))
                    .otherwise(F.col("id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.when(F.col("same").isNull(), True)
                    .otherwise(F.col("id").eqNullSafe(F.col("first"))).alias("kept"),
                    F.col("sha").alias("text_sha256")))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest id.

    Of rows that repeat both id and text one stays. Where an id is repeated with
    other texts, each row is judged by its own.
    """
    groups = checkpointed(exact_duplicates(docs, id_col, text_col).filter("group_size > 1")
                          .select(F.col(id_col).alias("id"), F.col("text_sha256").alias("sha"), "kept"))
    repeated = (groups.filter("kept").groupBy("id", "sha").agg(F.count("*").alias("n"))
                .filter("n > 1").select("id", "sha"))
    dropped = groups.filter("NOT kept").select("id", "sha").union(repeated)
    sha = F.sha2(normalised(docs[text_col]), 256)

    def matching(rows: DataFrame, how: str) -> DataFrame:
        return docs.join(rows, docs[id_col].eqNullSafe(rows["id"]) & (sha == rows["sha"]), how)
    single = (matching(repeated, "left_semi").withColumn("sha__", sha)
              .dropDuplicates([id_col, "sha__"]).drop("sha__"))
    return matching(dropped, "left_anti").union(single)
