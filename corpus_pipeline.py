"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder). ``docs`` is what the stage
before it kept, ``folder`` holds the labels and the benchmark. All but the last
return the columns of the documents. ``run`` writes each stage's result below the
shared checkpoint folder and reads it back, so a stage that is interrupted starts from its
predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlake.llm import decontaminate, exact_dedup, packing, queries, simhash
from variantlake.llm.common import stored
from variantlake.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject.

    Rows that repeat an id stay together if any of them passes; rows without an id stay.
    """
    scores = queries.quality_scores(docs, read_table(spark, folder, "labels"))
    rejected = (scores.groupBy(F.col("doc_id").alias("rejected")).agg(F.max("score").alias("best"))
                .filter("best < 0.5"))
    return docs.join(rejected, docs["doc_id"] == rejected["rejected"], "left_anti")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, radius=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; rows without an id stay."""
    return decontaminate.without_benchmark_items(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's pieces in sequences of 4096 tokens."""
    return queries.packed(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_contents),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
