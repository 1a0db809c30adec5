"""The text operators applied to the tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.tables import read_table
from . import (decontaminate, exact_dedup, language, packing, pii, quality, secrets, simhash,
               suffix_dedup, top_k, warc)
from .common import checkpointed, remainder


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = language.fit(docs.filter(~held_out))
    return (language.predict(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def archived_pages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Pages written to WARC archives (below ``out_dir`` or the checkpoint folder) and read back."""
    pages = read_table(spark, folder, "pages")
    out_dir = out_dir or f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    back = warc.read_archives(warc.write_archives(pages, out_dir), out_dir)
    id_type = pages.schema["page_id"].dataType
    response = F.col("payload").isNotNull()
    return back.select(
        F.col("record_id").cast(id_type).alias("page_id"),
        F.when(response, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long")
        .alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type", F.col("refers_to").cast(id_type).alias("refers_to"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints are at most 3 bits apart."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 3) == 1
    scored = quality_scores(docs, read_table(spark, folder, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every document, learnt from all given ``labels``."""
    measured = checkpointed(quality.text_statistics(docs))
    labelled = measured.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return quality.score(measured, quality.fit(labelled))


def packed_sequences(spark: SparkSession, folder: str,
                     tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 4096 tokens."""
    return packed(read_table(spark, folder, "documents"),
                  tokenizer_path or packing.default_tokenizer())


def packed(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The places of the pieces of ``docs``, with a checksum of their ids."""
    pieces = packing.token_pieces(docs, tokenizer_path)
    return (packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                    "ids_crc32", "sequence_id", "offset"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return decontaminate.benchmark_matches(read_table(spark, folder, "documents"),
                                           read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of rule-based spans, and all spans."""
    found = pii.personal_data(read_table(spark, folder, "documents"))

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(pii.joined(F.col("base")), 256).alias("base_sha256"),
        pii.joined(F.concat("base", "added")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return (suffix_dedup.without_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k.top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; the forest learns from the candidates of half of them."""
    docs = read_table(spark, folder, "documents")
    found = checkpointed(secrets.candidates(docs, secrets.common_words(docs)))
    half = docs.filter(remainder("doc_id", 2) == 0)
    return secrets.secrets(found, secrets.findings_by_rule(found, half))
