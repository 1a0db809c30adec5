"""Catalogue loads into the warehouse: staging upsert and merge into variants.

A relational upsert is expressed as a new snapshot: per key the winning
record is chosen with an aggregate (``max_by``) instead of row-by-row
``ON DUPLICATE KEY`` updates, and the merge writes a new variants table
beside the old one, so a stopped run can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.info import info_value
from .ordering import dense_index, line_buckets, site_buckets

STAGING_COLUMNS = ["chrom", "pos", "ref", "alt", "qual", "filter", "variant_type", "source",
                   "variant"]

# Labels given to catalogue rows inserted into the variants table.
INSERTED_VARIANT_TYPE = "single nucleotide variant"
INSERTED_NOTE = "Data loaded from ClinVar VCF"
CATALOG_SOURCE = "ClinVar"


def staging_records(records: DataFrame, source: str = CATALOG_SOURCE) -> DataFrame:
    """Typed staging rows, one per catalogue record, with ``line_no`` kept.

    A missing ID ('.') becomes ``CV_<n>``, n being the record's 0-based index
    in file order; missing QUAL is 0.0, missing FILTER is PASS and a missing
    CLNVC type is ND.
    """
    indexed = dense_index(records, ["line_no"], line_buckets(), out="_idx")
    return indexed.select(
        "line_no",
        F.regexp_replace(F.col("chrom"), r"^(?i)chr", "").alias("chrom"),
        "pos", "ref", "alt",
        F.coalesce(F.col("qual"), F.lit(0.0)).alias("qual"),
        F.when(F.col("filter").isNull() | (F.col("filter") == "."), F.lit("PASS"))
         .otherwise(F.col("filter")).alias("filter"),
        F.coalesce(info_value(F.col("info"), "CLNVC"), F.lit("ND")).alias("variant_type"),
        F.lit(source).alias("source"),
        F.when(F.col("vcf_id") == ".", F.concat(F.lit("CV_"), F.col("_idx").cast("string")))
         .otherwise(F.col("vcf_id")).alias("variant"))


def stage_catalog(records: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """One staging row per site; the record latest in the file wins."""
    st = staging_records(records)
    payload = [c for c in STAGING_COLUMNS if c not in ("chrom", "pos", "ref", "alt")] + ["line_no"]
    best = (st.groupBy("chrom", "pos", "ref", "alt")
            .agg(F.max_by(F.struct(*payload), F.col("line_no")).alias("_w")))
    out = best.select("chrom", "pos", "ref", "alt", *[F.col("_w." + c).alias(c) for c in payload])
    return out if keep_line_no else out.drop("line_no")


def write_staging(staging: DataFrame, path: str) -> None:
    """Replace the staging table contents (rerunning gives the same table)."""
    staging.write.mode("overwrite").parquet(path)


MERGED_COLUMNS = ["id", "description", "chrom", "pos", "ref", "alt", "qual", "filter",
                  "variant_type", "source", "note", "action"]


def merge_catalog(variants: DataFrame, staging: DataFrame) -> DataFrame:
    """New variants snapshot with ``action`` updated / unchanged / inserted.

    Staging rows match variants by ``variant`` = ``description``. A matched
    variant without a contig takes the site and quality fields of the matching
    staging row latest in the file; other variants keep their values. Staging
    rows matching no variant are inserted with ids above the current maximum,
    numbered in staging key order.
    """
    fields = ["chrom", "pos", "ref", "alt", "qual", "filter", "variant_type", "source"]
    best = (staging.groupBy("variant")
            .agg(F.max_by(F.struct(*fields), F.col("line_no")).alias("_s")))
    v = variants.select("id", "description", *fields, "note")
    j = v.join(best, v["description"] == best["variant"], "left")
    take = F.col("_s").isNotNull() & F.col("chrom").isNull()
    existing = j.select(
        "id", "description",
        *[F.when(take, F.col("_s." + c)).otherwise(F.col(c)).alias(c) for c in fields],
        "note",
        F.when(take, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"))
    descriptions = variants.select(F.col("description").alias("variant")).distinct()
    new = staging.join(descriptions, "variant", "left_anti")
    max_id = variants.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = dense_index(new, ["chrom", "pos", "ref", "alt", "line_no"], site_buckets(),
                           out="_k", start=1)
    inserted = numbered.select(
        (max_id + F.col("_k")).alias("id"),
        F.col("variant").alias("description"),
        "chrom", "pos", "ref", "alt", "qual", "filter",
        F.lit(INSERTED_VARIANT_TYPE).alias("variant_type"),
        "source",
        F.lit(INSERTED_NOTE).alias("note"),
        F.lit("inserted").alias("action"))
    return existing.unionByName(inserted).select(*MERGED_COLUMNS)


def merge_counts(merged: DataFrame) -> DataFrame:
    """Rows per action: how many variants were updated and inserted."""
    return merged.groupBy("action").agg(F.count(F.lit(1)).alias("n"))


def write_snapshot(merged: DataFrame, path: str) -> None:
    """Write the merged snapshot to its own folder; the old snapshot is untouched."""
    merged.drop("action").write.mode("overwrite").parquet(path)
