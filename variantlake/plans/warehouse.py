"""Queries over the warehouse snapshot: extracts, classification, cohorts, genes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sample_types import GERMLINE, SOMATIC, origin_basic
from ..functions.sites import SITE, site_id
from ..operators import classify as cls
from ..operators import extract as ex
from ..operators import genes
from ..operators.annotate import annotate_clinical, flag_qc_sites, significance_sites
from ..sources.delimited import write_delimited
from .common import clinical_records, complete, observations, report_rows, tables, variant_sites


def extract_observations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flattened warehouse observations; with ``out_dir`` also written as CSV with a header."""
    obs = observations(tables(spark, folder))
    if out_dir:
        write_delimited(obs, out_dir)
    return obs


def classify_and_split_cohorts(spark: SparkSession, folder: str,
                               out_dir: str | None = None) -> DataFrame:
    """QC summary per origin class of the observations.

    The summary is computed from per-variant counts (``observation_origin_counts``),
    so the observation rows are only built when cohorts are written. With ``out_dir`` the somatic and germline cohorts are written in one pass
    under ``cohorts/origin=...`` and the summary under ``qc``; unknown rows
    are counted in the summary and written to neither cohort.
    """
    t = tables(spark, folder)
    counts = cls.observation_origin_counts(t.variants, t.variant_locations, t.variant_reports,
                                           t.reports, t.samples)
    qc = cls.cohort_qc_from_counts(counts)
    if out_dir:
        classified = cls.classify_by_sample(observations(t))
        cls.write_cohorts(classified, os.path.join(out_dir, "cohorts"))
        write_delimited(qc, os.path.join(out_dir, "qc"))
    return qc


def cohort_qc_summary(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quality per origin class: rows at sites of the QC list, mean quality and allele fraction.

    A class needs review when over 5% of its rows are flagged. With
    ``out_dir`` the summary is also written there.
    """
    t = tables(spark, folder)
    bad = significance_sites(clinical_records(t), "not_provided")
    measures = (flag_qc_sites(variant_sites(t), bad).select("id", "qc_flag")
                .join(t.variants.select("id", F.col("qual").alias("call_quality")), "id"))
    rows = cls.classify_by_sample(observations(t)).select("id", "origin", "allele_fraction")
    out = cls.cohort_qc_summary(rows.join(measures, "id"), qc_flag="qc_flag", qual="call_quality")
    if out_dir:
        write_delimited(out, out_dir)
    return out


def extract_tumor_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with tumour type, ICD-10 code, sample and significance, sorted."""
    t = tables(spark, folder)
    return ex.extract_tumor_observations(t.variants, t.variant_tumors, t.variant_reports,
                                         t.reports, t.samples, t.variant_locations)


def clean_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Variants with textual null spellings turned into nulls and ``source='BD'``."""
    t = tables(spark, folder)
    return ex.clean_nulls(t.variants).select(
        "id", "description", "change_type", "note", "clinvar_id", "chrom", "ref", "alt",
        "filter", "variant_type", "source")


def classify_by_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Origin class of every sample from its sample type."""
    t = tables(spark, folder)
    return cls.classify_by_sample(t.samples.select("sample_id", "sample_type")) \
        .select("sample_id", "origin")


def classify_by_sample_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Origin class of every lab export row with the extended rules."""
    t = tables(spark, folder)
    return cls.classify_by_sample(t.lab_exports, tumor_type="tumor_type") \
        .select("export_file", "row_no", "origin")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Samples per stored sample-type value, null included."""
    return cls.class_counts(tables(spark, folder).samples, "sample_type")


def cohort_ids(t, origins=(SOMATIC, GERMLINE)) -> DataFrame:
    """Distinct variant ids with at least one report row in the given cohorts.

    Deduplicating ids first collapses hot variants before any shuffle.
    """
    rows = report_rows(t)
    return (rows.filter(origin_basic(F.col("sample_type")).isin(*origins))
            .select("id").distinct())


def frequency_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sites of both cohorts with a ``chrom-pos-ref-alt`` lookup id."""
    t = tables(spark, folder)
    sites = complete(variant_sites(t)).join(cohort_ids(t), "id", "left_semi")
    return (sites.select(*SITE).distinct()
            .select(site_id(*[F.col(c) for c in SITE]).alias("variant_id"), *SITE))


def top_genes(spark: SparkSession, folder: str, label: str = "SOMATIC", k: int = 30) -> DataFrame:
    """The ``k`` genes with most report rows in the cohort ``label``.

    Rows are counted per variant id before the join with descriptions, so a
    variant holding a large share of all links is one row in that join.
    """
    t = tables(spark, folder)
    origin = cls.LABEL_ORIGINS[label]
    per_id = (report_rows(t).filter(origin_basic(F.col("sample_type")) == origin)
              .groupBy("id").agg(F.count(F.lit(1)).alias("_rows")))
    rows = per_id.join(t.variants.select("id", "description"), "id")
    return genes.top_genes(rows, label, k, weight="_rows")


def cohort_rows_per_variant(t, label: str = "SOMATIC") -> DataFrame:
    """``id, _rows``: observation rows per variant in the cohort ``label``.

    Equals counting the classified rows of the flattened observations, without
    building them: cohort report rows per id times location rows per id (one
    when there are none). Each side is aggregated before the join.
    """
    origin = cls.LABEL_ORIGINS[label]
    reports_per_id = (report_rows(t).filter(origin_basic(F.col("sample_type")) == origin)
                      .groupBy("id").agg(F.count(F.lit(1)).alias("_reports")))
    locations_per_id = t.variant_locations.groupBy("id").agg(F.count(F.lit(1)).alias("_locs"))
    return (reports_per_id.join(locations_per_id, "id", "left")
            .select("id", (F.col("_reports") * F.coalesce(F.col("_locs"), F.lit(1))).alias("_rows")))


def cohort_site_counts(spark: SparkSession, folder: str, label: str = "SOMATIC") -> DataFrame:
    """Per distinct site of a cohort: joined rows and whether any matched the catalogue.

    A cohort row is an observation (variant x location link x report), so a
    variant contributes its cohort report rows times its location rows (at
    least one). Both are counted per variant id first, so a hot variant is one
    row before the join with its annotations.
    """
    t = tables(spark, folder)
    per_id = cohort_rows_per_variant(t, label)
    annotated = annotate_clinical(variant_sites(t), clinical_records(t))
    j = complete(annotated).join(per_id, "id")
    return (j.groupBy(*SITE)
            .agg(F.sum("_rows").alias("sample_count"),
                 F.max(F.col("clinvar_match").cast("int")).alias("clinvar_match"))
            .withColumn("label", F.lit(label)))


def tumor_rows(t) -> DataFrame:
    return t.variants.select("id", "description").join(
        t.variant_tumors.select("id", "tumor_name", "icd10"), "id")


def tumor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Variant-tumour rows with a cleaned tumour group and a gene."""
    g = genes.tumor_groups(tumor_rows(tables(spark, folder)))
    return g.select("id", "tumor_group", "gene")


def top_genes_per_group(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per tumour group the ``k`` genes with most variant-tumour rows.

    Every non-empty group is ranked, material labels included.
    """
    g = genes.tumor_groups(tumor_rows(tables(spark, folder)), drop_materials=False)
    return genes.top_genes_per_group(g, k).select("tumor_group", "gene", "n", "rank")


def gene_tissue_map(spark: SparkSession, folder: str) -> DataFrame:
    """Gene counts per tumour group rolled up to tissues.

    A group's tissue comes from the ICD-10 block of its tumour type's code;
    groups whose code falls in no neoplasm block are ``UNKNOWN``.
    """
    from ..functions.icd10 import icd10_tissue
    rows = genes.tumor_groups(tumor_rows(tables(spark, folder)))
    counts = rows.groupBy("tumor_group", "gene").agg(F.count(F.lit(1)).alias("n"))
    mapping = (rows.select("tumor_group", icd10_tissue(F.col("icd10")).alias("tissue"))
               .filter(F.col("tissue").isNotNull()).distinct())
    return genes.gene_tissue_map(counts, mapping)


def code_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """One lower-cased tumour label per ICD-10 code, the last link row winning."""
    t = tables(spark, folder)
    return genes.code_dictionary(t.variant_tumors, "icd10", "tumor_name",
                                 ["id", "tumor_type_id"])


def actionable_somatic_genes(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """Genes with most somatic report rows whose site has an actionable clinical annotation.

    Warehouse extract, sample-type classification, clinical annotation by site,
    keyword screen of the INFO text and a top-k by gene.
    """
    from ..operators.annotate import ACTIONABLE_KEYWORDS
    t = tables(spark, folder)
    annotated = annotate_clinical(variant_sites(t), clinical_records(t))
    text = F.lower(F.col("info"))
    hit = F.lit(False)
    for kw in ACTIONABLE_KEYWORDS:
        hit = hit | text.contains(kw)
    actionable = annotated.filter(hit).select("id").distinct()
    per_id = (report_rows(t).filter(origin_basic(F.col("sample_type")) == SOMATIC)
              .join(actionable, "id", "left_semi")
              .groupBy("id").agg(F.count(F.lit(1)).alias("_rows")))
    rows = per_id.join(t.variants.select("id", "description"), "id")
    from ..functions.descriptions import gene_symbol
    from pyspark.sql import Window
    counts = (rows.withColumn("gene", gene_symbol(F.col("description")))
              .filter(F.col("gene").isNotNull())
              .groupBy("gene").agg(F.sum("_rows").alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc("gene")).limit(k)
    return top.select("gene", "n", F.row_number().over(
        Window.orderBy(F.desc("n"), F.asc("gene"))).alias("rank"))
