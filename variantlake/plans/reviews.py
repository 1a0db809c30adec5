"""Queries that review the warehouse against itself, the catalogues and published studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sample_types import GERMLINE, SOMATIC, origin_basic
from ..operators import frequency as fq
from ..operators import genes, reviews
from .common import clinical_records, report_rows, tables
from .frequency import population_records
from .keys import sites_of_variants


def duplicate_patients_report(spark: SparkSession, folder: str) -> DataFrame:
    """Patients stored more than once under one national id, and the columns they differ in."""
    return reviews.duplicates(tables(spark, folder).patients, "national_id", "patient_id")


def significance_review(spark: SparkSession, folder: str) -> DataFrame:
    """Variants whose recorded significance disagrees with the clinical catalogue."""
    t = tables(spark, folder)
    return reviews.significance_review(sites_of_variants(t), t.variant_locations, t.variant_reports,
                                       clinical_records(t))


def cohort_allele_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sites of each cohort by population frequency, to screen rare somatic candidates."""
    t = tables(spark, folder)
    cohort_ids = (report_rows(t).select("id", origin_basic(F.col("sample_type")).alias("cohort"))
                  .filter(F.col("cohort").isin(SOMATIC, GERMLINE)).distinct())
    sites = sites_of_variants(t).filter(F.col("chrom").isNotNull()).join(cohort_ids, "id")
    return reviews.frequency_report(sites, fq.site_frequencies(population_records(t)),
                                    [SOMATIC, GERMLINE])


def somatic_findings(t) -> DataFrame:
    """``national_id, sample_id, id``: each variant once per somatic sample of a known patient.

    Links are reduced to distinct pairs of variant and sample before patients are joined.
    """
    pairs = (report_rows(t).filter(origin_basic(F.col("sample_type")) == SOMATIC)
             .select("id", "sample_id").distinct())
    return (pairs.join(t.samples.select("sample_id", "patient_id"), "sample_id")
            .join(t.patients.select("patient_id", "national_id"), "patient_id")
            .select("national_id", "sample_id", "id"))


def cohort_vs_study_genes(spark: SparkSession, folder: str, study: str = "atlas_pan_tumoral",
                          panel: str = "panel_500") -> DataFrame:
    """How often each gene of a published study is mutated in the somatic cohort's people."""
    t = tables(spark, folder)
    published = t.study_gene_stats.filter((F.col("study_id") == study) & (F.col("panel_id") == panel))
    found = somatic_findings(t).join(t.variants.select("id", "description"), "id")
    return reviews.compare_with_study(found, published)


def rank_mutated_genes(spark: SparkSession, folder: str, study: str = "atlas_pan_tumoral",
                       panel: str = "panel_500", q: float = 0.05) -> DataFrame:
    """Significantly mutated genes of a published study and panel, highest mutation rate first."""
    return genes.rank_mutated_genes(tables(spark, folder).study_gene_stats, study, panel, q)
