"""Inputs that several queries derive from the same tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sites import canonical_site
from ..operators.extract import extract_observations
from ..operators.joins import left_join_spreading_nulls
from ..sources.tables import Tables
from ..sources.vcf import CLINICAL_CATALOG, catalog_records


def observations(t: Tables) -> DataFrame:
    """The flattened warehouse: one row per variant x location x report."""
    return extract_observations(t.variants, t.variant_locations, t.variant_reports,
                                t.reports, t.samples, t.patients, t.addresses)


def report_rows(t: Tables) -> DataFrame:
    """Variant x report rows with the report's sample type (inner joins)."""
    return (t.variant_reports.select("id", "report_id")
            .join(t.reports.select("report_id", "sample_id"), "report_id")
            .join(t.samples.select("sample_id", "sample_type"), "sample_id")
            .select("id", "report_id", "sample_id", "sample_type"))


def all_report_rows(t: Tables) -> DataFrame:
    """Like ``report_rows``, but a link stays when its report or sample is unknown."""
    linked = (t.variant_reports.select("id", "report_id")
              .join(t.reports.select("report_id", "sample_id"), "report_id", "left"))
    return left_join_spreading_nulls(linked, t.samples.select("sample_id", "sample_type"),
                                     "sample_id")


def variant_sites(t: Tables) -> DataFrame:
    """``id, chrom, pos, ref, alt`` of every variant, the site canonical or all null."""
    return canonical_site(t.variants.select("id", "chrom", "pos", "ref", "alt"))


def clinical_records(t: Tables) -> DataFrame:
    """Parsed clinical catalogue with canonical contigs (incomplete sites null)."""
    recs = catalog_records(t.vcf_lines, CLINICAL_CATALOG)
    return canonical_site(recs)


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def complete(df: DataFrame) -> DataFrame:
    return df.filter(F.col("chrom").isNotNull())
