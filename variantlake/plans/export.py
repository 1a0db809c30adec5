"""VCF exports and reading a cohort VCF back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.contigs import canonical_contig
from ..functions.sites import SITE
from ..operators import vcf_export as vx
from ..operators.annotate import annotate_clinical
from ..sources.vcf import parse_vcf
from .common import clinical_records, tables, variant_sites
from .warehouse import cohort_rows_per_variant

RECORD_COLUMNS = ["chrom", "pos", "vcf_id", "ref", "alt", "qual", "filter", "info"]


def _sorted(records: DataFrame) -> DataFrame:
    keys = vx.genomic_order(records)
    return records.orderBy(*keys)


def annotated_cohort(t) -> DataFrame:
    sites = variant_sites(t).join(t.variants.select("id", "clinvar_id"), "id")
    return annotate_clinical(sites, clinical_records(t), with_line=True)


def _shards(spark: SparkSession, shards: int | None) -> int:
    """The given number of files, else as many as the session shuffles to."""
    return shards or int(spark.conf.get("spark.sql.shuffle.partitions"))


def cohort_vcf_export(spark: SparkSession, folder: str, label: str = "SOMATIC",
                      out_dir: str | None = None, shards: int | None = None) -> DataFrame:
    """VCF records of the cohort ``label``, one per site, genomically sorted.

    The sample count is the cohort's observation rows at the site. With
    ``out_dir`` the VCF is written as ``shards`` sorted files with headers.
    """
    t = tables(spark, folder)
    rows = annotated_cohort(t).join(cohort_rows_per_variant(t, label), "id")
    recs = vx.cohort_sites(rows, label, weight="_rows")
    if out_dir:
        vx.write_vcf(recs, out_dir, vx.COHORT_HEADER, _shards(spark, shards))
    return _sorted(recs.select(*RECORD_COLUMNS, "sample_count", "clinvar_match"))


def sites_vcf_export(spark: SparkSession, folder: str, out_dir: str | None = None,
                     shards: int | None = None) -> DataFrame:
    """Sites-only VCF records: first row per unique site with its present annotations."""
    recs = vx.unique_sites(annotated_cohort(tables(spark, folder)))
    if out_dir:
        vx.write_vcf(recs, out_dir, vx.SITES_HEADER, _shards(spark, shards))
    return _sorted(recs.select(*RECORD_COLUMNS))


def genotype_vcf_export(spark: SparkSession, folder: str, out_dir: str | None = None,
                        sample: str = "SAMPLE", shards: int | None = None) -> DataFrame:
    """Single-sample VCF records, one per variant x location x tumour type row.

    A variant with a contig and a position is kept when an allele is missing.
    """
    t = tables(spark, folder)
    obs = (t.variants.select("id", canonical_contig(F.col("chrom")).alias("chrom"), "pos", "ref",
                             "alt")
           .join(t.variant_locations.select("id", "allele_fraction"), "id", "left")
           .join(t.variant_tumors.select("id", "tumor_name"), "id", "left"))
    recs = vx.genotype_records(obs)
    if out_dir:
        vx.write_vcf(recs, out_dir, vx.GENOTYPE_HEADER, _shards(spark, shards), prefixed=False,
                     sample=sample)
    return _sorted(recs)


def cohort_summary_from_vcf(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip: the clinical catalogue's records as a cohort, written as cohort
    VCF lines and read back into the eight-column site summary."""
    t = tables(spark, folder)
    cohort = clinical_records(t).select(*SITE, F.col("line_no").alias("id"), "info",
                                        F.col("vcf_id").alias("cat_vcf_id"),
                                        F.lit(True).alias("clinvar_match"))
    recs = vx.cohort_sites(cohort, "CATALOG")
    lines = vx.vcf_lines(recs).select(F.monotonically_increasing_id().alias("line_no"), "line")
    parsed, _ = parse_vcf(lines)
    return vx.read_cohort_summary(parsed)
