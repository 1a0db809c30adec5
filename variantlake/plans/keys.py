"""Key derivation, contig harmonisation, site resolution and genome projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import descriptions as d
from ..functions.contigs import canonical_contig, contig_rank
from ..functions.sites import SITE, site_from_hgvs_g
from ..functions.text import strip_ws
from ..operators import projection as pj
from ..operators import service_answers as sa
from ..operators.ordering import dense_index
from ..operators.recovered_sites import recovered_sites as _recovered_sites
from ..operators.sites import filter_exportable as _filter_exportable
from ..operators.sites import resolve_sites as _resolve_sites
from ..operators.transcript_sites import transcript_changes_at
from ..sources.vcf import CLINICAL_CATALOG, catalog_records
from .common import clinical_records, complete, tables, variant_sites


def _descriptions(t) -> DataFrame:
    return t.variants.select("description").filter(F.col("description").isNotNull()).distinct()


def variant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gene, cDNA and protein-change keys of each distinct description."""
    desc = F.col("description")
    return (_descriptions(tables(spark, folder))
            .withColumn("gene", d.paren_gene(desc))
            .withColumn("hgvs_c", d.cdna_change(desc))
            .withColumn("hgvs_p", d.protein_change(desc))
            .withColumn("aa3", d.protein_change_aa3(F.col("hgvs_p")))
            .withColumn("aa1", d.protein_change_aa1(F.col("aa3"))))


def transcript_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned ``accession:change`` key of each distinct description."""
    return (_descriptions(tables(spark, folder))
            .withColumn("tx_change", d.transcript_change(F.col("description"))))


def gene_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Gene symbol of each distinct description."""
    return (_descriptions(tables(spark, folder))
            .withColumn("gene", d.gene_symbol(F.col("description"))))


def annotation_worklist(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct descriptions cut at the first space, for an external effect predictor.

    With ``out_dir`` the entries are written one per line.
    """
    t = tables(spark, folder)
    out = (t.variants.filter(F.col("description").isNotNull())
           .select(d.worklist_entry(F.col("description")).alias("entry")).distinct())
    if out_dir:
        out.write.mode("overwrite").text(out_dir)
    return out


def harmonize_contigs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and canonical contig of every variant."""
    t = tables(spark, folder)
    return t.variants.select("id", F.col("chrom").alias("chrom_raw"),
                             canonical_contig(F.col("chrom")).alias("chrom"))


def best_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Preferred genome accession per transcript."""
    return pj.best_alignment(tables(spark, folder).exons)


def projected(t) -> tuple[DataFrame, DataFrame]:
    return pj.project_to_genome(t.variants, t.exons)


def project_to_genome(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """Genomic change of each variant's transcript change, or the reason it has none.

    With ``rejects_dir`` the ``(description, reason)`` rejects are written there.
    """
    out, rejects = projected(tables(spark, folder))
    if rejects_dir:
        rejects.write.mode("overwrite").parquet(rejects_dir)
    return out


def sites_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """SNV site and status per worklist entry from the normaliser's stored answers."""
    return sa.sites_from_responses(annotation_worklist(spark, folder),
                                   tables(spark, folder).coordinate_responses)


def coordinate_source_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each variant's projected genomic change beside the outside service's, to find wrong coordinates."""
    t = tables(spark, folder)
    entries = t.variants.select("id", d.worklist_entry(strip_ws(F.col("description"))).alias("entry"))
    out, _ = projected(t)
    return sa.compare_coordinates(out.select("id", "hgvs_g").join(entries, "id"),
                                  sa.coordinate_answers(t.coordinate_responses))


def sites_of_variants(t) -> DataFrame:
    """``id, chrom, pos, ref, alt``: each variant's own canonical site, else its projected SNV's."""
    own = variant_sites(t)
    proj, _ = projected(t)
    g = site_from_hgvs_g(F.col("hgvs_g"))
    j = own.join(proj.select("id", "hgvs_g"), "id", "left")
    has_own = F.col("chrom").isNotNull()
    return j.select("id", *[F.when(has_own, F.col(c)).otherwise(g[c]).alias(c) for c in SITE])


def genomic_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Each variant's own canonical site, else the site of its projected SNV."""
    return sites_of_variants(tables(spark, folder))


def recovered_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sites of variants described by gene and coding change only, through the gene's known transcripts."""
    t = tables(spark, folder)
    return _recovered_sites(t.variants, variant_sites(t), t.exons)


def site_transcript_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Transcript, region and coding change of every substitution in the warehouse or clinical catalogue."""
    t = tables(spark, folder)
    sites = sites_of_variants(t).select(*SITE).union(clinical_records(t).select(*SITE))
    return transcript_changes_at(sites, t.exons)


def genomic_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sites with their 1-based rank in genomic order."""
    t = tables(spark, folder)
    sites = complete(variant_sites(t)).select(*SITE).distinct() \
        .withColumn("_rank", contig_rank(F.col("chrom")))
    ranked = dense_index(sites, ["_rank", "chrom", "pos", "ref", "alt"],
                         [F.col("_rank"), F.col("chrom"), F.floor(F.col("pos") / (1 << 20))],
                         out="ord", start=1)
    return ranked.select(*SITE, "ord")


def filter_exportable(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """Variants with a complete single-base SNV site, ready for VCF export."""
    t = tables(spark, folder)
    kept, rejects = _filter_exportable(variant_sites(t), snv_only=True)
    if rejects_dir:
        rejects.write.mode("overwrite").parquet(rejects_dir)
    return kept.select("id", *SITE)


def resolve_sites(spark: SparkSession, folder: str) -> DataFrame:
    """First complete site per variant among its own, its catalogue record's and
    its projected SNV's; variants with none are dropped."""
    t = tables(spark, folder)
    own = variant_sites(t)
    cat = catalog_records(t.vcf_lines, CLINICAL_CATALOG)
    proj, _ = projected(t)
    return _resolve_sites(t.variants.select("id", "description"), own, cat, proj)
