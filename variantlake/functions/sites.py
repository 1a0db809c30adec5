"""Genomic sites: ``(chrom, pos, ref, alt)`` on one genome build, 1-based."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .contigs import canonical_contig

SITE = ("chrom", "pos", "ref", "alt")

# Genomic substitution on a RefSeq chromosome accession: NC_<n>.<v>:g.<pos><ref>><alt>.
HGVS_G_SNV = r"^NC_0*(\d+)\.\d+:g\.(\d+)([ACGT])>([ACGT])$"


def site_complete(chrom: Column, pos: Column, ref: Column, alt: Column) -> Column:
    return chrom.isNotNull() & pos.isNotNull() & ref.isNotNull() & alt.isNotNull()


def canonical_site(df: DataFrame, chrom="chrom", pos="pos", ref="ref", alt="alt",
                   prefix: str = "") -> DataFrame:
    """Replace the four site columns by the canonical site, or four nulls when
    any part is missing. Output columns are ``{prefix}chrom`` ... ``{prefix}alt``."""
    # The canonical contig is computed once in its own column; the four site
    # columns then refer to it instead of repeating the expression.
    df = df.withColumn("_cc", canonical_contig(F.col(chrom)))
    c = F.col("_cc")
    ok = site_complete(c, F.col(pos), F.col(ref), F.col(alt))
    cols = {
        f"{prefix}chrom": F.when(ok, c),
        f"{prefix}pos": F.when(ok, F.col(pos).cast("bigint")),
        f"{prefix}ref": F.when(ok, F.col(ref)),
        f"{prefix}alt": F.when(ok, F.col(alt)),
    }
    return df.withColumns(cols).drop("_cc")


def site_from_hgvs_g(hgvs_g: Column) -> dict[str, Column]:
    """Site of a genomic SNV in ``NC_`` notation; four nulls for anything else."""
    ok = hgvs_g.rlike(HGVS_G_SNV)
    num = F.regexp_extract(hgvs_g, HGVS_G_SNV, 1)
    chrom = F.when(num == "23", F.lit("X")).when(num == "24", F.lit("Y")).otherwise(num)
    return {
        "chrom": F.when(ok, chrom),
        "pos": F.when(ok, F.regexp_extract(hgvs_g, HGVS_G_SNV, 2).cast("bigint")),
        "ref": F.when(ok, F.regexp_extract(hgvs_g, HGVS_G_SNV, 3)),
        "alt": F.when(ok, F.regexp_extract(hgvs_g, HGVS_G_SNV, 4)),
    }


def site_id(chrom: Column, pos: Column, ref: Column, alt: Column) -> Column:
    """``chrom-pos-ref-alt``; null when any part is null."""
    return F.concat(chrom, F.lit("-"), pos.cast("string"), F.lit("-"), ref, F.lit("-"), alt)
