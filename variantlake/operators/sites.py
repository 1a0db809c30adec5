"""Site resolution and export filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sites import SITE, canonical_site, site_from_hgvs_g

BASES = ("A", "C", "G", "T")


def filter_exportable(sites: DataFrame, snv_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rows with a complete site and non-empty alleles; with ``snv_only`` also
    single-base A/C/G/T alleles. Returns ``(kept, rejects)``; rejects carry
    ``reason`` 'incomplete site' or 'not SNV'."""
    complete = (F.col("chrom").isNotNull() & F.col("pos").isNotNull() & F.col("ref").isNotNull()
                & F.col("alt").isNotNull() & (F.col("ref") != "") & (F.col("alt") != ""))
    snv = F.col("ref").isin(*BASES) & F.col("alt").isin(*BASES) if snv_only else F.lit(True)
    reason = (F.when(~complete, F.lit("incomplete site"))
              .when(~snv, F.lit("not SNV")))
    tagged = sites.withColumn("reason", reason)
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


def resolve_sites(variants: DataFrame, own: DataFrame, catalog: DataFrame,
                  projected: DataFrame) -> DataFrame:
    """First complete site among the row's own canonical site, the site of the
    catalogue record whose ID equals the description, and the projected SNV.

    Sources are never mixed: all four values come from one source, named in
    ``site_source``. Rows with no complete site are dropped.
    """
    cat = canonical_site(catalog, prefix="c_")
    cat_best = (cat.filter(F.col("c_chrom").isNotNull())
                .groupBy(F.col("vcf_id").alias("description"))
                .agg(F.min_by(F.struct(*[F.col("c_" + c) for c in SITE]), F.col("line_no"))
                     .alias("_cat")))
    g = site_from_hgvs_g(F.col("hgvs_g"))
    j = (variants.join(own, "id", "left")
         .join(cat_best, "description", "left")
         .join(projected.select("id", "hgvs_g"), "id", "left"))
    own_ok = F.col("chrom").isNotNull()
    cat_ok = F.col("_cat").isNotNull()
    hg_ok = g["chrom"].isNotNull()
    pick = {}
    for c in SITE:
        pick[c] = (F.when(own_ok, F.col(c)).when(cat_ok, F.col("_cat.c_" + c))
                   .when(hg_ok, g[c]))
    src = (F.when(own_ok, F.lit("normalised")).when(cat_ok, F.lit("catalogue"))
           .when(hg_ok, F.lit("hgvs")))
    return (j.select("id", *[pick[c].alias(c) for c in SITE], src.alias("site_source"))
            .filter(F.col("site_source").isNotNull()))
