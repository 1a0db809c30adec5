"""Sites of variants that are described by gene and coding change, without a transcript.

``GENE (c.35G>A)`` doesn't say which transcript it counts on. Other descriptions of the gene name
its transcripts. The change is projected through each of them, and where all that can
place it agree, the site is certain enough to annotate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.descriptions import cdna_change, gene_symbol, transcript_change
from ..functions.sites import SITE, site_from_hgvs_g
from ..functions.text import strip_ws
from .projection import project_changes
from .transcript_sites import named_transcripts


def recovered_sites(variants: DataFrame, sites: DataFrame, exons: DataFrame) -> DataFrame:
    """``id, gene, change, n_transcripts, status, hgvs_g, chrom, pos, ref, alt`` of each such variant.

    ``sites`` has the sites already known; variants with one are left out. ``status`` is ``unknown gene``
    if no description names a transcript of the gene, ``not projected`` if none of them can place the
    change, ``ambiguous`` if they place it differently and else ``recovered``. Only then is ``hgvs_g`` set, and the
    site if the change is a substitution. Gene and change are looked up once, however many
    variants share them.
    """
    desc = strip_ws(F.col("description"))
    asked = (variants.filter(transcript_change(desc).isNull())
             .select("id", gene_symbol(desc).alias("gene"), cdna_change(desc).alias("change"))
             .filter("gene is not null and change is not null")
             .join(sites.filter("chrom is not null"), "id", "left_anti"))
    tried = (asked.select("gene", "change").distinct().join(named_transcripts(variants), "gene")
             .withColumn("tx_change", F.concat_ws(":", "tx_ac", "change")))
    places = (tried.join(project_changes(tried, exons), "tx_change").groupBy("gene", "change")
              .agg(F.count(F.lit(1)).alias("n_transcripts"), F.min("hgvs_g").alias("first"),
                   F.max("hgvs_g").alias("last")))
    out = asked.join(places, ["gene", "change"], "left").withColumn(
        "status", F.when(F.col("n_transcripts").isNull(), "unknown gene")
        .when(F.col("first").isNull(), "not projected")
        .when(F.col("first") != F.col("last"), "ambiguous").otherwise("recovered"))
    out = out.withColumn("hgvs_g", F.when(F.col("status") == "recovered", F.col("first")))
    site = site_from_hgvs_g(F.col("hgvs_g"))
    return out.select("id", "gene", "change", F.coalesce("n_transcripts", F.lit(0)).alias("n_transcripts"),
                      "status", "hgvs_g", *[site[c].alias(c) for c in SITE])
