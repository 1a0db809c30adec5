"""Where genomic substitutions lie in transcripts: the way back from genome to transcript.

Every base between the first and last exon of a transcript belongs to its nearest exon, so each
exon is widened by half of the introns beside it and one interval join finds exon, offset
and change at once. Sites and exons meet in bins of the genome. A bin holds few
distinct sites however many records name them, so no bin grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.contigs import canonical_contig
from ..functions.descriptions import gene_symbol, transcript_change
from ..functions.sites import SITE
from .projection import best_alignment

BIN_BITS = 14  # a bin spans 16,384 bases
SPLICE_SITE, SPLICE_REGION = 2, 8  # bases into the intron


def named_transcripts(variants: DataFrame) -> DataFrame:
    """``gene, tx_ac``: the transcripts that variant descriptions name for each gene."""
    return (variants.select(gene_symbol(F.col("description")).alias("gene"), F.substring_index(
        transcript_change(F.col("description")), ":", 1).alias("tx_ac")).dropna().distinct())


def exon_reach(exons: DataFrame) -> DataFrame:
    """Exons of each transcript's preferred alignment with ``lo, hi``, the bases they are nearest to.

    The middle base of an intron belongs to the exon before it in reading direction.
    """
    own = (exons.dropDuplicates(["tx_ac", "alt_ac", "tx_start"])
           .join(best_alignment(exons), ["tx_ac", "alt_ac"]))
    transcript = Window.partitionBy("tx_ac")
    along = transcript.orderBy("g_start")
    before = F.greatest(F.col("g_start") - F.lag("g_end").over(along) - 1, F.lit(0))
    after = F.greatest(F.lead("g_start").over(along) - F.col("g_end") - 1, F.lit(0))
    minus = (F.col("strand") < 0).cast("int")
    return own.select(
        "tx_ac", "strand", "tx_start", "g_start", "g_end", "gapped",
        canonical_contig(F.col("alt_ac")).alias("chrom"),
        F.min("cds_start").over(transcript).alias("cds_start"), F.max("cds_end").over(transcript).alias("cds_end"),
        (F.col("g_start") - F.coalesce(F.floor((before + minus) / 2), F.lit(0))).alias("lo"),
        (F.col("g_end") + F.coalesce(F.floor((after + 1 - minus) / 2), F.lit(0))).alias("hi"))


def _position(t: Column, offset: Column) -> Column:
    """A transcript position as the notation writes it: -12, 35, 35+2, 36-1 or *7."""
    base = (F.when(F.col("cds_start").isNull(), t.cast("string"))
            .when(t < F.col("cds_start"), F.concat(F.lit("-"), (F.col("cds_start") - t).cast("string")))
            .when(t > F.col("cds_end"), F.concat(F.lit("*"), (t - F.col("cds_end")).cast("string")))
            .otherwise((t - F.col("cds_start") + 1).cast("string")))
    return F.concat(base, F.when(offset > 0, F.lit("+")).otherwise(""),
                    F.when(offset != 0, offset.cast("string")).otherwise(""))


def _region(t: Column, offset: Column) -> Column:
    depth = F.abs(offset)
    return (F.when(depth > SPLICE_REGION, "intron").when(depth > SPLICE_SITE, "splice region")
            .when(depth > 0, "splice site").when(F.col("cds_start").isNull(), "non-coding exon")
            .when(t < F.col("cds_start"), "5' UTR").when(t > F.col("cds_end"), "3' UTR").otherwise("coding"))


def transcript_changes_at(sites: DataFrame, exons: DataFrame) -> DataFrame:
    """``chrom, pos, ref, alt, tx_ac, region, tx_change`` of every distinct single-base substitution.

    One row per site and transcript it lies in; a site in none has one row with region
    ``outside``. ``tx_change`` is null where the exon's alignment has gaps. Sites that are incomplete
    or change more than one base are left out.
    """
    snvs = (sites.select(*SITE).filter("chrom is not null and pos is not null and ref != alt")
            .filter(F.col("ref").rlike("^[ACGT]$") & F.col("alt").rlike("^[ACGT]$")).distinct()
            .withColumn("bin", F.shiftright("pos", BIN_BITS)))
    reach = exon_reach(exons)
    reach = (reach.withColumn("bin", F.explode(F.sequence(F.shiftright("lo", BIN_BITS), F.shiftright("hi", BIN_BITS))))
             .withColumnRenamed("chrom", "contig").withColumnRenamed("bin", "covered"))
    here = ((F.col("chrom") == F.col("contig")) & (F.col("bin") == F.col("covered"))
            & F.col("pos").between(F.col("lo"), F.col("hi")))
    nearest = F.least(F.greatest("pos", "g_start"), "g_end")
    minus = F.col("strand") < 0
    placed = snvs.join(reach, here, "left").withColumns({
        "t": F.col("tx_start") + F.when(minus, F.col("g_end") - nearest).otherwise(nearest - F.col("g_start")),
        "offset": F.when(minus, nearest - F.col("pos")).otherwise(F.col("pos") - nearest)})
    t, offset = F.col("t"), F.col("offset")

    def base(column: str) -> Column:
        return F.when(minus, F.translate(column, "ACGT", "TGCA")).otherwise(F.col(column))
    change = F.concat("tx_ac", F.when(F.col("cds_start").isNull(), ":n.").otherwise(":c."),
                      _position(t, offset), base("ref"), F.lit(">"), base("alt"))
    return placed.select(*SITE, "tx_ac",
                         F.when(F.col("tx_ac").isNull(), "outside").otherwise(_region(t, offset)).alias("region"),
                         F.when(~F.coalesce("gapped", F.lit(False)), change).alias("tx_change"))
