"""Copy-number changes and the genes that lie in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.contigs import canonical_contig
from .projection import best_alignment
from .transcript_sites import named_transcripts

# A locus with its copies on the genome build of the exons: GRCh38/hg38 4q20.3(chr4:100-900)x1.
LOCUS = r"^\s*GRCh38(?:/hg38)?\s.*\((chr[0-9A-Za-z]+):(\d+)-(\d+)\)\s*x(\d+)\s*$"
BIN_BITS = 20  # a bin spans a million bases; the longest chromosome has about 240


def copy_number_changes(variants: DataFrame) -> DataFrame:
    """``id, chrom, lo, hi, copies`` of the variants described as a locus with a number of copies."""
    def part(i: int) -> Column:
        return F.regexp_extract("description", LOCUS, i)
    lo, hi = part(2).try_cast("bigint"), part(3).try_cast("bigint")
    return (variants.filter(F.col("description").rlike(LOCUS))
            .select("id", canonical_contig(part(1)).alias("chrom"), F.least(lo, hi).alias("lo"),
                    F.greatest(lo, hi).alias("hi"), part(4).try_cast("int").alias("copies")))


def gene_spans(variants: DataFrame, exons: DataFrame) -> DataFrame:
    """``gene, chrom, g_lo, g_hi`` from the first to the last exon of all its named transcripts."""
    spans = (exons.join(best_alignment(exons), ["tx_ac", "alt_ac"])
             .groupBy("tx_ac", canonical_contig(F.col("alt_ac")).alias("chrom"))
             .agg(F.min("g_start").alias("g_lo"), F.max("g_end").alias("g_hi")))
    return (named_transcripts(variants).join(spans, "tx_ac").groupBy("gene", "chrom")
            .agg(F.min("g_lo").alias("g_lo"), F.max("g_hi").alias("g_hi")))


def affected_genes(changes: DataFrame, genes: DataFrame) -> DataFrame:
    """``id, chrom, lo, hi, copies, effect, gene, whole_gene``: one row per change and gene it touches.

    A change that touches no gene has one row without a gene. ``effect`` compares the copies with the usual two:
    ``deletion`` (none left), ``loss``, ``none`` or ``gain``. Changes and genes meet in bins of
    the genome, and a pair that shares several bins is joined in the first of them only.
    """
    def binned(df: DataFrame, lo: str, hi: str) -> DataFrame:
        return df.withColumn("bin", F.explode(F.sequence(F.shiftright(lo, BIN_BITS), F.shiftright(hi, BIN_BITS))))
    loci = changes.select("chrom", "lo", "hi").distinct()
    first = F.shiftright(F.greatest("lo", "g_lo"), BIN_BITS)
    touched = (binned(loci, "lo", "hi").join(binned(genes, "g_lo", "g_hi"), ["chrom", "bin"])
               .filter((F.col("bin") == first) & (F.col("lo") <= F.col("g_hi")) & (F.col("g_lo") <= F.col("hi")))
               .select("chrom", "lo", "hi", "gene",
                       ((F.col("lo") <= F.col("g_lo")) & (F.col("g_hi") <= F.col("hi"))).alias("whole_gene")))
    copies = F.col("copies")
    effect = (F.when(copies == 0, "deletion").when(copies == 1, "loss").when(copies == 2, "none")
              .when(copies > 2, "gain"))
    return (changes.join(touched, ["chrom", "lo", "hi"], "left")
            .select("id", "chrom", "lo", "hi", "copies", effect.alias("effect"), "gene", "whole_gene"))
