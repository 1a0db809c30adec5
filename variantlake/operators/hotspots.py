"""Residues of a protein that are mutated in more people than chance explains."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.descriptions import gene_symbol, protein_change
from .transcript_sites import named_transcripts

# A residue's number in a protein change: p.Gly12Asp, p.G12D or p.(Gly12Asp) is residue 12.
RESIDUE = r"^p\.\(?(?:[A-Z][a-z]{2}|[A-Z*])(\d+)"


def changed_residues(variants: DataFrame) -> DataFrame:
    """``id, gene, residue`` of the variants that change a protein, by the first residue they change."""
    change = protein_change(F.col("description"))
    return (variants.filter(change.isNotNull() & ~change.endswith("="))
            .select("id", gene_symbol(F.col("description")).alias("gene"),
                    F.regexp_extract(change, RESIDUE, 1).try_cast("bigint").alias("residue"))
            .filter("gene is not null and residue is not null"))


def protein_lengths(variants: DataFrame, exons: DataFrame) -> DataFrame:
    """``gene, residues``: the longest protein among the transcripts that descriptions name for a gene."""
    coded = exons.groupBy("tx_ac").agg(
        F.floor(F.max(F.col("cds_end") - F.col("cds_start") + 1) / 3).alias("residues"))
    return named_transcripts(variants).join(coded, "tx_ac").groupBy("gene").agg(F.max("residues").alias("residues"))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, taken eight places further on, where it is exact to rounding."""
    z = n + 8.0
    series = ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z))
    skipped = F.lit(1.0)
    for i in range(1, 8):
        skipped = skipped * (n + float(i))
    return series - F.log(skipped)


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """The chance of ``k`` or more hits in ``n`` tries of chance ``p``; 0 < k <= n and 0 < p < 1.

    Terms are added from ``k`` to twelve standard deviations above the mean, where they vanish.
    """
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                  + k * F.log(p) + (n - k) * F.log1p(-p))
    mean = n * p
    terms = F.least(n - k, F.ceil(F.greatest(mean - k, F.lit(0.0)) + 12 * F.sqrt(mean) + 40)).cast("bigint")
    total = F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), terms), F.struct(F.lit(0.0).alias("sum"), first.alias("term")),
        lambda acc, j: F.struct((acc["sum"] + acc["term"]).alias("sum"), (
            acc["term"] * (n - k - j) / (k + j + 1) * p / (1 - p)).alias("term")),
        lambda acc: acc["sum"])
    return F.least(total, F.lit(1.0))


def hotspots(mutated: DataFrame, lengths: DataFrame) -> DataFrame:
    """How often each mutated residue is hit, beside what an even spread over its protein would give.

    ``mutated`` has ``national_id, gene, residue``. A person counts once per residue. ``p_value`` is the
    chance of as many people or more, ``adjusted_p`` the same corrected for the number of residues tested.
    Both are null where the protein's length is unknown or too short for the residues found in it.
    """
    hits = (mutated.select("national_id", "gene", "residue").distinct()
            .groupBy("gene", "residue").agg(F.count(F.lit(1)).alias("n_people")))
    genes = hits.groupBy("gene").agg(F.sum("n_people").alias("n_gene"), F.max("residue").alias("last"))
    genes = (genes.join(lengths, "gene", "left")
             .withColumn("residues", F.when((F.col("residues") >= F.col("last")) & (F.col("residues") > 1),
                                            F.col("residues"))).drop("last"))
    tested = (hits.join(genes, "gene").withColumn("expected", F.col("n_gene") / F.col("residues"))
              .withColumn("p_value", F.when(F.col("residues").isNotNull(), binomial_tail(
                  F.col("n_people"), F.col("n_gene"), 1 / F.col("residues")))))
    tests = (hits.join(genes.filter("residues is not null"), "gene", "left_semi")
             .agg(F.count(F.lit(1))).scalar())
    return tested.select("gene", "residue", "n_people", "n_gene", "residues", "expected", "p_value",
                         F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.col("p_value") * tests))
                         .alias("adjusted_p"))
