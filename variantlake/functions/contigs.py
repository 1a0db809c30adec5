"""Contig (chromosome name) harmonisation.

Sources spell the same chromosome many ways: ``7``, ``chr7``, ``Chr7``,
``07``, ``7.0``, ``NC_000007.14``. Every join on a site first brings contigs
to one bare style: ``1``..``22``, ``X``, ``Y``, ``MT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Spellings of the mitochondrial contig, upper-cased.
MITO_NAMES = ("M", "MT", "MTDNA", "MITO")
# RefSeq accession number of the mitochondrial genome.
MITO_ACCESSION_NUMBER = "12920"


# Canonical name by upper-cased spelling, for names that change beyond
# dropping prefixes and zeros: 23/24 are X/Y, mitochondrial spellings are MT.
RENAMES = {"23": "X", "24": "Y", "X": "X", "Y": "Y", MITO_ACCESSION_NUMBER: "MT",
           **{m: "MT" for m in MITO_NAMES}}


# Core of a contig name in one pass (case-insensitive): surrounding white
# space, repeated 'chr' prefixes, an NC_ accession's zero padding and version,
# leading zeros before a digit and trailing '.0' are dropped. Group 1 is the
# accession number, group 2 any other name; the other group is empty.
CONTIG_CORE = r"^(?i)\s*(?:chr)*(?:nc_0*(\d+)(?:\.\d+)?|(?:0+(?=\d))?(.*?)(?:\.0)*)\s*$"


def canonical_contig(col: Column) -> Column:
    """Bare canonical contig name; idempotent; unknown names pass through.

    One regular-expression rewrite and one map lookup keep the expression
    small, so generated code for stages that use it stays compact.
    """
    core = F.regexp_replace(col.cast("string"), CONTIG_CORE, "$1$2")
    names = F.create_map(*[F.lit(x) for kv in RENAMES.items() for x in kv])
    return F.nullif(F.coalesce(F.try_element_at(names, F.upper(core)), core), F.lit(""))


def prefixed_contig(col: Column) -> Column:
    """Canonical contig with a ``chr`` prefix (``chrM`` for mitochondria), for VCF output."""
    c = canonical_contig(col)
    return F.when(c == "MT", F.lit("chrM")).otherwise(F.concat(F.lit("chr"), c))


def contig_rank(canonical: Column) -> Column:
    """Sort rank of a canonical contig: numbers by value, X 23, Y 24, MT 25, others last.

    Contigs of equal rank follow by name, which also orders numbers too long for a double.
    """
    return (F.when(canonical.rlike(r"^[0-9]+$"), canonical.try_cast("double"))
            .when(canonical == "X", F.lit(23.0))
            .when(canonical == "Y", F.lit(24.0))
            .when(canonical == "MT", F.lit(25.0))
            .otherwise(F.lit(float("inf"))))
