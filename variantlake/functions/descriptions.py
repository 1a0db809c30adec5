"""Keys derived from variant descriptions.

A description is a transcript change such as
``NM_000000.1(GENE):c.35G>A (p.Gly12Asp)``; other shapes are gene-first
(``GENE (c.35G>A) (p.Gly12Asp)``), non-coding ``n.`` changes, copy-number
loci and cut-short text. Each helper extracts one key with a regular
expression and yields null, never an empty string, on a miss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import nullif_empty, strip_ws

# Three-letter amino-acid codes and their one-letter codes (20 amino acids
# and the stop codon Ter -> *), used to shorten protein changes.
AA3_TO_AA1 = {
    "Ala": "A", "Arg": "R", "Asn": "N", "Asp": "D", "Cys": "C",
    "Gln": "Q", "Glu": "E", "Gly": "G", "His": "H", "Ile": "I",
    "Leu": "L", "Lys": "K", "Met": "M", "Phe": "F", "Pro": "P",
    "Ser": "S", "Thr": "T", "Trp": "W", "Tyr": "Y", "Val": "V",
    "Ter": "*",
}

# Text of the first parenthesised group.
PAREN_TEXT = r"\(([^)]+)\)"
# cDNA change: from 'c.' up to a space or ')'.
CDNA_CHANGE = r"(c\.[^ )]+)"
# Protein change: a fully parenthesised 'p.' group.
PROTEIN_CHANGE = r"\((p\.[^)]+)\)"
# Short protein change eligible for one-letter shortening.
AA3_SHAPE = r"^[A-Za-z]{3}[0-9]+[A-Za-z=*]{0,3}$"
# Gene token in parentheses that is not itself a c. or p. change.
GENE_IN_PARENS = r"\((?![cp]\.)([A-Za-z0-9._-]+)\)"
# Gene token that begins the description, before '(', not itself a change.
GENE_LEADING = r"^(?![cp]\.)([A-Za-z0-9._-]+)\s*\("
# Versioned RefSeq transcript with a gene part: c. or n. change.
TX_WITH_GENE = r"(?:^|\s)(N[MR]_\d+\.\d+)\([A-Za-z0-9._-]+\):([cn]\.[^ ]+)"
# Versioned RefSeq transcript without a gene part: c. change only.
TX_WITHOUT_GENE = r"(?:^|\s)(N[MR]_\d+\.\d+):(c\.[^ ]+)"


def _extract(col: Column, pattern: str, group: int = 1) -> Column:
    return nullif_empty(F.regexp_extract(col, pattern, group))


def paren_gene(description: Column) -> Column:
    """Text of the first ``(...)`` group: the catalogue-matching gene key."""
    return _extract(description, PAREN_TEXT)


def cdna_change(description: Column) -> Column:
    return _extract(description, CDNA_CHANGE)


def protein_change(description: Column) -> Column:
    return _extract(description, PROTEIN_CHANGE)


def protein_change_aa3(hgvs_p: Column) -> Column:
    return F.regexp_replace(hgvs_p, r"^p\.", "")


def protein_change_aa1(aa3: Column) -> Column:
    """Leading residue in one-letter code when ``aa3`` is a short change; else null.

    Only the first residue is shortened (``Ala12Val`` -> ``A12Val``), which is
    the form the somatic catalogue is matched against.
    """
    code = F.create_map(*[F.lit(x) for kv in AA3_TO_AA1.items() for x in kv])
    first = F.substring(aa3, 1, 3)
    one = F.coalesce(F.try_element_at(code, first), first)
    return F.when(aa3.rlike(AA3_SHAPE), F.concat(one, F.substring(aa3, 4, 1 << 30)))


def gene_symbol(description: Column) -> Column:
    """Gene symbol for gene-level reports.

    First parenthesised token of letters, digits, '.', '_' or '-' that is not
    a c./p. change; else such a token leading the description before '('.
    Blank values and ``chr..:..`` loci give null.
    """
    g = F.coalesce(_extract(description, GENE_IN_PARENS), _extract(description, GENE_LEADING))
    g = strip_ws(g)
    return F.when((g != "") & ~(F.lower(g).startswith("chr") & g.contains(":")), g)


def transcript_change(description: Column) -> Column:
    """``accession:change`` for a versioned NM_/NR_ transcript, else null."""
    with_gene = F.when(F.regexp_extract(description, TX_WITH_GENE, 1) != "",
                       F.concat_ws(":", F.regexp_extract(description, TX_WITH_GENE, 1),
                                   F.regexp_extract(description, TX_WITH_GENE, 2)))
    without_gene = F.when(F.regexp_extract(description, TX_WITHOUT_GENE, 1) != "",
                          F.concat_ws(":", F.regexp_extract(description, TX_WITHOUT_GENE, 1),
                                      F.regexp_extract(description, TX_WITHOUT_GENE, 2)))
    return F.coalesce(with_gene, without_gene)


def worklist_entry(description: Column) -> Column:
    """Text before the first space (whole text if none)."""
    return F.substring_index(description, " ", 1)
