"""Clinical significance terms of the warehouse (Spanish) and the clinical catalogue (English)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import fold_accents, strip_ws

# Terms of each group, lower-case and without accents.
SIGNIFICANCE_GROUPS = {
    "pathogenic": ("patogenica", "probablemente patogenica", "pathogenic", "likely_pathogenic",
                   "pathogenic/likely_pathogenic"),
    "uncertain": ("significado incierto", "uncertain_significance"),
    "benign": ("benigna", "probablemente benigna", "benign", "likely_benign",
               "benign/likely_benign"),
}


def significance_group(term: Column) -> Column:
    """pathogenic / uncertain / benign; null for any other term. Case, accents and padding don't matter."""
    plain = fold_accents(F.lower(strip_ws(term)))
    out = F.lit(None).cast("string")
    for group, terms in SIGNIFICANCE_GROUPS.items():
        out = F.when(plain.isin(*terms), F.lit(group)).otherwise(out)
    return out
