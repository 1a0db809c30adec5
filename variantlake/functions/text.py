"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell spellings of a missing value in exported tables (case-sensitive).
NULL_TOKENS = ("None", "nan", "NULL", "NaN", "N/A", "NA")


def null_tokens_to_null(col: Column, tokens=NULL_TOKENS) -> Column:
    """Null when the whole value is one of ``tokens``, else the value unchanged."""
    return F.when(~col.isin(*tokens), col)


def strip_ws(col: Column) -> Column:
    """Trim all leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def nullif_empty(col: Column) -> Column:
    """Null for an empty string; regex extraction gives '' on a miss."""
    return F.when(col != "", col)


def repair_latin1_mojibake(col: Column) -> Column:
    """Repair UTF-8 text that was decoded as Latin-1 for Spanish letters.

    ``LÃ­quido`` becomes ``Líquido``. Works before or after lower-casing.
    """
    # Mis-decoded pair -> intended letter, for the accented Spanish vowels and ñ.
    pairs = [("[Ãã]­", "í"), ("[Ãã]¡", "á"), ("[Ãã]©", "é"), ("[Ãã]³", "ó"),
             ("[Ãã]º", "ú"), ("[Ãã]±", "ñ"), ("[Ãã]¼", "ü")]
    out = col
    for pattern, letter in pairs:
        out = F.regexp_replace(out, pattern, letter)
    return out


def fold_accents(col: Column) -> Column:
    """Replace accented Latin letters with their base letter."""
    return F.translate(col, "áéíóúüñàèìòùâêîôûÁÉÍÓÚÜÑÀÈÌÒÙÂÊÎÔÛ",
                       "aeiouunaeiouaeiouAEIOUUNAEIOUAEIOU")


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero on the decimal value, returned as double.

    ``round`` on a double can land on the wrong side of a tie; going through a
    decimal makes 2.675 round to 2.68 as written.
    """
    return F.round(col.cast("decimal(38,10)"), places).cast("double")
