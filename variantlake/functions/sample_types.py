"""Sample-type vocabularies and origin rules.

Sample types are free text from several labs: case, padding, accents,
``(FFPE)`` suffixes and a mis-decoded ``LÃ­quido``. They are normalised once
(trim, repair, lower-case, fold accents) and then matched against word lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import fold_accents, repair_latin1_mojibake, strip_ws

# Normalised sample types from blood (germline material).
BLOOD = ("sangre",)
# Blood fractions counted as germline by the extended rules only.
BLOOD_FRACTIONS = ("plasma", "suero")
# Normalised sample types from tumour tissue or tumour effusion (somatic material).
TUMOUR = ("tumor", "tumor en parafina", "tumor en parafina (ffpe)", "liquido pleural")

SOMATIC = "somatica"
GERMLINE = "germinal"
UNKNOWN = "desconocida"

# Tumour-type values that carry no information.
EMPTY_TUMOUR_TYPES = ("", "nan", "desconocido")


def normalize_sample_type(col: Column) -> Column:
    """Trimmed, repaired, lower-cased, accent-folded sample type."""
    return fold_accents(F.lower(repair_latin1_mojibake(strip_ws(col))))


def origin_basic(sample_type: Column) -> Column:
    """somatica / germinal / desconocida from the sample type alone."""
    s = normalize_sample_type(sample_type)
    return (F.when(s.isin(*BLOOD), F.lit(GERMLINE))
            .when(s.isin(*TUMOUR), F.lit(SOMATIC))
            .otherwise(F.lit(UNKNOWN)))


def origin_extended(sample_type: Column, tumor_type: Column) -> Column:
    """Extended rules: plasma and serum are germline; other samples with a
    known tumour type are somatic."""
    s = normalize_sample_type(sample_type)
    t = F.lower(strip_ws(tumor_type))
    has_tumour = t.isNotNull() & ~t.isin(*EMPTY_TUMOUR_TYPES)
    return (F.when(s.isin(*BLOOD, *BLOOD_FRACTIONS), F.lit(GERMLINE))
            .when(s.isin(*TUMOUR), F.lit(SOMATIC))
            .when(has_tumour, F.lit(SOMATIC))
            .otherwise(F.lit(UNKNOWN)))


def sample_class(sample_type: Column) -> Column:
    """Evidence rules' sample class: sangre / tumor / desconocida."""
    s = normalize_sample_type(sample_type)
    return (F.when(s.isin(*BLOOD), F.lit("sangre"))
            .when(s.isin(*TUMOUR), F.lit("tumor"))
            .otherwise(F.lit("desconocida")))
