"""Tissue of origin from ICD-10 neoplasm codes.

Blocks of chapter II of the WHO ICD-10 classification, as
(first category, last category, tissue). Categories are compared as their
letter and two digits, e.g. ``C34`` for ``C34.9``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-10 chapter II blocks: first category, last category, tissue.
NEOPLASM_BLOCKS = [
    ("C00", "C14", "lip, oral cavity and pharynx"),
    ("C15", "C26", "digestive organs"),
    ("C30", "C39", "respiratory and intrathoracic organs"),
    ("C40", "C41", "bone and articular cartilage"),
    ("C43", "C44", "skin"),
    ("C45", "C49", "mesothelial and soft tissue"),
    ("C50", "C50", "breast"),
    ("C51", "C58", "female genital organs"),
    ("C60", "C63", "male genital organs"),
    ("C64", "C68", "urinary tract"),
    ("C69", "C72", "eye, brain and central nervous system"),
    ("C73", "C75", "thyroid and other endocrine glands"),
    ("C76", "C80", "ill-defined, secondary and unspecified sites"),
    ("C81", "C96", "lymphoid, haematopoietic and related tissue"),
    ("C97", "C97", "multiple independent primary sites"),
    ("D00", "D09", "in situ neoplasms"),
    ("D10", "D36", "benign neoplasms"),
    ("D37", "D48", "neoplasms of uncertain behaviour"),
]


def icd10_tissue(code: Column) -> Column:
    """Tissue of the block containing the code's category; null when unknown."""
    cat = F.upper(F.substring(F.regexp_replace(code, r"\s", ""), 1, 3))
    valid = cat.rlike(r"^[A-Z][0-9]{2}$")
    out = F.lit(None).cast("string")
    for lo, hi, tissue in reversed(NEOPLASM_BLOCKS):
        out = F.when((cat >= lo) & (cat <= hi), F.lit(tissue)).otherwise(out)
    return F.when(valid, out)
