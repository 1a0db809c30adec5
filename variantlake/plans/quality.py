"""Data-quality queries over lab exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as q
from ..sources.delimited import write_delimited
from .common import tables


def metadata_quality_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Counts of metadata errors per field and rule, with a total.

    With ``out_dir`` the findings and the offending rows are written there.
    """
    ex = tables(spark, folder).lab_exports
    findings = q.metadata_findings(ex)
    if out_dir:
        write_delimited(findings, os.path.join(out_dir, "findings"))
        write_delimited(q.metadata_error_rows(ex), os.path.join(out_dir, "error_rows"))
    return findings


def metadata_error_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lab export rows that fail a metadata rule, once per failed rule."""
    return q.metadata_error_rows(tables(spark, folder).lab_exports)


def completeness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and percent complete of every lab export column."""
    return q.completeness_profile(tables(spark, folder).lab_exports)


def rare_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhoods seen only once in the lab exports."""
    return q.rare_categories(tables(spark, folder).lab_exports, "neighborhood", 2)


# Target schema of a flat clinical record, with the header spellings accepted
# for each column (English and Spanish export headers).
CLINICAL_SPEC = [
    {"name": "national_id", "aliases": ["dni", "documento"], "required": True},
    {"name": "first_name", "aliases": ["nombre"]},
    {"name": "last_name", "aliases": ["apellido"]},
    {"name": "birth_date", "aliases": ["fecha_nacimiento"]},
    {"name": "sex", "aliases": ["sexo"]},
    {"name": "age", "aliases": ["edad"], "type": "double"},
    {"name": "insurer", "aliases": ["obra_social"]},
    {"name": "nationality", "aliases": ["nacionalidad"]},
    {"name": "vital_status", "aliases": ["estado_vital"]},
    {"name": "neighborhood", "aliases": ["barrio"]},
    {"name": "city", "aliases": ["ciudad"]},
    {"name": "province", "aliases": ["provincia"]},
    {"name": "sample_type", "aliases": ["tipo_de_muestra", "tipo_muestra"]},
    {"name": "collected_on", "aliases": ["fecha_obtencion"]},
    {"name": "analysis_type", "aliases": ["tipo_analisis"]},
    {"name": "tumor_type", "aliases": ["tipo_tumor"]},
    {"name": "description", "aliases": ["variante"]},
    {"name": "biomarker", "aliases": ["biomarcador"]},
]


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """Lab exports brought to the flat clinical schema (typed age, absent columns null)."""
    ex = tables(spark, folder).lab_exports
    return q.conform_table(ex, CLINICAL_SPEC)
