"""Somatic-evidence queries: catalogue matching and evidence-based classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import classify as cls
from ..operators import evidence as ev
from ..operators.joins import left_join_skewed_right
from .common import all_report_rows, tables


def _keys(t) -> DataFrame:
    return ev.variant_keys(t.variants.select("id", "description"))


def match_somatic_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue hits and somatic-status hits per distinct gene and change key."""
    t = tables(spark, folder)
    return ev.match_somatic_catalog(ev.lookup_keys(_keys(t)), t.somatic_catalog)


def variant_evidence(t) -> DataFrame:
    """``id, description, gene, hgvs_c, aa3, aa1, reported_somatic`` per variant.

    Variant ids are unique, so each row takes its own key's flag directly,
    with no regrouping by id.
    """
    keyed = _keys(t).select("id", "description", *ev.KEY_COLUMNS)
    matches = ev.match_somatic_catalog(ev.lookup_keys(keyed), t.somatic_catalog, sort=False)
    return ev.somatic_evidence(keyed, matches, by=None)


def label_by_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per variant: the somatic-evidence flag and its label."""
    t = tables(spark, folder)
    return cls.label_by_evidence(variant_evidence(t)).select(
        "id", "description", "gene", "reported_somatic", "evidence_label")


def somatic_evidence_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Per variant x report row: sample class, evidence flag, final class and reason.

    Variants without reports appear once with a null sample type.
    """
    t = tables(spark, folder)
    ve = variant_evidence(t)
    rows = all_report_rows(t).select("id", "report_id", "sample_type")
    obs = left_join_skewed_right(ve, rows, "id", left_keys=t.variants, keys_never_null=True)
    out = cls.classify_with_evidence(obs)
    return out.select("id", "report_id", "description", "gene", "sample_type", "sample_class",
                      "reported_somatic", "final_class", "reason")


def evidence_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per final evidence class, null included."""
    return cls.class_counts(somatic_evidence_classification(spark, folder), "final_class")
