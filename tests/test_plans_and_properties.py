"""Plan shape and whole-table properties of the named queries."""

import os

import pytest
from pyspark.sql import functions as F

from variantlake.cli import QUERIES
from variantlake.plans import warehouse

# Physical operators that mean Python row evaluation or all-pairs joins.
FORBIDDEN_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plans_stay_in_the_jvm_without_all_pairs_joins(spark, sf001, name):
    plan = QUERIES[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN_NODES if node in plan]
    assert not found, (name, found)


def _rows(df):
    return sorted((tuple(str(x) for x in r) for r in df.collect()))


def test_classes_add_up_to_the_input(spark, sf001):
    samples = spark.read.parquet(os.path.join(sf001, "samples.parquet"))
    classified = QUERIES["classify_by_sample"](spark, sf001)
    assert classified.count() == samples.count()
    assert classified.filter(F.col("origin").isNull()).count() == 0
    totals = warehouse.classify_and_split_cohorts(spark, sf001).agg(F.sum("total")).first()[0]
    assert totals == warehouse.extract_observations(spark, sf001).count()


def test_cohort_vcf_counts_add_up_to_the_cohort_s_rows(spark, sf001):
    from variantlake.plans import export
    from variantlake.plans.common import tables
    from variantlake.plans.warehouse import cohort_rows_per_variant
    recs = export.cohort_vcf_export(spark, sf001)
    t = tables(spark, sf001)
    annotated = (export.annotated_cohort(t).filter(F.col("chrom").isNotNull())
                 .join(cohort_rows_per_variant(t), "id"))
    assert recs.agg(F.sum("sample_count")).first()[0] == annotated.agg(F.sum("_rows")).first()[0]
    assert recs.count() == annotated.select("chrom", "pos", "ref", "alt").distinct().count()
    matched = annotated.filter("clinvar_match").select("chrom", "pos", "ref", "alt").distinct()
    assert recs.filter("clinvar_match = 1").count() == matched.count()
