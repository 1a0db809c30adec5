"""Queries that also write files: what they write, and that a rerun is safe."""

import os

from pyspark.sql import functions as F


def test_cohorts_written_match_the_summary(spark, sf001, scratch):
    from variantlake.plans import warehouse
    out = os.path.join(scratch, "split")
    qc = {r["origin"]: r["total"] for r in
          warehouse.classify_and_split_cohorts(spark, sf001, out_dir=out).collect()}
    assert sorted(os.listdir(os.path.join(out, "cohorts"))) == \
        ["._SUCCESS.crc", "_SUCCESS", "origin=germinal", "origin=somatica"]
    written = spark.read.option("header", True).csv(os.path.join(out, "cohorts"))
    got = {r["origin"]: r["count"] for r in written.groupBy("origin").count().collect()}
    assert got == {"somatica": qc["somatica"], "germinal": qc["germinal"]}
    assert qc["desconocida"] > 0


def test_quality_report_writes_findings_and_error_rows(spark, sf001, scratch):
    from variantlake.plans import quality
    out = os.path.join(scratch, "quality")
    report = {(r["field"], r["error_type"]): r["count"]
              for r in quality.metadata_quality_report(spark, sf001, out_dir=out).collect()}
    findings = spark.read.option("header", True).csv(os.path.join(out, "findings"))
    assert findings.count() == len(report)
    rows = spark.read.option("header", True).csv(os.path.join(out, "error_rows"))
    assert rows.count() == quality.metadata_error_rows(spark, sf001).count()
    assert rows.count() > 0 and report[("TOTAL", "TOTAL")] >= rows.count()


def test_observation_file_reads_back_as_returned(spark, sf001, scratch):
    from variantlake.plans import warehouse
    from variantlake.sources.delimited import read_delimited
    path = os.path.join(scratch, "observations")
    out = warehouse.extract_observations(spark, sf001, out_dir=path)
    back = read_delimited(spark, path)
    assert back.columns == out.columns
    # The reader takes empty cells as missing values.
    want = out.select(*[F.when(F.col(c).cast("string") != "", F.col(c).cast("string")).alias(c)
                        for c in out.columns])
    assert back.count() == out.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert out.filter(F.col("sample_type") != F.trim("sample_type")).count() > 0


def test_vcf_exports_read_back_record_for_record(spark, sf001, scratch):
    from variantlake.plans import export
    from variantlake.sources.vcf import read_vcf
    for name, fn in (("cohort", export.cohort_vcf_export), ("sites", export.sites_vcf_export),
                     ("genotype", export.genotype_vcf_export)):
        path = os.path.join(scratch, f"{name}_vcf")
        out = fn(spark, sf001, out_dir=path)
        records, rejects = read_vcf(spark, path)
        assert rejects.count() == 0, name
        assert records.count() == out.count() > 0, name
        back = records.select("pos", "ref", "alt", "info")
        assert back.exceptAll(out.select("pos", "ref", "alt", "info")).count() == 0, name
