"""Warehouse loads append only what is new, so a rerun appends nothing."""

import os

from pyspark.sql import functions as F

from variantlake.plans import loads


def _count(spark, path):
    return spark.read.parquet(path).count()


def test_loads_twice_append_once(spark, sf001, scratch):
    cases = [
        (loads.load_patients, "patients", ["national_id"], "patient_id"),
        (loads.load_samples, "samples", ["sample_id"], "sample_id"),
        (loads.load_reports, "reports", ["report_id"], "report_id"),
        (loads.link_findings_to_reports, "links", ["id", "report_id"], None),
    ]
    for fn, name, key, id_col in cases:
        target = os.path.join(scratch, name)
        fn(spark, sf001, out_dir=target)
        first = _count(spark, target)
        assert first > 0, name
        fn(spark, sf001, out_dir=target)
        table = spark.read.parquet(target)
        assert table.count() == first, name
        assert table.select(*key).distinct().count() == first, name
        if id_col:
            source = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
            top = source.agg(F.max(id_col)).first()[0]
            ids = table.select(id_col)
            assert ids.distinct().count() == first, name
            assert ids.agg(F.min(id_col)).first()[0] > top, name


def test_patients_load_counts_new_once(spark, sf001, scratch):
    target = os.path.join(scratch, "patients")
    run1 = loads.load_patients(spark, sf001, out_dir=target)
    new1 = run1.filter("is_new").count()
    assert _count(spark, target) == new1
    run2 = loads.load_patients(spark, sf001, out_dir=target)
    assert run2.filter("is_new").count() == 0
    assert run2.count() == run1.count()
