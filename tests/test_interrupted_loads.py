"""Loads that stop after any write and run again give the tables of an undisturbed run."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from variantlake.plans import loads
from variantlake.sources import appends

TABLES = ("patients", "samples", "reports", "addresses", "lab_exports")
PATIENT = ("first_name string, last_name string, birth_date date, sex string, insurer string, "
           "nationality string, vital_status string, death_date date, death_cause string")


class Stopped(Exception):
    """Stands for a run that is killed."""


def stop_after(monkeypatch, n):
    """Stop after the n-th write or marker."""
    left = [n]

    def wrapped(original):
        def call(*args, **kwargs):
            original(*args, **kwargs)
            left[0] -= 1
            if left[0] == 0:
                raise Stopped
        return call
    monkeypatch.setattr(appends, "write", wrapped(appends.write))
    monkeypatch.setattr(appends, "create_marker", wrapped(appends.create_marker))


def small_warehouse(spark, folder, exports):
    """A warehouse of three people; one is stored twice, one has no sample."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    rest = (None,) * 9
    save("patients", [(1, "A", *rest, 1), (2, "A", *rest, 1), (3, "B", *rest, 1)],
         f"patient_id long, national_id string, {PATIENT}, address_id long")
    save("addresses", [(1, "n", "c", "p")],
         "address_id long, neighborhood string, city string, province string")
    spark.sql("""select * from values (10L, 'Sangre', date'2020-01-02', 'x', 2L),
        (11L, 'Sangre', null, 'x', null) as t(sample_id, sample_type, collected_on, collected_at,
        patient_id)""").write.mode("overwrite").parquet(f"{folder}/samples.parquet")
    save("reports", [(20, "L", "panel", 10)],
         "report_id long, lab string, analysis_type string, sample_id long")
    text = [f.split()[0] for f in PATIENT.split(", ")] + [
        "neighborhood", "city", "province", "sample_type", "collected_at"]
    frame = spark.createDataFrame(
        exports, "export_file string, row_no long, national_id string, collected_on string, "
        "analysis_type string, lab string")
    frame.withColumns({c: F.lit("v") for c in text}).write.mode("overwrite").parquet(
        f"{folder}/lab_exports.parquet")


ROWS = [("f", 1, "A", "02/01/2020", "panel", "L1"), ("f", 2, "A", None, "exoma", "L2"),
        ("f", 3, "B", "2021-05-06", None, "L3"), ("f", 4, "C", "junk", "panel", "L4"),
        ("f", 5, None, "2021-05-06", "panel", "L5"), ("f", 6, "C", None, "panel", "L6")]


def test_each_step_builds_on_the_rows_added_before(spark, scratch):
    small_warehouse(spark, scratch, ROWS)
    got = {tuple(r)[3:] + (r.patient_id,): r.sample_id
           for r in loads.clinical_warehouse_load(spark, scratch).collect()}
    # A has a sample of 2 January with a panel; it lacks the exome, and a sample without a date.
    assert set(got) == {("A", datetime.date(2020, 1, 2), "exoma", "L2", 2), ("A", None, "panel", "L1", 1),
                        ("A", None, "exoma", "L2", 1), ("B", datetime.date(2021, 5, 6), None, "L3", 3),
                        ("C", None, "panel", "L4", 4)}
    assert got["A", datetime.date(2020, 1, 2), "exoma", "L2", 2] == 10
    assert all(s > 11 for k, s in got.items() if k[1] != datetime.date(2020, 1, 2))


def table_rows(spark, out, schema_of):
    return {n: sorted(map(tuple, spark.read.schema(spark.read.parquet(f"{schema_of}/{n}.parquet").schema)
                          .parquet(f"{out}/{n}.parquet").collect()), key=str)
            for n in ("patients", "samples", "reports")}


def test_warehouse_load_after_a_stop_at_any_write(spark, scratch, monkeypatch):
    small_warehouse(spark, scratch, ROWS)
    loads.clinical_warehouse_load(spark, scratch, f"{scratch}/calm")
    want = table_rows(spark, f"{scratch}/calm", scratch)
    assert [len(want[n]) for n in want] == [1, 3, 5]
    for n in range(1, 9):  # three tables, a marker, three appends, a marker
        out = f"{scratch}/stopped-{n}"
        with monkeypatch.context() as patch:
            stop_after(patch, n)
            with pytest.raises(Stopped):
                loads.clinical_warehouse_load(spark, scratch, out)
        again = loads.clinical_warehouse_load(spark, scratch, out)
        assert table_rows(spark, out, scratch) == want
        assert again.count() == (0 if n == 8 else 5)
    counts = loads.warehouse_appends(spark, f"{scratch}/calm").counts().collect()
    assert sorted(tuple(r)[1:] for r in counts) == [("patients", 1), ("reports", 5), ("samples", 3)]


@pytest.mark.parametrize("load, id_col, key", [
    (loads.load_samples, "sample_id", ["patient_id", "collected_on"]),
    (loads.load_reports, "report_id", ["sample_id", "analysis_type"])])
def test_exports_that_arrive_in_parts_around_a_stop(spark, scratch, monkeypatch, load, id_col, key):
    small_warehouse(spark, scratch, ROWS)
    load(spark, scratch, f"{scratch}/calm")
    want = sorted(map(tuple, spark.read.parquet(f"{scratch}/calm").select(*key).collect()), key=str)
    for n in range(1, 5):
        out = f"{scratch}/stopped-{n}"
        small_warehouse(spark, scratch, ROWS[:2])
        with monkeypatch.context() as patch:
            stop_after(patch, n)
            with pytest.raises(Stopped):
                load(spark, scratch, out)
        for part in (ROWS[2:], ROWS[:2], ROWS):
            small_warehouse(spark, scratch, part)
            load(spark, scratch, out)
        table = spark.read.parquet(out)
        assert sorted(map(tuple, table.select(*key).collect()), key=str) == want
        assert table.select(id_col).distinct().count() == len(want)


def test_given_exports(spark, sf001, scratch):
    out = os.path.join(scratch, "warehouse")
    added = loads.clinical_warehouse_load(spark, sf001, out)
    assert added.count() > 0
    read = {n: spark.read.parquet(f"{sf001}/{n}.parquet").unionByName(
        spark.read.parquet(f"{out}/{n}.parquet")) for n in ("patients", "samples", "reports")}
    for name, id_col in (("patients", "patient_id"), ("samples", "sample_id"), ("reports", "report_id")):
        assert read[name].count() == read[name].select(id_col).distinct().count()
    assert added.join(read["samples"].select("sample_id", "patient_id"),
                      ["sample_id", "patient_id"], "left_anti").count() == 0
    assert loads.clinical_warehouse_load(spark, sf001, out).count() == 0
