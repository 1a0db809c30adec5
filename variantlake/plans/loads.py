"""Warehouse loads from lab exports.

Each load reads the warehouse tables of ``folder``. With an output folder it
also appends what is new to that table folder. Rows an earlier run already
appended there count as loaded, and new ids are numbered above the maximum
of both, so a rerun, or a run after a stop, appends nothing twice and loses nothing
(``sources.appends``).

Appended rows have the columns and types of the warehouse table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import consolidate as co
from ..operators import loads as ld
from ..sources.appends import Appends, single_table
from ..sources.tables import path_exists
from .common import tables


def _appended(spark: SparkSession, out_dir: str | None, columns: list[str]) -> DataFrame | None:
    """Rows earlier runs appended to ``out_dir``, if any, as ``columns``."""
    if not out_dir or not path_exists(spark, out_dir):
        return None
    return spark.read.parquet(out_dir).select(*columns)


def _as_table(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with the columns and types of the warehouse table ``table``, then ``keys`` as ``_key``."""
    exported = {f.name for f in rows.schema if f.dataType.typeName() == "string"}
    return rows.select(*[
        (ld.export_date(F.trim(f.name)) if f.dataType.typeName() == "date" and f.name in exported
         else F.col(f.name).cast(f.dataType)).alias(f.name) for f in table.schema],
        *[F.col(k).alias("_" + k) for k in keys])


def load_patients(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Patients of the lab exports, known ones with their ids and new ones numbered.

    With ``out_dir`` (the patients table folder) only new patients are appended.
    """
    t = tables(spark, folder)
    known = t.patients
    done = _appended(spark, out_dir, ["patient_id", "national_id", *ld.PATIENT_FIELDS,
                                      "address_id"])
    if done is not None:
        known = (known.select("patient_id", "national_id",
                              *[F.col(c).cast("string").alias(c) for c in ld.PATIENT_FIELDS],
                              "address_id")
                 .unionByName(done.withColumns({c: F.col(c).cast("string")
                                                for c in ld.PATIENT_FIELDS})))
    out = ld.load_patients(t.lab_exports, t.addresses, known)
    if out_dir:
        ld.append_table(_as_table(out.filter("is_new"), t.patients), out_dir)
    return out.select("patient_id", "national_id", "first_name", "last_name", "birth_date",
                      "sex", "insurer", "address_id", "is_new")


def load_samples(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Samples of the lab exports per national id and collection date.

    With ``out_dir`` pairs not yet loaded get new sample ids and are appended.
    """
    t = tables(spark, folder)
    out = ld.load_samples(t.lab_exports, t.patients)
    if out_dir:
        runs = single_table(spark, out_dir, "samples", "sample_id")
        runs.finish()
        samples = t.samples.unionByName(runs.appended("samples", t.samples.schema))
        # The table holds dates, so a day counts once however the exports spell it.
        loaded = samples.join(t.patients.select("patient_id", "national_id"), "patient_id") \
            .select("national_id", F.col("collected_on").cast("string").alias("day"))
        # A sample tells whose it is by its patient; without one, only the run's key does.
        keys = runs.added("samples")
        if keys is not None:
            loaded = loaded.unionByName(keys.select(F.col("_national_id").alias("national_id"),
                                                    F.col("_day").alias("day")))
        day = F.coalesce(ld.export_date(F.trim("collected_on")).cast("string"), F.col("collected_on"))
        new = ld.only_new(out.withColumn("day", day), loaded, ["national_id", "day"])
        new = ld.assign_ids(new, samples, "sample_id", ["national_id", "collected_on"])
        runs.add({"samples": _as_table(new, t.samples, "national_id", "day")})
    return out


def load_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reports of the lab exports per national id, analysis type and sample.

    With ``out_dir`` reports not yet loaded get new report ids and are appended.
    """
    t = tables(spark, folder)
    out = ld.load_reports(t.lab_exports, t.patients, t.samples)
    if out_dir:
        runs = single_table(spark, out_dir, "reports", "report_id")
        runs.finish()
        loaded = t.reports.unionByName(runs.appended("reports", t.reports.schema))
        # A sample tells whose a report is; without one, only the run's key does.
        key = ["national_id", "analysis_type"]
        new = ld.only_new(out.filter("sample_id IS NOT NULL"),
                          loaded.filter("sample_id IS NOT NULL"), ["sample_id", "analysis_type"])
        loose = out.filter("sample_id IS NULL")
        keys = runs.added("reports")
        if keys is not None:
            loose = ld.only_new(loose, keys.filter("sample_id IS NULL").select(
                F.col("_national_id").alias("national_id"), "analysis_type"), key)
        new = ld.assign_ids(new.unionByName(loose), loaded, "report_id", [*key, "sample_id"])
        runs.add({"reports": _as_table(new, t.reports, "national_id")})
    return out


def warehouse_appends(spark: SparkSession, warehouse: str) -> Appends:
    """Runs that append to the patients, samples and reports folders of ``warehouse``."""
    names = ("patients", "samples", "reports")
    return Appends(spark, os.path.join(warehouse, "_runs"),
                   {n: os.path.join(warehouse, f"{n}.parquet") for n in names},
                   {n: f"{n[:-1]}_id" for n in names})


def clinical_warehouse_load(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """Load patients, samples and reports of the lab exports in one run; return the added reports.

    With ``out_dir`` new rows are appended to the table folders there, and rows that earlier loads
    appended count as part of the warehouse. All three tables get their rows or none: after
    a stop the next run first completes what was ready, and returns those reports too.
    ``warehouse_appends(spark, out_dir).counts()`` tells how many rows each run added.
    """
    t = tables(spark, folder)
    stored = {"patients": t.patients, "samples": t.samples, "reports": t.reports}
    if out_dir:
        runs = warehouse_appends(spark, out_dir)
        runs.finish()
        stored = {n: d.unionByName(runs.appended(n, d.schema)) for n, d in stored.items()}
    new = ld.load_warehouse(t.lab_exports, t.addresses, **stored)
    reports = new.reports
    columns = [F.col(c) for c in ("patient_id", "sample_id", "report_id", "national_id",
                                  "collected_on", "analysis_type", "lab")]
    if out_dir:
        runs.add({"patients": _as_table(new.patients, t.patients),
                  "samples": _as_table(new.samples, t.samples),
                  "reports": _as_table(new.reports, t.reports, "patient_id", "national_id",
                                       "collected_on")})
        reports = runs.added("reports", runs.finished).withColumnsRenamed(
            {"_" + c: c for c in ("patient_id", "national_id", "collected_on")})
    return reports.select(*columns)


def link_findings_to_reports(spark: SparkSession, folder: str,
                             out_dir: str | None = None) -> DataFrame:
    """New variant-report links from lab findings; with ``out_dir`` they are appended."""
    t = tables(spark, folder)
    out = ld.link_findings_to_reports(t.lab_exports, t.variants, t.patients, t.samples,
                                      t.reports, t.variant_reports)
    if out_dir:
        done = _appended(spark, out_dir, ["id", "report_id"])
        ld.append_table(out if done is None else out.join(done, ["id", "report_id"], "left_anti"),
                        out_dir)
    return out


def consolidate_warehouse(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Patients and variants stored more than once, and how many rows referred to the removed ones.

    Patients with one national id are one patient, variants with one description one variant;
    the lowest id stays. With ``out_dir`` new snapshots of all six tables are written there, beside the old
    ones, in which no reference names a removed row. A stopped run is simply repeated.
    """
    t = tables(spark, folder)
    links = ["variant_reports", "variant_locations", "variant_tumors"]
    patients = co.duplicate_ids(t.patients, "national_id", "patient_id")
    variants = co.duplicate_ids(t.variants, "description", "id")
    if out_dir:
        snapshots = {
            "patients": co.merge_rows(t.patients, patients, "patient_id"),
            "variants": co.merge_rows(t.variants, variants, "id", ["chrom", "pos", "ref", "alt"]),
            "samples": co.repoint(t.samples, patients, "patient_id"),
            **{n: co.repoint(t[n], variants, "id").distinct() for n in links}}
        for name, rows in snapshots.items():
            rows.write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))
    return co.moved_rows(patients, [(t.samples, "patient_id")], "patients").union(
        co.moved_rows(variants, [(t[n], "id") for n in links], "variants"))
