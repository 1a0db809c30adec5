"""Restarts across sessions, loads into real tables, and value rules on small rows."""

import os
import subprocess
import sys

import pytest

from variantlake.functions.descriptions import gene_symbol
from variantlake.operators.quality import completeness_profile
from variantlake.plans import evidence, export, loads, warehouse
from variantlake.sources.delimited import detect_dialects

INGEST = """
import sys
from variantlake.session import build_session
from variantlake.plans.streaming import lab_export_stream_ingest
spark = build_session("local[2]", shuffle_partitions=2,
                      extra_conf={"spark.checkpoint.dir": sys.argv[2]})
out = lab_export_stream_ingest(spark, sys.argv[1])
print("ROWS", sorted((r[0], r[1]) for r in out.select("export_file", "row_no").collect()))
"""


def test_another_session_goes_on_with_the_ingest(spark, scratch):
    folder, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

    def session():
        done = subprocess.run([sys.executable, "-c", INGEST, folder, state], cwd=root,
                              capture_output=True, text=True, timeout=300, check=True)
        return done.stdout.partition("ROWS ")[2].strip()

    def arrive(rows):
        # made-up export rows; the table is a folder of part files
        df = spark.createDataFrame(rows, "export_file string, row_no long, exported_at timestamp")
        df.coalesce(1).write.mode("append").parquet(os.path.join(folder, "lab_exports.parquet"))

    arrive([("0001", 1, None), ("0001", 1, None)])
    assert session() == "[('0001', 1)]"
    arrive([("0001", 1, None), ("0002", 1, None)])
    assert session() == "[('0001', 1), ('0002', 1)]"


@pytest.mark.parametrize("name", ["patients", "samples", "reports"])
def test_load_into_a_copy_of_the_table(spark, data_root, scratch, name):
    odd, target = os.path.join(data_root, "odd"), os.path.join(scratch, name)
    source = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
    source.write.parquet(target)
    load = getattr(loads, f"load_{name}")
    derived = load(spark, odd, out_dir=target)
    first = spark.read.parquet(target)
    n = first.count()
    assert first.schema == source.schema and n > source.count()
    if name == "reports":
        loose = "sample_id IS NULL"
        assert (first.filter(loose).count() - source.filter(loose).count()
                == derived.filter(loose).count() > 0)
    load(spark, odd, out_dir=target)
    again = spark.read.parquet(target)
    assert len(again.collect()) == n


def test_evidence_keeps_every_report_link(spark, data_root):
    odd = os.path.join(data_root, "odd")
    variants = spark.read.parquet(f"{odd}/variants.parquet").select("id")
    links = spark.read.parquet(f"{odd}/variant_reports.parquet")
    want = variants.join(links, "id", "left").count()
    assert evidence.somatic_evidence_classification(spark, odd).count() == want


@pytest.mark.parametrize("label", ["SOMATIC", "GERMLINE"])
def test_exported_cohort_is_the_counted_one(spark, sf001, label):
    columns = ["chrom", "pos", "ref", "alt", "sample_count", "clinvar_match"]
    got = export.cohort_vcf_export(spark, sf001, label=label).select(*columns)
    want = warehouse.cohort_site_counts(spark, sf001, label=label).select(*columns)
    assert want.count() > 0
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_genotypes_keep_variants_without_an_allele(spark, data_root):
    odd = os.path.join(data_root, "odd")
    placed = (spark.read.parquet(f"{odd}/variants.parquet")
              .filter("chrom IS NOT NULL AND pos IS NOT NULL").count())
    assert export.genotype_vcf_export(spark, odd).select("vcf_id").distinct().count() == placed


def test_delimiter_is_judged_by_all_lines(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        # a made-up file whose header holds more commas than semicolons
        f.write('"Fecha, hora, lugar";dni\n1,5;2\n3;4\n')
    assert detect_dialects(spark, scratch, "*.csv").first()["sep"] == ";"
