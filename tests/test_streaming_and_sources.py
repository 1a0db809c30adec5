"""Streaming ingest restarts and mixed-dialect folders, on files the tests write."""

import os
import uuid

from pyspark.sql import functions as F

from variantlake.sources.delimited import detect_dialects, read_mixed_delimited
from variantlake.sources.tables import file_version
from variantlake.streaming.lab_exports import ingest_lab_exports

SCHEMA = "export_file string, row_no long, national_id string, description string"


def _land(spark, scratch, folder, name, rows):
    """Write rows as one Parquet file and move it into the landing folder."""
    staging = os.path.join(scratch, "staging-" + name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.rename(os.path.join(staging, part), os.path.join(folder, name + ".parquet"))


def test_ingest_drops_copies_and_survives_restart(spark, scratch):
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    base = os.path.join(scratch, "state")
    # made-up export rows; row 2 of f1 is exported twice
    _land(spark, scratch, src, "batch1",
          [("f1", 1, "N1", "d1"), ("f1", 2, "N2", "d2"), ("f1", 2, "N2", "d2")])
    first = ingest_lab_exports(spark, src, base)
    assert first.count() == 2
    # a later file re-exports f1 row 1 and adds new rows, one without a national id
    _land(spark, scratch, src, "batch2",
          [("f1", 1, "N1", "d1"), ("f2", 1, None, "d3"), ("f2", 2, "N4", "d4")])
    second = ingest_lab_exports(spark, src, base)
    keys = sorted((r["export_file"], r["row_no"]) for r in second.collect())
    assert keys == [("f1", 1), ("f1", 2), ("f2", 1), ("f2", 2)]
    again = ingest_lab_exports(spark, src, base)
    assert again.count() == 4


def test_ingest_reads_a_rewritten_table_again(spark, scratch):
    # a made-up table of one file, rewritten in place with more rows
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    path = os.path.join(folder, "lab_exports.parquet")
    for n in (2, 5, 5):
        rows = [("f1", i, f"N{i}", None) for i in range(n)]
        staging = os.path.join(scratch, f"staging-{uuid.uuid4().hex}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
        part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
        os.replace(os.path.join(staging, part), path)
        table = ingest_lab_exports(spark, folder, os.path.join(scratch, "state"),
                                   "lab_exports.parquet", file_version(spark, path))
        assert table.count() == n


def test_mixed_dialect_folder(spark, scratch):
    folder = os.path.join(scratch, "exports")
    df = spark.createDataFrame([("f1", "1", "Líquido pleural", "x"), ("f1", "2", "Sangre", None)],
                               "export_file string, row_no string, sample_type string, note string")
    for i, (sep, enc) in enumerate([(",", "UTF-8"), (";", "ISO-8859-1"), ("\t", "UTF-8"),
                                    ("|", "UTF-8")]):
        df.withColumn("export_file", F.lit(f"file{i}")).coalesce(1).write \
            .option("sep", sep).option("encoding", enc).option("header", True) \
            .csv(os.path.join(folder, f"d{i}"))
    dialects = {r["sep"] + "/" + r["encoding"] for r in detect_dialects(spark, folder, "*.csv").collect()}
    assert dialects == {",/UTF-8", ";/ISO-8859-1", "\t/UTF-8", "|/UTF-8"}
    out = read_mixed_delimited(spark, folder, "*.csv")
    assert out.count() == 8
    assert {r["sample_type"] for r in out.collect()} == {"Líquido pleural", "Sangre"}


def test_read_vcf_files_keeps_file_and_order(spark, scratch):
    from variantlake.sources.vcf import read_vcf
    # Two made-up VCF files with a stray meta line, a blank line, a short
    # line, an empty ID, a non-integer position and a chr-prefixed contig.
    a = ["##fileformat=VCFv4.1", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
         "chr1\t100\trs1\tA\tG,T\t.\tPASS\tAF=0.1,0.2", "", "##late meta",
         "1\t200\t.\tC\tT\t30\t.\tCLNSIG=Pathogenic", "1\t300\t\tC\tT\t.\t.\t.",
         "2\tx9\trs3\tG\tA\t.\t.\t.", "2\t400\trs4\tG"]
    b = ["#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO", "ChrX\t5\trs9\tT\tC\t1.5\tq10\tK=v"]
    for name, lines in (("a.vcf", a), ("b.vcf", b)):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    records, rejects = read_vcf(spark, os.path.join(scratch, "*.vcf"))
    got = [(r["file_name"], r["chrom"], r["pos"], r["vcf_id"], r["alt"], r["qual"], r["info"])
           for r in records.orderBy("file_name", "line_no").collect()]
    assert got == [("a.vcf", "1", 100, "rs1", "G,T", None, "AF=0.1,0.2"),
                   ("a.vcf", "1", 200, ".", "T", 30.0, "CLNSIG=Pathogenic"),
                   ("b.vcf", "X", 5, "rs9", "C", 1.5, "K=v")]
    assert [(r["file_name"], r["reason"]) for r in rejects.collect()] == \
        [("a.vcf", "non-integer position")]


def test_delimited_round_trip_keeps_white_space(spark, scratch):
    from variantlake.sources.delimited import read_delimited, write_delimited
    df = spark.createDataFrame([("sangre ", " x", "a;b"), ("NA", "", None)], "a string, b string, c string")
    path = os.path.join(scratch, "semi")
    write_delimited(df, path, sep=";", encoding="ISO-8859-1")
    back = read_delimited(spark, path, sep=";", encoding="ISO-8859-1")
    rows = sorted((tuple(r) for r in back.collect()), key=str)
    assert rows == sorted([("sangre ", " x", "a;b"), (None, None, None)], key=str)


def test_stream_ingest_of_lab_exports_is_the_distinct_table(spark, sf001):
    from variantlake.plans.streaming import lab_export_stream_ingest
    out = lab_export_stream_ingest(spark, sf001)
    original = spark.read.parquet(os.path.join(sf001, "lab_exports.parquet"))
    want = (original.select(*spark.read.parquet(os.path.join(sf001, "lab_exports.parquet")).columns).distinct()
            .withColumn("exported_at", F.col("exported_at").cast("timestamp")))
    assert out.columns == spark.read.parquet(os.path.join(sf001, "lab_exports.parquet")).columns
    assert out.schema["exported_at"].dataType.simpleString() == "timestamp"
    assert out.count() == original.select("export_file", "row_no").distinct().count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    assert original.filter("national_id IS NULL").count() > 0
    assert out.filter("national_id IS NULL").count() > 0


def test_encoding_is_judged_on_the_whole_file(spark, scratch):
    from variantlake.sources.delimited import detect_dialects, read_mixed_delimited
    folder = os.path.join(scratch, "late_latin1")
    os.makedirs(folder)
    # Made-up export: plain ASCII rows, then one row written in Latin-1 near the end.
    rows = [f"{i};Sangre;x" for i in range(300)] + ["300;Líquido pleural;y"]
    with open(os.path.join(folder, "export.csv"), "wb") as fh:
        fh.write(("id;sample_type;note\n" + "\n".join(rows) + "\n").encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        found = [(r["sep"], r["encoding"]) for r in detect_dialects(spark, folder, "*.csv").collect()]
        out = read_mixed_delimited(spark, folder, "*.csv")
        last = out.filter("id = '300'").first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [(";", "ISO-8859-1")]
    assert last["sample_type"] == "Líquido pleural" and out.count() == 301
