"""Whole lab files of any dialect, judged line by line and read into tables.

Files come as a table ``(file_name, content)``, one row each, bytes as they arrived. The
dialect of a file is judged on all its lines, and each line on its own: one with too few or too
many fields is set aside with its place and costs no other line. All work is done by Spark
expressions on exploded lines, so large files spread over tasks after the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import nullif_empty, strip_ws
from ..sources.delimited import DELIMITERS

# Quoted text, up to the end of the line where a quote isn't closed.
QUOTED = r'"[^"]*(?:"|$)'
# Stands for a delimiter outside quotes; control characters don't occur in lab files.
CUT = "\u0001"


def file_lines(files: DataFrame) -> DataFrame:
    """``file_name, encoding, line_no, line``: every line of every file, from 1.

    A file that isn't valid UTF-8 throughout is Latin-1, which accepts any bytes.
    Lines end in LF or CR LF. A file without content gives one empty line.
    """
    utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    text = F.when(utf8, F.decode("content", "UTF-8")).otherwise(F.decode("content", "ISO-8859-1"))
    return (files.select("file_name", F.when(utf8, "UTF-8").otherwise("ISO-8859-1").alias("encoding"),
                         F.posexplode(F.split(text, "\r?\n")).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no").cast("bigint") + 1))


def _n_fields(line: Column, delimiter: str) -> Column:
    bare = F.regexp_replace(line, QUOTED, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(delimiter), F.lit(""))) + 1


def intake_report(lines: DataFrame) -> DataFrame:
    """Per file: encoding, delimiter, header fields, well-formed rows and malformed ones.

    The delimiter is the one by which most lines share one field count above 1; ties go to the
    larger count, then to the order of ``DELIMITERS``; comma if none splits a line. The first
    line that isn't empty is the header. Later lines with as many fields are rows, others are bad.
    Lines are counted by field count before any shuffle, so a file's size doesn't matter.
    """
    cuts = F.array(*[F.struct(F.lit(-i).alias("order"), F.lit(d).alias("delimiter"),
                              _n_fields(F.col("line"), d).alias("n"))
                     for i, d in enumerate(DELIMITERS)])
    there = F.col("line") != ""
    alike = (lines.select("file_name", "encoding", "line_no", there.alias("there"),
                          F.explode(cuts).alias("c"))
             .groupBy("file_name", "encoding", "c.order", "c.delimiter", "c.n")
             .agg(F.count_if("there").alias("lines"),
                  F.min(F.when(F.col("there"), F.col("line_no"))).alias("first")))
    support = F.struct(F.when(F.col("n") > 1, F.col("lines")).otherwise(0).alias("lines"), "n")
    per_delimiter = alike.groupBy("file_name", "encoding", "order", "delimiter").agg(
        F.max(F.when((F.col("n") > 1) & (F.col("lines") > 0), support)).alias("support"),
        F.min_by(F.struct("n", "lines"), "first").alias("header"), F.sum("lines").alias("lines"))
    best = F.struct(F.coalesce("support.lines", F.lit(0)).alias("lines"),
                    F.coalesce("support.n", F.lit(0)).alias("n"), "order")
    chosen = (per_delimiter.groupBy("file_name", "encoding")
              .agg(F.max_by(F.struct("delimiter", "header", "lines"), best).alias("d")))
    rows = F.coalesce(F.col("d.header.lines") - 1, F.lit(0))
    return chosen.select(
        "file_name", "encoding", "d.delimiter",
        F.coalesce("d.header.n", F.lit(0)).cast("bigint").alias("n_columns"),
        rows.cast("bigint").alias("n_rows"),
        F.greatest(F.col("d.lines") - 1 - rows, F.lit(0)).cast("bigint").alias("n_bad"))


def split_fields(line: Column, delimiter: Column) -> Column:
    """The fields of one line: quotes and outer white space gone, empty ones null."""
    parts = F.transform(F.split(line, '"'), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, delimiter, F.lit(CUT))).otherwise(part))
    return F.transform(F.split(F.array_join(parts, '"'), CUT), lambda f: nullif_empty(strip_ws(
        F.replace(F.regexp_replace(f, r'^\s*"(.*)"\s*$', "$1"), F.lit('""'), F.lit('"')))))


def judged_lines(files: DataFrame) -> DataFrame:
    """``file_name, line_no, line, fields, header, well_formed`` of every line below a header."""
    lines = file_lines(files)
    report = intake_report(lines).select("file_name", "delimiter", "n_columns")
    split = (lines.filter("line <> ''").drop("encoding").join(report, "file_name")
             .withColumn("fields", split_fields(F.col("line"), F.col("delimiter"))))
    headers = split.groupBy("file_name").agg(
        F.min_by("fields", "line_no").alias("header"), F.min("line_no").alias("header_line"))
    return (split.join(headers, "file_name").filter("line_no > header_line")
            .select("file_name", "line_no", "line", "fields", "header",
                    (F.size("fields") == F.col("n_columns")).alias("well_formed")))


def malformed_lines(judged: DataFrame) -> DataFrame:
    """Lines with too few or too many fields, with their file and place."""
    return judged.filter("not well_formed").select(
        "file_name", "line_no", F.size("fields").alias("n_fields"),
        F.size("header").alias("n_expected"), "line")


def field(name: str) -> Column:
    """The value below the header ``name``, whatever its case and place; null without one."""
    names = F.transform("header", lambda h: F.lower(F.replace(h, F.lit("\ufeff"), F.lit(""))))
    place = F.array_position(F.transform(names, lambda h: F.coalesce(h, F.lit(""))), name.lower())
    return F.when(place > 0, F.get("fields", (place - 1).cast("int")))


def as_table(judged: DataFrame, columns: list[str]) -> DataFrame:
    """Well-formed lines as one table of text columns, found by header name."""
    return judged.filter("well_formed").select(
        "file_name", "line_no", *[field(c).alias(c) for c in columns])


# Headers of lab files, by the column of a finding that they fill.
FINDING_HEADERS = {
    "national_id": "DNI_paciente", "sample_type": "tipo_muestra", "analysis_type": "tipo_analisis",
    "description": "Variante", "lab": "empresa_a_cargo",
}
COLLECTION_HEADER = "Fecha, hora y lugar"
FRACTION_HEADER = "frec_alelica"
COLLECTION = r"^(\d{4}-\d{2}-\d{2}), (\d{2}:\d{2}), (.+)$"
NUMBER = r"^[+-]?(\d+([.,]\d*)?|[.,]\d+)([eE][+-]?\d+)?$"


def findings(judged: DataFrame, patients: DataFrame, variants: DataFrame) -> DataFrame:
    """One typed finding per well-formed line, with its patient and variant in the warehouse.

    Both are looked up without outer white space; the lowest id counts, and unknown ones are null.
    """
    rows = as_table(judged, [*FINDING_HEADERS.values(), COLLECTION_HEADER, FRACTION_HEADER])
    rows = rows.withColumnsRenamed({h: c for c, h in FINDING_HEADERS.items()})
    taken, share = F.col(f"`{COLLECTION_HEADER}`"), F.col(FRACTION_HEADER)
    day = F.regexp_extract(taken, COLLECTION, 1).try_cast("date")

    def part(n: int) -> Column:
        return F.when(day.isNotNull(), strip_ws(F.regexp_extract(taken, COLLECTION, n)))
    rows = rows.select(
        "file_name", "line_no", "national_id", day.alias("collected_on"),
        part(2).alias("collected_time"), part(3).alias("collected_at"), "sample_type",
        "analysis_type", "description",
        F.when(share.rlike(NUMBER), F.replace(share, F.lit(","), F.lit(".")).try_cast("double"))
        .alias("allele_fraction"), "lab")

    def lowest(table: DataFrame, key: str, id_col: str, out: str) -> DataFrame:
        return (table.groupBy(strip_ws(F.col(key)).alias(key)).agg(F.min(id_col).alias(out)))
    return (rows.join(lowest(patients, "national_id", "patient_id", "patient_id"), "national_id", "left")
            .join(lowest(variants, "description", "id", "variant_id"), "description", "left")
            .select(*rows.columns, "patient_id", "variant_id"))
