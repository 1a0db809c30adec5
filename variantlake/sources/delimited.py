"""Delimited text: plain CSV/TSV scans, mixed-dialect folders, and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Candidate delimiters, in the order ties are broken; comma is the default.
DELIMITERS = (",", ";", "\t", "|")
# Missing-value spellings read as null.
NULL_VALUE = "NA"


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
                   sep: str = ",", header: bool = True, encoding: str = "UTF-8",
                   min_fields: int | None = None) -> DataFrame:
    """CSV or TSV scan; empty and ``NA`` cells are null.

    Without a schema every column is read as text (no inference pass). With
    ``min_fields`` rows with fewer non-null fields are dropped.
    """
    reader = (spark.read.option("sep", sep).option("header", header)
              .option("encoding", encoding).option("nullValue", NULL_VALUE)
              .option("emptyValue", None).option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if min_fields:
        filled = sum((F.when(F.col(f"`{c}`").isNotNull(), 1).otherwise(0) for c in df.columns),
                     F.lit(0))
        df = df.filter(filled >= min_fields)
    return df


def detect_dialects(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Per file: delimiter and encoding.

    The delimiter is the candidate that cuts most lines into the same number
    of fields, quoted text aside (comma when none occurs). A file that is not valid UTF-8 throughout is
    read as Latin-1 (which accepts any byte), so a stray byte deep in a large
    file is not decoded wrongly. One text scan, one row per file.
    """
    lines = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
             .text(folder)
             .select(F.col("_metadata.file_path").alias("file_path"), "value"))
    bare = F.regexp_replace("value", '"[^"]*"', "")
    cuts = F.array(*[F.struct((F.length(bare) - F.length(F.replace(bare, F.lit(d), F.lit(""))))
                              .alias("n"), F.lit(-i).alias("pref"), F.lit(d).alias("sep"))
                     for i, d in enumerate(DELIMITERS)])
    # Lines that agree on a count, then the best-supported count of each file.
    alike = (lines.select("file_path", F.is_valid_utf8("value").alias("utf8"),
                          F.explode(cuts).alias("c"))
             .groupBy("file_path", "c").agg(F.count(F.lit(1)).alias("lines"),
                                            F.bool_and("utf8").alias("utf8")))
    support = F.struct(F.when(F.col("c.n") > 0, F.col("lines")).otherwise(0).alias("lines"),
                       F.col("c.n").alias("n"), F.col("c.pref").alias("pref"))
    per_file = alike.groupBy("file_path").agg(
        F.max_by("c", support).alias("best"), F.bool_and("utf8").alias("utf8"))
    return per_file.select(
        "file_path",
        F.when(F.col("best.n") > 0, F.col("best.sep")).otherwise(F.lit(",")).alias("sep"),
        F.when(F.col("utf8"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"))


def read_mixed_delimited(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """All delimited files of ``folder`` as one text table, whatever their dialect.

    Files are grouped by detected dialect and each group is read with one CSV
    scan; groups are combined by column name (absent columns become null).
    Adds ``source_file``.
    """
    dialects = detect_dialects(spark, folder, pattern).collect()
    groups: dict[tuple[str, str], list[str]] = {}
    for row in dialects:
        groups.setdefault((row["sep"], row["encoding"]), []).append(row["file_path"])
    out = None
    for (sep, enc), paths in sorted(groups.items()):
        df = read_delimited(spark, sorted(paths), sep=sep, encoding=enc) \
            .withColumn("source_file", F.col("_metadata.file_path"))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError(f"no files match {pattern!r} in {folder}")
    return out


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    encoding: str = "UTF-8", mode: str = "overwrite",
                    partition_by: list[str] | None = None) -> None:
    """Write CSV/TSV with a header; nulls are written empty.

    Leading and trailing white space of values is kept (Spark's CSV writer
    trims it by default), so text reads back as it was written. With
    ``partition_by`` one folder per value (``col=value``) is written.
    """
    writer = (df.write.mode(mode).option("sep", sep).option("header", header)
              .option("encoding", encoding)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_values(df: DataFrame, column: str, path: str) -> None:
    """Write one value per line."""
    df.select(F.col(column).cast("string")).write.mode("overwrite").text(path)
