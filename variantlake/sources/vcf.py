"""VCF text to typed catalogue rows.

A VCF is header lines (``##`` meta lines, then the ``#CHROM`` column line)
followed by tab-separated records of 8 fixed fields. Lines arrive as a table
``(file_name, line_no, line)`` -- either a stored line table or a text scan of
the files -- and are parsed with built-in string functions, so a catalogue of
any size is split across tasks like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


CLINICAL_CATALOG = "clinical_catalog.vcf"
POPULATION_CATALOG = "population_af.vcf"

RECORD_COLUMNS = ["line_no", "chrom", "pos", "vcf_id", "ref", "alt", "qual", "filter", "info"]


def read_vcf_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan VCF text files into ``(file_name, line_no, line)``.

    ``line_no`` increases with the position in the file (text splits are read
    in file order); it orders lines but is not dense.
    """
    df = spark.read.text(paths)
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.monotonically_increasing_id().alias("line_no"),
                     F.col("value").alias("line"))


def file_lines(vcf_lines: DataFrame, file_name: str) -> DataFrame:
    return vcf_lines.filter(F.col("file_name") == file_name).select("line_no", "line")


# The first seven fields of a record: not a header line, non-empty ID and REF.
RECORD_HEAD = r"^(?!#)[^\t]*\t[^\t]*\t[^\t]+\t[^\t]+\t"


def _fields(lines: DataFrame) -> DataFrame:
    """Split each line into its fixed fields without scanning INFO repeatedly.

    INFO can be kilobytes long, and the optimizer copies field expressions
    into every filter it infers. All checks therefore work on ``_head``, the
    text before the 7th tab (``substring_index`` stops there), and INFO is
    cut out once, in the final projection.
    """
    line = F.col("line")
    head = F.substring_index(line, "\t", 7)
    return (lines.withColumn("_head", head)
            .filter((F.octet_length(F.col("_head")) < F.octet_length(line))
                    & F.col("_head").rlike(RECORD_HEAD))
            .withColumn("_f", F.split(F.col("_head"), "\t")))


def parse_vcf(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(line_no, line)`` into records and rejects.

    Skipped: header and stray meta lines, blank lines, lines under 8 fields,
    and lines with an empty ID or REF. A line whose POS is not an integer is a
    reject ``(line_no, line, reason)``. Records keep the raw INFO string and an
    unsplit ALT; the contig only loses a leading ``chr`` of any case. A
    ``file_name`` column of the input is carried through to both outputs.
    """
    parsed = _fields(lines)
    carried = [F.col("file_name")] if "file_name" in lines.columns else []
    f = F.col("_f")
    pos_text = F.get(f, 1)
    pos = F.when(pos_text.rlike(r"^[+-]?[0-9]+$"), pos_text.try_cast("bigint"))
    qual_text = F.get(f, 5)
    rest = F.expr("substring(line, char_length(_head) + 2)")
    records = (parsed.filter(pos.isNotNull())
               .select(F.col("line_no"),
                       F.regexp_replace(F.get(f, 0), r"^(?i)chr", "").alias("chrom"),
                       pos.alias("pos"),
                       F.get(f, 2).alias("vcf_id"),
                       F.get(f, 3).alias("ref"),
                       F.get(f, 4).alias("alt"),
                       F.when(qual_text != ".", qual_text.try_cast("double")).alias("qual"),
                       F.get(f, 6).alias("filter"),
                       F.substring_index(rest, "\t", 1).alias("info"), *carried))
    rejects = (parsed.filter(pos.isNull())
               .select("line_no", "line", F.lit("non-integer position").alias("reason"), *carried))
    return records, rejects


def read_vcf(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Records and rejects of VCF text files, as ``parse_vcf`` gives them.

    ``line_no`` orders the lines of each file but is not dense; records of
    several files are told apart by ``file_name``.
    """
    return parse_vcf(read_vcf_text(spark, paths))


def catalog_records(vcf_lines: DataFrame, file_name: str = CLINICAL_CATALOG) -> DataFrame:
    """Typed records of one catalogue file of a line table."""
    return parse_vcf(file_lines(vcf_lines, file_name))[0]


def write_catalog(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store parsed records once as Parquet, partitioned by contig and range-sorted
    by position, so later site lookups prune partitions and row groups."""
    (records.repartitionByRange("chrom", "pos")
     .sortWithinPartitions("chrom", "pos")
     .write.mode(mode).partitionBy("chrom").parquet(path))
