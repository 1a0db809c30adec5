"""One genotype VCF per sample: records numbered in genomic order, files written in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.contigs import canonical_contig, contig_rank
from .ordering import dense_index_by_range
from .vcf_export import COLUMN_LINE, GENOTYPE_HEADER, percent_encode

RECORD = ["chrom", "pos", "vcf_id", "ref", "alt", "qual", "filter", "info", "format", "genotype"]
ORDER = ["sample_id", "_rank", "chrom", "pos", "ref", "alt", "_id", "info"]


def sample_records(obs: DataFrame) -> DataFrame:
    """``sample_id, record_no`` and the VCF fields, one record per observation with contig and position.

    ``record_no`` counts each sample's records from 1 by contig, position, alleles, variant id and
    INFO. Rows are numbered over ranges of the whole table, so a sample of any size is
    shared out among tasks; only its first number is looked up per sample.
    """
    af = F.format_string("%.4f", F.coalesce("allele_fraction", F.lit(0.0)))
    tumor = F.coalesce(percent_encode(F.col("tumor_name")), F.lit("ND"))
    records = (obs.withColumn("chrom", canonical_contig(F.col("chrom")))
               .filter("chrom is not null and pos is not null").select(
        "sample_id", contig_rank(F.col("chrom")).alias("_rank"), "chrom", "pos",
        F.col("id").alias("_id"), F.col("id").cast("string").alias("vcf_id"),
        F.coalesce("ref", F.lit("N")).alias("ref"), F.coalesce("alt", F.lit(".")).alias("alt"),
        F.lit(".").alias("qual"), F.lit("PASS").alias("filter"),
        F.concat(F.lit("DBID="), F.col("id").cast("string"), F.lit(";TUMOR="), tumor,
                 F.lit(";CS=ND;AF="), af).alias("info"),
        F.lit("GT:AF").alias("format"), F.concat(F.lit("1/1:"), af).alias("genotype")))
    numbered = dense_index_by_range(records, ORDER, out="_n")
    first = numbered.groupBy("sample_id").agg(F.min("_n").alias("_first"))
    return (numbered.join(first, "sample_id")
            .select("sample_id", (F.col("_n") - F.col("_first") + 1).alias("record_no"), *RECORD))


def write_sample_vcfs(records: DataFrame, path: str) -> None:
    """Write ``sample_id=<id>`` folders below ``path``, one complete sorted VCF file each.

    A sample's header goes before its first record. Rows are sent by a hash of the sample: Spark takes
    a repartition by the plain column for done after a join on it, and may still spread such a
    join's rows over more tasks when it runs, which would give a sample several files.
    """
    head = F.concat(F.lit("\n".join([*GENOTYPE_HEADER, COLUMN_LINE]) + "\tFORMAT\tSAMPLE_"),
                    F.col("sample_id").cast("string"), F.lit("\n"))
    record = F.concat_ws("\t", *[F.col(c).cast("string") for c in RECORD])
    (records.select("sample_id", "record_no",
                    F.concat(F.when(F.col("record_no") == 1, head).otherwise(""), record).alias("line"))
     .repartition(F.xxhash64("sample_id")).sortWithinPartitions("sample_id", "record_no")
     .select("sample_id", "line").write.mode("overwrite").partitionBy("sample_id").text(path))
