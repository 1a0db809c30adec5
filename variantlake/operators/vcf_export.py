"""VCF writing: cohort, sites-only and genotype profiles, plus reading a cohort VCF back.

Records are built as tab-joined text columns. A VCF must be sorted, so rows
are range-partitioned by genomic order and sorted inside each partition; each
partition becomes one shard file that starts with its own header, so every
shard is a valid VCF and shards concatenate in order into one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.contigs import canonical_contig, contig_rank, prefixed_contig
from ..functions.sites import SITE
from ..functions.text import strip_ws

SITE_COLS = list(SITE)


def subset_catalog(lines: DataFrame, n: int = 10000) -> DataFrame:
    """Header lines before the first record, then the first ``n`` record lines.

    Any non-header, non-blank line counts as a record, malformed or not.
    """
    is_header = F.col("line").startswith("#")
    is_record = ~is_header & (strip_ws(F.col("line")) != "")
    records = lines.filter(is_record)
    first = records.agg(F.min("line_no")).scalar()
    header = lines.filter(is_header & (first.isNull() | (F.col("line_no") < first)))
    kept = records.orderBy("line_no").limit(n)
    return header.unionByName(kept).select("line_no", "line")


# Characters that may not stand in a value nested inside INFO, and their codes (VCF 4.3).
INFO_CODES = {"%": "%25", ";": "%3B", "=": "%3D", ",": "%2C", "\t": "%09", "\n": "%0A", "\r": "%0D"}


def percent_encode(col: Column) -> Column:
    """Escape the characters of ``INFO_CODES``."""
    for ch, code in INFO_CODES.items():
        col = F.replace(col, F.lit(ch), F.lit(code))
    return col


def percent_decode(col: Column) -> Column:
    for ch, code in reversed(INFO_CODES.items()):
        col = F.replace(col, F.lit(code), F.lit(ch))
    return col


def _flatten_ws(col: Column) -> Column:
    return F.regexp_replace(col, r"[\t\r\n]", " ")


def _row_order(rows: DataFrame, order: str) -> Column:
    """Order of a site's rows: by ``order``, then by the line of the catalogue record."""
    ties = [F.col("cat_line_no")] if "cat_line_no" in rows.columns else []
    return F.struct(F.col(order), *ties)


def cohort_sites(annotated: DataFrame, label: str, order: str = "id",
                 weight: str | None = None) -> DataFrame:
    """One VCF record per site of an annotated cohort.

    Input columns: site, ``id``, ``clinvar_match``, ``info``, optional
    ``clinvar_id`` and ``cat_vcf_id``. Per site: row count (or the sum of ``weight``), any catalogue
    match as 0/1, the first non-null INFO (first by ``order``) and an ID from
    the first row: its catalogue id, else ``var_<id>``, else '.'.
    INFO: ``SAMPLE_COUNT;CLINVAR_MATCH;SOURCE;CLINVAR_INFO`` (the nested INFO
    percent-encoded).
    """
    cat_id = F.col("cat_vcf_id") if "cat_vcf_id" in annotated.columns else F.lit(None)
    own_id = F.col("clinvar_id") if "clinvar_id" in annotated.columns else F.lit(None)
    rid = F.coalesce(cat_id, own_id, F.concat(F.lit("var_"), F.col(order).cast("string")),
                     F.lit("."))
    rows = annotated.filter(F.col("chrom").isNotNull()).withColumn("_rid", rid)
    first = _row_order(rows, order)
    agg = rows.groupBy(*SITE_COLS).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("sample_count"),
        F.max(F.col("clinvar_match").cast("int")).alias("clinvar_match"),
        F.min_by("_rid", first).alias("vcf_id"),
        F.min_by("info", F.when(F.col("info").isNotNull(), first)).alias("clinvar_info"))
    info = F.concat_ws(";",
                       F.concat(F.lit("SAMPLE_COUNT="), F.col("sample_count").cast("string")),
                       F.concat(F.lit("CLINVAR_MATCH="), F.col("clinvar_match").cast("string")),
                       F.concat(F.lit("SOURCE="), F.lit(label)),
                       F.when(F.col("clinvar_match") == 1,
                              F.concat(F.lit("CLINVAR_INFO="),
                                       percent_encode(_flatten_ws(F.col("clinvar_info"))))))
    return agg.select(*SITE_COLS, "vcf_id", F.lit(".").alias("qual"),
                      F.lit("PASS").alias("filter"), info.alias("info"),
                      "sample_count", "clinvar_match", F.lit(label).alias("source"))


def unique_sites(rows: DataFrame, order: str = "id") -> DataFrame:
    """First row per site (by ``order``), ID '.', INFO from whichever of
    SAMPLE_COUNT, CLINVAR_MATCH, SOURCE and CLINVAR_INFO the rows carry."""
    fields = [("SAMPLE_COUNT", "sample_count"), ("CLINVAR_MATCH", "clinvar_match"),
              ("SOURCE", "source"), ("CLINVAR_INFO", "info")]
    present = [(k, c) for k, c in fields if c in rows.columns]
    def as_text(c: str) -> Column:
        if c == "clinvar_match":
            return F.col(c).cast("int").cast("string")
        return F.col(c).cast("string")

    payload = F.struct(*[as_text(c).alias(c) for _, c in present]) if present \
        else F.struct(F.lit(None).cast("string").alias("_none"))
    first = (rows.filter(F.col("chrom").isNotNull())
             .groupBy(*SITE_COLS).agg(F.min_by(payload, _row_order(rows, order)).alias("_f")))
    parts = [F.when(F.col("_f." + c).isNotNull(),
                    F.concat(F.lit(k + "="), percent_encode(_flatten_ws(F.col("_f." + c)))
                             if c == "info" else F.col("_f." + c)))
             for k, c in present]
    info = F.concat_ws(";", *parts) if parts else F.lit("")
    return first.select(*SITE_COLS, F.lit(".").alias("vcf_id"), F.lit(".").alias("qual"),
                        F.lit("PASS").alias("filter"),
                        F.when(info == "", F.lit(".")).otherwise(info).alias("info"))


def genotype_records(obs: DataFrame) -> DataFrame:
    """One single-sample record per observation with tumour type and allele fraction.

    ID is the variant id; missing REF is ``N`` and missing ALT ``.``; INFO
    ``DBID;TUMOR;CS=ND;AF`` with AF to 4 places; FORMAT ``GT:AF`` with a
    placeholder ``1/1`` genotype. Rows without a contig or position cannot be
    written and are left out.
    """
    af = F.format_number(F.coalesce(F.col("allele_fraction"), F.lit(0.0)).cast("decimal(9,4)"), 4)
    af = F.replace(af, F.lit(","), F.lit(""))
    tumor = F.coalesce(F.nullif(_flatten_ws(F.col("tumor_name")), F.lit("")), F.lit("ND"))
    info = F.concat(F.lit("DBID="), F.col("id").cast("string"), F.lit(";TUMOR="),
                    percent_encode(tumor), F.lit(";CS=ND;AF="), af)
    return (obs.filter(F.col("chrom").isNotNull() & F.col("pos").isNotNull())
            .select(F.col("chrom"), "pos", F.col("id").cast("string").alias("vcf_id"),
                    F.coalesce(F.col("ref"), F.lit("N")).alias("ref"),
                    F.coalesce(F.col("alt"), F.lit(".")).alias("alt"),
                    F.lit(".").alias("qual"), F.lit("PASS").alias("filter"), info.alias("info"),
                    F.lit("GT:AF").alias("format"), F.concat(F.lit("1/1:"), af).alias("sample")))


def genomic_order(records: DataFrame) -> list[Column]:
    """Sort key of records: contig rank, contig name, position, REF, ALT."""
    c = canonical_contig(F.col("chrom"))
    return [contig_rank(c), c, F.col("pos"), F.col("ref"), F.col("alt")]


# Header lines per VCF profile. Contigs in the sites profile: 1-22, X, Y, M.
COHORT_HEADER = [
    "##fileformat=VCFv4.2",
    '##INFO=<ID=SAMPLE_COUNT,Number=1,Type=Integer,Description="Observation rows at the site">',
    '##INFO=<ID=CLINVAR_MATCH,Number=1,Type=Integer,Description="1 if the site is in the clinical catalogue">',
    '##INFO=<ID=SOURCE,Number=1,Type=String,Description="Cohort label">',
    '##INFO=<ID=CLINVAR_INFO,Number=1,Type=String,Description="Percent-encoded catalogue INFO">',
]
SITES_HEADER = COHORT_HEADER + ['##FILTER=<ID=PASS,Description="All filters passed">'] + \
    [f"##contig=<ID=chr{c}>" for c in [*range(1, 23), "X", "Y", "M"]]
GENOTYPE_HEADER = [
    "##fileformat=VCFv4.3",
    '##INFO=<ID=DBID,Number=1,Type=String,Description="Variant id in the warehouse">',
    '##INFO=<ID=TUMOR,Number=1,Type=String,Description="Tumour type">',
    '##INFO=<ID=CS,Number=1,Type=String,Description="Clinical significance">',
    '##INFO=<ID=AF,Number=1,Type=Float,Description="Allele fraction">',
    '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype (placeholder)">',
    '##FORMAT=<ID=AF,Number=1,Type=Float,Description="Allele fraction">',
]
COLUMN_LINE = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"


def vcf_lines(records: DataFrame, prefixed: bool = True, sample: str | None = None) -> DataFrame:
    """Records as VCF text lines with their genomic sort key columns ``_k0..``."""
    chrom = prefixed_contig(F.col("chrom")) if prefixed else F.col("chrom")
    cols = [chrom, F.col("pos").cast("string"), "vcf_id", "ref", "alt", "qual", "filter", "info"]
    if sample:
        cols += ["format", "sample"]
    keys = genomic_order(records)
    return records.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)],
                          F.concat_ws("\t", *cols).alias("line"))


def write_vcf(records: DataFrame, path: str, header: list[str], shards: int = 1,
              prefixed: bool = True, sample: str | None = None) -> None:
    """Write sorted VCF text with the header, all in the JVM.

    One shard (the default) gives one file: a header row flagged to sort
    first is added to the lines, and both are sorted into one partition.
    With several shards the lines are range-partitioned in genomic order,
    each gets its shard number, one header row is added per shard, and the
    shards are written to ``shard=<n>`` folders, one complete VCF file each.
    Concatenated in shard order, their records are in genomic order.
    """
    column_line = COLUMN_LINE + ("\tFORMAT\t" + sample if sample else "")
    text = "\n".join(list(header) + [column_line])
    lines = vcf_lines(records, prefixed, sample)
    keys = [f"_k{i}" for i in range(5)]
    spark = records.sparkSession
    if shards == 1:
        head_row = spark.range(1).select(F.lit(0).alias("_h"), F.lit(text).alias("line"))
        body = lines.select(F.lit(1).alias("_h"), *keys, "line")
        (body.unionByName(head_row, allowMissingColumns=True)
         .repartition(1).sortWithinPartitions("_h", *keys)
         .select("line").write.mode("overwrite").text(path))
        return
    body = (lines.repartitionByRange(shards, *keys)
            .select(F.spark_partition_id().alias("shard"), F.lit(1).alias("_h"), *keys, "line"))
    head_rows = spark.range(shards).select(F.col("id").cast("int").alias("shard"),
                                           F.lit(0).alias("_h"), F.lit(text).alias("line"))
    (body.unionByName(head_rows, allowMissingColumns=True)
     .repartition("shard").sortWithinPartitions("shard", "_h", *keys)
     .select("shard", "line").write.mode("overwrite").partitionBy("shard").text(path))


def read_cohort_summary(records: DataFrame) -> DataFrame:
    """Eight-column site summary from parsed cohort VCF records: site, sample
    count, match flag, decoded catalogue INFO and source."""
    from ..functions.info import info_value
    info = F.col("info")
    return records.select(
        canonical_contig(F.col("chrom")).alias("chrom"), "pos", "ref", "alt",
        info_value(info, "SAMPLE_COUNT").try_cast("bigint").alias("sample_count"),
        info_value(info, "CLINVAR_MATCH").try_cast("int").alias("clinvar_match"),
        percent_decode(info_value(info, "CLINVAR_INFO")).alias("clinvar_info"),
        info_value(info, "SOURCE").alias("source"))
