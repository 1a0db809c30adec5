"""Column functions on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from variantlake.functions import descriptions as d
from variantlake.functions.contigs import canonical_contig, contig_rank
from variantlake.functions.sample_types import origin_basic, origin_extended, sample_class

T = "NM_900001.1"

# description, hgvs_c, aa3, aa1, tx_change, gene symbol
DESCRIPTIONS = [
    (f"{T}(GA1):c.35C>T (p.Ala12Val)", "c.35C>T", "Ala12Val", "A12Val", f"{T}:c.35C>T", "GA1"),
    (f"{T}(GA1):c.30C>T (p.Pro10=)", "c.30C>T", "Pro10=", "P10=", f"{T}:c.30C>T", "GA1"),
    (f"{T}(GA1):c.40_43del (p.Phe14fs)", "c.40_43del", "Phe14fs", "F14fs", f"{T}:c.40_43del", "GA1"),
    (f"{T}(GA1):c.16_21del (p.Val6_Leu7del)", "c.16_21del", "Val6_Leu7del", None,
     f"{T}:c.16_21del", "GA1"),
    (f"{T}(GA1):c.80+1G>A", "c.80+1G>A", None, None, f"{T}:c.80+1G>A", "GA1"),
    (f"{T}(GA1):c.20del (p.Val6_Leu7ins", "c.20del", None, None, f"{T}:c.20del", "GA1"),
    (f"{T}:c.*5C>A", "c.*5C>A", None, None, f"{T}:c.*5C>A", None),
    ("GRCh37/hg19 5q11(chr5:100-900)x3", None, None, None, None, None),
    ("GA1 (c.1A>G) (p.Met1Val)", "c.1A>G", "Met1Val", "M1Val", None, "GA1"),
    # A leading gene counts only where it begins the description.
    ("  GA1 (c.1A>G) (p.Ter5Trp)", "c.1A>G", "Ter5Trp", "*5Trp", None, None),
    ("GRCh38/hg38 4q20.3(chr4:5-9)x0", None, None, None, None, None),
    ("NR_800001.2(GB2):n.142G>C", None, None, None, "NR_800001.2:n.142G>C", "GB2"),
    ("NR_800001.2:n.142G>C", None, None, None, None, None),
]


def test_description_keys(spark):
    df = spark.createDataFrame([(r[0],) for r in DESCRIPTIONS], "description string")
    desc = F.col("description")
    out = df.select(
        "description", d.cdna_change(desc).alias("c"),
        d.protein_change_aa3(d.protein_change(desc)).alias("aa3"),
        d.protein_change_aa1(d.protein_change_aa3(d.protein_change(desc))).alias("aa1"),
        d.transcript_change(desc).alias("tx"), d.gene_symbol(desc).alias("gene")).collect()
    got = {r["description"]: (r["c"], r["aa3"], r["aa1"], r["tx"], r["gene"]) for r in out}
    for row in DESCRIPTIONS:
        assert got[row[0]] == row[1:], row[0]


@pytest.mark.parametrize("raw,expected", [
    ("Chr7", "7"), ("007", "7"), ("chr7.0", "7"), ("NC_000007.14", "7"), ("7.0", "7"),
    ("23", "X"), ("24", "Y"), ("chrX", "X"), ("x", "X"), ("NC_000023.11", "X"),
    ("chrM", "MT"), ("MT", "MT"), ("mito", "MT"), ("MTDNA", "MT"), ("NC_012920.1", "MT"),
    ("  chr12 ", "12"), ("", None), ("   ", None), (None, None), ("scaffold_9", "scaffold_9"),
    ("0", "0"), ("10", "10"),
])
def test_canonical_contig(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "c string")
    once = canonical_contig(F.col("c"))
    row = df.select(once.alias("a"), canonical_contig(once).alias("b")).first()
    assert row["a"] == expected
    assert row["b"] == expected  # applying twice equals once


def test_contig_rank_orders_genomically(spark):
    df = spark.createDataFrame([(c,) for c in ["10", "99999999999", "2", "MT", "X", "Y", "GL000"]],
                               "c string")
    out = [r["c"] for r in df.orderBy(contig_rank(F.col("c")), "c").collect()]
    assert out == ["2", "10", "X", "Y", "MT", "99999999999", "GL000"]


SAMPLE_TYPES = [
    ("Sangre", "germinal", "germinal", "sangre"),
    ("sangre ", "germinal", "germinal", "sangre"),
    ("Plasma", "desconocida", "germinal", "desconocida"),
    ("Suero", "desconocida", "germinal", "desconocida"),
    ("  TUMOR", "somatica", "somatica", "tumor"),
    ("Tumor en parafina (FFPE)", "somatica", "somatica", "tumor"),
    ("Líquido pleural", "somatica", "somatica", "tumor"),
    ("LÃ­quido pleural", "somatica", "somatica", "tumor"),
    ("Biopsia", "desconocida", "somatica", "desconocida"),
    (None, "desconocida", "somatica", "desconocida"),
]


def test_sample_type_rules(spark):
    df = spark.createDataFrame([(r[0],) for r in SAMPLE_TYPES], "s string") \
        .withColumn("tumor", F.lit("Melanoma"))
    out = df.select(origin_basic(F.col("s")).alias("b"),
                    origin_extended(F.col("s"), F.col("tumor")).alias("e"),
                    sample_class(F.col("s")).alias("c")).collect()
    assert [(r["b"], r["e"], r["c"]) for r in out] == [r[1:] for r in SAMPLE_TYPES]


def test_extended_rules_need_an_informative_tumour_type(spark):
    df = spark.createDataFrame([("Biopsia", t) for t in ["nan", " Desconocido ", "", None]],
                               "s string, t string")
    out = df.select(origin_extended(F.col("s"), F.col("t")).alias("o")).collect()
    assert {r["o"] for r in out} == {"desconocida"}
