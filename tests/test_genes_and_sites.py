"""Sites recovered through a gene's transcripts, and genes in copy-number changes, on made-up rows."""

from variantlake.operators import copy_number as cn
from variantlake.operators.recovered_sites import recovered_sites

EXONS = "tx_ac string, alt_ac string, strand int, tx_start long, tx_end long, g_start long, g_end long, " \
        "cds_start long, cds_end long, gapped boolean"
VARIANTS = "id long, description string"


def test_sites_come_from_the_transcripts_of_the_gene(spark):
    exons = [("NM_1.1", "NC_000001.11", 1, 1, 100, 1001, 1100, 1, 99, False),
             ("NM_1.2", "NC_000001.11", 1, 1, 100, 1001, 1100, 1, 99, False),
             ("NM_2.1", "NC_000002.12", 1, 1, 100, 2001, 2100, 1, 99, False),
             ("NM_2.2", "NC_000002.12", 1, 1, 100, 2001, 2100, 11, 99, False)]
    variants = [(1, "NM_1.1(AAA):c.5G>A"), (2, "NM_1.2(AAA):c.9G>A (p.Gly3Asp)"), (3, "NM_2.1(BBB):c.5G>A"),
                (4, "NM_2.2(BBB):c.5G>A"), (5, "NM_9.1(CCC):c.5G>A"),
                (10, "AAA (c.7T>C) (p.Ala3Gly)"), (11, "  AAA (c.7T>C) (p.Ala3Gly) "), (12, "AAA (c.7del)"),
                (13, "AAA (c.7T>C)"), (14, "AAA (c.900T>C)"), (15, "BBB (c.7T>C)"), (16, "CCC (c.7T>C)"),
                (17, "DDD (c.7T>C)"), (18, "501738"), (19, None), (20, "AAA (p.Ala3Gly)")]
    known = spark.createDataFrame([(13, "1"), (10, None)], "id long, chrom string")
    got = {r.id: tuple(r)[3:] for r in recovered_sites(
        spark.createDataFrame(variants, VARIANTS), known, spark.createDataFrame(exons, EXONS)).collect()}
    site = (2, "recovered", "NC_000001.11:g.1007T>C", "1", 1007, "T", "C")
    none = (None,) * 5
    assert got == {10: site, 11: site, 12: (2, "recovered", "NC_000001.11:g.1007del", None, None, None, None),
                   14: (2, "not projected", *none), 15: (2, "ambiguous", *none),
                   16: (1, "not projected", *none), 17: (0, "unknown gene", *none)}


def test_loci_are_read_on_the_build_of_the_exons_only(spark):
    texts = ["GRCh38/hg38 4q20.3(chr4:100-900)x1", " GRCh38/hg38 Xp1(chrX:900-100)x3 ", "GRCh37/hg19 4q2(chr4:1-9)x1",
             "NM_1.1(AAA):c.5G>A", "GRCh38/hg38 4q20.3(chr4:100-900)", "", None]
    got = cn.copy_number_changes(spark.createDataFrame(list(enumerate(texts)), VARIANTS)).collect()
    assert sorted(map(tuple, got)) == [(0, "4", 100, 900, 1), (1, "X", 100, 900, 3)]


def test_genes_equal_those_found_by_comparing_all_pairs(spark):
    mega = 1 << 20
    changes = [(i, str(1 + i % 2), lo, lo + n, i % 5) for i, (lo, n) in enumerate(
        [(5, 10), (mega - 1, 2), (mega, 5 * mega), (0, 9 * mega), (3 * mega, 0), (0, 9 * mega), (7 * mega, mega)])]
    genes = [(f"G{c}{i}", c, lo, hi) for c in "12" for i, (lo, hi) in enumerate(
        [(15, 20), (16, 20), (mega, mega + 1), (mega // 2, 4 * mega), (3 * mega, 3 * mega), (6 * mega, 7 * mega)])]
    got = sorted((tuple(r) for r in cn.affected_genes(
        spark.createDataFrame(changes, "id long, chrom string, lo long, hi long, copies int"),
        spark.createDataFrame(genes, "gene string, chrom string, g_lo long, g_hi long")).collect()), key=str)
    names = ["deletion", "loss", "none", "gain", "gain"]
    want = []
    for i, chrom, lo, hi, n in changes:
        hit = [(g, lo <= a and b <= hi) for g, c, a, b in genes if c == chrom and lo <= b and a <= hi]
        want += [(i, chrom, lo, hi, n, names[n], *h) for h in hit or [(None, None)]]
    assert got == sorted(want, key=str)
