"""Table operators on small hand-built tables, including odd rows."""

import os
import re

from pyspark.sql import functions as F

from variantlake.functions.sites import canonical_site
from variantlake.operators import catalog_loads as cl
from variantlake.operators import evidence as ev
from variantlake.operators import quality as q
from variantlake.operators import sites as st
from variantlake.operators import vcf_export as vx
from variantlake.operators.joins import left_join_skewed_right, left_join_spreading_nulls
from variantlake.operators.ordering import dense_index, dense_index_by_range, line_buckets
from variantlake.sources.vcf import parse_vcf

EXON_SCHEMA = ("tx_ac string, alt_ac string, strand int, tx_start long, tx_end long, "
               "g_start long, g_end long, cds_start long, cds_end long, gapped boolean")


def _exons(spark):
    rows = [
        # plus strand transcript on its preferred accession, plus a lower version and a patch
        ("NM_1.1", "NC_000001.11", 1, 1, 100, 1001, 1100, 21, 170, False),
        ("NM_1.1", "NC_000001.11", 1, 101, 200, 2001, 2100, 21, 170, False),
        ("NM_1.1", "NC_000001.9", 1, 1, 200, 5001, 5200, 21, 170, True),
        ("NM_1.1", "NT_1.3", 1, 1, 200, 9001, 9200, 21, 170, False),
        # minus strand transcript
        ("NM_2.1", "NC_000002.12", -1, 1, 100, 2001, 2100, 21, 170, False),
        ("NM_2.1", "NC_000002.12", -1, 101, 200, 1001, 1100, 21, 170, False),
        # gapped alignment
        ("NM_3.1", "NC_000003.12", 1, 1, 200, 1001, 1200, 21, 170, True),
    ]
    return spark.createDataFrame(rows, EXON_SCHEMA)


def _raw_sites(spark):
    """Variants and catalogue records with odd, repeated and incomplete sites."""
    obs = canonical_site(spark.createDataFrame(
        [(1, "chr7", 10, "A", "G"), (1, "07", 10, "A", "G"), (2, None, 10, "A", "G"),
         (3, "7", None, "A", "G"), (4, "", 10, "A", "G"), (5, "X", 5, "C", ""), (6, "9", 1, "T", "C")],
        "id long, chrom string, pos long, ref string, alt string"))
    cat = canonical_site(spark.createDataFrame(
        [("7", 10, "A", "G", "v1", "X=1"), ("NC_000007.14", 10, "A", "G", "v2", None),
         (None, 10, "A", "G", "v3", "X=3"), ("7", None, "A", "G", "v4", "X=4"),
         ("chr", 10, "A", "G", "v5", "X=5"), ("23", 5, "C", "", "v6", "X=6")],
        "chrom string, pos long, ref string, alt string, vcf_id string, info string"))
    return obs, cat


def _filters_on_contigs(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line]


def test_somatic_catalog_match_counts_each_row_once(spark):
    keys = spark.createDataFrame([("GA", "c.35C>T", "Ala12Val", "A12Val"),
                                  ("GB", "c.1A>G", "Met1Val", "M1Val")],
                                 "gene string, hgvs_c string, aa3 string, aa1 string")
    cat = spark.createDataFrame([
        # passes three tests (protein change, CDS and HGVSC suffix): one hit
        ("GA", "ENST1.1:c.35C>T", "ENSP1.1:p.Ala12Val", "c.35C>T", "p.A12V", "m1", "x",
         "Confirmed somatic variant"),
        # same mutation listed again (another sample): a second hit
        ("GA", None, None, None, "p.A12Val", "m1", "x", None),
        # wrong gene
        ("GZ", None, None, "c.35C>T", None, "m2", "x", "Confirmed somatic variant"),
        # a literal underscore must not act as a wildcard
        ("GB", "ENST2.1:c_1A>G", None, None, None, "m3", "x", "somatic")],
        "gene_symbol string, hgvsc string, hgvsp string, mutation_cds string, mutation_aa string, "
        "mutation_id string, mutation_description string, mutation_somatic_status string")
    out = {r["gene"]: (r["hits_total"], r["hits_somatic"])
           for r in ev.match_somatic_catalog(keys, cat).collect()}
    assert out == {"GA": (2, 1), "GB": (0, 0)}


def test_somatic_evidence_three_valued(spark):
    keyed = spark.createDataFrame([
        (1, "GA", "c.1", "A1", None), (1, "GB", "c.2", "B2", None),   # true + not looked up
        (2, "GC", "c.3", "C3", None), (2, "GX", None, None, None),    # false + null
        (3, "GY", None, None, None),                                  # null only
        (4, "GD", None, "D4", None)],                                 # null aa1/hgvs_c key, somatic
        "id long, gene string, hgvs_c string, aa3 string, aa1 string")
    matches = spark.createDataFrame([("GA", "c.1", "A1", None, 3, 1), ("GC", "c.3", "C3", None, 2, 0),
                                     ("GD", None, "D4", None, 1, 1)],
                                    "gene string, hgvs_c string, aa3 string, aa1 string, "
                                    "hits_total long, hits_somatic long")
    out = {r["id"]: r["reported_somatic"] for r in ev.somatic_evidence(keyed, matches).collect()}
    assert out == {1: True, 2: False, 3: None, 4: True}


def test_staging_last_record_wins_and_missing_ids(spark):
    lines = spark.createDataFrame([
        (1, "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"),
        (2, "chr1\t10\t.\tA\tG\t10\t.\tCLNVC=snv"),
        (3, "1\t10\tv2\tA\tG\t20\tPASS\tX=1"),
        (4, "1\t11a\tv3\tA\tG\t.\t.\tX=1"),   # made-up malformed position
        (5, ""),
        (6, "1\t12\t.\tC\tT\t.\t.\t."),
    ], "line_no long, line string")
    records, rejects = parse_vcf(lines)
    assert rejects.count() == 1
    staged = {(r["pos"]): r for r in cl.stage_catalog(records).collect()}
    assert staged[10]["qual"] == 20.0 and staged[10]["variant"] == "v2"
    assert staged[12]["variant"] == "CV_2" and staged[12]["filter"] == "PASS"
    assert staged[12]["variant_type"] == "ND" and staged[12]["qual"] == 0.0


def test_merge_catalog_update_keep_insert(spark):
    variants = spark.createDataFrame([
        (1, "v1", None, None, None, None, None, None, None, None, None),
        (2, "v2", "3", 5, "C", "T", None, None, None, "BD", None),
        (3, "other", None, None, None, None, None, None, None, None, None)],
        "id long, description string, chrom string, pos long, ref string, alt string, "
        "qual double, filter string, variant_type string, source string, note string")
    staging = spark.createDataFrame([
        ("1", 10, "A", "G", 1.0, "PASS", "snv", "ClinVar", "v1", 5),
        ("2", 20, "A", "G", 1.0, "PASS", "snv", "ClinVar", "v2", 6),
        ("4", 40, "A", "G", 1.0, "PASS", "snv", "ClinVar", "v9", 7)],
        "chrom string, pos long, ref string, alt string, qual double, filter string, "
        "variant_type string, source string, variant string, line_no long")
    out = {r["description"]: r for r in cl.merge_catalog(variants, staging).collect()}
    assert out["v1"]["action"] == "updated" and out["v1"]["chrom"] == "1"
    assert out["v2"]["action"] == "unchanged" and out["v2"]["chrom"] == "3"
    assert out["v9"]["action"] == "inserted" and out["v9"]["id"] == 4
    assert out["other"]["action"] == "unchanged"


def test_resolve_sites_never_mixes_sources(spark):
    variants = spark.createDataFrame([(1, "500"), (2, "x")], "id long, description string")
    own = spark.createDataFrame([(1, None, None, None, None), (2, None, None, None, None)],
                                "id long, chrom string, pos long, ref string, alt string")
    cat = spark.createDataFrame([(7, "chr5", 50, "500", "C", "T", None, ".", "")],
                                "line_no long, chrom string, pos long, vcf_id string, ref string, "
                                "alt string, qual double, filter string, info string")
    proj = spark.createDataFrame([(1, "NC_000001.11:g.5A>G"), (2, "NC_000023.11:g.9C>T")],
                                 "id long, hgvs_g string")
    out = {r["id"]: tuple(r)[1:] for r in st.resolve_sites(variants, own, cat, proj).collect()}
    assert out == {1: ("5", 50, "C", "T", "catalogue"), 2: ("X", 9, "C", "T", "hgvs")}


def test_cohort_sites_info_and_ids(spark):
    rows = [(9, "1", 5, "A", "G", False, None, None)] * 3
    df = spark.createDataFrame(rows, "id long, chrom string, pos long, ref string, alt string, "
                                     "clinvar_match boolean, info string, clinvar_id string")
    r = vx.cohort_sites(df, "SOMATIC").first()
    assert r["vcf_id"] == "var_9"
    assert r["info"] == "SAMPLE_COUNT=3;CLINVAR_MATCH=0;SOURCE=SOMATIC"


def test_metadata_rules(spark):
    # made-up lab export rows for the test
    rows = [("f", i, "T", "m", age, "B1") for i, age in enumerate(["-1", "0", "100", "101", "abc"])]
    rows += [("f", 9, None, "x", None, "B1")]
    df = spark.createDataFrame(rows, "export_file string, row_no long, tumor_type string, "
                                     "sex string, age string, neighborhood string")
    counts = {(r["field"], r["error_type"]): r["count"] for r in q.metadata_findings(df).collect()}
    assert counts[("age", q.AGE_RULE)] == 2 and counts[("age", q.NULL_RULE)] == 1
    assert counts[("TOTAL", "TOTAL")] == sum(v for k, v in counts.items() if k[0] != "TOTAL")
    errs = q.metadata_error_rows(df).filter("row_no = 9").collect()
    assert sorted(r["reason"] for r in errs) == ["Nulo en age", "Nulo en tumor_type",
                                                 "Valor de Sexo Inválido"]


def test_conform_table_aliases_and_defaults(spark):
    df = spark.createDataFrame([("1", "12", "x")], "` DNI ` string, `Edad` string, `Edad ` string")
    spec = [{"name": "national_id", "aliases": ["dni"], "required": True},
            {"name": "age", "aliases": ["edad"], "type": "int"},
            {"name": "sex", "aliases": ["sexo"]}]
    r = q.conform_table(df, spec).first()
    assert (r["national_id"], r["age"], r["sex"]) == ("1", 12, None)


def test_dense_index_is_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("line_no")).repartition(7)
    out = dense_index(df, ["line_no"], line_buckets(size=100)).collect()
    assert all(r["idx"] == r["line_no"] for r in out)


def test_skew_safe_left_join_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, x string")
    right = spark.createDataFrame([(1, "r1")] * 50 + [(3, "r3"), (None, "rn")], "id long, y string")
    a = sorted(map(tuple, left_join_skewed_right(left, right, "id").select("id", "x", "y").collect()),
               key=str)
    b = sorted(map(tuple, left.join(right, "id", "left").select("id", "x", "y").collect()), key=str)
    assert a == b


def test_skew_safe_left_join_with_key_domain_and_repeated_left_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (4, "d")], "id long, x string")
    domain = spark.createDataFrame([(1,), (2,), (4,), (5,)], "id long")
    right = spark.createDataFrame([(1, "r1")] * 30 + [(1, "r1b"), (2, "r2"), (3, "r3")],
                                  "id long, y string")
    got = left_join_skewed_right(left, right, "id", left_keys=domain, keys_never_null=True)
    a = sorted(map(tuple, got.select("id", "x", "y").collect()), key=str)
    b = sorted(map(tuple, left.join(right, "id", "left").select("id", "x", "y").collect()), key=str)
    assert a == b
    assert len(a) == 2 * 31 + 2


def test_vcf_round_trip_keeps_info(spark, scratch):
    df = spark.createDataFrame([(1, "chr2", 5, "A", "G", True, "A=1;B=x,y", "rs1"),
                                (2, "1", 9, "C", "T", False, None, None)],
                               "id long, chrom string, pos long, ref string, alt string, "
                               "clinvar_match boolean, info string, cat_vcf_id string")
    recs = vx.cohort_sites(df, "SOMATIC")
    path = os.path.join(scratch, "cohort_vcf")
    vx.write_vcf(recs, path, vx.COHORT_HEADER, shards=2)
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                         F.col("value").alias("line"))
    parsed, rejects = parse_vcf(lines)
    assert rejects.count() == 0
    back = {r["pos"]: r for r in vx.read_cohort_summary(parsed).collect()}
    assert back[5]["clinvar_info"] == "A=1;B=x,y" and back[5]["chrom"] == "2"
    assert back[9]["clinvar_match"] == 0 and back[9]["clinvar_info"] is None
    shard_dirs = sorted(d for d in os.listdir(path) if d.startswith("shard="))
    assert shard_dirs == ["shard=0", "shard=1"]
    files = []
    for d in shard_dirs:
        parts = [f for f in os.listdir(os.path.join(path, d)) if f.startswith("part-")]
        assert len(parts) == 1
        files.append(os.path.join(d, parts[0]))
    for f in files:
        with open(os.path.join(path, f)) as fh:
            body = fh.read().splitlines()
        assert body[0] == "##fileformat=VCFv4.2"
        records = [line for line in body if not line.startswith("#")]
        keys = [(line.split("\t")[0], int(line.split("\t")[1])) for line in records]
        assert keys == sorted(keys, key=lambda k: (int(k[0][3:]), k[1]))


def test_null_key_parts_equal_left_join(spark):
    left = spark.createDataFrame([(1, "a", "x"), (None, "b", "y"), (2, None, "z"), (1, "a", "w")],
                                 "k1 long, k2 string, v string")
    right = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (None, "b", 12), (2, None, 13)],
                                  "k1 long, k2 string, r int")
    got = left_join_spreading_nulls(left, right, ["k1", "k2"])
    want = left.join(right, ["k1", "k2"], "left")
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_spread_null_keys_equals_left_join_in_a_shuffle(spark):
    left = spark.createDataFrame([(i, None if i % 3 else i % 7) for i in range(300)],
                                 "id long, k long")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(5)] + [(None, "vnull")],
                                  "k long, v string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = left_join_spreading_nulls(left, right, "k", spread=16)
        rows = sorted(map(tuple, got.select("id", "k", "v").collect()), key=str)
        want = sorted(map(tuple, left.join(right, "k", "left").select("id", "k", "v").collect()),
                      key=str)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        held = (got.filter("k is null").select(F.spark_partition_id().alias("p")).distinct().collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows == want and len(rows) == 300
    assert len(held) > 1  # null keys don't all meet in one task
    assert got.columns == ["k", "id", "v"]


def test_empty_cohort_writes_a_header_only_vcf(spark, scratch):
    df = spark.createDataFrame([], "id long, chrom string, pos long, ref string, alt string, "
                                   "clinvar_match boolean, info string, cat_vcf_id string")
    path = os.path.join(scratch, "empty_vcf")
    vx.write_vcf(vx.cohort_sites(df, "SOMATIC"), path, vx.COHORT_HEADER, shards=3)
    shard_dirs = sorted(d for d in os.listdir(path) if d.startswith("shard="))
    assert shard_dirs == ["shard=0", "shard=1", "shard=2"]
    for d in shard_dirs:
        parts = [f for f in os.listdir(os.path.join(path, d)) if f.startswith("part-")]
        assert len(parts) == 1
        with open(os.path.join(path, d, parts[0])) as fh:
            assert fh.read().splitlines() == vx.COHORT_HEADER + [vx.COLUMN_LINE]


def test_range_index_is_dense_and_ordered_for_shared_prefixes(spark):
    keys = spark.range(0, 3000).select(
        F.concat(F.lit("ID-0000000-"), F.lpad((F.col("id") * 7919 % 3000).cast("string"), 6, "0"))
        .alias("k")).repartition(5).groupBy("k").count().select("k")
    out = dense_index_by_range(keys, ["k"], out="i", start=1, partitions=7).collect()
    got = sorted((r["k"], r["i"]) for r in out)
    assert [i for _, i in got] == list(range(1, 3001))


def test_single_file_vcf_is_sorted_with_one_header(spark, scratch):
    rows = [(i, c, p, "A", "G", i % 2 == 0, f"K={i}", None)
            for i, (c, p) in enumerate([("chr10", 5), ("2", 9), ("X", 1), ("chr2", 3), ("1", 7)])]
    df = spark.createDataFrame(rows, "id long, chrom string, pos long, ref string, alt string, "
                                     "clinvar_match boolean, info string, cat_vcf_id string")
    path = os.path.join(scratch, "one_file_vcf")
    vx.write_vcf(vx.cohort_sites(df, "SOMATIC").repartition(3), path, vx.COHORT_HEADER)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        body = fh.read().splitlines()
    assert body[:len(vx.COHORT_HEADER) + 1] == vx.COHORT_HEADER + [vx.COLUMN_LINE]
    sites = [tuple(line.split("\t")[:2]) for line in body[len(vx.COHORT_HEADER) + 1:]]
    assert sites == [("chr1", "7"), ("chr2", "3"), ("chr2", "9"), ("chr10", "5"), ("chrX", "1")]
    empty = os.path.join(scratch, "one_file_empty_vcf")
    vx.write_vcf(vx.cohort_sites(df.limit(0), "SOMATIC"), empty, vx.COHORT_HEADER)
    files = [f for f in os.listdir(empty) if f.startswith("part-")]
    with open(os.path.join(empty, files[0])) as fh:
        assert fh.read().splitlines() == vx.COHORT_HEADER + [vx.COLUMN_LINE]
