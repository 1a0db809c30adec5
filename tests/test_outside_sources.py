"""Stored service answers and reviews, on small made-up rows and on the given tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from variantlake.operators import reviews
from variantlake.operators import service_answers as sa
from variantlake.plans import reviews as plans

DAY = datetime.datetime(2020, 1, 1)


def responses(spark, key, rows):
    """Made-up responses: (key, day, body), numbered in order."""
    return spark.createDataFrame(
        [(i, k, DAY + datetime.timedelta(days=d), b) for i, (k, d, b) in enumerate(rows)],
        f"response_id long, {key} string, fetched_at timestamp, body string")


def test_later_failures_never_displace_a_coordinate(spark):
    good = '[{"gDNA": "NC_000007.14:g.%dA>G"}, {"error": "x"}]'
    rows = [("a", 1, good % 1), ("a", 3, good % 3), ("a", 2, good % 2), ("a", 4, "<html>502</html>"),
            ("a", 5, None), ("a", 6, "[]"), ("a", 7, '[{"error": null, "gDNA": "x"}]'),
            ("b", 1, '[{"gDNA": 5}]'), ("b", 2, '{"gDNA": "x"}'), ("c", 1, good % 8), ("c", 1, good % 9),
            ("d", 1, '[{"gDNA": "NC_000007.14:g.5_6del"}]'), ("e", 1, '[{"gDNA": "x"'), ("A", 1, good % 4)]
    table = responses(spark, "entry", rows)
    got = {r.entry: r.gdna for r in sa.coordinate_answers(table).collect()}
    assert got == {"a": "NC_000007.14:g.3A>G", "c": "NC_000007.14:g.9A>G", "d": "NC_000007.14:g.5_6del",
                   "A": "NC_000007.14:g.4A>G"}
    worklist = spark.createDataFrame([(x,) for x in "abcdef"], "entry string")
    sites = {r.entry: (r.chrom, r.pos, r.status) for r in sa.sites_from_responses(worklist, table).collect()}
    assert sites == {"a": ("7", 3, "OK"), "b": (None, None, "NA_MUT"), "c": ("7", 9, "OK"),
                     "d": (None, None, "PARSE_FAIL"), "e": (None, None, "FAIL"), "f": (None, None, "FAIL")}


def test_frequencies_of_one_site_come_from_one_answer(spark):
    def body(site, af, ac=1):
        named = f'"{site}"' if site else "null"
        return f'{{"data": {{"variant": {{"variantId": {named}, "genome": {{"ac": {ac}, "an": 9, "af": {af}}}}}}}}}'
    rows = [("chr7-5-A-G", 1, body(None, 0.1)), ("x", 2, body("07-5-A-G", 0.2, 7)),
            ("7-5-A-G", 3, body("7-5-A-G", "null")), ("7-5-A-G", 4, '{"errors": [1], "data": null}'),
            ("7-5-A-G", 5, "<html>"), ("7-5-A-G", 6, None), ("junk", 1, body(None, 0.3)),
            ("8-1-C-T", 1, body(None, '"text"')), ("X-1-C-T", 1, body(None, 0))]
    got = [tuple(r) for r in sa.frequency_answers(responses(spark, "requested_id", rows)).collect()]
    assert sorted(got) == [("7", 5, "A", "G", 7, 9, 0.2), ("X", 1, "C", "T", 1, 9, 0.0)]


def test_differing_columns_tell_null_from_value(spark):
    rows = [(1, "a", "x", None, 1), (2, "a", "x", "v", 1), (3, "b", "F", None, 2), (4, "b", "f", None, 2),
            (5, "c", None, None, None), (6, "c", None, None, None), (7, "d", "x", "v", 1), (8, "A", "x", "v", 1)]
    table = spark.createDataFrame(rows, "pid long, nid string, one string, two string, three long")
    got = {r.pid: (r.group_size, r.first_pid, r.differing_columns)
           for r in reviews.duplicates(table, "nid", "pid").collect()}
    assert got == {1: (2, 1, ["two"]), 2: (2, 1, ["two"]), 3: (2, 3, ["one"]), 4: (2, 3, ["one"]),
                   5: (2, 5, []), 6: (2, 5, [])}


def test_significance_review_takes_the_newest_record_and_each_recorded_group(spark):
    sites = spark.createDataFrame([(1, "7", 5, "A", "G"), (2, None, None, None, None), (3, "8", 5, "A", "G")],
                                  "id long, chrom string, pos long, ref string, alt string")
    catalog = spark.createDataFrame(
        [(1, "7", 5, "A", "G", "CLNSIG=Benign"), (2, "7", 5, "A", "G", "CLNSIG=x;CLNSIG=Likely_pathogenic"),
         (3, "8", 5, "A", "G", "CLNSIG=Pathogenic"), (4, "8", 5, "A", "G", "CLNSIG=drug_response")],
        "line_no long, chrom string, pos long, ref string, alt string, info string")
    locations = spark.createDataFrame(
        [(1, " BENIGNA "), (1, "Probablemente benigna"), (1, "Significado incierto"), (1, "patogénica"),
         (1, None), (2, "Benigna"), (3, "Benigna")], "id long, significance string")
    links = spark.createDataFrame([(1, 4), (1, 4), (1, 5)], "id long, report_id long")
    got = sorted(map(tuple, reviews.significance_review(sites, locations, links, catalog).collect()))
    assert got == [(1, "benign", "pathogenic", 2), (1, "uncertain", "pathogenic", 2)]


def test_bands_have_open_upper_ends_and_empty_ones_stay(spark):
    afs = [None, 0.0, 0.00099, 0.001, 0.01, 0.049, 0.05, 1.0]
    sites = spark.createDataFrame([("s", "1", i, "A", "G") for i in range(len(afs))] * 2,
                                  "cohort string, chrom string, pos long, ref string, alt string")
    known = spark.createDataFrame([("1", i, "A", "G", af) for i, af in enumerate(afs)],
                                  "chrom string, pos long, ref string, alt string, af double")
    got = {(r.cohort, r.af_band): r.n_sites for r in reviews.frequency_report(sites, known, ["s", "g"]).collect()}
    assert got == {("s", "absent"): 1, ("s", "<0.001"): 2, ("s", "<0.01"): 1, ("s", "<0.05"): 2,
                   ("s", "common"): 2, **{("g", b): 0 for b in ("absent", "<0.001", "<0.01", "<0.05", "common")}}


def test_given_cohorts_fill_ten_bands(spark, sf001):
    rows = plans.cohort_allele_frequency_report(spark, sf001).collect()
    assert len(rows) == 10 and sum(r.n_sites for r in rows) > 0


def test_people_count_once_a_gene(spark):
    found = spark.createDataFrame(
        [("p", "NM_1.1(krx):c.1A>G"), ("p", "KRX (c.2A>G)"), ("q", "NM_1.1(KRX):c.1A>G"), ("q", None),
         ("r", "NM_1.1(OTHER):c.1A>G")], "national_id string, description string")
    study = spark.createDataFrame([(" krx", 0.5), ("ABC", None)], "gene_symbol string, fraction_altered double")
    got = {r.gene: tuple(r)[1:] for r in reviews.compare_with_study(found, study).collect()}
    assert got == {"KRX": (2, 3, 2 / 3, 0.5, 2 / 3 - 0.5), "ABC": (0, 3, 0.0, None, None)}
    empty = reviews.compare_with_study(found.limit(0), study).collect()
    assert {r.cohort_fraction for r in empty} == {None}
