"""Cohorts and sample VCFs: what is written adds up to what the queries return."""

import glob
import os

import pytest

from variantlake.operators import sample_vcf


def _exchanged_columns(plan):
    """The column names of every shuffle in a physical plan."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    found = [names for child in children for names in _exchanged_columns(child)]
    if plan.nodeName() == "Exchange":
        found.append({plan.output().apply(i).name() for i in range(plan.output().size())})
    return found


def test_records_of_a_sample_are_numbered_in_order(spark):
    # Made-up observations in no order: contigs of every kind, ties, missing alleles and odd names.
    rows = [(2, 10, "chrX", 5, "A", "G", "x", 0.1), (2, 9, "23", 5, "A", "G", "x", 0.1),
            (2, 9, "GL1", 1, "A", "G", None, None), (2, 9, "10", 7, None, None, "a;b=c,d%\te\n", 0.12345),
            (2, 9, "2", 9, "C", "T", "x", 0.5), (2, 9, "2", 9, "C", "T", "x", 0.5), (1, 3, "MT", 1, "A", "T", "", 0.0),
            (1, 3, None, 1, "A", "T", "", 0.0), (1, 3, "1", None, "A", "T", "", 0.0)]
    obs = spark.createDataFrame(rows, "sample_id long, id long, chrom string, pos long, ref string, alt string, "
                                      "tumor_name string, allele_fraction double").repartition(4)
    got = sorted(map(tuple, sample_vcf.sample_records(obs).collect()))
    assert [(r[0], r[1], r[2], r[4]) for r in got] == [
        (1, 1, "MT", "3"), (2, 1, "2", "9"), (2, 2, "2", "9"), (2, 3, "10", "9"), (2, 4, "X", "9"),
        (2, 5, "X", "10"), (2, 6, "GL1", "9")]
    assert got[3][5:10] == ("N", ".", ".", "PASS", "DBID=9;TUMOR=a%3Bb%3Dc%2Cd%25%09e%0A;CS=ND;AF=0.1235")
    assert got[6][9:] == ("DBID=9;TUMOR=ND;CS=ND;AF=0.0000", "GT:AF", "1/1:0.0000")
