"""Person-level queries on small made-up people, and against plain Python on the given tables."""

import datetime
import math
import os
import random

import pytest

from variantlake.operators import consolidate
from variantlake.plans import loads
from variantlake.streaming.alerts import ingest_alerts

D = datetime.date


def plain_survival(persons, mutated, horizon):
    """Kaplan-Meier and log-rank, day by day. ``persons``: {name: (days, died)}."""
    def km(group):
        s = 1.0
        for t in sorted({d for d, died in group if died and d <= horizon}):
            n = sum(d >= t for d, _ in group)
            s *= 1 - sum(died and d == t for d, died in group) / n
        return s if group else None
    own = [persons[p] for p in persons if p in mutated]
    other = [persons[p] for p in persons if p not in mutated]
    excess = variance = 0.0
    for t in {d for d, died in persons.values() if died}:
        n, n1 = (sum(d >= t for d, _ in g) for g in (persons.values(), own))
        deaths, d1 = (sum(died and d == t for d, died in g) for g in (persons.values(), own))
        excess += d1 - deaths * n1 / n
        variance += deaths * (n1 / n) * (1 - n1 / n) * (n - deaths) / (n - 1) if n > 1 else 0
    return km(own), km(other), excess**2 / variance if variance else None


def test_merged_rows_fill_nulls_and_sites_move_whole(spark):
    table = spark.createDataFrame(
        [(1, "a", None, "7", None), (2, "a", "x", None, 5), (3, "a", "y", "8", 6), (4, "b", None, "9", None),
         (5, "c", None, "1", None), (6, "c", None, None, 2)], "id long, k string, v string, chrom string, pos long")
    moved = consolidate.duplicate_ids(table, "k", "id")
    assert {tuple(r) for r in moved.collect()} == {(2, 1), (3, 1), (6, 5)}
    got = {tuple(r) for r in consolidate.merge_rows(table, moved, "id", ["chrom", "pos"]).collect()}
    assert got == {(1, "a", "x", "8", 6), (4, "b", None, "9", None), (5, "c", None, "1", None)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_consolidated_snapshots_hold_every_reference(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    for _ in range(2):  # a repeated run overwrites its own snapshots
        removed = loads.consolidate_warehouse(spark, folder, scratch)
    assert {r.table_name for r in removed.collect()} == {"patients", "variants"}
    assert loads.consolidate_warehouse(spark, scratch).count() == 0

    def read(root, table):
        return spark.read.parquet(f"{root}/{table}.parquet")
    for table, column, kind in (("samples", "patient_id", "patients"), ("variant_reports", "id", "variants"),
                                ("variant_locations", "id", "variants"), ("variant_tumors", "id", "variants")):
        old, new = read(folder, table), read(scratch, table)
        assert old.schema == new.schema
        gone = removed.filter(f"table_name = '{kind}'").select("removed_id")
        assert new.join(gone, new[column] == gone["removed_id"]).count() == 0
        others = [c for c in old.columns if c != column]
        assert old.select(*others).distinct().count() == new.select(*others).distinct().count()
        assert table == "samples" or new.count() == new.distinct().count()
    for table in ("patients", "variants"):
        gone = removed.filter(f"table_name = '{table}'").count()
        assert gone > 0 and read(scratch, table).count() == read(folder, table).count() - gone


def test_alerts_are_raised_once_across_runs(spark, scratch):
    exons = spark.createDataFrame([("NM_1.1", "NC_000007.14", 1, 1, 900, 1001, 1900, 1, 900, False)],
                                  "tx_ac string, alt_ac string, strand int, tx_start long, tx_end long, g_start long, "
                                  "g_end long, cds_start long, cds_end long, gapped boolean")
    pathogenic = spark.createDataFrame([("7", 1005, "A", "G", "Pathogenic")],
                                       "chrom string, pos long, ref string, alt string, clnsig string")
    # Made-up exports: the same change twice, another spelling of it, one without a record, odd rows.
    parts = [[("p", "NM_1.1(K):c.5A>G"), ("p", "NM_1.1(K):c.5A>G"), ("q", None), (None, "NM_1.1(K):c.5A>G")],
             [("p", "NM_1.1:c.5A>G (p.Ala2Gly)"), ("r", "NM_1.1(K):c.5A>G"), ("r", "NM_1.1(K):c.6A>G")], []]
    for rows, want in zip(parts, [{"p"}, {"p", "r"}, {"p", "r"}], strict=True):
        spark.createDataFrame(rows, "national_id string, description string").write.mode("append").parquet(
            f"{scratch}/exports")
        told = ingest_alerts(spark, f"{scratch}/exports", f"{scratch}/state", exons, pathogenic).collect()
        assert sorted(map(tuple, told)) == [(p, "7", 1005, "A", "G", "Pathogenic") for p in sorted(want)]
