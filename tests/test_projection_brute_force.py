"""Genome projection over whole tables against a plain-Python projection.

The Python side walks every variants row one by one with its own regular
expressions and a linear scan of the exon rows, so it shares no code with the
Spark plan. Both must agree on every row of the sf0.01 and odd tables.
"""

import os
import re

import pandas as pd
import pytest

from variantlake.plans.keys import project_to_genome

TX_WITH_GENE = re.compile(r"(?:^|\s)(N[MR]_\d+\.\d+)\([A-Za-z0-9._-]+\):([cn]\.[^ ]+)")
TX_WITHOUT_GENE = re.compile(r"(?:^|\s)(N[MR]_\d+\.\d+):(c\.[^ ]+)")
POSITION = r"([-*]?)(\d+)([+-]\d+)?"
CHANGE = re.compile(rf"c\.{POSITION}(?:_{POSITION})?(?:([ACGT])>([ACGT])|(del|dup))")
COMPLEMENT = str.maketrans("ACGT", "TGCA")


def tx_change(description):
    if description is None:
        return None
    for pattern in (TX_WITH_GENE, TX_WITHOUT_GENE):
        m = pattern.search(description)
        if m:
            return f"{m.group(1)}:{m.group(2)}"
    return None


def preferred_alignment(exons, tx_ac):
    candidates = sorted(set(exons.loc[exons.tx_ac == tx_ac, "alt_ac"]))
    if not candidates:
        return None

    def key(ac):
        m = re.search(r"\.(\d+)$", ac)
        return (0 if ac.startswith("NC_") else 1, -(int(m.group(1)) if m else -1), ac)

    return min(candidates, key=key)


def genome_position(rows, sign, num, offset):
    cds_start, cds_end = rows.cds_start.min(), rows.cds_end.max()
    k = int(num)
    t = cds_start - k if sign == "-" else cds_end + k if sign == "*" else cds_start + k - 1
    d = int(offset) if offset else 0
    for e in rows.itertuples():
        if e.tx_start <= t <= e.tx_end:
            g = e.g_end - (t - e.tx_start) - d if e.strand < 0 else e.g_start + (t - e.tx_start) + d
            return (None if pd.isna(g) else int(g)), bool(e.gapped), e.strand
    return None, None, None


def project(exons, change_text):
    acc, change = change_text.split(":", 1)
    if change.startswith("n."):
        return None, "non-coding change"
    m = CHANGE.fullmatch(change)
    if not m:
        return None, "unsupported syntax"
    alt_ac = preferred_alignment(exons, acc)
    if alt_ac is None:
        return None, "no alignment"
    rows = exons[(exons.tx_ac == acc) & (exons.alt_ac == alt_ac)]
    g1, gap1, strand = genome_position(rows, m.group(1), m.group(2), m.group(3))
    if m.group(5):
        g2, gap2, _ = genome_position(rows, m.group(4), m.group(5), m.group(6))
    else:
        g2, gap2 = g1, gap1
    if g1 is None or g2 is None:
        return None, "outside transcript"
    if gap1 or gap2:
        return None, "gapped alignment"
    if m.group(9):
        lo, hi = min(g1, g2), max(g1, g2)
        span = f"{lo}" if lo == hi else f"{lo}_{hi}"
        return f"{alt_ac}:g.{span}{m.group(9)}", None
    ref, alt = m.group(7), m.group(8)
    if strand < 0:
        ref, alt = ref.translate(COMPLEMENT), alt.translate(COMPLEMENT)
    return f"{alt_ac}:g.{g1}{ref}>{alt}", None


def expected(folder):
    variants = pd.read_parquet(os.path.join(folder, "variants.parquet"),
                               columns=["id", "description"])
    exons = pd.read_parquet(os.path.join(folder, "exons.parquet"))
    out = []
    for row in variants.itertuples():
        change = tx_change(row.description)
        if change is None:
            out.append((int(row.id), None, None, "no transcript change"))
            continue
        hgvs_g, reason = project(exons, change)
        out.append((int(row.id), change, hgvs_g, reason))
    return sorted(out)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_projection_matches_plain_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = sorted(tuple(r) for r in project_to_genome(spark, folder).collect())
    want = expected(folder)
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
    reasons = {r[3] for r in want}
    assert None in reasons and "no transcript change" in reasons


def canonical_contig(name):
    if name is None:
        return None
    s = re.sub(r"^(?i:chr)", "", str(name).strip())
    m = re.fullmatch(r"(?i:nc_)0*(\d+)(?:\.\d+)?", s)
    if m:
        s = m.group(1)
    else:
        s = re.sub(r"\.0$", "", s)
        s = re.sub(r"^0+(?=\d)", "", s)
    if s == "":
        return None
    upper = s.upper()
    if upper in ("M", "MT", "MTDNA", "MITO") or s == "12920":
        return "MT"
    return {"23": "X", "24": "Y", "X": "X", "Y": "Y"}.get(upper, s)


HGVS_G_SNV = re.compile(r"NC_(\d+)\.\d+:g\.(\d+)([ACGT])>([ACGT])")


def expected_sites(folder):
    variants = pd.read_parquet(os.path.join(folder, "variants.parquet"),
                               columns=["id", "chrom", "pos", "ref", "alt"])
    projected = {row[0]: row[2] for row in expected(folder)}
    out = []
    for v in variants.itertuples():
        chrom = canonical_contig(v.chrom)
        own = (chrom, v.pos, v.ref, v.alt)
        if all(x is not None and not (isinstance(x, float) and pd.isna(x)) for x in own):
            out.append((int(v.id), chrom, int(v.pos), v.ref, v.alt))
            continue
        m = HGVS_G_SNV.fullmatch(projected[int(v.id)] or "")
        if m:
            out.append((int(v.id), canonical_contig(m.group(1)), int(m.group(2)), m.group(3),
                        m.group(4)))
        else:
            out.append((int(v.id), None, None, None, None))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_genomic_sites_match_plain_python(spark, data_root, folder_name):
    from variantlake.plans.keys import genomic_sites
    folder = os.path.join(data_root, folder_name)
    got = sorted((tuple(r) for r in genomic_sites(spark, folder).collect()), key=str)
    want = expected_sites(folder)
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
    assert any(w[1] is not None for w in want) and any(w[1] is None for w in want)
