"""Reviews across tables: duplicates, disagreeing significance, gene shares, frequency bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.descriptions import gene_symbol
from ..functions.info import info_value
from ..functions.significance import significance_group
from ..functions.sites import SITE
from ..functions.text import strip_ws

SITE_COLS = list(SITE)


def _differ(column: str) -> Column:
    """Whether a group's rows don't all hold the same value; null equals null only."""
    c = F.col(column)
    return (F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1)


def duplicates(table: DataFrame, key: str, id_col: str) -> DataFrame:
    """Rows that share ``key`` with another, with their group's size, lowest id and differing columns.

    All columns are compared in one aggregate without sorting or listing a group's rows.
    """
    others = [c for c in table.columns if c not in (key, id_col)]
    groups = table.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("group_size"), F.min(id_col).alias(f"first_{id_col}"),
        F.array_compact(F.array(*[F.when(_differ(c), F.lit(c)) for c in others]))
        .alias("differing_columns")).filter("group_size > 1")
    return (table.join(groups, table[key] == groups["_key"])
            .select(id_col, key, *others, "group_size", f"first_{id_col}", "differing_columns"))


def newest_records(catalog: DataFrame) -> DataFrame:
    """The record with the highest line number of each site, with its significance and group."""
    newest = (catalog.filter(F.col("chrom").isNotNull()).groupBy(*SITE_COLS)
              .agg(F.max_by("info", "line_no").alias("info")))
    return (newest.withColumn("clnsig", info_value(F.col("info"), "CLNSIG"))
            .withColumn("catalogue", significance_group(F.col("clnsig"))))


def significance_review(sites: DataFrame, locations: DataFrame, links: DataFrame,
                        catalog: DataFrame) -> DataFrame:
    """Variants recorded in another significance group than the catalogue's newest record says.

    One row per variant and recorded group, with the number of distinct reports it affects.
    """
    recorded = (locations.select("id", significance_group(F.col("significance")).alias("recorded"))
                .filter("recorded is not null").distinct())
    known = newest_records(catalog).filter("catalogue is not null").select(*SITE_COLS, "catalogue")
    differing = (sites.filter(F.col("chrom").isNotNull()).join(known, SITE_COLS)
                 .join(recorded, "id").filter("recorded <> catalogue").select("id", "recorded", "catalogue"))
    affected = (links.select("id", "report_id").distinct()
                .groupBy("id").agg(F.count("report_id").alias("n_reports")))
    return (differing.join(affected, "id", "left")
            .select("id", "recorded", "catalogue", F.coalesce("n_reports", F.lit(0)).alias("n_reports")))


# Upper ends of the frequency bands, the last one open.
AF_BANDS = {"<0.001": 0.001, "<0.01": 0.01, "<0.05": 0.05}


def frequency_band(af: Column) -> Column:
    band = F.lit("common")
    for name, end in reversed(AF_BANDS.items()):
        band = F.when(af < end, F.lit(name)).otherwise(band)
    return F.when(af.isNull(), F.lit("absent")).otherwise(band)


def frequency_report(cohort_sites: DataFrame, frequencies: DataFrame, cohorts: list[str]) -> DataFrame:
    """``cohort, af_band, n_sites`` for each cohort and band, also where there is no site.

    ``cohort_sites`` has a ``cohort`` column and sites, which count once a cohort.
    """
    counted = (cohort_sites.select("cohort", *SITE_COLS).distinct()
               .join(frequencies.select(*SITE_COLS, "af"), SITE_COLS, "left")
               .groupBy("cohort", frequency_band(F.col("af")).alias("af_band"))
               .agg(F.count(F.lit(1)).alias("n")))
    grid = cohort_sites.sparkSession.createDataFrame(
        [(c, b) for c in cohorts for b in ("absent", *AF_BANDS, "common")], "cohort string, af_band string")
    return (grid.join(counted, ["cohort", "af_band"], "left")
            .select("cohort", "af_band", F.coalesce("n", F.lit(0)).alias("n_sites")))


def gene_key(gene: Column) -> Column:
    return F.upper(strip_ws(gene))


def compare_with_study(findings: DataFrame, study: DataFrame) -> DataFrame:
    """Each study gene's share of mutated people in the cohort beside its published share.

    ``findings`` has ``national_id, description``. A person counts once a gene, and once in the
    cohort, however many patient ids, samples or variants they have.
    """
    cases = findings.agg(F.count_distinct("national_id")).scalar()
    mutated = (findings.select("national_id", gene_key(gene_symbol(F.col("description"))).alias("gene"))
               .filter("gene is not null").distinct()
               .groupBy("gene").agg(F.count(F.lit(1)).alias("n")))
    j = study.select(gene_key(F.col("gene_symbol")).alias("gene"), "fraction_altered").join(mutated, "gene", "left")
    j = j.select("gene", F.coalesce("n", F.lit(0)).alias("cohort_mutated"), cases.alias("cohort_cases"),
                 F.col("fraction_altered").alias("study_fraction"))
    share = F.try_divide("cohort_mutated", "cohort_cases")
    return j.select("gene", "cohort_mutated", "cohort_cases", share.alias("cohort_fraction"),
                    "study_fraction", (share - F.col("study_fraction")).alias("difference"))
