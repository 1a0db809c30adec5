"""Somatic evidence from a somatic-mutation catalogue.

Each distinct description yields a key ``(gene, hgvs_c, aa3, aa1)``. A
catalogue row supports a key when its gene equals the key's gene and any of
six tests holds: the cleaned protein change (``mutation_aa`` or the part of
``hgvsp`` after ':') equals ``aa3`` or ``aa1``, ``mutation_cds`` equals the
cDNA change, or ``hgvsc`` ends with ':' and the cDNA change.

All six tests are equalities, so instead of a join on gene with an OR of
tests (keys x catalogue rows per gene, which explodes for a hot gene) both
sides are exploded into ``(gene, kind, token)`` rows and equi-joined; a
catalogue row that passes several tests is counted once per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import descriptions as d

KEY_COLUMNS = ["gene", "hgvs_c", "aa3", "aa1"]


def variant_keys(df: DataFrame, description: str = "description") -> DataFrame:
    """Add ``gene, hgvs_c, hgvs_p, aa3, aa1`` derived from the description."""
    desc = F.col(description)
    return (df.withColumn("gene", d.paren_gene(desc))
            .withColumn("hgvs_c", d.cdna_change(desc))
            .withColumn("hgvs_p", d.protein_change(desc))
            .withColumn("aa3", d.protein_change_aa3(F.col("hgvs_p")))
            .withColumn("aa1", d.protein_change_aa1(F.col("aa3"))))


def lookup_keys(keyed: DataFrame) -> DataFrame:
    """Distinct keys worth looking up: a gene and a protein change."""
    return (keyed.filter(F.col("gene").isNotNull()
                         & (F.col("aa3").isNotNull() | F.col("aa1").isNotNull()))
            .select(*KEY_COLUMNS).distinct())


def _catalog_tokens(catalog: DataFrame) -> DataFrame:
    # Repeated catalogue entries are separate observations and must count
    # separately, so rows are told apart by position, not content. Taken on
    # the catalogue scan, positions are the same in every task attempt.
    c = catalog.select(F.monotonically_increasing_id().alias("_row"),
                       F.col("gene_symbol").alias("gene"),
                       "hgvsc", "hgvsp", "mutation_cds", "mutation_aa",
                       "mutation_somatic_status")
    parts = F.split(F.col("hgvsc"), ":")
    hgvsc_suffixes = F.transform(F.sequence(F.lit(2), F.greatest(F.size(parts), F.lit(1))),
                                 lambda i: F.array_join(F.slice(parts, i, 1 << 30), ":"))
    aa_tokens = F.array(F.replace(F.col("mutation_aa"), F.lit("p."), F.lit("")),
                        F.replace(F.split_part(F.col("hgvsp"), F.lit(":"), F.lit(2)),
                                  F.lit("p."), F.lit("")))
    cds_tokens = F.concat(F.array(F.col("mutation_cds")),
                          F.when(F.size(parts) >= 2, hgvsc_suffixes)
                          .otherwise(F.array().cast("array<string>")))
    tokens = F.concat(F.transform(aa_tokens, lambda x: F.struct(F.lit("aa").alias("kind"),
                                                                 x.alias("token"))),
                      F.transform(cds_tokens, lambda x: F.struct(F.lit("cds").alias("kind"),
                                                                  x.alias("token"))))
    somatic = F.coalesce(F.lower(F.col("mutation_somatic_status")).contains("somatic"),
                         F.lit(False))
    return (c.filter(F.col("gene").isNotNull())
            .select("_row", "gene", somatic.alias("_somatic"), F.inline(tokens))
            .filter(F.col("token").isNotNull()))


def _key_tokens(keys: DataFrame) -> DataFrame:
    tokens = F.array(F.struct(F.lit("aa").alias("kind"), F.col("aa3").alias("token")),
                     F.struct(F.lit("aa").alias("kind"), F.col("aa1").alias("token")),
                     F.struct(F.lit("cds").alias("kind"), F.col("hgvs_c").alias("token")))
    return (keys.select(*KEY_COLUMNS, F.inline(tokens))
            .filter(F.col("token").isNotNull()).distinct())


def match_somatic_catalog(keys: DataFrame, catalog: DataFrame, sort: bool = True) -> DataFrame:
    """Per key: catalogue hits and hits with a somatic status; unmatched keys count 0.

    With ``sort``, ordered by somatic hits, then all hits, descending; jobs
    that only join the counts on pass ``sort=False`` and skip the global sort.
    """
    kt = _key_tokens(keys)
    ct = _catalog_tokens(catalog)
    hits = (kt.join(ct, ["gene", "kind", "token"])
            .select(*KEY_COLUMNS, "_row", "_somatic").dropDuplicates([*KEY_COLUMNS, "_row"]))
    counts = (hits.groupBy(*[F.col(c).alias("_k_" + c) for c in KEY_COLUMNS])
              .agg(F.count(F.lit(1)).alias("hits_total"),
                   F.count_if(F.col("_somatic")).alias("hits_somatic")))
    cond = [F.col(c).eqNullSafe(F.col("_k_" + c)) for c in KEY_COLUMNS]
    out = keys.join(counts, cond, "left").select(
        *KEY_COLUMNS,
        F.coalesce(F.col("hits_total"), F.lit(0)).alias("hits_total"),
        F.coalesce(F.col("hits_somatic"), F.lit(0)).alias("hits_somatic"))
    if not sort:
        return out
    return out.orderBy(F.desc("hits_somatic"), F.desc("hits_total"), *KEY_COLUMNS)


def somatic_evidence(keyed: DataFrame, matches: DataFrame, by: str | None = "id") -> DataFrame:
    """``reported_somatic`` per ``by`` value: true if any row's key has somatic
    hits, null if no row's key was looked up, else false.

    With ``by=None`` the flag is added to every row of ``keyed`` instead, with
    no aggregation (for inputs whose rows are already one per entity).
    Keys join null-safely, so a key with a null ``aa1`` or ``hgvs_c`` still
    finds its match.
    """
    flags = matches.select(*[F.col(c).alias("_k_" + c) for c in KEY_COLUMNS],
                           (F.col("hits_somatic") > 0).alias("_flag"))
    cond = [F.col(c).eqNullSafe(F.col("_k_" + c)) for c in KEY_COLUMNS]
    # Keys without a gene or protein change are never looked up, so they can
    # not match; they skip the join rather than meeting in one hot partition.
    looked_up = F.coalesce(F.col("gene").isNotNull()
                           & (F.col("aa3").isNotNull() | F.col("aa1").isNotNull()), F.lit(False))
    j = (keyed.filter(looked_up).join(flags, cond, "left").drop(*flags.columns[:-1])
         .unionByName(keyed.filter(~looked_up).withColumn("_flag", F.lit(None).cast("boolean"))))
    if by is None:
        return j.select(*keyed.columns, F.col("_flag").alias("reported_somatic"))
    return j.select(by, "_flag").groupBy(by).agg(F.bool_or("_flag").alias("reported_somatic"))
