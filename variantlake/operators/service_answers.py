"""Stored answers of outside services: allele frequencies and normalised coordinates.

A request may have been sent many times. Error pages, missing bodies and answers without the value
asked for are no answer. Of the rest the one fetched last counts (ties: highest response
id), so a later failure never displaces an answer. Bodies are read as variants, which takes
JSON of any shape: what isn't there or isn't JSON is null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.contigs import canonical_contig
from ..functions.sites import SITE, site_id

# Genomic SNV as the normaliser writes it: NC_<n>.<version>:g.<pos><ref>><alt>.
GDNA_SNV = r"^NC_0*(\d+)\.\d+:g\.(\d+)([ACGT])>([ACGT])$"
# Site as the frequency service writes it: contig-position-ref-alt.
SERVICE_SITE = r"^(.+)-(\d+)-([^-]*)-([^-]*)$"


def _has_type(value: Column, pattern: str) -> Column:
    return F.schema_of_variant(value).rlike(pattern)


def _text(body: Column, path: str) -> Column:
    """The text at ``path`` of a JSON body; null for anything but text."""
    value = F.try_variant_get(body, path, "variant")
    return F.when(_has_type(value, "^STRING"), F.try_variant_get(body, path, "string"))


def _number(body: Column, path: str, kind: str) -> Column:
    value = F.try_variant_get(body, path, "variant")
    return F.when(_has_type(value, "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(body, path, kind))


def latest(answers: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The ``values`` of the answer fetched last for each key."""
    return (answers.groupBy(*key)
            .agg(F.max_by(F.struct(*values), F.struct("fetched_at", "response_id")).alias("_a"))
            .select(*key, *[F.col("_a." + v).alias(v) for v in values]))


def coordinate_answers(responses: DataFrame) -> DataFrame:
    """``entry, gdna``: the genomic change that the normaliser last gave for each entry.

    The answer is the text ``gDNA`` of the first element of a list; an element with an
    ``error`` is none. Entries without an answer are left out.
    """
    body = F.col("json")
    read = responses.withColumn("json", F.try_parse_json("body"))
    failed = F.try_variant_get(body, "$[0].error", "variant").isNotNull()
    return latest(read.filter(~failed).withColumn("gdna", _text(body, "$[0].gDNA"))
                  .filter("gdna is not null"), ["entry"], ["gdna"])


def sites_from_responses(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """SNV site per worklist entry with a status.

    ``OK`` with a site, ``PARSE_FAIL`` when the answer isn't an SNV, ``NA_MUT`` when the service
    only ever said that it has no mapping, ``FAIL`` when it never gave a list or was never asked.
    """
    asked = responses.groupBy("entry").agg(F.bool_or(F.coalesce(
        _has_type(F.try_parse_json("body"), "^ARRAY"), F.lit(False))).alias("replied"))
    j = (worklist.select("entry").distinct().join(asked, "entry", "left")
         .join(coordinate_answers(responses), "entry", "left"))
    g, ok = F.col("gdna"), F.coalesce(F.col("gdna").rlike(GDNA_SNV), F.lit(False))

    def part(n: int) -> Column:
        return F.when(ok, F.regexp_extract(g, GDNA_SNV, n))
    status = (F.when(ok, "OK").when(g.isNotNull(), "PARSE_FAIL")
              .when(F.col("replied"), "NA_MUT").otherwise("FAIL"))
    return j.select("entry", canonical_contig(part(1)).alias("chrom"), part(2).cast("bigint").alias("pos"),
                    part(3).alias("ref"), part(4).alias("alt"), "gdna", status.alias("status"))


def frequency_answers(responses: DataFrame) -> DataFrame:
    """Site and ``ac, an, af`` that the frequency service last gave for each site.

    The site is the one the answer names, else the requested one, its contig canonical.
    Answers without a frequency are left out.
    """
    body, genome = F.col("json"), "$.data.variant.genome"
    named = F.coalesce(_text(body, "$.data.variant.variantId"), F.col("requested_id"))
    read = responses.withColumn("json", F.try_parse_json("body")).select(
        "response_id", "fetched_at", named.alias("named"),
        _number(body, f"{genome}.ac", "bigint").alias("ac"),
        _number(body, f"{genome}.an", "bigint").alias("an"),
        _number(body, f"{genome}.af", "double").alias("af"))
    sites = read.filter(F.col("af").isNotNull() & F.col("named").rlike(SERVICE_SITE)).select(
        "response_id", "fetched_at", "ac", "an", "af",
        canonical_contig(F.regexp_extract("named", SERVICE_SITE, 1)).alias("chrom"),
        F.regexp_extract("named", SERVICE_SITE, 2).try_cast("bigint").alias("pos"),
        F.regexp_extract("named", SERVICE_SITE, 3).alias("ref"),
        F.regexp_extract("named", SERVICE_SITE, 4).alias("alt"))
    return latest(sites.filter("chrom is not null and pos is not null"), list(SITE), ["ac", "an", "af"])


def merge_frequencies(sites: DataFrame, answers: DataFrame) -> DataFrame:
    """``sites`` with the ``ac, an, af`` of their answer, null without one, and a ``variant_id``."""
    return (sites.join(answers.select(*SITE, "ac", "an", "af"), list(SITE), "left")
            .withColumn("variant_id", site_id(*[F.col(c) for c in SITE])))


def compare_coordinates(projected: DataFrame, answers: DataFrame) -> DataFrame:
    """``id, projected, service, status`` for rows of ``id, entry, hgvs_g``."""
    j = projected.join(answers, "entry", "left")
    ours, theirs = F.col("hgvs_g"), F.col("gdna")
    status = (F.when(ours == theirs, "same").when(ours.isNotNull() & theirs.isNotNull(), "different")
              .when(ours.isNotNull(), "only projected").when(theirs.isNotNull(), "only service")
              .otherwise("neither"))
    return j.select("id", ours.alias("projected"), theirs.alias("service"), status.alias("status"))


def compare_frequencies(catalogue: DataFrame, answers: DataFrame) -> DataFrame:
    """``variant_id, catalogue_af, service_af, difference`` of every site in either source."""
    a = catalogue.select(site_id(*[F.col(c) for c in SITE]).alias("variant_id"), F.col("af").alias("catalogue_af"))
    b = answers.select(site_id(*[F.col(c) for c in SITE]).alias("variant_id"), F.col("af").alias("service_af"))
    return a.join(b, "variant_id", "full").select(
        "variant_id", "catalogue_af", "service_af",
        (F.col("service_af") - F.col("catalogue_af")).alias("difference"))
