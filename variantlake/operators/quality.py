"""Data-quality reports over lab exports: metadata rules, completeness, rare values.

Each report is one scan with conditional aggregates (``count_if``), so the
number of rules does not multiply the passes over the data.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Metadata fields checked by the rules, as named in reports.
META_FIELDS = ("tumor_type", "sex", "age", "neighborhood")
# Valid sex codes after lower-casing (values are not trimmed).
SEX_CODES = ("m", "f")
AGE_MIN, AGE_MAX = 0, 100

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
NULL_RULE = "Valores Nulos (NaN)"
SEX_RULE = "Categoría Inválida"
AGE_RULE = "Rango Inválido (Edad)"
RARE_RULE = "Categoría Rara/Única"
MISSING_RULE = "Columna Faltante"


def _sex_invalid(df: DataFrame):
    return F.col("sex").isNotNull() & ~F.lower(F.col("sex")).isin(*SEX_CODES)


def _age_invalid(df: DataFrame):
    # A cast alone would also take "nan" and "150d" for numbers.
    age = F.when(F.col("age").rlike(NUMBER), F.col("age").try_cast("double"))
    return age.isNotNull() & ((age < AGE_MIN) | (age > AGE_MAX))


def rare_categories(df: DataFrame, column: str = "neighborhood", min_count: int = 2) -> DataFrame:
    """Non-null values of ``column`` seen fewer than ``min_count`` times, with counts."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") < min_count))


def rare_totals(rare: DataFrame) -> DataFrame:
    """How many categories and rows the rare values are."""
    return rare.agg(F.count(F.lit(1)).alias("categories"),
                    F.coalesce(F.sum("count"), F.lit(0)).alias("rows"))


def metadata_findings(df: DataFrame, fields=META_FIELDS) -> DataFrame:
    """Rows ``(field, error_type, count)`` for every rule, zero counts included,
    plus a ``TOTAL`` row. A field absent from ``df`` is reported as missing."""
    present = [f for f in fields if f in df.columns]
    aggs = []
    labels = []
    for f in fields:
        if f in present:
            aggs.append(F.count_if(F.col(f).isNull()))
            labels.append((f, NULL_RULE))
        else:
            aggs.append(F.count(F.lit(1)))
            labels.append((f, MISSING_RULE))
    if "sex" in present:
        aggs.append(F.count_if(_sex_invalid(df)))
        labels.append(("sex", SEX_RULE))
    if "age" in present:
        aggs.append(F.count_if(_age_invalid(df)))
        labels.append(("age", AGE_RULE))
    counts = df.agg(*[a.alias(f"_c{i}") for i, a in enumerate(aggs)])
    if "neighborhood" in present:
        rare_rows = (rare_categories(df, "neighborhood", 2)
                     .agg(F.coalesce(F.sum("count"), F.lit(0)))).scalar()
        counts = counts.withColumn(f"_c{len(labels)}", rare_rows)
        labels.append(("neighborhood", RARE_RULE))
    entries = [F.struct(F.lit(f).alias("field"), F.lit(r).alias("error_type"),
                        F.col(f"_c{i}").cast("bigint").alias("count"))
               for i, (f, r) in enumerate(labels)]
    total = sum((F.col(f"_c{i}") for i in range(len(labels))), F.lit(0)).cast("bigint")
    entries.append(F.struct(F.lit("TOTAL").alias("field"), F.lit("TOTAL").alias("error_type"),
                            total.alias("count")))
    return counts.select(F.inline(F.array(*entries)))


def metadata_error_rows(df: DataFrame, keys=("export_file", "row_no"),
                        fields=META_FIELDS) -> DataFrame:
    """Each row once per failed rule with its reason; rare values are not listed."""
    reasons = [F.when(F.col(f).isNull(), F.lit(f"Nulo en {f}")) for f in fields if f in df.columns]
    if "sex" in df.columns:
        reasons.append(F.when(_sex_invalid(df), F.lit("Valor de Sexo Inválido")))
    if "age" in df.columns:
        reasons.append(F.when(_age_invalid(df), F.lit("Edad fuera de 0-100")))
    return df.select(*keys, F.explode(F.array_compact(F.array(*reasons))).alias("reason"))


def _repair_hint(column: str, pct):
    if column in ("sex", "age"):
        return F.lit("sex or age")
    if column == "neighborhood":
        return F.lit("neighbourhood")
    if column == "sample_type":
        return F.lit("sample type")
    return F.when(pct < 80, F.lit("low completeness"))


def completeness_profile(df: DataFrame) -> DataFrame:
    """Per column: null count and percent complete (2 places), least complete first,
    with a repair hint. One aggregate pass, then an unpivot."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
               for i, c in enumerate(cols)]
    long = agg.select("_rows", F.inline(F.array(*entries)))
    pct = F.round(((F.col("_rows") - F.col("null_count")) * 100.0 / F.nullif(F.col("_rows"), F.lit(0)))
                  .cast("decimal(38,10)"), 2).cast("double")
    long = long.withColumn("pct_complete", pct)
    hint = F.lit(None).cast("string")
    for c in cols:
        hint = F.when(F.col("column_name") == c, _repair_hint(c, F.col("pct_complete"))) \
            .otherwise(hint)
    return (long.withColumn("hint", hint)
            .select("column_name", "null_count", "pct_complete", "hint")
            .orderBy(F.asc("pct_complete"), F.asc("column_name")))


def normalize_header(name: str) -> str:
    """Trimmed, lower-cased, accent-free column name."""
    folded = unicodedata.normalize("NFKD", name.strip().lower())
    return "".join(ch for ch in folded if not unicodedata.combining(ch))


def conform_table(df: DataFrame, spec: list[dict]) -> DataFrame:
    """Bring ``df`` to a target schema.

    ``spec`` lists target columns as dicts with ``name``, ``aliases`` (header
    names to try, first present wins), optional ``type``, ``required`` and
    ``override`` (a source column used before the aliases). Headers are
    compared trimmed, lower-cased and without accents; of duplicate headers
    the first is kept; absent optional columns become typed nulls.
    """
    seen: dict[str, str] = {}
    for c in df.columns:
        seen.setdefault(normalize_header(c), c)
    cols = []
    for item in spec:
        candidates = ([item["override"]] if item.get("override") else []) + \
            [item["name"], *item.get("aliases", [])]
        source = next((seen[normalize_header(a)] for a in candidates
                       if normalize_header(a) in seen), None)
        typ = item.get("type", "string")
        if source is None:
            if item.get("required"):
                raise ValueError(f"required column {item['name']!r} is missing")
            cols.append(F.lit(None).cast(typ).alias(item["name"]))
        else:
            col = F.col(f"`{source}`")
            cols.append((col if typ == "string" else col.try_cast(typ)).alias(item["name"]))
    return df.select(*cols)
