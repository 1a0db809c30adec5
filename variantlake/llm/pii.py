"""Personal data: fixed rules plus spans that boosted trees add.

Fixed rules find e-mail addresses, IP addresses, card numbers and telephone
numbers whose checks hold. Broad generators propose further spans, which may overlap. Gradient-boosted
trees judge each proposal by its format and its surroundings. They
learn from the proposals that a fixed rule confirms, without seeing the checks themselves,
and so also recognise a card number with a mistyped digit or an address with an
odd ending. One threshold per kind is calibrated so that it would find nearly all
confirmed spans of that kind, on rows that the trees have not seen wherever those hold any.

Everything is DataFrame functions and Spark ML; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpointed

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers (++) match the same text as plain ones here, since what follows can't begin
# with what they repeat. They keep Java's matcher from recursing on very long runs. A run is
# tried from its start only, or from the end of the match before.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": r"[^\s@<>]{1,64}+@[^\s@<>]++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}",
    "card": r"(?<![0-9])[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{1,7}+"
            r"|(?<![0-9])[0-9]{4}[\x20.-][0-9]{6}[\x20.-][0-9]{4,5}+(?![0-9])"
            r"|(?<![0-9])[0-9]{6}[\x20.-][0-9]{10,13}+(?![0-9])",
    "phone": r"(?<![0-9])[+(]{0,2}[0-9]{1,4}+[\x20().-]{1,3}+[0-9]{2,4}+[\x20().-]{1,3}+[0-9]{2,4}+"
             r"(?:[\x20.-]?[0-9]{2,4}+){0,2}"
             r"|(?<![0-9])[+]?[0-9]{7,15}+(?![0-9])|(?<![0-9])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])",
}
CONTEXT = 16
FEATURES = ("kind", "length", "digits", "letters", "separators", "dots", "plus", "odd_signs",
            "letter_before", "letter_after", "digit_near", "sign_before", "assigned")


def _matches(text: Column, pattern: str, kind: str, rule: bool) -> Column:
    """Matches in order, each with the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    return F.transform(found, lambda value, i: F.struct(
        F.lit(rule).alias("rule"), F.lit(kind).alias("kind"), i.alias("i"), value.alias("value"),
        F.length(gaps[i]).alias("gap"), F.right(gaps[i], F.lit(CONTEXT)).alias("before"),
        F.left(gaps[i + 1], F.lit(CONTEXT)).alias("after")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    last_first = F.reverse(digits)

    def add(total, i):
        d = F.substring(last_first, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds() -> Column:
    """Whether a match of a fixed rule passes its check."""
    value, digits = F.col("value"), _digits(F.col("value"))
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|)"
    return (F.when(F.col("kind") == "ip", value.rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
            .when(F.col("kind") == "card", F.when(F.length(digits).between(16, 19), luhn(digits))
                  .otherwise(False))
            .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
            .otherwise(True))


def _described(spans: DataFrame) -> DataFrame:
    """Format and context features of proposed spans."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")

    def left(pattern):
        return F.length(F.regexp_replace(value, pattern, "")).cast("double")
    kind = reduce(lambda c, k: c.when(F.col("kind") == k[1], float(k[0])),
                  list(enumerate(KINDS))[1:], F.when(F.col("kind") == KINDS[0], 0.0))
    columns = {
        "kind": kind, "length": F.length(value).cast("double"), "digits": left("[^0-9]"),
        "letters": left(r"[^\p{L}]"), "separators": left(r"[^\x20()-]"), "dots": left("[^.]"),
        "plus": left("[^+]"), "odd_signs": left(r"[\p{L}0-9\x20()@.+_%-]"),
        "letter_before": before.rlike(r"\p{L}$"), "letter_after": after.rlike(r"^\p{L}"),
        "digit_near": before.rlike("[0-9][.-]?$") | after.rlike("^[.-]?[0-9]"),
        "sign_before": before.rlike(r"[^\p{L}0-9\s]$"), "assigned": before.rlike(r"[=:]\s*\"?$"),
    }
    return spans.select("*", *[c.cast("double").alias(f"f_{k}") for k, c in columns.items()])


def _fitted() -> Column:
    """Whether the trees may learn from a row of the table; the other half sets the thresholds."""
    return F.pmod(F.xxhash64("row"), F.lit(2)) == 0


def _model(described: DataFrame, max_training: int):
    """Trees fitted to about ``max_training`` proposals; None unless some are confirmed, some not."""
    counts = {r[0]: r[1] for r in described.groupBy("confirmed").agg(F.count("*")).collect()}
    if len(counts) < 2:
        return None
    part = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(1 << 20)) / (1 << 20)
    sample = described.filter(_fitted() & (part < 2 * max_training / sum(counts.values())))
    assembled = VectorAssembler(inputCols=[f"f_{k}" for k in FEATURES], outputCol="features")
    label = F.col("confirmed").cast("double").alias("label")
    rows = checkpointed(assembled.transform(sample).select("features", label))
    if rows.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=6, maxDepth=3, maxBins=16, stepSize=0.3, seed=7).fit(rows)
    return lambda df: (trees.transform(assembled.transform(df))
                       .withColumn("score", vector_to_array("probability")[1]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  recall: float = 0.95, max_training: int = 50_000) -> DataFrame:
    """One row per row of ``docs``: id, base and added, arrays of (kind, start, end).

    Positions count code points from 0, the end excluded. ``base`` has the spans of the
    fixed rules, which may overlap where their kinds differ. ``added`` has the spans that the trees
    select beyond those, overlapping ones of a kind merged. ``recall`` is the part of confirmed spans that each
    kind's threshold must find. Null texts count as empty and have no spans; repeated rows
    are judged alike; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has = {"email": text.contains("@"), "ip": F.col("digit") & text.contains("."),
           "card": F.col("digit"), "phone": F.col("digit")}
    none = F.array().cast("array<struct<rule:boolean,kind:string,i:int,value:string,gap:int,"
                          "before:string,after:string>>")
    rows = checkpointed(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                    F.col(text_col).alias("text"), F.col(text_col).rlike("[0-9]").alias("digit"))
        .select("row", "id", F.concat(*[
            F.when(has[kind], _matches(text, patterns[kind], kind, rule)).otherwise(none)
            for rule, patterns in ((True, RULES), (False, PROPOSALS)) for kind in KINDS])
            .alias("found")))
    before = Window.partitionBy("row", "rule", "kind").orderBy("i")
    length = F.length("value")
    spans = (rows.select("row", F.explode("found").alias("m")).select("row", "m.*")
             .withColumn("end", F.sum(F.col("gap") + length).over(before))
             .withColumn("start", F.col("end") - length))
    base = spans.filter("rule").filter(_holds()).select("row", "kind", "start", "end")

    proposed = spans.filter("NOT rule")
    known = base.select("row", F.col("start").alias("s"), F.col("end").alias("e"),
                        F.col("kind").alias("k"))
    overlap = proposed.join(known, "row").filter("s < end AND start < e")
    met = overlap.groupBy("row", "kind", "start").agg(F.max(F.expr("k = kind")).alias("same"))
    described = checkpointed(_described(
        proposed.join(met, ["row", "kind", "start"], "left")
        .withColumn("covered", F.col("same").isNotNull())
        .withColumn("confirmed", F.coalesce("same", F.lit(False)))))
    judge = _model(described, max_training)
    if judge:
        judged = judge(described)
        def limit(score):
            return F.percentile_approx(score, 1 - recall, 10_000)
        unseen = F.when(~_fitted(), F.col("score"))
        limits = (judged.filter("confirmed").groupBy("kind")
                  .agg(F.coalesce(limit(unseen), limit(F.col("score"))).alias("least")))
        chosen = judged.join(limits, "kind").filter("score >= least AND NOT covered")
    else:
        chosen = described.filter("false")
    # Overlapping spans of a kind become one: a new one starts where none before reaches.
    by_start = Window.partitionBy("row", "kind").orderBy("start", "end")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    added = (chosen.select("row", "kind", "start", "end")
             .withColumn("new", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("int"))
             .withColumn("run", F.sum("new").over(by_start)).groupBy("row", "kind", "run")
             .agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))

    def gathered(df, name):
        return df.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias(name))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return (rows.select("row", "id").join(gathered(base, "base"), "row", "left")
            .join(gathered(added, "added"), "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("base", empty).alias("base"),
                    F.coalesce("added", empty).alias("added")))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, by kind in the order of ``KINDS``, then by start."""
    order = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
