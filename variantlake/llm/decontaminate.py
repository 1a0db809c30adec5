"""Finding benchmark items in documents.

A document is read in windows as long as the benchmark item they might hold.
Each window gets a SimHash over its words; windows and items meet in an index of Hamming
blocks. Fingerprints within the radius differ in one of the four blocks by a quarter of it at
most. Items are entered under all values that near their own, so the index misses none of them.
Edits that repeat a word can move a fingerprint beyond any useful radius. Windows with one of an item's
rare shingles are therefore proposed too, so that none at the threshold is missed.
What is proposed is verified by an exact weighted similarity of five-word shingles.

A window without any shingle of an item can't pass the verification. Windows are
therefore only laid where a document has such a shingle, at the place that lines up with it.
Items of fewer than five words are one shingle, which is looked for among the runs of that length.
Equal windows are fingerprinted and compared once, however many documents hold them.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpointed

SHINGLE = 5
BITS = 64
BLOCKS = 4
# Item shingles up to this number are sent to every executor (some 100 MB); more are shuffled.
BROADCAST_SHINGLES = 2_000_000


def words(text: Column) -> Column:
    """Lower-case words; anything but letters and digits only separates them."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(tokens: Column) -> Column:
    """Every run of five words as one string; the whole text if it has fewer."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - (SHINGLE - 1), F.lit(1))),
                       lambda i: F.array_join(F.slice(tokens, i, SHINGLE), " "))


def _hashes(tokens: Column, size: Column) -> Column:
    """A hash of every run of ``size`` words; of the whole text if it has fewer."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - size + 1, F.lit(1))),
                       lambda i: F.xxhash64(F.slice(tokens, i, size)))


def fingerprints(texts: DataFrame) -> DataFrame:
    """(key, n, fp) of texts with ``tokens``: a bit is set if over half of the words' hashes set it."""
    # Two counters to a sum: bit k in the low half, bit k+32 in the high half.
    lanes = F.lit(0x0000000100000001)
    word = (texts.select("key", "n", F.explode("tokens").alias("w"))
            .select("key", "n", F.xxhash64("w").alias("h")))
    sums = word.groupBy("key", "n").agg(F.count("*").alias("words"), *[
        F.sum(F.shiftrightunsigned("h", k).bitwiseAND(lanes)).alias(f"s{k}") for k in range(32)])
    fp = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"s{k}", 32)
        for count, bit in ((low, k), (high, k + 32)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            fp = fp.bitwiseOR(F.when(count * 2 > F.col("words"), F.lit(value).cast("long"))
                              .otherwise(F.lit(0).cast("long")))
    return sums.select("key", "n", fp.alias("fp"))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles; one weighs as much as it is long."""
    def weight(x):
        return F.aggregate(x, F.lit(0).cast("long"), lambda s, v: s + F.length(v))
    return weight(F.array_intersect(a, b)) / F.greatest(weight(F.array_union(a, b)), F.lit(1))


def _by_block(prints: DataFrame) -> DataFrame:
    """A row for each numbered block of each fingerprint, with its value."""
    size = BITS // BLOCKS
    return prints.select("*", F.posexplode(F.array(*[
        F.shiftrightunsigned("fp", size * k).bitwiseAND(F.lit((1 << size) - 1))
        for k in range(BLOCKS)])).alias("block", "value"))


def _near_values(blocks: DataFrame, radius: int) -> DataFrame:
    """``blocks`` under every value that differs in a block's part of ``radius`` bits at most."""
    flips = [x for x in range(1 << BITS // BLOCKS) if x.bit_count() <= radius // BLOCKS]
    return (blocks.withColumn("flip", F.explode(F.lit(flips)))
            .withColumn("value", F.col("value").bitwiseXOR(F.col("flip").cast("long"))).drop("flip"))


def _rare_shingles(wanted: DataFrame, threshold: float) -> DataFrame:
    """(h, n, of): each item's rarest shingles, one of which every similar enough window holds.

    Such a window lacks at most ``1 - threshold`` of the item's weight; these shingles weigh more.
    """
    item = Window.partitionBy("of")
    before = F.sum("weight").over(item.orderBy("items", "h").rowsBetween(
        Window.unboundedPreceding, -1))
    return (wanted.select(F.col("key").alias("of"), "n",
                          F.explode(F.array_distinct(shingles(F.col("tokens")))).alias("s"))
            .select("of", "n", F.xxhash64("s").alias("h"), F.length("s").alias("weight"))
            .withColumn("items", F.count("*").over(Window.partitionBy("h", "n")))
            .withColumn("before", F.coalesce(before, F.lit(0)))
            .withColumn("total", F.sum("weight").over(item))
            # One more than needed makes up for rounding.
            .filter(F.col("before") <= F.col("total") * (1 - threshold) + 1).select("h", "n", "of"))


def benchmark_matches(docs: DataFrame, items: DataFrame, radius: int = 15, threshold: float = 0.8,
                      id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """Which items occur in which documents: (id, item id, start_word, n_words, similarity).

    One row per document and item, with its most similar window; ``start_word`` counts from 0.
    Windows are as long as the item and hold at least one shingle at the place it has there.
    Texts are compared by their words in lower case, punctuation aside. Null and wordless texts
    match nothing. ``radius`` is that of the index; windows beyond it are found by rare
    shingles. Repeated items are reported under each id, and rows that repeat a document's
    id are searched as one document with several texts. Rows with a null id are skipped, since a
    match couldn't name them. Other columns are ignored.
    """
    wanted = (items.filter(F.col(item_id_col).isNotNull())
              .select(F.col(item_id_col).alias("item"), words(F.col(item_text_col)).alias("tokens"))
              .filter(F.size("tokens") > 0)
              .select("item", "tokens", F.size("tokens").alias("n"),
                      F.xxhash64("item", "tokens").alias("key")).dropDuplicates(["key"]))
    wanted = checkpointed(wanted.join(fingerprints(wanted), ["key", "n"]))
    # Where in an item of n words a shingle stands: what lines a window up with it.
    places = checkpointed(wanted.select("n", F.posexplode(_hashes(F.col("tokens"), F.lit(SHINGLE))))
                          .select(F.col("col").alias("h"), F.col("pos").alias("at"), "n").distinct())
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)
    short = wanted.filter(F.col("n") < SHINGLE).select("n").distinct().collect()
    sizes = [SHINGLE, *sorted(r["n"] for r in short)]

    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    tokens = texts.select("doc", words(F.col("text")).alias("tokens"))
    found = (tokens.withColumn("run", F.explode(F.lit(sizes)))
             .select("doc", F.size("tokens").alias("of"),
                     F.posexplode(_hashes(F.col("tokens"), F.col("run"))))
             .withColumnRenamed("col", "h").join(places, "h")
             .select("doc", "n", F.greatest(F.least(F.col("pos") - F.col("at"),
                                                    F.col("of") - F.col("n")), F.lit(0))
                     .alias("start")).distinct())
    laid = found.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("laid"))
    windows = checkpointed(
        texts.join(laid, "doc").select("doc", "laid", words(F.col("text")).alias("tokens"))
        .select("doc", "tokens", F.explode("laid").alias("w"))
        .select("doc", "w.start", "w.n", F.slice("tokens", F.col("w.start") + 1, F.col("w.n"))
                .alias("tokens"))
        .withColumn("key", F.xxhash64("tokens", "n")))
    distinct = windows.select("key", "n", "tokens").dropDuplicates(["key"])
    named = wanted.select(F.col("key").alias("of"), "n", F.col("fp").alias("item_fp"), "fp")
    pairs = (_by_block(fingerprints(distinct))
             .join(_near_values(_by_block(named).drop("fp"), radius), ["n", "block", "value"])
             .filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
             .select("key", "of"))
    held = (distinct.select("key", "n", F.explode(shingles(F.col("tokens"))).alias("s"))
            .select("key", "n", F.xxhash64("s").alias("h")))
    pairs = pairs.union(held.join(_rare_shingles(wanted, threshold), ["h", "n"])
                        .select("key", "of")).distinct()
    whole = wanted.select(F.col("key").alias("of"), "item", F.col("tokens").alias("whole"))
    near = (distinct.join(pairs, "key").join(whole, "of")
            .withColumn("similarity", similarity(shingles(F.col("tokens")), shingles(F.col("whole"))))
            .filter(F.col("similarity") >= threshold).select("key", "item", "similarity"))
    return (windows.join(near, "key").groupBy("doc", "item")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n")).alias("m"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col),
                    (-F.col("m.back")).alias("start_word"), F.col("m.n").alias("n_words"),
                    F.col("m.similarity").alias("similarity")))


def without_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaked = (benchmark_matches(docs, items, id_col=id_col, text_col=text_col)
              .select(F.col(id_col).alias("leaked")).distinct())
    return docs.join(leaked, docs[id_col] == leaked["leaked"], "left_anti")
