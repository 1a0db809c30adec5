"""Near duplicates by SimHash and covering locality-sensitive hashing.

A fingerprint has one bit for each bit position that most shingle hashes set.
Documents link when their fingerprints differ in at most ``radius`` bits.

Candidates come from 2^(radius+1) - 1 tables, each keyed by the fingerprint under a
fixed mask. Every bit position has a code of radius+1 bits, and mask v keeps the positions whose
code has an odd overlap with v. For any set of at most ``radius`` positions some v
overlaps evenly with all of them, so each pair within the radius shares a key in at least one
table. Nothing is left to chance.

Work is done on distinct fingerprints, so copies cost nothing. In a bucket only
links that join separate groups are emitted, never all pairs. A bucket with more
than ``CROWDED`` fingerprints is dealt out again by exact blocks of the bits
outside its mask, of which any pair within the radius shares one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import checkpointed

BITS = 64
CROWDED = 4096
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles, repeats included; 0 for a text without words."""
    # bytes.split() cuts at exactly space, tab, LF, VT, FF and CR.
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, last, strict=False)],
                      "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, hash, fp): each whole text's hash, and its fingerprint as a signed 64-bit integer."""
    def digest(batches):
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")],
                           np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("hash"), pa.array(fps)], ["id", "hash", "fp"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"),
                        F.col(text_col).alias("text"))
            .mapInArrow(digest, f"id {id_type}, hash long, fp long"))


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bits or fewer lie outside at least one of them."""
    codes = [i % ((1 << radius + 1) - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2)
            for v in range(1, 1 << radius + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _forest(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints connected within one bucket, one fewer than each group."""
    links, left = [], fps
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= radius
            links += [(int(at), int(x)) for x in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that join all those within ``radius`` bits.

    Every returned pair is within the radius, and every pair within it is
    connected by returned ones.
    """
    masks = covering_masks(radius)
    keyed = distinct.select("fp", F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("table", "key"))
    sizes = keyed.groupBy("table", "key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = keyed.join(sizes, ["table", "key"])
    # Blocks of the free bits: radius + 1 of them, one of which any near pair has in common.
    free = [[i for i in range(BITS) if not m >> i & 1] for m in masks]
    blocks = F.array(*[F.array(*[F.lit(_signed(sum(1 << i for i in bits[k::radius + 1])))
                                 for k in range(radius + 1)]) for bits in free])
    own = F.when(F.col("size") > CROWDED, blocks[F.col("table")]).otherwise(
        F.array(F.lit(0).cast("long")))
    dealt = (shared.select("table", "key", "fp", F.posexplode(own).alias("block", "bits"))
             .withColumn("part", F.col("fp").bitwiseAND(F.col("bits"))))

    def join(batches):
        names = ("table", "key", "block", "part")
        rest = np.zeros((5, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in (*names, "fp")])
            rest = np.concatenate([rest, new], 1)
            cuts = np.flatnonzero((rest[:4, 1:] != rest[:4, :-1]).any(0)) + 1
            if len(cuts):  # the last bucket may go on in the next batch
                yield _linked(rest[4, :cuts[-1]], cuts[:-1])
                rest = rest[:, cuts[-1]:]
        yield _linked(rest[4], np.zeros(0, int))

    def _linked(fps, cuts):
        found = [x for bucket in np.split(fps, cuts) for x in _forest(bucket, radius)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (dealt.repartition("table", "key", "block", "part")
            .sortWithinPartitions("table", "key", "block", "part")
            .select("table", "key", "block", "part", "fp")
            .mapInArrow(join, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges``, root being the smallest node it reaches.

    Alternates two star steps: each node's larger neighbours are tied to its
    smallest one, then its smaller neighbours are. Edges never grow in number, and after a
    few rounds each component is a star around its smallest node.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .filter("u <> v").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.filter("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = checkpointed(
            small.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
                         .alias("u"), F.col("m").alias("v")).filter("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits), component_id, text_hash.

    ``component_id`` is the smallest id that links of at most ``radius``
    differing bits reach, the document's own included. Null and blank texts have
    fingerprint zero and link like any other. Rows that repeat an id count as copies. A null id
    gets a component like any other and names one only where all its ids are null. An
    empty table gives an empty result; other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    groups = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = components(links(groups.select("fp"), radius))
    joined = (groups.join(roots, groups["fp"] == roots["node"], "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    named = joined.join(joined.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (prints.join(named.select("fp", "component_id"), "fp")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id",
                    F.col("hash").alias("text_hash")))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each component of near duplicates.

    Where an id is repeated with other texts, each row is judged by its own. Rows
    without an id stay only where their whole component has none.
    """
    dropped = (near_duplicates(docs, shingle, radius, id_col, text_col)
               .filter(~F.col(id_col).eqNullSafe(F.col("component_id")))
               .select(F.col(id_col).alias("dropped"), F.col("text_hash").alias("hash")))
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["dropped"])
                     & (F.xxhash64(docs[text_col]) == dropped["hash"]), "left_anti")
