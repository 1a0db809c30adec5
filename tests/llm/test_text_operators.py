"""The text operators against plain Python, on small documents that the tests make up.

``ODD`` has a null, an empty text, blanks, repeated rows and ties, and columns
whose names the operators use inside.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from variantlake.llm import (decontaminate, exact_dedup, exchange, language, packing, pii, quality,
                             secrets, simhash, suffix_dedup, warc)

SCHEMA = "doc_id long, text string, lang string, source string, id string, fp long, n int, size int"


def prose(seed, n):
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va ze".split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


TEXTS = [None, "", "  \n ", "One", "one", "a b", "a \t b", prose(1, 90), prose(1, 90),
         prose(1, 88) + " end", prose(2, 60) + " " + prose(1, 50), "x" * 30_000, "Ünïcödé ñ 漢字 " * 9]
ODD = [(i, t, "en", "s", "x", 1, 2, 3) for i, t in enumerate(TEXTS)]
OPERATORS = {
    "exact": exact_dedup.exact_duplicates,
    "near": simhash.near_duplicates,
    "suffix": suffix_dedup.without_repeats,
    "pii": pii.personal_data,
    "quality": quality.text_statistics,
    "languages": lambda d: language.predict(d, language.fit(d)),
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result_and_empty_tables_none(spark, docs, name):
    assert OPERATORS[name](docs).count() == len(ODD)
    assert OPERATORS[name](docs.limit(0)).count() == 0
    odd = docs.union(docs.filter("doc_id = 7")).union(
        docs.filter("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long")))
    assert OPERATORS[name](odd).count() == len(ODD) + 2


def test_coded_lists_decode_to_themselves():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5, 6, 2**40], rng.integers(0, 2**50, 3000)):
        values = np.unique(np.array(values, np.uint64))
        assert (exchange.golomb_decode(len(values), *exchange.golomb_encode(values)) == values).all()


def test_equal_texts_keep_the_smallest_id(docs):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    got = {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs.repartition(5)).collect()}
    assert got == want


def test_fingerprints_and_components(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+",
                           re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64)
                   if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [plain(t) for t in TEXTS]
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = {r[0]: (int(r[1], 16), r[2]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in range(len(TEXTS))}


@pytest.mark.parametrize("crowded", [4096, 2])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
                     for c in centres for _ in range(12)})
    rows = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fp long")
    roots = {r["node"]: r["root"] for r in simhash.components(simhash.links(rows)).collect()}
    signed = [v - (v >> 63 << 64) for v in values]
    for a, x in zip(values, signed, strict=True):
        for b, y in zip(values, signed, strict=True):
            if (a ^ b).bit_count() <= 3:
                assert roots.get(x, x) == roots.get(y, y)


def plain_without_repeats(texts):
    """What is left of each text, window by window."""
    seen, want = set(), {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(raw[at:at + 100])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[i] = (bytes(np.frombuffer(raw, np.uint8)[~gone]), len(raw), int(gone.sum()), spans)
    return want


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_repeated_bytes_go(docs, block_bytes):
    got = {r[0]: (bytes(r[1]), *r[2:])
           for r in suffix_dedup.without_repeats(docs, block_bytes=block_bytes).collect()}
    assert got == plain_without_repeats(TEXTS)


def test_a_passage_in_many_contexts_is_divided(spark, monkeypatch):
    passage = prose(1, 40)
    texts = [f"{prose(i + 10, 12)} {passage} {prose(i + 900, 12)}" for i in range(600)]
    merged, most = suffix_dedup._merged, 200

    def small(runs):
        suffixes = sum(len(x) for x in runs.column("shared").to_pylist())
        assert suffixes <= most, f"{suffixes} suffixes in one task"
        return merged(runs)
    monkeypatch.setattr(suffix_dedup, "_merged", small)
    monkeypatch.setattr(suffix_dedup, "CROWDED", most, raising=False)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: (bytes(r[1]), *r[2:])
           for r in suffix_dedup.without_repeats(rows, block_bytes=20_000).collect()}
    assert got == plain_without_repeats(texts)


def test_benchmark_items_are_found_whole_and_edited(spark, docs):
    item = prose(9, 60)
    edited = item.split()
    edited[0] = "other"
    texts = [(100, f"{prose(5, 40)} {item.upper()}! {prose(6, 30)}"), (101, " ".join(edited)),
             (102, prose(5, 200)), (103, None), (104, " ".join(item.split()[:20]))]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "only four words here")],
                                  "item_id long, text string")
    found = decontaminate.benchmark_matches(
        docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string")),
        items)
    got = {(r["doc_id"], r["item_id"], r["start_word"]) for r in found.collect()}
    assert got == {(100, 1, 40), (101, 1, 0)}
    assert decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0


def test_benchmark_items_far_off_by_fingerprint_are_found(spark):
    item = prose(20, 40)
    edited = " ".join(item.split()[:-4] + ["other"] * 4)  # 18 of 64 bits differ
    found = decontaminate.benchmark_matches(
        spark.createDataFrame([(1, edited)], "doc_id long, text string"),
        spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [r["similarity"] >= 0.8 for r in found] == [True]


def test_short_benchmark_items_are_found_in_longer_texts(spark):
    items = [(1, "Zebra"), (2, "two words"), (3, "now three words"), (4, "only four words here"),
             (5, "今天天气很好")]
    texts = [(i, f"{prose(i, 9)} {t}, {prose(i + 50, 9)}") for i, t in items] + [(6, "two words"),
                                                                                (7, "two")]
    found = decontaminate.benchmark_matches(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["start_word"]) for r in found} == \
        {*((i, i, 9) for i in range(1, 6)), (6, 2, 0)}


def test_personal_data_by_rule(spark):
    text = ("né a.b@c.example and 10.0.0.255, not 10.0.0.256; 4111 1111 1111 1111 "
            "or +1 (555) 010-9999")  # made-up contact details
    rows = spark.createDataFrame([(1, text), (2, "9" * 20_000)], "doc_id long, text string")
    base = {r["doc_id"]: {(s["kind"], text[s["start"]:s["end"]]) for s in r["base"]}
            for r in pii.personal_data(rows).collect()}
    assert base == {2: set(), 1: {("email", "a.b@c.example"), ("ip", "10.0.0.255"),
                                  ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")}}


def test_common_number_forms_are_proposed(spark):
    numbers = {"phone": ["2125550147", "555-0147", "+1 (555) 010-9999"],
               "card": ["3782 822463 10005", "3056-930902-5904", "4111 1111 1111 1111"]}  # made up
    for kind, values in numbers.items():
        rows = spark.createDataFrame([(f"call {v}, please",) for v in values], "text string")
        found = rows.select(F.regexp_extract_all("text", F.lit(pii.PROPOSALS[kind]), F.lit(0)))
        assert [r[0] for r in found.collect()] == [[v] for v in values]


def test_archives_read_back(spark, scratch):
    pages = [(1, "http://a/ b", "<p>" + prose(1, 50)), (2, None, "<p>" + prose(1, 50)),
             (3, "http://c", None), (4, "http://d", "short"), (5, "http://e", "short"),
             *[(i, f"http://f/{i}", "<p>é</p>" + prose(i, 80)) for i in range(10, 60)]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    back = {int(r["record_id"]): r for r in
            warc.read_archives(warc.write_archives(table, scratch), scratch).collect()}
    assert len(back) == len(pages)
    for i, _, html in pages:
        raw, row = (html or "").encode(), back[i]
        assert row["payload_digest"] == hashlib.sha256(raw).hexdigest()
        assert row["payload_bytes"] == len(raw)
        assert row["refers_to"] == ("1" if i == 2 else None)
        assert i == 2 or bytes(row["payload"]) == raw
    archive = next(f for f in os.listdir(scratch) if f.endswith(".warc.zst"))
    with open(os.path.join(scratch, archive), "rb") as f:
        assert int.from_bytes(f.read(4), "little") == warc.DICTIONARY_MAGIC


def test_pieces_are_the_tokenizer_s_and_fill_sequences(spark, docs):
    from tokenizers import Tokenizer
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    extra = [(50, "It's 3.5% off!! <|endoftext|> naïve, L'été… ét́ B2B (x)"), (51, prose(3, 400))]
    texts = docs.select("doc_id", "text").union(
        spark.createDataFrame(extra, "doc_id long, text string"))
    capacity = 128
    rows = packing.pack(packing.token_pieces(texts, path, capacity), capacity).collect()
    ids, places = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in [*enumerate(TEXTS), *extra]:
        assert ids[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    room = []  # what first-fit decreasing leaves in its sequences
    for n in sorted((r["length"] for r in rows), reverse=True):
        at = next((i for i, free in enumerate(room) if free >= n), None)
        if at is None:
            room.append(capacity - n)
        else:
            room[at] -= n
    assert len(places) <= len(room)


def test_held_out_accuracy_of_the_classifiers(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    train = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    model = language.fit(docs.filter(train))
    judged = language.predict(docs.filter(~train), model).join(docs, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    measured = quality.text_statistics(docs).join(labels, "doc_id").select(
        "doc_id", "x", F.col("quality").alias("label"))
    scored = quality.score(measured.filter(~train), quality.fit(measured.filter(train)))
    assert scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("int"))
                      ).first()[0] > 0.95


def test_secrets_are_told_from_long_words(spark):
    # Made-up keys, every one after the word "key"; long names are the false alarms.
    rng = random.Random(3)
    key = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(60)]
    texts = [(i, f"the key {k} and moduleNameOf{prose(i, 1)}Builder here", "a") for i, k in enumerate(key)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = secrets.candidates(docs, secrets.common_words(docs)).cache()
    labelled = found.filter("doc_id < 30").select("doc_id", "start", (F.col("start") == 8).alias("secret"))
    got = secrets.secrets(found, labelled).filter("doc_id >= 30").collect()
    assert {(r["doc_id"], r["start"]) for r in got} == {(i, 8) for i in range(30, 60)}
    assert secrets.secrets(found, labelled.limit(0)).count() == found.count()
