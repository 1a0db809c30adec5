"""The text queries themselves, column by column, against plain Python over the odd tables."""

import hashlib
import os
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from variantlake.llm import packing, queries, secrets

WHITE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(odd):
    table = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*[c.to_pylist() for c in table.columns], strict=True))


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def fold(i, n):
    return zlib.crc32(str(i).encode()) % n


def test_exact_duplicates(spark, odd, texts):
    groups = {}
    for i in sorted(texts):
        groups.setdefault(WHITE.sub(" ", texts[i] or ""), []).append(i)
    want = {i: (g[0], len(g), i == g[0], sha(t)) for t, g in groups.items() for i in g}
    got = queries.exact_duplicates(spark, odd).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(texts)


def test_folds_and_scores_of_the_classifiers(spark, odd, texts):
    for query, n, out in ((queries.document_languages, 4, 2), (queries.document_quality, 3, 1)):
        rows = query(spark, odd).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: fold(i, n) == out for i in texts}
        assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.5) for r in rows)


def test_archived_pages(spark, odd, scratch):
    table = pq.read_table(f"{odd}/pages.parquet", columns=["page_id", "html"])
    pages = {i: (h or "").encode() for i, h in zip(*[c.to_pylist() for c in table.columns], strict=True)}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {i: (len(h), sha(h), *(("revisit", first[h]) if len(h) >= 100 and first[h] != i
                                  else ("response", None))) for i, h in pages.items()}
    got = queries.archived_pages(spark, odd, scratch).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == table.num_rows


def test_packed_sequences(spark, odd, texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    want = {}
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at:at + 4096]
            want[i, piece] = (at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
    rows = queries.packed_sequences(spark, odd).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, digits[::-1]))) % 10 == 0


def plain_spans(text):
    """The fixed rules, one regular expression and check each."""
    def digits(v):
        return re.sub("[^0-9]", "", v)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)]
    return [(k, m.start(), m.end()) for k, p, holds in rules for m in re.finditer(p, text) if holds(m[0])]


def test_personal_data(spark, odd, texts):
    rows = queries.personal_data(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id] or "")
        kinds = [k for k, _, _ in spans]
        assert tuple(r)[1:5] == tuple(kinds.count(k) for k in ("email", "ip", "card", "phone"))
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert r.base_sha256 == sha(",".join(listed))
        assert set(listed) <= set(r.spans.split(","))


def test_repeated_passages_and_near_duplicates_return_every_document(spark, odd, texts):
    kept = {r.doc_id: r for r in queries.repeated_passages(spark, odd).collect()}
    assert {i: r.n_bytes for i, r in kept.items()} == {i: len((t or "").encode()) for i, t in texts.items()}
    for i, r in kept.items():
        if not r.n_removed:
            assert r.n_spans == 0 and r.kept_sha256 == sha(texts[i] or "")
    near = {r.doc_id: r for r in queries.near_duplicates(spark, odd).collect()}
    assert set(near) == set(texts)
    assert all(near[r.component_id].component_id == r.component_id <= i for i, r in near.items())


def test_labels_by_key_name_prefix_and_doubt(spark):
    mixed = "a1B2" * 9  # made up for the test, like all credentials here
    rows = [("api_key = \"", "abcdefgh1234", True), ("client_secret: '", "abcdefgh1234", True),
            ("token = \"", "abcdefgh1234", True), ("see ", "ghp_" + mixed, True),
            ("see ", "sk_live_" + mixed, True), ("see ", "AKIA" + "A1B2" * 4, True),
            ("colour = ", "abcdefgh1234", None), ("see ", mixed, None),
            ("see ", "someCamelCaseName", False), ("card ", "1234567890123456", False)]
    table = spark.createDataFrame(rows, "before string, value string, want boolean")
    got = table.select("want", secrets.label_by_rule(F.col("value"), F.col("before"))).collect()
    assert [r[1] for r in got] == [r[0] for r in got]


def test_secret_candidates_of_odd_rows(spark):
    key = "Zk3" * 7  # made up
    rows = [(1, None, None, "x"), (2, "", "s", "x"), (3, f"ñ token = '{key}'", "s", "x"),
            (3, f"ñ token = '{key}'", "s", "x"), (4, "x1" * 40_000, None, "x"), (None, key, "s", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start string")
    words = secrets.common_words(docs)
    assert words == ["token"]
    found = secrets.candidates(docs, words)
    assert sorted((r.doc_id or 0, r.start, r.end) for r in found.collect()) == [
        (0, 0, 21), (3, 11, 32), (3, 11, 32), (4, 0, 80_000)]
    judged = secrets.secrets(found, secrets.findings_by_rule(found, docs))
    assert sorted(r.doc_id or 0 for r in judged.collect()) == [0, 3, 3]  # the long word is none
    assert secrets.secrets(secrets.candidates(docs.limit(0), []), judged.select(
        "doc_id", "start", F.lit(True).alias("secret"))).count() == 0
