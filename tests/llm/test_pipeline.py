"""The corpus pipeline and the filters behind its stages, on small documents that the tests make up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from variantlake.llm import decontaminate, exact_dedup, simhash, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, suspect string, docs int"


def prose(seed, n):
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va ze".split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


ITEM = prose(900, 30)
NOISE = "$$ %% 0 0 0 0 ## " * 30  # stands for text that labels call bad


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with a null, empty and very long texts, copies, a benchmark item and repeated rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i, 60) for i in range(40)} | {i: f"{NOISE} {i}" for i in range(40, 60)}
    texts |= {60: texts[3], 61: texts[3].replace(" ", "  "), 62: texts[5].upper(), 63: None, 64: "",
              65: f"{prose(70, 30)} {ITEM} {prose(71, 30)}", 66: prose(72, 20_000)}
    rows = [(i, t, None, "s", None, "x", 1) for i, t in texts.items()]
    rows += [rows[7], (None, prose(73, 60), "en", None, 1, None, None), (8, prose(74, 60), "en", "s", 1, "", 2)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(60)] + [(None, 1, 0), (1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.schema == docs.schema
        left.append(result.select("doc_id", "text").collect())
        docs = corpus_pipeline.stored(result)
    scored, exact, near, clean = ([r["doc_id"] for r in rows] for rows in left)
    assert not set(range(40, 60)) & set(scored) and set(range(40)) <= set(scored)
    assert set(scored) - set(exact) <= {60, 61, 64} and {60, 61} <= set(scored) - set(exact)
    assert exact.count(7) == 1 and exact.count(8) == 2 and None in exact
    assert set(exact) - set(near) == {62}
    assert set(near) - set(clean) == {65}
    packed = corpus_pipeline.run(spark, folder).select("doc_id", "piece").collect()
    assert {r["doc_id"] for r in packed} == set(clean)
    assert max(r["piece"] for r in packed) > 0


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_repeated_and_missing_ids_are_judged_by_their_texts(spark):
    a, b, c = prose(1, 40), prose(2, 40), prose(3, 40)
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (2, b), (None, a), (None, c), (None, c)],
                                 "doc_id long, text string")
    for unique, times in ((exact_dedup.without_exact_duplicates, 1), (simhash.without_near_duplicates, 2)):
        kept = sorted((r["doc_id"] or 0, r["text"]) for r in unique(docs).collect())
        assert kept == sorted([(1, a), *[(2, b)] * times, *[(0, c)] * times])


def test_edited_items_are_found_as_by_comparing_every_lined_up_window(spark):
    def words(text):
        return text.lower().split()

    def weighed(tokens):
        return {" ".join(tokens[i:i + 5]) for i in range(max(1, len(tokens) - 4))}

    def similarity(a, b):
        return sum(map(len, a & b)) / sum(map(len, a | b))
    rng = random.Random(6)
    items = {i: prose(100 + i, rng.randint(12, 60)) for i in range(30)}
    docs = {}
    for i in range(240):  # each holds an item whose first or last words, or one within, are others
        item = words(items[i % 30])
        n = rng.randint(0, len(item) // 7)
        other = words(prose(1000 + i, n + 1))
        item = (other[:n] + item[n:], item[:len(item) - n] + other[:n],
                item[:n] + other[:1] + item[n + 1:])[i % 3]
        docs[i] = f"{prose(2000 + i, 20)} {' '.join(item)} {prose(3000 + i, 20)}"
    want = set()
    for d, text in docs.items():
        tokens = words(text)
        for i, item in items.items():
            whole, n = weighed(words(item)), len(words(item))
            lined_up = [w for w in (tokens[a:a + n] for a in range(len(tokens) - n + 1))
                        if any(w[k:k + 5] == words(item)[k:k + 5] for k in range(n - 4))]
            if any(similarity(weighed(w), whole) >= 0.8 for w in lined_up):
                want.add((d, i))
    found = decontaminate.benchmark_matches(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert len(want) > 100 and got <= want
    assert len(got) >= 0.98 * len(want)


def test_archives_of_odd_pages(spark, scratch):
    page, other = "<p>" + prose(1, 50), "<p>" + prose(2, 50)
    rows = [(1, page), (2, page), (2, page), (2, other), (None, page), (None, None), (3, other)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit(None).cast("string"))
    back = [(r["record_id"], r["refers_to"], r["payload"] and r["payload"].decode())
            for r in warc.read_archives(warc.write_archives(pages, scratch), scratch).collect()]
    want = [("1", None, page), ("2", "1", None), ("2", "1", None), ("2", None, other), (None, None, page),
            (None, None, ""), ("3", "2", None)]
    assert sorted(map(str, back)) == sorted(str((i, r, p if p else (b"" if p == "" else p))) for i, r, p in want)
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch), scratch).count() == 0
