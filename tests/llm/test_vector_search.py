"""Vector search and hard negatives against plain Python, on small made-up vectors."""

import random

import pytest

from variantlake.llm import hard_negatives, top_k, vectors

SCHEMA = "vec_id long, embedding array<double>, label int, score long, slot int"
NAN, INF = float("nan"), float("inf")


def rows_of(seed, n, width=6, levels=4):
    """Vectors of few levels, so that many scores tie; lengths differ widely."""
    rng = random.Random(seed)
    return [(i, [rng.randint(-levels, levels) * rng.choice([0.25, 1.0, 1.0, 3.0]) for _ in range(width)],
             rng.randint(0, 2), 7, 8) for i in range(n)]


ODD = [(900, None, 1, 0, 0), (901, [1.0, None], 1, 0, 0), (902, [NAN, 1.0], 1, 0, 0),
       (903, [INF, 1.0], 1, 0, 0), (904, [], 1, 0, 0), (905, [2.0, -1.0], 1, 0, 0),
       (None, [9.0] * 6, 1, 0, 0), (906, [5.0] * 6, None, 0, 0)]


def whole(row, scale):
    return [int(x * scale // 1) for x in row[1]]


def product(a, b, scale):
    return sum(x * y for x, y in zip(whole(a, scale), whole(b, scale), strict=False))


def usable(rows):
    return [r for r in rows if r[0] is not None and r[1] is not None
            and all(x is not None and abs(x) < INF for x in r[1])]


@pytest.fixture(params=[1, 4096])
def slot_size(request, monkeypatch):
    """Slots of one row each, searched in several rounds, and one slot for all."""
    monkeypatch.setattr(vectors, "LEAST_IN_SLOT", request.param)
    monkeypatch.setattr(vectors, "MOST_IN_TILE", max(2, request.param))
    monkeypatch.setattr(vectors, "GROWTH", 4)


def test_top_k_equals_scoring_every_pair(spark, slot_size):
    rows = [*rows_of(1, 30), *ODD]
    table = spark.createDataFrame(rows, SCHEMA)
    want = []
    for q in usable(rows):
        if q[0] % 10 == 0:
            best = sorted((-product(q, r, 1024), r[0]) for r in usable(rows) if r[0] != q[0])[:4]
            want += [(q[0], i + 1, r, -s) for i, (s, r) in enumerate(best)]
    got = top_k.top_k(table, table.filter("vec_id % 10 = 0"), k=4).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_fewer_candidates_than_k_and_empty_tables(spark):
    table = spark.createDataFrame(rows_of(2, 3), SCHEMA)
    assert top_k.top_k(table, table).count() == 6
    assert top_k.top_k(table.limit(0), table).count() == 0
    assert top_k.top_k(table, table.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_very_long_vectors_keep_exact_scores_within_a_long(spark):
    rows = [(1, [3e5, 1.0], 0, 0, 0), (2, [3e5, 2.0], 0, 0, 0), (3, [1e200, 0.0], 0, 0, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {(r.query_id, r.vec_id): r.score for r in top_k.top_k(table, table, scale=1024).collect()}
    assert got[1, 2] == (3 * 10**5 * 1024) ** 2 + 2 * 1024**2
    assert got[1, 3] == 2**63 - 1


def test_repeated_rows_ask_once_and_count_as_candidates_each(spark):
    table = spark.createDataFrame([(1, [1.0], 0, 0, 0)] * 2 + [(2, [1.0], 0, 0, 0)] * 3, SCHEMA)
    got = top_k.top_k(table, table, scale=1).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == \
        [(1, 1, 2), (1, 2, 2), (1, 3, 2), (2, 1, 1), (2, 2, 1)]


def plain_negatives(rows, k_positive, k_negative):
    rows, want = [r for r in usable(rows) if r[2] is not None], []
    for a in rows:
        if a[0] % 10:
            continue
        ranked = sorted((-product(a, r, 256), r[0], r[2]) for r in rows if r[0] != a[0])
        for p, positive, _ in [r for r in ranked if r[2] == a[2]][:k_positive]:
            near = [r for r in ranked if r[2] != a[2] and 30 * -p <= 100 * -r[0] <= 90 * -p]
            want += [(a[0], positive, i + 1, n, -p, -s) for i, (s, n, _) in enumerate(near[:k_negative])]
    return sorted(want)


def test_hard_negatives_equal_scoring_every_pair(spark, slot_size):
    rows = [*rows_of(3, 40), *ODD]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.hard_negatives(table, table.filter("vec_id % 10 = 0"), 3, 4)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 3, 4)


def test_lists_are_read_no_further_than_needed():
    """One row stands out in every list, so the search stops after the first read."""
    import numpy as np
    rows = np.vstack([np.full((1, 3), 1000.0), np.random.default_rng(1).integers(0, 9, (5000, 3))])
    lists = hard_negatives.SortedLists(rows.astype(float))

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            Counted.read += np.size(at) if isinstance(at, np.ndarray) else 0
            return super().__getitem__(at)
    lists.rows = lists.rows.view(Counted)
    best = lists.first(np.ones(3), np.ones(5001, bool), np.arange(5001), [(0, -2**63, 2**63 - 1)], 1)
    assert best == [(0, 0, 3000)]
    assert 0 < Counted.read < 200
