"""Exact top-k search against a brute-force version."""

import numpy as np

from sparktab.llm import nearest


def brute(rows, asked, k):
    found = {}
    for q, v in asked:
        scored = sorted((-int(np.dot(v, x)), i) for i, x in rows if i != q)
        found[q] = [(r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return found


def collected(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    return found


def test_equals_all_pairs_with_ties_and_blocks(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(-200, 200, (5, 12))
    rows = [(i, (centres[i % 5] + rng.integers(-9, 9, 12)).tolist()) for i in range(300)] + [(i, [7] * 12) for i in range(300, 340)]
    asked = [r for r in rows if r[0] % 20 == 0]
    vectors, queries = (spark.createDataFrame(x, "id long, vector array<long>") for x in (rows, asked))
    for sizes in ({}, {"block_rows": 16, "query_rows": 3}):
        assert collected(nearest.top_k(vectors, queries, 5, **sizes)) == brute(rows, asked, 5)


def test_few_vectors_nulls_and_repeated_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 4]), (3, None), (None, [1, 1]), (4, [5])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    assert collected(nearest.top_k(vectors, vectors, 5)) == {1: [(1, 2, 11)], 2: [(1, 1, 11)]}
    assert nearest.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_vectors_without_components_score_nothing(spark):
    vectors = spark.createDataFrame([(1, []), (2, []), (3, [])], "id long, vector array<long>")
    assert collected(nearest.top_k(vectors, vectors.where("id = 1"), 5)) == {1: [(1, 2, 0), (2, 3, 0)]}
