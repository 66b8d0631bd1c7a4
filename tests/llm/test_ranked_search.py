"""Ranked word search against scores worked out for every pair of query and document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparktab.llm import ranked_search

SCHEMA = "doc_id long, text string, Term string, n int"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def brute_force(docs, queries, k):
    held = [(doc_id, Counter(words(text))) for doc_id, text, *_ in docs]
    held = [(doc_id, counts) for doc_id, counts in held if counts]
    total = sum(sum(c.values()) for _, c in held)
    terms = {}
    for query, text, *_ in queries:
        terms.setdefault(query, set()).update(words(text))
    found = []
    for query, own in terms.items():
        scores = []
        for doc_id, counts in held:
            damp = 10 + 90 * sum(counts.values()) * len(held) // total
            score = 0
            for term in own & counts.keys():
                df = sum(term in c for _, c in held)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * damp))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def searched(spark, docs, queries, k=10, **settings):
    docs = spark.createDataFrame(docs, SCHEMA).repartition(3)
    queries = spark.createDataFrame(queries, "item_id int, text string, id long")
    return sorted(map(tuple, ranked_search.rank_documents(docs, queries, k, **settings).collect()))


def made_up_tables():
    """Texts of made-up words with common and rare ones, copies, near copies and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "x" * 20, "y" * 100, "y" * 99 + "z"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.randint(1, 60))) for _ in range(600)]
    texts += texts[:30] * 3 + [t.upper() + " w1" for t in texts[:20]]
    texts += [None, "", " .,;", "w1", "W1-w1_w2", "w3 " * 30_000, "y" * 100]
    docs = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(3, texts[3], None, None)] * 2
    queries = [(i, " ".join(draw.choices(vocabulary, k=12)), 0) for i in range(20)]
    return docs, queries + [(20, texts[0], 1), (20, "w7", 1), (21, None, 1), (22, "", 1), (23, "nowhere", 1), (None, "w5 w6", 1), (24, "y" * 99 + "z w9", None)]


def test_equals_brute_force(spark):
    docs, queries = made_up_tables()
    expected = brute_force(docs, [q for q in queries if q[0] is not None], 10)
    found = searched(spark, docs, [q for q in queries if q[0] is not None])
    assert found == expected


def test_several_passes_and_few_results(spark):
    docs, queries = made_up_tables()
    queries = [q for q in queries if q[0] is not None]
    assert searched(spark, docs, queries, 3, query_words=60) == brute_force(docs, queries, 3)


def test_a_null_query_id_is_a_query(spark):
    docs, queries = made_up_tables()
    found = spark.createDataFrame([(None, "w5 w6", 1)], "item_id int, text string, id long")
    rows = ranked_search.rank_documents(spark.createDataFrame(docs, SCHEMA), found, 2).collect()
    assert [(r["query"], r["rank"]) for r in rows] == [(None, 1), (None, 2)]


@pytest.mark.parametrize("docs, queries", [([], [(1, "a", 0)]), ([(1, "a", "", 0)], []), ([(1, None, "", 0)], [(1, "a", 0)]), ([(1, "b", "", 0)], [(1, "a", 0)])])
def test_without_anything_to_find(spark, docs, queries):
    assert searched(spark, docs, queries) == []


def test_summaries_rule_blocks_out():
    """Two kinds of documents share a word; the block that holds the wrong kind is skipped."""
    size, each = 40, 64
    rows, terms = [0], []
    for i in range(2 * each):
        terms += [0, *range(1 + 19 * (i % 2), 20 + 19 * (i % 2))]
        rows.append(len(terms))
    shard = ranked_search.Shard(np.array(rows), np.array(terms), np.full(len(terms), 10), size)
    found = shard.candidates([np.array([0, 1, 2, 3])], np.array([40]))
    assert found[0].tolist() == list(range(0, 2 * each, 2))
