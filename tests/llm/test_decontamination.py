"""Benchmark decontamination: word-by-word checks, planted items, odd rows."""

import numpy as np
import pytest

from sparktab.llm import decontamination


def plain_common_length(a, b):
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
    return best[-1, -1]


def test_common_length_equals_the_plain_table():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(0, 6, rng.integers(1, 70)), rng.integers(0, 7, rng.integers(0, 90))
        assert decontamination.common_length(decontamination.places(a), len(a), b.tolist()) == plain_common_length(a, b)


def test_randomised_svd_spans_the_leading_directions():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(60, 8)) @ rng.normal(size=(8, 300)) + 1e-6 * rng.normal(size=(60, 300))
    own, exact = decontamination.randomised_svd(matrix, 8), np.linalg.svd(matrix)[2][:8].T
    assert np.allclose(own @ own.T, exact @ exact.T, atol=1e-4)


@pytest.fixture(scope="module")
def corpus():
    # Made-up words, items and documents.
    rng = np.random.default_rng(3)
    words = np.array(["".join(rng.choice(list("bdklmnrst"), 3)) + x for x in rng.choice(["a", "ola", "imu", "esto"], 3000)])
    common = ["the", "of", "and", "in"]

    def text(n):
        return " ".join(rng.choice(common) if rng.random() < 0.4 else rng.choice(words) for _ in range(n))

    items = [f"{text(n)}. {text(6)}." for n in (10, 12, 25, 40, 55, 150, 20)]
    docs = [text(n) for n in rng.integers(1, 400, 120)]
    return text, items, docs


def test_planted_items_are_found_and_clean_documents_left(spark, corpus):
    text, items, docs = corpus
    rows, planted = list(enumerate(docs)), set()
    for k, item in enumerate(items):
        for before in (0, 31, 200):
            rows.append((len(rows), f"{text(before)} {item.upper()} {text(60)}"))
            planted.add((rows[-1][0], k))
    changed = items[3].split()
    changed[5] = changed[17] = "other"  # a paraphrase keeps most words in order
    rows.append((len(rows), f"{text(90)} {' '.join(changed)} {text(9)}"))
    planted.add((rows[-1][0], 3))
    words = items[4].split()
    rows.append((len(rows), " ".join(sorted(words))))  # the same words in another order are no leak
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for settings in ({}, {"round_bytes": 300}):
        found = decontamination.find_leaks(frame, benchmark, **settings).collect()
        assert {(r["id"], r["item_id"]) for r in found} == planted and len(found) == len(planted)
    kept = decontamination.remove_leaks(frame, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in planted}


def test_answers_must_stand_in_the_text(spark, corpus):
    text, items, _ = corpus
    docs = spark.createDataFrame([(1, items[2]), (2, f"{items[2]} {items[0]}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, items[2], items[0])], "item_id long, text string, answer string")
    found = decontamination.find_leaks(docs, benchmark, answer_col="answer").collect()
    assert [(r["id"], r["item_id"]) for r in found] == [(2, 7)]


def test_copies_without_their_end_are_found(spark, corpus):
    text, items, _ = corpus
    whole = [*items[:6], f"{items[6]} Yes."]  # made-up items; the last ends in a sentence of one word
    cut = [" ".join(i.split()[:-(len(i.split()) // 5)]) for i in whole[:6]] + [items[6]]
    docs = spark.createDataFrame([(i, f"{text(70)} {c} {text(50)}") for i, c in enumerate(cut)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, t, a) for i, t in enumerate(whole) for a in [None if i % 2 else "?"]], "item_id long, text string, answer string")
    for settings in ({}, {"answer_col": "answer"}):
        found = decontamination.find_leaks(docs, benchmark, **settings).collect()
        assert {(r["id"], r["item_id"], r["answer_share"]) for r in found} == {(i, i, None) for i in range(len(whole))}


def test_odd_rows(spark, corpus):
    _, items, docs = corpus
    rows = [(1, None, 0), (2, "", 0), (3, "?!", 0), (None, items[2], 0), (4, items[2], 0), (4, items[2], 0), (4, docs[0], 0), (5, docs[1] + " word" * 90000, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id int")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "..."), (None, items[2]), (5, items[2]), (5, items[2])], "item_id long, text string")
    found = sorted((r["id"] or 0, r["item_id"] or 0) for r in decontamination.find_leaks(frame, benchmark).collect())
    assert found == [(0, 0), (0, 5), (4, 0), (4, 5)]
    kept = decontamination.remove_leaks(frame, benchmark)
    assert kept.columns == frame.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5]
    assert decontamination.find_leaks(frame.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(frame, benchmark.limit(0)).count() == 0
    assert decontamination.remove_leaks(frame, benchmark.limit(0)).count() == len(rows)
