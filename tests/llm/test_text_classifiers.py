"""Language identification and toxicity: held-out accuracy, odd rows, empty tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sparktab.llm import language_id, ngrams, toxicity

# Made-up languages: each draws its words from syllables of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["kö", "lü", "mä", "ti"], "cc": ["sz", "rz", "li", "da"]}


def invented(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words))


def test_folding_ignores_case_and_decoration_and_keeps_rows_apart():
    column = pa.array(["Ab, CD!!", None, "", "é", "ab cd "])
    data, starts = ngrams.text_bytes(column)
    chars, own = ngrams.folded(data, starts)
    rows = ["".join(map(chr, chars[a:b])) for a, b in zip(own[:-1], own[1:])]
    assert rows == ["ab cd ", "", "", "é", "ab cd "]
    buckets = ngrams.hashed(chars, own, 3, 8)
    assert np.array_equal(buckets[:6], buckets[-6:]) and (buckets == 256).sum() == 5


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, invented(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 120"))
    assert model.languages == ["aa", "bb", "cc"]
    found = language_id.predict(docs.where("doc_id >= 120"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_texts(spark):
    rng = np.random.default_rng(2)
    rows = [(1, None, "aa", 5), (2, "", None, 5), (3, "12 !!", "aa", 5), (4, invented(rng, "aa", 90000), "aa", 5), (4, "ka", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = language_id.predict(docs, language_id.fit(docs))
    assert [r["lang_pred"] for r in found.collect()] == ["und", "und", "und", "aa", "aa"]
    assert language_id.predict(docs.limit(0), language_id.fit(docs.limit(0))).count() == 0
    assert {r["lang_pred"] for r in language_id.predict(docs, language_id.fit(docs.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):  # made-up insults mark the toxic texts
        words = invented(rng, "aa", 40).split()
        if i % 4 == 0:
            words[int(rng.integers(40))] = str(rng.choice(["Grobbix!", "vlenk"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 300"))
    found = toxicity.score(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["toxic"] == 1) for r in found]) > 0.95


def test_toxicity_of_odd_texts_and_single_labels(spark):
    docs = spark.createDataFrame([(1, None, 1, 0.5), (2, "", 0, 0.5), (3, "ka lo", None, 0.5), (3, "ka lo", 7, 0.5)],
                                 "doc_id long, text string, toxic int, score double")
    scores = [r["score"] for r in toxicity.score(docs, toxicity.fit(docs, docs)).collect()]
    assert len(scores) == 4 and all(0 <= s < 0.3 for s in scores)
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), docs.limit(0))).count() == 0
    assert all(r["score"] > 0.9 for r in toxicity.score(docs, toxicity.fit(docs, docs.withColumn("toxic", F.lit(1)))).collect())
