"""Licence scans against plain searches."""

import re

import numpy as np

from sparktab.llm import licenses

PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted((label, i) for label, p in PHRASES.items() for i in range(len(words)) if words[i:i + len(p)] == p)
    return len(words), places


def test_automaton_matches_equal_a_plain_search():
    rng = np.random.default_rng(8)
    texts = [rng.integers(0, 4, rng.integers(1, 30)).tolist() for _ in range(6)]
    automaton = licenses.SuffixAutomaton(texts)
    runs = {tuple(t[i:j]): set() for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    for n, t in enumerate(texts):
        for i in range(len(t)):
            for j in range(i + 1, len(t) + 1):
                runs[tuple(t[i:j])].add((n, j - 1))
    words = rng.integers(0, 5, 400).tolist()
    for i, (length, state) in enumerate(automaton.statistics(words)):
        expected = max((n for n in range(0, i + 2) if n == 0 or tuple(words[i + 1 - n:i + 1]) in runs))
        assert length == expected
        if length:
            assert automaton.ends[state] == runs[tuple(words[i + 1 - length:i + 1])]


def test_names_and_notices(spark):
    rng = np.random.default_rng(9)
    pool = ["MIT", "License", "apache", "general", "Public", "the", "under", "licensé", "gnu", "x", "license,", "\n", "!!"]
    texts = [" ".join(rng.choice(pool, 60)) for _ in range(200)] + [None, "", "mit", "license", "MIT\x00License", "word " * 50000 + "MIT License"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.scan(rows).collect():
        assert (r["n_words"], sorted(map(tuple, r["names"]))) == brute(texts[r["doc_id"]])


def test_similar_notices_are_told_apart():
    work = "This work is licensed under the Creative Commons"
    expected = {
        f"{work} Attribution 4.0 International License": ["cc-by"], f"{work} Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        f"{work} Attribution-Share Alike 3.0 Unported License": ["cc-by-sa"], f"{work} Attribution-NonCommercial-NoDerivs 3.0 Unported License": ["cc-by-nc-nd"],
        f"{work.replace('the', 'a')} Attribution-NonCommercial 4.0 International License": ["cc-by-nc"], f"{work} License": [],
        "Licensed under CC BY-SA 4.0": ["cc-by-sa"], "Licensed under CC BY 4.0": ["cc-by"], "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "This work is licensed under the GNU Lesser General Public License, version 3": ["lgpl"],
        f"{work} Attribution-NonCommercial-ShareAlike 2.5 License": ["cc-by-nc-sa"], "licensed under the GNU Free Public License, version 3": [],
        "This work is licensed under the GNU General Public License, version 3": ["gpl"], "Licensed under CC0 1.0": ["cc0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl"],
        "Licensed under CC BY 4.0. Released under the MIT License.": ["cc-by", "mit"]}
    expected |= {text: [label] for label, text in licenses.NOTICES}
    scanner = licenses.Scanner(licenses.NAMES, licenses.NOTICES, 4, 0.6, 12)
    for text, labels in expected.items():
        data = np.frombuffer(text.encode(), np.uint8)
        (_, _, spans), = scanner.scan_rows(data, np.array([0, len(data)]))
        assert [s[0] for s in spans] == labels, text


def test_covered_spans(spark):
    notice = dict(licenses.NOTICES[1:2])["mit"]
    broken = notice.replace("free of charge, ", "").replace("merge,", "combine")  # made-up edits
    texts = ["intro " * 5 + notice, broken, "LICENSED*** under*** CC BY-NC 4.0", "free software is nice to use"]
    found = {r["doc_id"]: r["spans"] for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(s["label"], s["first_word"], s["share"]) for s in found[0]] == [("mit", 5, 1.0)]
    assert found[1][0]["label"] == "mit" and found[1][0]["share"] > 0.8
    assert [s["label"] for s in found[2]] == ["cc-by-nc"] and not found[3]
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
