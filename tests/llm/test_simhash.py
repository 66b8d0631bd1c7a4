"""SimHash near-duplicates against a brute-force version."""

from itertools import combinations

import numpy as np
import xxhash

from sparktab.llm import simhash
from sparktab.llm.components import connected_components


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprints_equal_the_definition():
    # Made-up texts with odd white space, case and length.
    texts = [None, "", " \t\n", "One", "One two", "A b\tc\nd", "A b c d e f g", "É é A b c d e", "x " * 5000]
    for text in texts:
        assert simhash.fingerprint(None if text is None else text.encode()) == brute_fingerprint(text)


def test_every_four_positions_hold_a_triple():
    triples = [set(t) for t in simhash.position_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [int(b) ^ sum(1 << int(i) for i in rng.choice(64, rng.integers(0, 8), replace=False)) for b in base for _ in range(12)]
    prints = sorted({int(np.uint64(x).view(np.int64)) for x in flips})
    near = [(a, b) for a, b in combinations(prints, 2) if bin((a ^ b) & (2**64 - 1)).count("1") <= 4]
    expected = smallest_reachable(prints, near)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for cell_rows in (2048, 3):  # small cells: index entries are dealt over several
        found = [tuple(r) for r in simhash.fingerprint_links(frame, 4, cell_rows).collect()]
        assert smallest_reachable(prints, found) == expected


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    groups = {}
    for node, root in rows:
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 160)), [200, 201]]
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_documents_keep_every_row_and_share_the_smallest_id(spark):
    # Made-up documents: copies, an empty text, nulls and a repeated row.
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text, 2), (9, text + " more", 3), (7, None, 4), (8, "", 5), (None, text, 6), (5, text, 1), (1, "quite other words here", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r["id"] or -1, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert found == [(-1, 3), (1, 1), (3, 3), (5, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
