"""The hash tree and its proofs against a plain tree built in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sparktab.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb_all(hashes):
    """The root of some hashes, and for each the (before, after) on its way up."""
    ways, below = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(a, min(a + 16, len(hashes))) for a in range(0, len(hashes), 16)]
        for run in runs:
            for i in run:
                for start in below[i]:
                    ways[start].append(("".join(hashes[run[0]:i]), "".join(hashes[i + 1:run[-1] + 1])))
        below = [[start for i in run for start in below[i]] for run in runs]
        hashes = [sha(*hashes[run[0]:run[-1] + 1]) for run in runs]
    return hashes[0], ways


def expected(rows):
    """(id, leaf, group root, root, proof, folded root, verified) of rows (id, group, text, text found later)."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((r[0], leaf(*r[:3]), leaf(*r[:2], r[3])) for r in rows if r[1] == g) for g in groups}
    trees = {g: climb_all([h for _, h, _ in own[g]]) for g in groups}
    root, upper = climb_all([trees[g][0] for g in groups])
    found = []
    for g, above in zip(groups, upper):
        for (row_id, stored, now), way in zip(own[g], trees[g][1]):
            proof = ""
            for before, after in way + above:
                now, proof = sha(before, now, after), proof + before + after
            found.append((row_id, stored, trees[g][0], root, sha(proof), now, now == root))
    return sorted(found)


def verified(spark, rows):
    table = spark.createDataFrame(rows, "id long, group string, text string, later string, tree int, Place string").repartition(5)
    leaves = table.select("id", "group", manifest.leaf_hash(["id", "group", "text"]).alias("leaf"),
                          manifest.leaf_hash(["id", "group", F.col("later")]).alias("found"))
    return sorted(map(tuple, manifest.verify(manifest.build(leaves)).collect()))


def rows_of(sizes):
    """Made-up rows in groups of the given sizes; every third text was changed later."""
    rows = []
    for group, size in sizes.items():
        for _ in range(size):
            i = len(rows)
            text = [None, "", "Été", "word " * 5000, "same"][i % 5]
            rows.append((i * 7 % 10_007, group, text, "changed" if i % 3 == 0 else text, 1, "clash"))
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {None: 17}, {"a": 1, None: 1}, {"a": 257, "b": 1, None: 30, "": 16, "é": 3},
    {f"g{i}": 1 + i % 3 for i in range(40)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    assert verified(spark, rows) == expected(rows)


def test_repeated_ids_and_rows(spark):
    rows = [(1, "a", "x", "x", 0, "")] * 3 + [(1, "a", "y", "z", 0, ""), (2, "b", "x", "x", 0, "")] * 2
    assert verified(spark, rows) == expected(rows)


def test_an_empty_table(spark):
    assert verified(spark, []) == []


def test_the_limit_on_recursion_is_put_back(spark):
    before = spark.conf.get("spark.sql.cteRecursionRowLimit")
    verified(spark, rows_of({"a": 3}))
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == before
