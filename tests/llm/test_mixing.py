"""Targets, quotas and shards of a mix, checked by their laws on small tables."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktab.llm import mixing


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, Number string").repartition(4)


def made_up_rows():
    """Sources of very different sizes, with odd texts among them."""
    rows = [(i, "w " * (i % 50), ["big", "big", "big", "mid", "small", None][i % 6], 1, "clash") for i in range(900)]
    return rows + [(900, None, "big", 1, ""), (901, "", "mid", 1, ""), (902, " \t\n", "none", 1, ""), (903, "long word " * 30_000, "mid", 1, ""),
                   (904, "\x0bone\x0ctwo\rthree", "small", 1, "")]


def test_shares_stop_at_their_most_and_the_rest_is_shared_again():
    assert mixing.share_out(90, [5, 2, 1], [1000, 1000, 1000]) == [56.25, 22.5, 11.25]
    assert mixing.share_out(90, [5, 2, 1], [30, 1000, 1000]) == [30, 40, 20]
    assert mixing.share_out(90, [5, 2, 1], [30, 35, 1000]) == [30, 35, 25]
    assert mixing.share_out(90, [5, 2, 1], [1, 2, 3]) == [1, 2, 3]
    assert mixing.share_out(0, [1], [0]) == [0]


def test_the_splitting_tree_deals_every_block_once():
    quotas = np.array([700, 0, 41, 3])
    leaves = mixing.split_quotas(mixing.Split(0, 13, np.zeros(4, np.int64), quotas), seed=1)
    assert [leaf.shard for leaf in leaves] == list(range(13))
    assert sum(leaf.quotas for leaf in leaves).tolist() == quotas.tolist()
    assert {int(leaf.quotas.sum()) for leaf in leaves} <= {57, 58}
    for before, after in zip(leaves, leaves[1:]):
        assert (before.starts + before.quotas == after.starts).all()


@pytest.mark.parametrize("share", [0.3, 1.5, 5.0])
def test_sources_meet_their_targets(spark, share):
    rows = made_up_rows()
    found = mixing.mix(table(spark, rows), (5, 2, 1), share, block_words=300, shard_words=2000).collect()
    sizes = {r[0]: len(re.findall("[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    assert {r.id: r["size"] for r in found} == sizes
    order = ["big", "mid", "none", "small", None]
    words = [sum(r["size"] for r in found if r.source == s) for s in order]
    targets = mixing.share_out(share * sum(words), [5, 2, 1, 5, 2], [2 * w for w in words])
    for source, size, target in zip(order, words, targets):
        own = [r for r in found if r.source == source]
        assert {(r.source_size, r.target) for r in own} == {(size, target)}
        assert sum(d.words for r in own for d in r.draws) == round(target)
    assert all(len(r.draws) <= 2 and all(0 < d.words <= r["size"] for d in r.draws) for r in found)
    assert len({d.shard for r in found for d in r.draws}) > 3


def test_reruns_agree_whatever_the_partitions(spark):
    rows = made_up_rows()
    first, second = (sorted(map(str, mixing.mix(table(spark, rows).repartition(n), (5, 2, 1), 1.5, block_words=300, shard_words=2000).collect())) for n in (2, 7))
    assert first == second


def test_repeated_rows_and_empty_tables(spark):
    found = mixing.mix(table(spark, [(1, "a b c", "s", 0, "")] * 4), (1,), 1.5).collect()
    assert len(found) == 4 and sum(d.words for r in found for d in r.draws) == 18
    assert mixing.mix(table(spark, []), (1,), 1.5).collect() == []
    assert [r.draws for r in mixing.mix(table(spark, [(1, None, None, 0, "")]), (1,), 1.5).collect()] == [[]]


def test_shards_hold_the_drawn_words(spark, tmp_path):
    docs = table(spark, made_up_rows())
    mixed = mixing.mix(docs, (5, 2, 1), 1.5, block_words=300, shard_words=9000)
    path = str(tmp_path / "shards")
    mixing.write_shards(docs, mixed, path)
    drawn = mixed.select("id", F.explode("draws").alias("d")).select("id", "d.shard", "d.words").collect()
    back = spark.read.parquet(path).collect()
    count = [(r.id, r.shard, len(re.findall("[^\x20\x09-\x0D]+", r.text))) for r in back]
    assert sorted(count) == sorted(map(tuple, drawn))
