"""Packing: an exact round trip of token ids, full windows, similar neighbours."""

import os

import numpy as np
import pytest

from sparktab.llm import packing, tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


def test_word_by_word_ids_equal_whole_texts():
    # Made-up texts with odd white space, special-token strings and scripts.
    texts = ["Hello, World! it's 42", "", " \t\n", "a b c\x1cd", "é é ß ΣΑΣ ΣΑ ", "x<|endoftext|>y <|endoftext|> z", "汉字 emoji 😀!!", "don't 'll"]
    encoder = tokens.WordTokens(tokens.read_tokenizer(PATH))
    ids, starts = encoder.encode([t.encode() for t in texts] + [None], 2)
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)] + [[]]
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == [w + [2] for w in whole]


def test_neighbours_are_the_most_similar_documents():
    rng = np.random.default_rng(5)
    docs = [rng.integers(1000 * (i % 4), 1000 * (i % 4) + 50, 64) for i in range(40)]
    starts = np.arange(41) * 64
    pieces = packing.pack_shard(np.concatenate(docs).astype(np.uint32), starts, 640)
    assert all(len({d % 4 for d, _, _, s, _ in pieces if s == k}) == 1 for k in range(4))


def test_term_weights_are_those_of_all_documents():
    rng = np.random.default_rng(7)
    ids, starts = rng.integers(0, 90, 4000), np.arange(0, 4001, 50)
    statistics = packing.Statistics.of(ids, starts)
    whole, part = packing.LexicalIndex(ids, starts, statistics), packing.LexicalIndex(ids[:1000], starts[:21], statistics)
    assert np.allclose(whole.scores(3)[:20], part.scores(3))


def test_any_number_of_vectors_can_be_ordered():
    rng = np.random.default_rng(9)
    for count in range(12):
        vectors = rng.standard_normal((count, 64), np.float32)
        leaf, along = packing.SimilarOrder.learn(vectors, 3).find(vectors)
        assert len(leaf) == len(along) == count and all(8 <= x < 16 for x in leaf)


def test_keys_sort_by_leaf_then_place_and_spread_equal_documents():
    leaf, along = np.array([4, 4, 4, 5, 5]), np.array([-2.5, -0.5, 3.0, -9.0, -9.0], np.float32)
    keys = packing.order_keys(leaf, along, np.arange(5))
    assert (np.diff(keys[:4]) > 0).all() and keys[4] != keys[3] and keys[4] >> 18 == keys[3] >> 18
    assert (packing.order_keys(np.full(1, 8191), np.full(1, np.inf), np.full(1, 1 << 50)) > 0).all()


def test_similar_documents_stored_apart_share_windows(spark):
    # Made-up documents on 32 topics, 16 on each; any 128 in a row hold only 4 on the same one.
    rng = np.random.default_rng(8)
    words = np.array(["".join(rng.choice(list("abcdefghiklmnoprstu"), 5)) for _ in range(32 * 30)]).reshape(32, 30)
    rows = [(i, " ".join(rng.choice(words[i % 32], 40))) for i in range(512)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    topics = {}
    for r in packing.pack(docs, tokenizer_path=PATH, window=1024, shard_docs=128).collect():
        topics.setdefault(r["sequence_id"], []).append((r["id"] % 32, r["length"]))
    same = sum(max(sum(n for t, n in own if t == k) for k, _ in own) for own in topics.values())
    # One shard of all documents reaches 0.78 here, and shards in stored order 0.33.
    assert same > 0.6 * sum(n for own in topics.values() for _, n in own)


def test_every_id_is_in_one_piece(spark):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "gammaray", "delta!"], rng.integers(0, 400))), 0) for i in range(150)]
    rows += [(3, None, 0), (None, "alpha beta", 0), (4, "word " * 30000, 0), (4, "word " * 30000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    found = packing.pack(docs, tokenizer_path=PATH, window=512, shard_docs=64).collect()
    assert sum(r["length"] for r in found) == sum(r["doc_tokens"] for r in found if r["start"] == 0)
    sequences, texts = {}, {}
    for r in found:
        assert len(r["ids"]) == 4 * r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        texts.setdefault(r["id"], []).append((r["start"], np.frombuffer(bytes(r["ids"]), "<u4")))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        total = sum(n for _, n in own)
        assert total <= 512 and total & (total - 1) == 0
    encoder = tokens.WordTokens(tokens.read_tokenizer(PATH))
    for key, text, _ in rows:
        if key not in (3, 4):
            assert np.concatenate([x for _, x in sorted(texts[key], key=lambda p: p[0])]).tolist() == encoder.encode([text.encode()], 2)[0].tolist()
    assert packing.pack(docs.limit(0), tokenizer_path=PATH).count() == 0
