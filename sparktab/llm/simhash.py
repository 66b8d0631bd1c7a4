"""SimHash near-duplicates: 64-bit fingerprints, linked within a bit distance.

A fingerprint bit is set when more than half of the document's shingle
hashes have it set.  Two fingerprints within ``max_bits`` bits share at least
``8 - max_bits`` of their eight bytes in place, which is what the inverted
index in ``fingerprint_links`` is built on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.llm.arrays import whole_groups
from sparktab.llm.components import connected_components
from sparktab.llm.storage import fresh_name, keys_to_drop, materialise

SEED = 42
_CHUNK = 1 << 16
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of one UTF-8 text as an unsigned 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle is one shingle; a text without words (null
    included) has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - k + 1]
    ends = ends[k - 1:]
    digest, n = xxhash.xxh64_intdigest, len(starts)
    counts = np.zeros((8, 256), np.int64)
    for at in range(0, n, _CHUNK):
        a, b = starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist()
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(a, b)], np.uint64)
        cells = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        counts += np.bincount(cells.ravel(), minlength=2048).reshape(8, 256)
    set_bits = (2 * (counts @ _BITS) > n).astype(np.uint8)
    return int.from_bytes(np.packbits(set_bits, axis=1, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 4) -> DataFrame:
    """One row (id, fingerprint) per document; the fingerprint's 64 bits are a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(rows, schema)


# Three groups of byte positions; the triples below hit every choice of four of the eight positions.
_POSITION_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def position_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four positions hold at least one of them."""
    group = {p: g for g, positions in enumerate(_POSITION_GROUPS) for p in positions}

    def chosen(triple: tuple[int, ...]) -> bool:
        held = [sum(group[p] == g for p in triple) for g in range(3)]
        return 3 in held or any(held[g] == 2 and held[(g + 1) % 3] == 1 for g in range(3))

    return [t for t in combinations(range(8), 3) if chosen(t)]


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row of each row's component, for links between rows a and b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _links_in_cells(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints within each cell; rows are sorted by cell.

    Counts the bytes that a pair shares in place, keeps pairs that reach the
    guaranteed number, verifies the bit distance, and returns at most one
    link a row: to the first row of its component in the cell.
    """
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    last = np.repeat(np.append(starts[1:], len(cells)), np.diff(np.append(starts, len(cells)))) - 1
    found_a, found_b = [], []
    rows, step = np.arange(len(cells)), 1
    while len(rows := rows[rows + step <= last[rows]]):
        differing = prints[rows] ^ prints[rows + step]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = rows[(shared >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)]
        found_a.append(near)
        found_b.append(near + step)
        step += 1
    if not found_a:
        return prints[:0], prints[:0]
    label = _forest(len(cells), np.concatenate(found_a), np.concatenate(found_b))
    tied = np.flatnonzero(label != np.arange(len(cells)))
    return prints[label[tied]], prints[tied]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, cell_rows: int = 2048) -> DataFrame:
    """Links (a, b) whose components are those of all pairs within ``max_bits`` (0 to 4) bits.

    ``prints`` has distinct fingerprints.  The inverted index holds each
    fingerprint under the values of three bytes in place, for triples of
    positions of which a near pair, sharing four bytes or more, must share one.
    An index entry with more than ``cell_rows`` fingerprints is dealt into
    blocks, and each pair of blocks is a cell of its own, so no task holds a
    whole large entry and every pair still meets.  A cell yields fewer links
    than it has rows.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    byte = [F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    entries = F.array(*[F.lit(k << 24).cast("long") + byte[x] * 65536 + byte[y] * 256 + byte[z]
                        for k, (x, y, z) in enumerate(position_triples())])
    index = prints.select("fingerprint", F.explode(entries).alias("entry"))
    sizes = materialise(index.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
                        .select("entry", F.ceil(F.col("n") / cell_rows).cast("int").alias("blocks")), "index-sizes")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (index.join(sizes, "entry")
             .select("fingerprint", "entry", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64("entry", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, own_prints in whole_groups(batches):
            a, b = _links_in_cells(cell, own_prints.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    count = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cells.repartition(count, "cell").sortWithinPartitions("cell").mapInArrow(links, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  Equal
    texts share one fingerprint and enter the search once.  Null ids keep
    their row and never become a component's id, unless it has no other.
    """
    prints = materialise(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    smallest = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(smallest.select("fingerprint"), max_bits), "a", "b")
    members = materialise(smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint"), "members")
    reached = materialise(members.groupBy("root").agg(F.min("least_id").alias("reached")), "component-ids")
    linked = members.join(reached, "root").select("fingerprint", "reached")
    ids = materialise(smallest.join(linked, "fingerprint", "left")
                      .select("fingerprint", F.coalesce("reached", "least_id").alias("component_id")), "fingerprint-ids")
    return prints.join(ids, "fingerprint", "left").select("id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that with the smallest id (null last).

    Rows are told apart by id and text, so documents that share an id but not
    their text are judged on their own; of wholly repeated rows one stays.
    """
    key = fresh_name(docs, "row_key")
    keyed = docs.withColumn(key, F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    found = materialise(near_duplicates(keyed.select(key, text_col), key, text_col, shingle_words, max_bits)
                        .groupBy("id", "component_id").agg(F.count("*").alias("copies")), "near-duplicate-rows")
    dropped = keys_to_drop(found.where(~F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("_dropped")), "dropped-rows")
    kept = keyed.join(dropped, F.col(key).eqNullSafe(F.col("_dropped")), "left_anti")
    repeated = materialise(found.where((F.col("copies") > 1) & F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("_repeated")), "repeated-rows")
    if not repeated.isEmpty():
        again = F.col(key).eqNullSafe(F.col("_repeated"))
        kept = kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates([key]))
    return kept.drop(key)
