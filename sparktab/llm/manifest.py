"""Merkle manifest of a dataset: one root hash for all rows, and a proof for each row that it belongs to it.

A row's leaf is the SHA-256 of its columns, each written with its length.  The
leaves of a group (a source, say), in the order of their ids, are hashed in runs
of 16, the hashes again, until one is left: the group's root.  The groups' roots
make up the dataset's root in the same way.

All levels are stored as rows that name their parent.  To verify rows, a
recursive query climbs from each run of leaves to the root.  On each level it
appends the siblings to the proof, and hashes them with what it has so far, so
a row changed since the manifest was built ends at another root.  Rows of a run
share all siblings above it, and climb together.

Defined results for unusual input:

* a null column counts as ``-``, an empty one as ``0:``;
* rows with a null group are a group of their own, which comes first;
* rows that share an id are ordered by their leaf; equal rows have equal leaves;
* an empty table gives an empty manifest;
* columns that aren't named take no part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise
from sparktab.operators.joins import broadcast_if_small

RUN = 16  # nodes hashed together

CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT run, node, folded, CAST('' AS BINARY) AS above FROM {runs}
  UNION ALL
  SELECT c.run, n.parent, transform(c.folded, h -> unhex(sha2(concat(n.before, lower(hex(h)), n.after), 256))),
         concat(c.above, unhex(concat(n.before, n.after)))
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT run, folded, above FROM climb WHERE node IS NULL
"""


def leaf_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the columns' texts, each after its number of bytes; a null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass(frozen=True)
class Manifest:
    """The stored levels of a dataset's hash tree.

    ``runs`` has one row per run of leaves: the node that they are hashed to,
    and the leaves' ids and hashes.  ``nodes`` has every node between them and
    the root, with its parent and the hashes before and after it in its own run;
    the root itself has no row, and is a null parent.  ``groups`` has each
    group's root.
    """

    runs: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: str | None


def placed(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Write ``rows`` with their ``place`` within their group, from 0.

    Rows are cut into ranges and sorted there, so a group of any size is spread
    over tasks; only the number of rows per range and group is summed up.
    """
    keys = [F.col(c).asc_nulls_first() for c in group + order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = materialise(ranged.withColumn("_at", F.monotonically_increasing_id()), name)  # counts up within a range
    part = F.shiftright("_at", 33)
    own = ranged.groupBy(*group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    own = own.select(*[F.col(c).alias(f"_{c}") for c in group], "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    same = part == F.col("_part")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return ranged.join(broadcast_if_small(own), same).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift", *[f"_{c}" for c in group])


def _joined(hashes: Column, first: Column | int, end: Column) -> Column:
    return F.array_join(F.slice(hashes, F.lit(first) if isinstance(first, int) else first, end), "")


def _siblings(hashes: Column, i: Column) -> tuple[Column, Column]:
    """The hashes before and after the i-th (from 0) of a run, joined."""
    return _joined(hashes, 1, i), _joined(hashes, i + 2, F.size(hashes))


def _levels(nodes: DataFrame, most: int, name: Column, stem: str) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees up to their roots, level by level.

    ``nodes`` has (tree, size, place, node, hash), ``size`` being the nodes of
    the tree's level and ``most`` the largest size; ``name`` names a tree's
    root, null if it has no parent.  Gives the stored levels and the roots.
    """
    levels, roots, level = [], [nodes.where("size = 1").select("tree", "hash")], 0
    while most > 1:
        level, most = level + 1, -(-most // RUN)
        run = F.floor(F.col("place") / RUN)
        runs = nodes.where("size > 1").groupBy("tree", "size", run.alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("place", "node", "hash"))).alias("members"))
        parent = F.when(F.col("size") <= RUN, name).otherwise(F.concat_ws(":", F.lit(f"{stem}{level}"), "tree", "run"))
        runs = materialise(runs.withColumn("parent", parent), f"level-{stem}{level}")
        hashes = F.col("members.hash")
        before, after = _siblings(hashes, F.col("i"))
        levels.append(runs.select("parent", F.posexplode("members").alias("i", "m"), "members").select(
            F.col("m.node").alias("node"), "parent", before.alias("before"), after.alias("after")))
        nodes = runs.select("tree", F.ceil(F.col("size") / RUN).alias("size"), F.col("run").alias("place"), F.col("parent").alias("node"),
                            F.sha2(F.array_join(hashes, ""), 256).alias("hash"))
        roots.append(nodes.where("size = 1").select("tree", "hash"))
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return levels, found


def build(leaves: DataFrame) -> Manifest:
    """The manifest of rows given as (id, group, leaf, found).

    ``leaf`` is the row's hash that the manifest is made of, ``found`` the one
    that it has when it is verified.
    """
    rows = placed(materialise(leaves, "leaves"), ["group"], ["id", "leaf", "found"], "ordered-leaves")
    sizes = materialise(rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")), "groups")
    groups = materialise(placed(sizes, [], ["group"], "ordered-groups").withColumnRenamed("place", "tree"), "numbered-groups")
    count, most = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    name = F.when(F.lit(count) > 1, F.concat_ws(":", F.lit("group"), "tree"))  # the only group's root has no parent

    trees = broadcast_if_small(groups.withColumnRenamed("group", "_group"), count)
    rows = rows.join(trees, F.col("group").eqNullSafe(F.col("_group")))
    run = F.floor(F.col("place") / RUN)
    runs = rows.groupBy("tree", "size", run.alias("place")).agg(F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "found"))).alias("leaves"))
    node = F.when(F.col("size") <= RUN, name).otherwise(F.concat_ws(":", F.lit("leaves"), "tree", "place"))
    runs = materialise(runs.withColumn("node", node), "leaf-runs")

    digest = F.when(F.col("size") == 1, F.col("leaves")[0]["leaf"]).otherwise(F.sha2(F.array_join("leaves.leaf", ""), 256))
    inner, roots = _levels(runs.select("tree", F.ceil(F.col("size") / RUN).alias("size"), "place", "node", digest.alias("hash")), -(-most // RUN), name, "inner")
    roots = materialise(roots, "group-roots")
    top = roots.select(F.lit(0).alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("place"), name.alias("node"), "hash")
    outer, root = _levels(top, count, F.lit(None).cast("string"), "outer")
    last = root.first()
    nodes = top.limit(0).select("node", F.col("node").alias("parent"), F.col("hash").alias("before"), F.col("hash").alias("after"))
    for level in inner + outer:
        nodes = nodes.unionByName(level)
    return Manifest(runs, materialise(nodes, "nodes"), roots, last.hash if last else None)


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Lift the limit on the rows of a recursive query, and put it back afterwards."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def verify(manifest: Manifest) -> DataFrame:
    """Climb from every leaf to the root, with its hash as found.

    Gives (id, leaf, group_root, root, proof_sha256, folded_root, verified):
    ``proof_sha256`` is the hash of all siblings on the way, and ``verified``
    tells whether the climb ends at the manifest's root.
    """
    spark = manifest.runs.sparkSession
    hashes = F.col("leaves.leaf")

    def folded(leaf: Column, i: Column) -> Column:
        before, after = _siblings(hashes, i)
        return F.unhex(F.when(F.col("size") == 1, leaf["found"]).otherwise(F.sha2(F.concat(before, leaf["found"], after), 256)))

    runs = manifest.runs.withColumn("run", F.concat_ws(":", "tree", "place"))
    with _unlimited_recursion(spark):
        climbed = materialise(spark.sql(CLIMB_SQL, runs=runs.select("run", "node", F.transform("leaves", folded).alias("folded")),
                                        nodes=manifest.nodes), "climbed")
    before, after = _siblings(hashes, F.col("i"))
    rows = runs.join(climbed, "run").select("tree", "leaves", "folded", "above", F.posexplode("leaves").alias("i", "own")).select(
        "tree", F.col("own.id").alias("id"), F.col("own.leaf").alias("leaf"),
        F.sha2(F.concat(before, after, F.lower(F.hex("above"))), 256).alias("proof_sha256"),
        F.lower(F.hex(F.get("folded", F.col("i")))).alias("folded_root"))
    roots = broadcast_if_small(manifest.groups.withColumnRenamed("hash", "group_root"))
    return rows.join(roots, "tree").select("id", "leaf", "group_root", F.lit(manifest.root).alias("root"), "proof_sha256", "folded_root",
                                           (F.col("folded_root") == F.lit(manifest.root)).alias("verified"))
