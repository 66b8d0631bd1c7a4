"""An idempotent, restartable "latest row per key" table on plain parquet.

Layout under ``root``:

* ``state/v=<n>``   one row per key: the winning row and ``lines_seen``;
* ``ledger/b=<n>``  the ids applied by merge ``n`` (what makes re-sends and
  replays count once);
* ``commits/v=<n>`` a one-row marker written last, so a version exists only
  once all of its files are complete.

A merge with version ``n`` reads the newest committed version below ``n``,
drops incoming rows whose id is already in the ledger, reduces the rest to
one row per key with an aggregate (partial on the map side, so a hot key is
collapsed before the shuffle), unions that with the previous state and
reduces again.  Re-running version ``n`` after a failure overwrites the same
files with the same content; applying the same rows again in a later version
changes nothing.  Streaming jobs use the micro-batch id as the version.
Without an id column every incoming row counts (no ledger); replays are
then made harmless by the version alone, which a streaming source's
committed offsets guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparktab.operators.dedupe import latest_by_key


class LatestTable:
    """Keep, per key, the row that is largest by ``order``, plus a line count."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str],
                 payload: Sequence[str], id_col: str | None = "row_id", count_as: str = "lines_seen"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.order = list(order)
        self.payload = [c for c in payload if c not in self.order and c not in self.key]
        self.id_col = id_col
        self.count_as = count_as

    # -- versions ---------------------------------------------------------
    def committed_versions(self) -> list[int]:
        try:
            rows = self.spark.read.parquet(f"{self.root}/commits").select("v").distinct().collect()
        except AnalysisException:
            return []
        return sorted(int(r.v) for r in rows)

    def latest_version(self, below: int | None = None) -> int | None:
        vs = [v for v in self.committed_versions() if below is None or v < below]
        return vs[-1] if vs else None

    def state(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/state/v={v}")

    def read(self) -> DataFrame:
        """The current table (empty-schema error if nothing was merged yet)."""
        st = self.state()
        if st is None:
            raise ValueError(f"no committed version under {self.root}")
        return st

    # -- merge --------------------------------------------------------------
    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Apply ``batch`` as version ``version`` (next version by default)."""
        if version is None:
            last = self.latest_version()
            version = 0 if last is None else last + 1
        prev = self.latest_version(below=version)
        cols = self.key + self.order + self.payload
        if self.id_col is None:
            incoming = batch.select(*dict.fromkeys(cols))
        else:
            incoming = batch.select(*dict.fromkeys(cols + [self.id_col])).dropDuplicates([self.id_col])
        if prev is not None and self.id_col is not None:
            ledger = (self.spark.read.parquet(f"{self.root}/ledger")
                      .where(F.col("b") <= prev).select(self.id_col))
            incoming = incoming.join(ledger, self.id_col, "left_anti")
        incoming = incoming.persist()
        try:
            fresh = latest_by_key(incoming, self.key, self.order, self.payload, self.count_as)
            if prev is not None:
                old = self.state(prev)
                both = old.select(*fresh.columns).unionByName(fresh)
                merged = self._reduce(both)
            else:
                merged = fresh
            merged.write.mode("overwrite").parquet(f"{self.root}/state/v={version}")
            if self.id_col is not None:
                (incoming.select(self.id_col).write.mode("overwrite")
                 .parquet(f"{self.root}/ledger/b={version}"))
        finally:
            incoming.unpersist()
        self.spark.createDataFrame([(version,)], "v int").write.mode("overwrite").parquet(
            f"{self.root}/commits/v={version}")
        return version

    def _reduce(self, df: DataFrame) -> DataFrame:
        keep = self.order + self.payload
        winner = F.max(F.struct(*[F.col(c) for c in keep])).alias("_w")
        out = df.groupBy(*self.key).agg(winner, F.sum(self.count_as).alias(self.count_as))
        return out.select(*self.key, *[F.col(f"_w.{c}").alias(c) for c in keep],
                          F.col(self.count_as).cast("long").alias(self.count_as))
