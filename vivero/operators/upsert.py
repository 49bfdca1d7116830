"""Append-only run logs: incremental loads and upserts without MERGE.

Plain Parquet folders cannot be updated in place, so a persistent table is
kept as a log of runs.  Run ``n`` is written to its own folder
``runs/run=<n>`` and becomes visible only when a manifest naming it (and the
run's cut-off or other state) is published.  A run that stops before its
manifest is simply redone: the folder name depends only on ``n``, so the
retry overwrites the partial files instead of adding to them.  Readers see
the union of committed runs, and views pick the newest row per key.

``compact`` rewrites the current view as a single run when the log grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivero.operators.latest import latest_by
from vivero.sources.storage import TableSet


class RunLog:
    """Committed runs under ``root`` with state kept in versioned manifests."""

    def __init__(self, spark: SparkSession, root: str, schema=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = TableSet(spark, root)
        self.schema = schema

    def state(self) -> tuple[list[str], dict]:
        paths, meta = self.tables.manifest()
        runs = sorted(paths.values(), key=lambda p: int(p.rsplit("=", 1)[1]))
        return runs, meta

    def next_run_dir(self) -> str:
        v = (self.tables.version() or 0) + 1
        return f"{self.root}/runs/run={v}"

    def commit(self, runs: Sequence[str], meta: dict) -> None:
        self.tables.publish({f"run_{i:06d}": p for i, p in enumerate(runs)}, meta)

    def append(self, df: DataFrame, meta: dict, replace: bool = False) -> str:
        """Write ``df`` as the next run and commit it (alone if ``replace``)."""
        runs, _ = self.state()
        path = self.next_run_dir()
        df.write.mode("overwrite").parquet(path)
        self.commit(([] if replace else runs) + [path], meta)
        return path

    def read(self) -> DataFrame | None:
        runs, _ = self.state()
        if not runs:
            return None
        reader = self.spark.read.option("basePath", f"{self.root}/runs")
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*runs)


class LatestTable:
    """A keyed table where a row replaces a stored one only when its
    ``version_col`` is greater.  Batches may come in any order and may
    repeat; the result depends only on the set of rows applied."""

    def __init__(self, spark: SparkSession, root: str, key: str | Sequence[str],
                 version_col: str, compact_every: int = 16):
        self.log = RunLog(spark, root)
        self.keys = [key] if isinstance(key, str) else list(key)
        self.version_col = version_col
        self.compact_every = compact_every

    def current(self) -> DataFrame | None:
        rows = self.log.read()
        if rows is None:
            return None
        cols = [c for c in rows.columns if c != "run"]
        return latest_by(rows.select(*cols), self.keys, self.version_col).select(*cols)

    def merge(self, batch: DataFrame, meta: dict | None = None) -> None:
        newest = latest_by(batch, self.keys, self.version_col).select(*batch.columns)
        rows = self.log.read()
        if rows is not None:
            # Keys and versions decide alone, so no other stored column is read.
            mine = (rows.select(*self.keys, self.version_col).join(newest.select(*self.keys), self.keys, "left_semi")
                    .groupBy(*self.keys).agg(F.max(self.version_col).alias("_stored")))
            newest = newest.join(mine, self.keys, "left").where(
                F.col("_stored").isNull() | (F.col(self.version_col) > F.col("_stored"))).drop("_stored")
        runs, state = self.log.state()
        state = {**state, **(meta or {})}
        self.log.append(newest, state)
        if len(runs) + 1 >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        cur = self.current()
        if cur is not None:
            _, state = self.log.state()
            self.log.append(cur, state, replace=True)
