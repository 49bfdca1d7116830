"""Writing tables and publishing sets of them atomically.

Parquet folders have no transactions, so a set of tables is published with
versioned manifests: the tables are first written to a fresh run folder that
no reader looks at, and only when all of them are complete is a new manifest
``_manifests/v=<n>`` written, naming the folder of every table.  Readers take
the highest manifest version.  A build that stops part-way leaves only an
unpublished run folder behind, so readers keep seeing the previous complete
set, never a partial or mixed one; a restart writes to a new run folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "table_name string, path string, meta string"


class TableSet:
    """A published set of tables under ``root`` with versioned manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifests = f"{self.root}/_manifests"

    def _all(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA + ", v int").json(self.manifests)
        except AnalysisException:
            return None

    def version(self) -> int | None:
        m = self._all()
        if m is None:
            return None
        return m.agg(F.max("v")).first()[0]

    def manifest(self) -> tuple[dict[str, str], dict]:
        """(table -> folder, metadata) of the latest published version."""
        v = self.version()
        if v is None:
            return {}, {}
        rows = self._all().where(F.col("v") == v).collect()
        meta = json.loads(rows[0].meta) if rows else {}
        return {r.table_name: r.path for r in rows}, meta

    def new_run_dir(self) -> str:
        return f"{self.root}/runs/{uuid.uuid4().hex}"

    def publish(self, paths: dict[str, str], meta: dict | None = None) -> int:
        """Make ``paths`` the current set.  Fails if another writer took the
        same version number first (``errorifexists``)."""
        v = (self.version() or 0) + 1
        text = json.dumps(meta or {}, sort_keys=True, default=str)
        rows = [(name, path, text) for name, path in sorted(paths.items())]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.manifests}/v={v}"))
        return v

    def read(self, table: str) -> DataFrame:
        paths, _ = self.manifest()
        if table not in paths:
            raise KeyError(f"{table} is not published under {self.root}")
        return self.spark.read.parquet(paths[table])

    def tables(self) -> dict[str, DataFrame]:
        paths, _ = self.manifest()
        return {t: self.spark.read.parquet(p) for t, p in paths.items()}
