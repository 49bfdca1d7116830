"""Find the rows in which staging differs from its source, and mend them.

Both sides are first summed up in many small groups of rows, chosen by a hash
of the whole row.  Only the groups whose sums differ are compared row by row
and written anew from the source, so a few faults in a large table cost one
scan of each side and a shuffle of few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.sources.extracts import Source
from vivero.sources.schemas import EXTRACT_SCHEMAS, EXTRACTS
from vivero.sources.storage import TableSet

#: Rows in a group on average; each differing row makes about so many be compared.
ROWS_PER_GROUP = 1000
#: Differing groups are broadcast up to this count (8 bytes each); more are joined by shuffle.
BROADCAST_ROWS = 1_000_000

REPORT_SCHEMA = "table_name string, missing_rows bigint, surplus_rows bigint, rows_after bigint"


def _grouped(df: DataFrame, groups: int) -> DataFrame:
    """Add a hash of the whole row and its group. NULLs leave Spark's hashes as they are, so they are marked."""
    mark = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    return df.withColumn("_hash", mark).withColumn("_group", F.pmod("_hash", F.lit(groups)))


def _sums(df: DataFrame, sign: int) -> DataFrame:
    """Each row's part in its group's sums; the hash in two halves, so that no sum overflows."""
    return df.select("_group", F.lit(sign).cast("long").alias("n"),
                     (sign * F.shiftright("_hash", 32)).alias("high"),
                     (sign * F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))


def _differing_groups(source: DataFrame, staged: DataFrame) -> DataFrame:
    return (_sums(source, 1).union(_sums(staged, -1)).groupBy("_group")
            .agg(*[F.sum(c).alias(c) for c in ("n", "high", "low")])
            .where("n != 0 or high != 0 or low != 0").select("_group"))


def repair_table(source: DataFrame, staged: DataFrame, folder: str) -> tuple[int, int, DataFrame | None]:
    """Compare two tables as bags of whole rows and write the mended one to ``folder``/mended.

    Returns how many rows ``staged`` lacks, how many it has too many, and the
    mended table, which is None if nothing differs.  The rows themselves are in
    ``folder``/differences: ``times`` says how often each is missing, or, below
    zero, how often it is there too many times.

    Groups that differ go unnoticed only if both sums of their 64-bit hashes agree.
    """
    spark, columns = source.sparkSession, source.columns
    groups = (source.count() + staged.count()) // (2 * ROWS_PER_GROUP) + 1
    source, staged = _grouped(source, groups), _grouped(staged.select(*columns), groups)
    _differing_groups(source, staged).write.parquet(f"{folder}/groups")
    differing = spark.read.parquet(f"{folder}/groups")
    found = differing.count()
    if not found:
        return 0, 0, None
    if found <= BROADCAST_ROWS:
        differing = F.broadcast(differing)
    renewed = source.join(differing, "_group", "left_semi").select(*columns)
    doubtful = staged.join(differing, "_group", "left_semi").select(*columns)
    (renewed.withColumn("_n", F.lit(1)).union(doubtful.withColumn("_n", F.lit(-1)))
     .groupBy(*columns).agg(F.sum("_n").alias("times")).where("times != 0").write.parquet(f"{folder}/differences"))
    staged.join(differing, "_group", "left_anti").select(*columns).union(renewed).write.parquet(f"{folder}/mended")
    missing, surplus = spark.read.parquet(f"{folder}/differences").agg(
        F.coalesce(F.sum(F.greatest("times", F.lit(0))), F.lit(0)),
        F.coalesce(F.sum(F.greatest(-F.col("times"), F.lit(0))), F.lit(0))).first()
    return missing, surplus, spark.read.schema(source.select(*columns).schema).parquet(f"{folder}/mended")


def repair_staging(source: Source, staging: TableSet) -> DataFrame:
    """Make the published staging tables equal their extracts again, row for row.

    One row per table: rows that were missing, rows that were there too many
    times (a changed row is one of each), and rows afterwards.  Readers see the
    mended tables together, once all are written; tables without differences
    stay where they are.
    """
    spark, run = staging.spark, staging.new_run_dir()
    (paths, meta), rows = staging.manifest(), []
    for name in EXTRACTS:
        staged = spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(paths[name])
        missing, surplus, mended = repair_table(source[name], staged, f"{run}/{name}")
        if mended is not None:
            paths[name] = f"{run}/{name}/mended"
        rows.append((name, missing, surplus, (staged if mended is None else mended).count()))
    if any(path.startswith(run) for path in paths.values()):
        staging.publish(paths, meta)
    return spark.createDataFrame(rows, REPORT_SCHEMA)
