"""Slowly changing history (type 2): versions with validity dates.

Validity is half-open, ``[fecha_ini, fecha_fin)``; the open version has a
NULL ``fecha_fin`` and ``vigente`` true.  Changes are applied in effective
date order whatever order they arrived in.  A change opens a new version only
when its values differ (NULL-safely) from the version in force.  The version
in force before a change always carries the values of the change just before
it, whether that one opened a version or repeated the values, so a single
``lag`` over each key's changes decides which changes open versions.

Changes are first reduced to one per key and effective date, so a window
partition never holds more than one row per calendar day of one key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivero.operators.keys import count_smaller
from vivero.operators.latest import latest_by
from vivero.operators.skew import salted_join
from vivero.session import stored


def _same(cols: Sequence[str], other: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c, o in zip(cols, other):
        out = out & F.col(c).eqNullSafe(o)
    return out


def build_versions(initial: DataFrame, changes: DataFrame, key: str, tracked: Sequence[str],
                   start: dt.date, effective: str = "fecha_efectiva",
                   priority: Sequence[str] = ("registrado", "id_cambio")) -> DataFrame:
    """Versions (key, tracked..., fecha_ini, fecha_fin, vigente) from first
    versions ``initial`` (one row per key, valid from ``start``) and
    ``changes`` (key, effective, priority..., tracked...).

    Of several changes of one key and day, the greatest ``priority`` wins;
    changes of keys absent from ``initial`` are ignored.
    """
    tracked = list(tracked)
    ch = changes.join(initial.select(key), key, "left_semi")
    ch = ch.withColumn("_prio", F.struct(F.lit(1).alias("_src"), *[F.col(p) for p in priority]))
    ch = ch.withColumn("_eff", F.greatest(F.col(effective), F.lit(start)))
    first = initial.select(key, F.lit(start).alias("_eff"), *tracked,
                           F.struct(F.lit(0).alias("_src"), *[F.lit(None).cast(changes.schema[p].dataType)
                                                               .alias(p) for p in priority]).alias("_prio"))
    events = first.unionByName(ch.select(key, "_eff", *tracked, "_prio"))
    per_day = latest_by(events, [key, "_eff"], "_prio", tracked)
    w = Window.partitionBy(key).orderBy("_eff")
    opens = F.coalesce(~_same(tracked, [F.lag(c).over(w) for c in tracked]), F.lit(True))
    kept = per_day.withColumn("_opens", opens | (F.row_number().over(w) == 1)).where("_opens")
    fin = F.lead("_eff").over(w)
    return kept.select(key, *tracked, F.col("_eff").alias("fecha_ini"), fin.alias("fecha_fin")) \
               .withColumn("vigente", F.col("fecha_fin").isNull())


def key_versions(versions: DataFrame, key: str, start: dt.date, sk: str = "cliente_sk",
                 first_sk: int = 1, **kw) -> DataFrame:
    """Surrogate keys: first versions get ``first_sk`` upwards in key order,
    later versions follow in (key, fecha_ini) order."""
    ordered = versions.withColumn("_later", (F.col("fecha_ini") > F.lit(start)).cast("int"))
    numbered = count_smaller(ordered, ["_later", key, "fecha_ini"], "_s", **kw)
    return numbered.withColumn(sk, (F.lit(first_sk) + F.col("_s")).cast("bigint")).drop("_s", "_later")


def rekey_versions(new: DataFrame, old: DataFrame, key: str, tracked: Sequence[str],
                   sk: str = "cliente_sk", all_old: DataFrame | None = None, **kw) -> DataFrame:
    """Give ``new`` versions the keys of identical ``old`` versions (same key,
    fecha_ini and values); the rest get fresh keys above the greatest key of
    ``all_old`` (default ``old``)."""
    tracked = list(tracked)
    o = old.select(key, "fecha_ini", *[F.col(c).alias(f"_o_{c}") for c in tracked], F.col(sk).alias("_old_sk"))
    cond = [key, "fecha_ini"]
    j = new.join(o, cond, "left")
    same = _same(tracked, [F.col(f"_o_{c}") for c in tracked])
    # Written once: kept and fresh versions and their count are all read from it.
    j = stored(j.select(*new.columns, F.when(same, F.col("_old_sk")).alias("_old_sk")), "matched-versions")
    keep = j.where(F.col("_old_sk").isNotNull()).withColumn(sk, F.col("_old_sk"))
    top = (all_old if all_old is not None else old).agg(F.coalesce(F.max(sk), F.lit(0)).alias("_top"))
    fresh = count_smaller(j.where(F.col("_old_sk").isNull()), [key, "fecha_ini"], "_s", **kw) \
        .crossJoin(top).withColumn(sk, (F.col("_top") + 1 + F.col("_s")).cast("bigint")).drop("_s", "_top")
    cols = [c for c in new.columns] + [sk]
    return keep.select(*cols).unionByName(fresh.select(*cols))


def as_of(facts: DataFrame, versions: DataFrame, key: str, date_col: str,
          cols: Sequence[str], prefix: str = "", hot: Sequence | None = None,
          seed_cols: Sequence[str] | None = None) -> DataFrame:
    """Attach the version valid on ``date_col``: same key and
    ``fecha_ini <= d AND (fecha_fin IS NULL OR d < fecha_fin)``; a NULL date
    or unknown key matches nothing and the fact row is kept."""
    v = versions.select(key, F.col("fecha_ini").alias("_vi"), F.col("fecha_fin").alias("_vf"),
                        *[F.col(c).alias(prefix + c) for c in cols])
    d = F.col(date_col)
    cond = (F.col("_vi") <= d) & (F.col("_vf").isNull() | (d < F.col("_vf")))
    j = salted_join(facts, v, key, "left", hot=hot, seed_cols=seed_cols, extra=cond)
    return j.withColumnRenamed("_vi", prefix + "fecha_ini").drop("_vf")


def apply_snapshot(history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str],
                   effective: dt.date, start: dt.date, sk: str = "cliente_sk") -> DataFrame:
    """Apply a full snapshot of current values, taking effect on ``effective``.

    Customers whose values differ from the version in force get a new
    version from ``effective`` (a version that starts that same day is
    replaced); unchanged customers, and customers missing from the snapshot,
    are left alone, so applying the same snapshot twice changes nothing.
    Customers new to the history get a first version from ``start``.  Only
    the keys present in the snapshot are recomputed; versions that do not
    change keep their surrogate keys and new versions get fresh ones.
    """
    tracked = list(tracked)
    touched = snapshot.select(key).distinct()
    old = history.join(touched, key, "left_semi")
    first = old.where(F.col("fecha_ini") == F.lit(start)).select(key, *tracked)
    newcomers = snapshot.join(history.select(key).distinct(), key, "left_anti").select(key, *tracked)
    replayed = old.where(F.col("fecha_ini") > F.lit(start)).select(
        key, *tracked, F.col("fecha_ini").alias("_eff"), F.lit(0).alias("_order"))
    arriving = snapshot.join(newcomers.select(key), key, "left_anti").select(
        key, *tracked, F.lit(effective).alias("_eff"), F.lit(1).alias("_order"))
    changes = replayed.unionByName(arriving)
    versions = build_versions(first.unionByName(newcomers), changes, key, tracked, start,
                              effective="_eff", priority=("_order",))
    untouched = history.join(touched, key, "left_anti")
    rekeyed = rekey_versions(versions, old, key, tracked, sk=sk, all_old=history)
    cols = history.columns
    return untouched.select(*cols).unionByName(rekeyed.select(*cols))
