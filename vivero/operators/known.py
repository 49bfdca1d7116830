"""History on two time axes: when values were valid, and when that was known.

What was known at a moment is the history built from the changes that had been
registered by then.  A change alters only the versions next to its effective
date, so each change is worked into the known history in turn, and a version is
written out when it stops being part of it.  A task reads the changes of a key
in order of registration and keeps one value for each effective date, however
many changes the key has.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KnownVersions:
    """The versions of one key, as they change while changes become known."""

    def __init__(self):
        self._days: list[dt.date] = []
        self._values: dict[dt.date, tuple] = {}
        self._starts: list[dt.date] = []
        #: fecha_ini -> (fecha_fin, values, known since)
        self._versions: dict[dt.date, tuple] = {}

    def _version(self, day: dt.date) -> tuple | None:
        at = bisect_left(self._starts, day)
        if self._starts[at:at + 1] != [day]:
            return None
        return (self._starts[at + 1] if at + 1 < len(self._starts) else None), self._values[day]

    def learn(self, moment: dt.datetime | None, changes: dict[dt.date, tuple]) -> Iterator[tuple]:
        """Take in all changes registered at one moment; yield the versions that are no longer known from then on."""
        for day in changes.keys() - self._values.keys():
            insort(self._days, day)
        self._values.update(changes)
        # A changed day decides whether it starts a version, and whether the next one does.
        places = [bisect_left(self._days, day) for day in changes]
        near = {day for at in places for day in self._days[at:at + 2]}
        for day in near:
            at, place = bisect_left(self._days, day), bisect_left(self._starts, day)
            starts = at == 0 or self._values[day] != self._values[self._days[at - 1]]
            if starts != (self._starts[place:place + 1] == [day]):
                self._starts[place:place + (not starts)] = [day] * starts
        places = [bisect_left(self._starts, day) for day in near]
        before = {self._starts[at - 1] for at in places if at}
        for day in near | before:
            old, new = self._versions.pop(day, None), self._version(day)
            if old and old[:2] == new:
                self._versions[day] = old
                continue
            if old:
                yield day, *old, moment
            if new:
                self._versions[day] = (*new, moment)

    def known_now(self) -> Iterator[tuple]:
        for day, version in self._versions.items():
            yield day, *version, None


def versions_as_known(initial: DataFrame, changes: DataFrame, key: str, tracked: Sequence[str], start: dt.date,
                      effective: str = "fecha_efectiva", registered: str = "registrado", tie: str = "id_cambio") -> DataFrame:
    """Every version (key, tracked..., fecha_ini, fecha_fin) with the span of moments at which it was known.

    ``initial`` has one row per key, valid from ``start`` and known from the
    beginning; changes of other keys are ignored.  conocido_desde is NULL for
    what was known from the beginning, conocido_hasta for what still is.
    """
    tracked = list(tracked)
    first = initial.select(key, F.lit(start).alias("_day"), F.lit(None).cast(changes.schema[registered].dataType).alias("_at"),
                           F.lit(None).cast(changes.schema[tie].dataType).alias("_tie"), *tracked)
    later = changes.join(initial.select(key), key, "left_semi").select(
        key, F.greatest(F.col(effective), F.lit(start)).alias("_day"), F.col(registered).alias("_at"), F.col(tie).alias("_tie"), *tracked)
    events = first.unionByName(later).repartition(key).sortWithinPartitions(key, F.col("_at").asc_nulls_first(), "_tie")
    kinds = {f.name: f.dataType.simpleString() for f in events.schema.fields}
    schema = ", ".join([f"{c} {kinds[c]}" for c in (key, *tracked)] + ["fecha_ini date", "fecha_fin date"]
                       + [f"{c} {kinds['_at']}" for c in ("conocido_desde", "conocido_hasta")])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, known, moment, waiting, out = None, None, None, {}, []
        for batch in batches:
            kind = batch.schema
            columns = [batch.column(c).to_pylist() for c in (key, "_day", "_at", *tracked)]
            for who, day, at, *values in zip(*columns):
                if known is None or (who, at) != (now, moment):
                    if known:
                        out += ((now, *row) for row in known.learn(moment, waiting))
                    if known is None or who != now:
                        if known:
                            out += ((now, *row) for row in known.known_now())
                        known = KnownVersions()
                    now, moment, waiting = who, at, {}
                waiting[day] = tuple(values)
            if out:
                yield written(out, kind)
                out = []
        if known:
            out = [(now, *row) for row in known.learn(moment, waiting)]
            yield written(out + [(now, *row) for row in known.known_now()], kind)

    def written(rows: list[tuple], kind: pa.Schema) -> pa.RecordBatch:
        flat = zip(*((who, *values, ini, fin, since, until) for who, ini, fin, values, since, until in rows))
        types = [kind.field(c).type for c in (key, *tracked, "_day", "_day", "_at", "_at")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(flat, types)],
                                          names=[key, *tracked, "fecha_ini", "fecha_fin", "conocido_desde", "conocido_hasta"])

    return events.mapInArrow(follow, schema)
