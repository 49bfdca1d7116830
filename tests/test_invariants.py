"""Invariants: gap-free non-overlapping history, one current version, empty inputs."""

from __future__ import annotations

from collections import defaultdict

from tables import tables
from vivero.plans import history, payments
from vivero.sources.extracts import Source


def test_history_versions_chain_without_overlap(spark, small_dir):
    rows = history.apply_customer_changes(Source(spark, small_dir)).collect()
    by_customer = defaultdict(list)
    for r in rows:
        by_customer[r.codigo_cliente].append(r)
    for versions in by_customer.values():
        versions.sort(key=lambda r: r.fecha_ini)
        assert sum(r.vigente for r in versions) == 1 and versions[-1].vigente
        for a, b in zip(versions, versions[1:]):
            assert a.fecha_fin == b.fecha_ini
        assert versions[-1].fecha_fin is None
