"""The cleaning rules spelled in DuckDB SQL, for the reference queries that
tests run against the same tables to check the Spark plans."""

from __future__ import annotations


def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def clean_sql(c: str) -> str:
    return f"nullif(nfc_normalize({trim_sql(c)}), '')"


def code_sql(c: str) -> str:
    return f"upper({trim_sql(c)})"


def key_sql(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def limit_sql(c: str) -> str:
    return f"CAST(CASE WHEN {c} < 0 THEN 0 ELSE {c} END AS DECIMAL(15,2))"
