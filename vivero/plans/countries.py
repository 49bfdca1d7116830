"""One name for each country, whatever its spelling or language, so that figures per country are complete."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivero.functions.sql_text import clean_sql
from vivero.functions.text import clean_text

#: Country names and their further spellings; case and accents don't matter.
COUNTRY_SPELLINGS = {
    "España": ("Spain",),
    "Francia": ("France",),
    "Portugal": (),
    "Reino Unido": ("UK", "United Kingdom"),
    "Estados Unidos": ("USA", "EE.UU."),
    "Australia": (),
    "México": (),
}

COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))
# Accented lower-case Latin letters and, in the same order, the letters without accents.
ACCENTED = "".join(c for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
                   if c.islower() and unicodedata.decomposition(c) and unicodedata.normalize("NFD", c)[0].isascii())
PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED)


def without_accents(text: Column) -> Column:
    """Lower-cased text without accents; what has no counterpart in ``translate`` is removed."""
    return F.translate(F.lower(text), ACCENTED + COMBINING_MARKS, PLAIN)


def correct_customer_countries(cliente: DataFrame,
                               spellings: Mapping[str, Sequence[str]] = COUNTRY_SPELLINGS) -> DataFrame:
    """Each customer's country by its one name; ``reconocido`` says whether its spelling was known."""
    pairs = [F.lit(x) for name, others in spellings.items() for spelling in (name, *others) for x in (spelling, name)]
    known = F.map_from_arrays(F.array(*[without_accents(x) for x in pairs[::2]]), F.array(*pairs[1::2]))
    found = cliente.select("codigo_cliente", clean_text("pais").alias("_pais")).withColumn(
        "_nombre", F.element_at(known, without_accents(F.col("_pais"))))
    return found.select("codigo_cliente", F.coalesce("_nombre", "_pais").alias("pais"),
                        F.when(F.col("_pais").isNotNull(), F.col("_nombre").isNotNull()).alias("reconocido"))


# Reference SQL (DuckDB) for the default spellings.
_KNOWN_SQL = ", ".join(f"(strip_accents(lower('{spelling}')), '{name}')"
                       for name, others in COUNTRY_SPELLINGS.items() for spelling in (name, *others))

CORRECT_CUSTOMER_COUNTRIES_SQL = f"""SELECT c.codigo_cliente, coalesce(k.nombre, c.pais) AS pais,
  CASE WHEN c.pais IS NOT NULL THEN k.nombre IS NOT NULL END AS reconocido
FROM (SELECT codigo_cliente, {clean_sql('pais')} AS pais FROM cliente) c
LEFT JOIN (VALUES {_KNOWN_SQL}) k(clave, nombre) ON k.clave = strip_accents(lower(c.pais))"""
