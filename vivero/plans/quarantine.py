"""Loading a mart whose facts resolve in full, although the extracts hold bad references.

A fact row without one of its keys is held back in that fact's quarantine
table, with its reasons, instead of failing the load or reaching reports with
a NULL key.  Facts and quarantines are published together, and only if they
add up to the source again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.functions.money import line_total, money_sum0
from vivero.operators.report import CheckFailed, one_row
from vivero.plans.facts import FACT_PAGOS_SQL, FACT_VENTAS_SQL, SalesModel
from vivero.plans.mart import FACTS, write_mart
from vivero.session import stored
from vivero.sources.extracts import Source
from vivero.sources.storage import TableSet

#: Keys that a published fact row must have. Sales of products without a category are loaded.
REQUIRED = {"fact_ventas": ("cliente_sk", "producto_sk", "tiempo_sk"), "fact_pagos": ("cliente_sk", "tiempo_sk")}
AMOUNT = {"fact_ventas": "total_linea", "fact_pagos": "total"}
REPORT_SCHEMA = ("table_name string, source_rows bigint, loaded_rows bigint, quarantined_rows bigint, "
                 "source_total decimal(38,2), loaded_total decimal(38,2), quarantined_total decimal(38,2)")


class ResolvedModel(SalesModel):
    """The star with facts that hold resolved rows only; ``quarantined`` has the others."""

    def _flagged(self, name: str, fact: DataFrame) -> DataFrame:
        missing = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(f"{k} is missing")) for k in REQUIRED[name]]))
        return self._once(f"flagged_{name}", lambda: stored(fact.withColumn("motivos", missing), f"flagged-{name}"))

    def fact_ventas(self) -> DataFrame:
        return self._flagged("fact_ventas", super().fact_ventas()).where(F.size("motivos") == 0).drop("motivos")

    def fact_pagos(self) -> DataFrame:
        return self._flagged("fact_pagos", super().fact_pagos()).where(F.size("motivos") == 0).drop("motivos")

    def quarantined(self, name: str) -> DataFrame:
        """Rows of a fact built before that lack a key, with the reasons in ``motivos``."""
        return self._memo[f"flagged_{name}"].where(F.size("motivos") > 0)


def _totals(df: DataFrame, amount, side: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(f"{side}_rows"), money_sum0(amount).alias(f"{side}_total"))


def reconcile(src: Source, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and totals of each fact: in the source, in the fact and in its quarantine."""
    source = {"fact_ventas": _totals(src.detalle_pedido, line_total(), "source"),
              "fact_pagos": _totals(SalesModel(src).payments(), "total", "source")}
    ventas, pagos = (one_row(source[name], _totals(tables[name], AMOUNT[name], "loaded"),
                             _totals(tables[f"{name}_cuarentena"], AMOUNT[name], "quarantined"))
                     .select(F.lit(name).alias("table_name"), "source_rows", "loaded_rows", "quarantined_rows",
                             "source_total", "loaded_total", "quarantined_total") for name in FACTS)
    return ventas.unionByName(pagos)


def load_resolved_mart(src: Source, mart_root: str) -> tuple[DataFrame, TableSet]:
    """Build the mart under ``mart_root``, hold unresolved fact rows back and publish both.

    Returns the reconciliation, one row per fact.  If a fact and its quarantine
    do not add up to the source, the load raises ``CheckFailed`` and readers
    keep the mart that was published before.
    """
    spark, published = src.spark, TableSet(src.spark, mart_root)
    run_dir, model = published.new_run_dir(), ResolvedModel(src)
    paths = write_mart(model, run_dir)
    written = {}
    for name in FACTS:
        held = model.quarantined(name)
        paths[f"{name}_cuarentena"] = path = f"{run_dir}/{name}_cuarentena"
        held.write.parquet(path)
        written[f"{name}_cuarentena"] = spark.read.schema(held.schema).parquet(path)
        # With its schema given, a fact whose rows were all held back can be read too.
        written[name] = spark.read.schema(held.drop("motivos").schema).parquet(paths[name])
    rows = reconcile(src, written).collect()
    wrong = [r.table_name for r in rows if r.source_rows != r.loaded_rows + r.quarantined_rows
             or r.source_total != r.loaded_total + r.quarantined_total]
    if wrong:
        raise CheckFailed("source and mart do not add up: " + ", ".join(wrong))
    published.publish(paths, {"run_dir": run_dir})
    return spark.createDataFrame(rows, REPORT_SCHEMA), published


def _reconciled_sql(name: str, fact: str) -> str:
    loaded, amount = " AND ".join(f"{k} IS NOT NULL" for k in REQUIRED[name]), AMOUNT[name]
    total = lambda rows: f"CAST(coalesce(sum({amount}) FILTER (WHERE {rows}), 0) AS DECIMAL(38,2))"
    return (f"SELECT '{name}' AS table_name, count(*) AS source_rows, count(*) FILTER (WHERE {loaded}) AS loaded_rows, "
            f"count(*) FILTER (WHERE NOT ({loaded})) AS quarantined_rows, {total('true')} AS source_total, "
            f"{total(loaded)} AS loaded_total, {total(f'NOT ({loaded})')} AS quarantined_total FROM ({fact})")


# Reference SQL (DuckDB) for the reconciliation.
LOAD_RESOLVED_MART_SQL = (_reconciled_sql("fact_ventas", FACT_VENTAS_SQL) + "\nUNION ALL "
                          + _reconciled_sql("fact_pagos", FACT_PAGOS_SQL))
