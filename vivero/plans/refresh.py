"""Refreshing a published mart: customer history is kept, and so are all keys.

A refresh writes the whole mart anew, with every version of each customer in
``dim_cliente``, and ties each sale and payment to the version of its date.
Categories, products and customer versions that the published mart holds keep
their surrogate keys, so reports that stored a key stay right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.functions.money import money_sum, money_sum0
from vivero.operators.history import as_of
from vivero.operators.keys import keep_keys
from vivero.plans.facts import FACT_PAGOS_SQL, SALES_LINES_SQL, SalesModel
from vivero.plans.history import APPLY_CUSTOMER_CHANGES_SQL, apply_customer_changes
from vivero.plans.mart import build_star_mart, published_mart
from vivero.sources.extracts import Source
from vivero.sources.storage import TableSet

#: Rows with unknown references are loaded with a NULL key, so these checks may fail.
UNRESOLVED = ("unresolved_product_keys", "unresolved_customer_keys")


class HistoryModel(SalesModel):
    """The star with all customer versions, keyed like the ``published`` tables (none before the first load).

    ``used`` has the highest key ever given for each key column: the key of a
    row that has left the mart never comes to name another one.
    """

    def __init__(self, src: Source, published: dict[str, DataFrame], used: dict[str, int]):
        super().__init__(src)
        self.published, self.used = published, used

    def _keyed(self, name: str, dim: DataFrame, natural_key: str, sk: str) -> DataFrame:
        return keep_keys(dim, self.published[name], natural_key, sk, self.used.get(sk, 0)) if name in self.published else dim

    def dim_categoria(self) -> DataFrame:
        if "dim_categoria" not in self._memo:
            self._memo["dim_categoria"] = self._keyed("dim_categoria", super().dim_categoria(), "categoria", "categoria_sk")
        return self._memo["dim_categoria"]

    def dim_producto(self) -> DataFrame:
        if "dim_producto" not in self._memo:
            self._memo["dim_producto"] = self._keyed("dim_producto", super().dim_producto(), "codigo_producto", "producto_sk")
        return self._memo["dim_producto"]

    def dim_cliente(self) -> DataFrame:
        return self._once("dim_cliente", lambda: apply_customer_changes(
            self.src, self.published.get("dim_cliente"), self.used.get("cliente_sk", 0)))

    def with_customer_key(self, rows: DataFrame, date_col: str, hot: Sequence | None,
                          seed_cols: Sequence[str]) -> DataFrame:
        found = as_of(rows, self.dim_cliente(), "codigo_cliente", date_col, ["cliente_sk"], prefix="_v_",
                      hot=hot, seed_cols=seed_cols)
        return found.withColumnRenamed("_v_cliente_sk", "cliente_sk").drop("_v_fecha_ini")


def refresh_mart(src: Source, mart_root: str) -> tuple[DataFrame, TableSet]:
    """Bring the mart under ``mart_root`` up to date with ``src`` and publish all its tables together.

    Counts and totals are checked first; if one differs from the source, the
    refresh raises and readers keep the mart that was published before.
    """
    tables = TableSet(src.spark, mart_root)
    used = tables.manifest()[1].get("highest_keys", {})
    return build_star_mart(src, mart_root, model=HistoryModel(src, published_mart(tables), used), tolerated=UNRESOLVED)


def sales_by_customer_version(mart: dict[str, DataFrame]) -> DataFrame:
    """Sales and payments of every customer version; those without a version form one row with NULL columns."""
    sales = mart["fact_ventas"].groupBy("cliente_sk").agg(
        F.count(F.lit(1)).alias("lineas"), money_sum("total_linea").alias("ventas"))
    paid = mart["fact_pagos"].groupBy("cliente_sk").agg(
        F.count(F.lit(1)).alias("num_pagos"), money_sum("total").alias("pagos"))
    facts = sales.unionByName(paid, allowMissingColumns=True).groupBy("cliente_sk").agg(
        F.sum("lineas").alias("lineas"), money_sum0("ventas").alias("ventas"),
        F.sum("num_pagos").alias("num_pagos"), money_sum0("pagos").alias("pagos"))
    versions = mart["dim_cliente"].select("cliente_sk", "codigo_cliente", "fecha_ini", "fecha_fin", "vigente")
    none = F.lit(0).cast("decimal(38,2)")
    return versions.join(facts, "cliente_sk", "full_outer").select(
        *versions.columns,
        F.coalesce("lineas", F.lit(0)).cast("bigint").alias("lineas"), F.coalesce("ventas", none).alias("ventas"),
        F.coalesce("num_pagos", F.lit(0)).cast("bigint").alias("num_pagos"), F.coalesce("pagos", none).alias("pagos"))


# Reference SQL (DuckDB), without the surrogate keys, which depend on earlier loads.
SALES_BY_CUSTOMER_VERSION_SQL = f"""WITH h AS ({APPLY_CUSTOMER_CHANGES_SQL}),
f AS (SELECT codigo_cliente, fecha_pedido AS fecha, 1 AS l, total_linea AS v, 0 AS n, 0 AS p FROM ({SALES_LINES_SQL})
      UNION ALL SELECT codigo_cliente, fecha_pago, 0, 0, 1, total FROM ({FACT_PAGOS_SQL}))
SELECT h.codigo_cliente, h.fecha_ini, h.fecha_fin, h.vigente, CAST(coalesce(sum(l), 0) AS BIGINT) AS lineas,
  CAST(coalesce(sum(v), 0) AS DECIMAL(38,2)) AS ventas, CAST(coalesce(sum(n), 0) AS BIGINT) AS num_pagos,
  CAST(coalesce(sum(p), 0) AS DECIMAL(38,2)) AS pagos
FROM h FULL JOIN f ON f.codigo_cliente = h.codigo_cliente AND h.fecha_ini <= f.fecha
  AND (h.fecha_fin IS NULL OR f.fecha < h.fecha_fin)
GROUP BY 1, 2, 3, 4"""
