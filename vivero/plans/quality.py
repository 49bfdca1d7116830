"""Data-quality reports on the raw extracts.

* repeated order lines (exact copies and re-sends under one order and line)
* references that point to no row of their target table
* load-rule violations, splitting rows into loadable rows and a quarantine
* a per-column profile of every extract
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vivero.functions.text import clean_lower, is_blank, norm_code
from vivero.operators.skew import hot_keys, salted_join
from vivero.sources.extracts import Source
from vivero.functions.sql_text import clean_sql, code_sql
from vivero.sources.schemas import EXTRACT_SCHEMAS, EXTRACTS

LINE_COLS = ["codigo_pedido", "numero_linea", "codigo_producto", "cantidad", "precio_unidad"]


def repeated_order_lines(detalle: DataFrame) -> DataFrame:
    # Hash-partitioning on (order, line) also clusters the five-column groups,
    # so both aggregations run after a single shuffle.
    variants = (detalle.select(*LINE_COLS).repartition("codigo_pedido", "numero_linea")
                .groupBy(*LINE_COLS).agg(F.count(F.lit(1)).alias("_n")))
    per_pair = variants.groupBy("codigo_pedido", "numero_linea").agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_pair.where(F.col("copies") > 1).select(
        "codigo_pedido", "numero_linea", "copies", "variants",
        (F.col("variants") == 1).alias("exact_repeat"))


def _unmatched(name: str, values: DataFrame, targets: DataFrame) -> DataFrame:
    """values(v) with repeats, targets(v) -> (reference, value, rows) for
    non-NULL values missing from targets.  Counted before the anti join."""
    counts = values.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("rows"))
    missing = counts.join(targets.where(F.col("v").isNotNull()).distinct(), "v", "left_anti")
    return missing.select(F.lit(name).alias("reference"), F.col("v").cast("string").alias("value"), "rows")


def unknown_references(src: Source) -> DataFrame:
    d, p = src.detalle_pedido, src.pedido
    clientes = src.cliente.select(F.col("codigo_cliente").alias("v"))
    parts = [
        _unmatched("detalle_pedido.codigo_producto",
                   d.select(norm_code("codigo_producto").alias("v")),
                   src.producto.select(norm_code("codigo_producto").alias("v"))),
        _unmatched("detalle_pedido.codigo_pedido", d.select(F.col("codigo_pedido").alias("v")),
                   p.select(F.col("codigo_pedido").alias("v"))),
        _unmatched("pedido.codigo_cliente", p.select(F.col("codigo_cliente").alias("v")), clientes),
        _unmatched("pago.codigo_cliente", src.pago.select(F.col("codigo_cliente").alias("v")), clientes),
        _unmatched("cliente_cambio.codigo_cliente",
                   src.cliente_cambio.select(F.col("codigo_cliente").alias("v")), clientes),
        _unmatched("producto.categoria", src.producto.select(clean_lower("categoria").alias("v")),
                   src.categoria.select(clean_lower("categoria").alias("v"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _reasons(*rules: tuple[str, Column]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))


def flag_invalid_rows(src: Source, hot_support: float = 0.01) -> dict[str, tuple[DataFrame, Column]]:
    """Each staged table with a ``_reasons`` array (empty when loadable) and
    the text that identifies a row in the quarantine."""
    known_prod = src.producto.select(norm_code("codigo_producto").alias("_code")).distinct() \
        .withColumn("_has_prod", F.lit(True))
    known_order = src.pedido.select("codigo_pedido").distinct().withColumn("_has_order", F.lit(True))
    known_cust = src.cliente.select("codigo_cliente").distinct().withColumn("_has_cust", F.lit(True))

    lines = src.detalle_pedido.withColumn("_code", norm_code("codigo_producto"))
    hot_codes = hot_keys(lines, "_code", hot_support)
    lines = salted_join(lines, known_prod, "_code", "left", hot=hot_codes,
                        seed_cols=["codigo_pedido", "numero_linea"])
    lines = lines.join(known_order, "codigo_pedido", "left").withColumn("_reasons", _reasons(
        ("unknown_product", F.col("_has_prod").isNull()),
        ("unknown_order", F.col("_has_order").isNull()),
        ("bad_quantity", F.coalesce(F.col("cantidad") <= 0, F.lit(True))),
        ("missing_price", F.col("precio_unidad").isNull()))).drop("_code", "_has_prod", "_has_order")

    def with_customer(df: DataFrame, seed: list[str]) -> DataFrame:
        hot = hot_keys(df, "codigo_cliente", hot_support)
        return salted_join(df, known_cust, "codigo_cliente", "left", hot=hot, seed_cols=seed)

    orders = with_customer(src.pedido, ["codigo_pedido", "actualizado"]).withColumn("_reasons", _reasons(
        ("unknown_customer", F.col("_has_cust").isNull()),
        ("missing_date", F.col("fecha_pedido").isNull()),
        ("delivery_before_order", F.coalesce(F.col("fecha_entrega") < F.col("fecha_pedido"), F.lit(False)))
    )).drop("_has_cust")
    pays = with_customer(src.pago, ["id_transaccion", "recibido"]).withColumn("_reasons", _reasons(
        ("unknown_customer", F.col("_has_cust").isNull()),
        ("missing_date", F.col("fecha_pago").isNull()),
        ("missing_total", F.col("total").isNull()))).drop("_has_cust")
    return {
        "detalle_pedido": (lines, F.concat_ws("/", F.col("codigo_pedido").cast("string"),
                                              F.col("numero_linea").cast("string"))),
        "pedido": (orders, F.col("codigo_pedido").cast("string")),
        "pago": (pays, F.col("id_transaccion")),
    }


def quarantine_rows(flagged: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    out = None
    for name, (df, ref) in flagged.items():
        q = df.where(F.size("_reasons") > 0).select(
            F.lit(name).alias("table_name"), ref.cast("string").alias("row_ref"),
            F.col("_reasons").alias("reasons"))
        out = q if out is None else out.unionByName(q)
    return out


def loadable_rows(flagged: dict[str, tuple[DataFrame, Column]], name: str, columns: list[str]) -> DataFrame:
    df, _ = flagged[name]
    return df.where(F.size("_reasons") == 0).select(*columns)


def _render(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType | T.TimestampType):
        return F.date_format(v, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return v.cast("string")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, blanks, exact distinct values, min, max."""
    out = None
    for f in df.schema.fields:
        # Each column is profiled from its own single-column scan, grouped by
        # value first so the heavy work is one map-side combined aggregation.
        per_value = df.select(F.col(f.name).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        blank = (F.sum(F.when(is_blank("v"), F.col("n")).otherwise(0))
                 if isinstance(f.dataType, T.StringType) else F.lit(0))
        row = per_value.agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(blank, F.lit(0)).cast("bigint").alias("blanks"),
            F.count("v").cast("bigint").alias("distinct_values"),
            F.min("v").alias("_min"), F.max("v").alias("_max"))
        row = row.select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "nulls", "blanks",
                         "distinct_values", _render(F.col("_min"), f.dataType).alias("min_value"),
                         _render(F.col("_max"), f.dataType).alias("max_value"))
        out = row if out is None else out.unionByName(row)
    return out


def profile_source_columns(src: Source) -> DataFrame:
    out = None
    for name in EXTRACTS:
        p = profile_table(name, src[name])
        out = p if out is None else out.unionByName(p)
    return out


# Reference SQL (DuckDB) stating what each report returns.
REPEATED_ORDER_LINES_SQL = """SELECT codigo_pedido, numero_linea, CAST(sum(n) AS BIGINT) AS copies,
  count(*) AS variants, count(*) = 1 AS exact_repeat
FROM (SELECT codigo_pedido, numero_linea, codigo_producto, cantidad, precio_unidad, count(*) AS n
      FROM detalle_pedido GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) > 1"""


def _unmatched_sql(name: str, value: str, table: str, target_value: str, target: str) -> str:
    return (f"SELECT '{name}' AS reference, CAST(v AS VARCHAR) AS value, count(*) AS rows "
            f"FROM (SELECT {value} AS v FROM {table}) WHERE v IS NOT NULL "
            f"AND v NOT IN (SELECT {target_value} FROM {target} WHERE {target_value} IS NOT NULL) GROUP BY v")


UNKNOWN_REFERENCES_SQL = "\nUNION ALL ".join([
    _unmatched_sql("detalle_pedido.codigo_producto", code_sql("codigo_producto"), "detalle_pedido",
                   code_sql("codigo_producto"), "producto"),
    _unmatched_sql("detalle_pedido.codigo_pedido", "codigo_pedido", "detalle_pedido", "codigo_pedido", "pedido"),
    _unmatched_sql("pedido.codigo_cliente", "codigo_cliente", "pedido", "codigo_cliente", "cliente"),
    _unmatched_sql("pago.codigo_cliente", "codigo_cliente", "pago", "codigo_cliente", "cliente"),
    _unmatched_sql("cliente_cambio.codigo_cliente", "codigo_cliente", "cliente_cambio", "codigo_cliente", "cliente"),
    _unmatched_sql("producto.categoria", f"lower({clean_sql('categoria')})", "producto",
                   f"lower({clean_sql('categoria')})", "categoria"),
])


def _reasons_sql(*rules: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


QUARANTINE_INVALID_ROWS_SQL = f"""SELECT table_name, row_ref, reasons FROM (
  SELECT 'detalle_pedido' AS table_name,
         CAST(d.codigo_pedido AS VARCHAR) || '/' || CAST(d.numero_linea AS VARCHAR) AS row_ref,
         {_reasons_sql(("unknown_product", "p.c IS NULL"), ("unknown_order", "o.codigo_pedido IS NULL"),
                       ("bad_quantity", "d.cantidad IS NULL OR d.cantidad <= 0"),
                       ("missing_price", "d.precio_unidad IS NULL"))} AS reasons
  FROM detalle_pedido d
  LEFT JOIN (SELECT DISTINCT {code_sql('codigo_producto')} AS c FROM producto) p ON p.c = {code_sql('d.codigo_producto')}
  LEFT JOIN (SELECT DISTINCT codigo_pedido FROM pedido) o ON o.codigo_pedido = d.codigo_pedido
  UNION ALL
  SELECT 'pedido', CAST(p.codigo_pedido AS VARCHAR),
         {_reasons_sql(("unknown_customer", "c.codigo_cliente IS NULL"), ("missing_date", "p.fecha_pedido IS NULL"),
                       ("delivery_before_order", "p.fecha_entrega < p.fecha_pedido"))}
  FROM pedido p LEFT JOIN (SELECT DISTINCT codigo_cliente FROM cliente) c ON c.codigo_cliente = p.codigo_cliente
  UNION ALL
  SELECT 'pago', p.id_transaccion,
         {_reasons_sql(("unknown_customer", "c.codigo_cliente IS NULL"), ("missing_date", "p.fecha_pago IS NULL"),
                       ("missing_total", "p.total IS NULL"))}
  FROM pago p LEFT JOIN (SELECT DISTINCT codigo_cliente FROM cliente) c ON c.codigo_cliente = p.codigo_cliente)
WHERE len(reasons) > 0"""


def _profile_sql(table: str, f: T.StructField) -> str:
    c = f.name
    if isinstance(f.dataType, T.StringType):
        blanks = f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$'))"
    else:
        blanks = "0"
    if isinstance(f.dataType, T.TimestampNTZType | T.TimestampType):
        lo, hi = f"strftime(min({c}), '%Y-%m-%d %H:%M:%S.%f')", f"strftime(max({c}), '%Y-%m-%d %H:%M:%S.%f')"
    else:
        lo, hi = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) - count({c}) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"count(DISTINCT {c}) AS distinct_values, {lo} AS min_value, {hi} AS max_value FROM {table}")


PROFILE_SOURCE_COLUMNS_SQL = "\nUNION ALL ".join(
    _profile_sql(t, f) for t in EXTRACTS for f in EXTRACT_SCHEMAS[t].fields)
