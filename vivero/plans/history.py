"""The customer history dimension and lookups of the version in force.

First versions come from ``cliente`` (valid from 1900-01-01, so that any
order date resolves); the change feed ``cliente_cambio`` is applied by
effective date.  Tracked values are cleaned exactly as the customer
dimension cleans them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.functions.money import money_sum
from vivero.functions.text import clean_text
from vivero.operators.history import as_of, build_versions, key_versions
from vivero.operators.keys import keep_keys
from vivero.operators.known import versions_as_known
from vivero.plans.cleaning import clean_customers, credit_limit
from vivero.plans.dimensions import HISTORY_START
from vivero.functions.sql_text import clean_sql, limit_sql
from vivero.plans.facts import SALES_LINES_SQL, SalesModel
from vivero.sources.extracts import Source

TRACKED = ["nombre_cliente", "ciudad", "pais", "limite_credito"]
HISTORY_COLUMNS = ["cliente_sk", "codigo_cliente", *TRACKED, "fecha_ini", "fecha_fin", "vigente"]


def first_versions(cliente: DataFrame) -> DataFrame:
    return clean_customers(cliente).select("codigo_cliente", *TRACKED)


def clean_changes(cliente_cambio: DataFrame) -> DataFrame:
    """One row per change id (redelivered copies collapse), values cleaned."""
    return cliente_cambio.dropDuplicates(["id_cambio"]).select(
        "id_cambio", "codigo_cliente", "fecha_efectiva", "registrado",
        clean_text("nombre_cliente").alias("nombre_cliente"), clean_text("ciudad").alias("ciudad"),
        clean_text("pais").alias("pais"), credit_limit().alias("limite_credito"))


def customer_versions(cliente: DataFrame, cliente_cambio: DataFrame) -> DataFrame:
    """Versions without surrogate keys."""
    return build_versions(first_versions(cliente), clean_changes(cliente_cambio),
                          "codigo_cliente", TRACKED, HISTORY_START)


def apply_customer_changes(src: Source, published: DataFrame | None = None, used: int = 0) -> DataFrame:
    """The history after all changes of ``src``.  Versions that ``published``
    (an earlier history) holds keep their keys; new ones get keys above ``used``."""
    versions = customer_versions(src.cliente, src.cliente_cambio)
    if published is None:
        keyed = key_versions(versions, "codigo_cliente", HISTORY_START)
    else:
        keyed = keep_keys(versions, published, ["codigo_cliente", "fecha_ini"], "cliente_sk", used)
    return keyed.select(*HISTORY_COLUMNS)


def customer_history_as_known(src: Source) -> DataFrame:
    """Every customer version that the history ever held, and from when to when it was known."""
    return versions_as_known(first_versions(src.cliente), clean_changes(src.cliente_cambio), "codigo_cliente", TRACKED, HISTORY_START)


def customer_version_as_of(m: SalesModel, history: DataFrame) -> DataFrame:
    # All lines of an order share its version, so it is looked up per order.
    orders = as_of(m.orders(), history, "codigo_cliente", "fecha_pedido", [*TRACKED, "cliente_sk"],
                   prefix="_h_", hot=m.hot_order_customers(), seed_cols=["codigo_pedido"])
    j = m.lines(orders)
    return j.select("codigo_pedido", "numero_linea", "codigo_cliente", "fecha_pedido",
                    F.col("_h_fecha_ini").alias("version_fecha_ini"),
                    *[F.col(f"_h_{c}").alias(c) for c in TRACKED], F.col("_h_cliente_sk").alias("cliente_sk"))


def sales_by_city_as_of_order(m: SalesModel, history: DataFrame) -> DataFrame:
    # One row per customer and order day before the range lookup.
    per_day = m.lines().groupBy("codigo_cliente", "fecha_pedido").agg(
        F.count(F.lit(1)).alias("_n"), money_sum("total_linea").alias("_v"))
    then = as_of(per_day, history, "codigo_cliente", "fecha_pedido", ["pais", "ciudad"], prefix="_t_")
    now = history.where("vigente").select("codigo_cliente", F.upper("pais").alias("_c_pais"),
                                          F.upper("ciudad").alias("_c_ciudad"))
    j = then.join(now, "codigo_cliente", "left").select(
        F.upper("_t_pais").alias("pais"), F.upper("_t_ciudad").alias("ciudad"), "_n", "_v",
        "_c_pais", "_c_ciudad")
    same = F.col("_c_pais").eqNullSafe(F.col("pais")) & F.col("_c_ciudad").eqNullSafe(F.col("ciudad"))
    return j.groupBy("pais", "ciudad").agg(
        F.sum("_n").cast("bigint").alias("lineas"), money_sum("_v").alias("ventas"),
        money_sum(F.when(same, F.col("_v"))).alias("ventas_ubicacion_actual"))


# Reference SQL (DuckDB) for the history and the lookups that use it.
_TRACKED_SQL = (f"{clean_sql('nombre_cliente')} AS nombre_cliente, {clean_sql('ciudad')} AS ciudad, "
                f"{clean_sql('pais')} AS pais, {limit_sql('limite_credito')} AS limite_credito")

APPLY_CUSTOMER_CHANGES_SQL = f"""WITH first AS (
  SELECT codigo_cliente, {_TRACKED_SQL}, DATE '1900-01-01' AS eff, 0 AS src,
         CAST(NULL AS TIMESTAMP) AS reg, CAST(NULL AS BIGINT) AS idc FROM cliente),
ch AS (SELECT codigo_cliente, {_TRACKED_SQL}, greatest(fecha_efectiva, DATE '1900-01-01') AS eff, 1 AS src,
              registrado AS reg, id_cambio AS idc
       FROM (SELECT DISTINCT * FROM cliente_cambio)
       WHERE codigo_cliente IN (SELECT codigo_cliente FROM cliente)),
d AS (SELECT * FROM (SELECT * FROM first UNION ALL SELECT * FROM ch)
      QUALIFY row_number() OVER (PARTITION BY codigo_cliente, eff ORDER BY src DESC, reg DESC, idc DESC) = 1),
g AS (SELECT *, lag(nombre_cliente) OVER w AS pn, lag(ciudad) OVER w AS pc, lag(pais) OVER w AS pp,
             lag(limite_credito) OVER w AS pl, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY codigo_cliente ORDER BY eff)),
k AS (SELECT * FROM g WHERE rn = 1 OR nombre_cliente IS DISTINCT FROM pn OR ciudad IS DISTINCT FROM pc
                         OR pais IS DISTINCT FROM pp OR limite_credito IS DISTINCT FROM pl),
v AS (SELECT codigo_cliente, nombre_cliente, ciudad, pais, limite_credito, eff AS fecha_ini,
             lead(eff) OVER (PARTITION BY codigo_cliente ORDER BY eff) AS fecha_fin FROM k)
SELECT CAST(row_number() OVER (ORDER BY fecha_ini > DATE '1900-01-01', codigo_cliente, fecha_ini) AS BIGINT)
    AS cliente_sk, codigo_cliente, nombre_cliente, ciudad, pais, limite_credito, fecha_ini, fecha_fin,
  fecha_fin IS NULL AS vigente
FROM v"""

_AS_OF_SQL = f"""FROM ({SALES_LINES_SQL}) l
LEFT JOIN ({APPLY_CUSTOMER_CHANGES_SQL}) h ON h.codigo_cliente = l.codigo_cliente
  AND h.fecha_ini <= l.fecha_pedido AND (h.fecha_fin IS NULL OR l.fecha_pedido < h.fecha_fin)"""

CUSTOMER_VERSION_AS_OF_SQL = f"""SELECT l.codigo_pedido, l.numero_linea, l.codigo_cliente, l.fecha_pedido,
  h.fecha_ini AS version_fecha_ini, h.nombre_cliente, h.ciudad, h.pais, h.limite_credito, h.cliente_sk
{_AS_OF_SQL}"""

SALES_BY_CITY_AS_OF_ORDER_SQL = f"""SELECT upper(h.pais) AS pais, upper(h.ciudad) AS ciudad, count(*) AS lineas,
  CAST(sum(l.total_linea) AS DECIMAL(38,2)) AS ventas,
  CAST(sum(l.total_linea) FILTER (WHERE upper(cur.pais) IS NOT DISTINCT FROM upper(h.pais)
                                    AND upper(cur.ciudad) IS NOT DISTINCT FROM upper(h.ciudad))
       AS DECIMAL(38,2)) AS ventas_ubicacion_actual
{_AS_OF_SQL}
LEFT JOIN (SELECT * FROM ({APPLY_CUSTOMER_CHANGES_SQL}) WHERE vigente) cur ON cur.codigo_cliente = l.codigo_cliente
GROUP BY 1, 2"""

# The history is built once for each moment at which one of the customer's changes was registered.
CUSTOMER_HISTORY_AS_KNOWN_SQL = f"""WITH first AS (
  SELECT codigo_cliente, {_TRACKED_SQL}, DATE '1900-01-01' AS eff, TIMESTAMP '0001-01-01' AS reg, CAST(-1 AS BIGINT) AS idc FROM cliente),
ch AS (SELECT codigo_cliente, {_TRACKED_SQL}, greatest(fecha_efectiva, DATE '1900-01-01') AS eff, registrado AS reg, id_cambio AS idc
       FROM (SELECT DISTINCT * FROM cliente_cambio) WHERE codigo_cliente IN (SELECT codigo_cliente FROM cliente)),
e AS (SELECT * FROM first UNION ALL SELECT * FROM ch),
m AS (SELECT codigo_cliente, reg AS t, lead(reg) OVER (PARTITION BY codigo_cliente ORDER BY reg) AS siguiente,
             row_number() OVER (PARTITION BY codigo_cliente ORDER BY reg) AS n
      FROM (SELECT DISTINCT codigo_cliente, reg FROM e)),
d AS (SELECT e.*, m.t, m.siguiente, m.n FROM e JOIN m ON m.codigo_cliente = e.codigo_cliente AND e.reg <= m.t
      QUALIFY row_number() OVER (PARTITION BY e.codigo_cliente, m.t, e.eff ORDER BY e.reg DESC, e.idc DESC) = 1),
g AS (SELECT *, (nombre_cliente, ciudad, pais, limite_credito) IS DISTINCT FROM lag((nombre_cliente, ciudad, pais, limite_credito)) OVER w
             OR row_number() OVER w = 1 AS abre
      FROM d WINDOW w AS (PARTITION BY codigo_cliente, t ORDER BY eff)),
v AS (SELECT *, lead(eff) OVER (PARTITION BY codigo_cliente, t ORDER BY eff) AS fin FROM g WHERE abre),
r AS (SELECT *, n - row_number() OVER (PARTITION BY codigo_cliente, eff, fin, nombre_cliente, ciudad, pais, limite_credito ORDER BY n) AS tramo
      FROM v)
SELECT codigo_cliente, nombre_cliente, ciudad, pais, limite_credito, eff AS fecha_ini, fin AS fecha_fin,
  nullif(min(t), TIMESTAMP '0001-01-01') AS conocido_desde,
  CASE WHEN NOT bool_or(siguiente IS NULL) THEN max(siguiente) END AS conocido_hasta
FROM r GROUP BY codigo_cliente, nombre_cliente, ciudad, pais, limite_credito, eff, fin, tramo"""
