"""Declared schemas of the seven order-entry extracts.

Extracts are read with these schemas instead of inferring them, and a file
whose columns or types differ is rejected rather than coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
LINE_MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "categoria": _schema(
        ("categoria", S), ("descripcion_texto", S), ("descripcion_html", S), ("imagen", S)),
    "producto": _schema(
        ("codigo_producto", S), ("nombre", S), ("categoria", S), ("dimensiones", S),
        ("proveedor", S), ("descripcion", S), ("cantidad_en_stock", I),
        ("precio_venta", MONEY), ("precio_proveedor", MONEY)),
    "cliente": _schema(
        ("codigo_cliente", L), ("nombre_cliente", S), ("nombre_contacto", S),
        ("apellido_contacto", S), ("telefono", S), ("email", S), ("linea_direccion1", S),
        ("linea_direccion2", S), ("ciudad", S), ("region", S), ("pais", S),
        ("codigo_postal", S), ("limite_credito", MONEY), ("fecha_alta", D)),
    "cliente_cambio": _schema(
        ("id_cambio", L), ("codigo_cliente", L), ("fecha_efectiva", D), ("nombre_cliente", S),
        ("ciudad", S), ("pais", S), ("limite_credito", MONEY), ("registrado", TS)),
    "pedido": _schema(
        ("codigo_pedido", L), ("codigo_cliente", L), ("fecha_pedido", D), ("fecha_esperada", D),
        ("fecha_entrega", D), ("estado", S), ("comentarios", S), ("actualizado", TS)),
    "detalle_pedido": _schema(
        ("codigo_pedido", L), ("numero_linea", I), ("codigo_producto", S), ("cantidad", I),
        ("precio_unidad", MONEY)),
    "pago": _schema(
        ("id_transaccion", S), ("codigo_cliente", L), ("forma_pago", S), ("fecha_pago", D),
        ("total", MONEY), ("recibido", TS)),
}

EXTRACTS = tuple(EXTRACT_SCHEMAS)
