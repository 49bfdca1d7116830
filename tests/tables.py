"""Small extract-shaped tables built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vivero.sources.extracts import Tables
from vivero.sources.schemas import EXTRACT_SCHEMAS, EXTRACTS


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def TS(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def M(s: str | None) -> Decimal | None:
    return None if s is None else Decimal(s)


def tables(spark, **rows) -> Tables:
    """Extract tables from row tuples in declared column order (missing ones empty)."""
    return Tables(spark, {name: spark.createDataFrame(rows.get(name, []), EXTRACT_SCHEMAS[name])
                          for name in EXTRACTS})


def cliente(code, name, city, country, limit, alta="2008-01-01"):
    return (code, name, "Ana", "Ruiz", "600000000", None, "Calle 1", None, city, None, country, None,
            M(limit), D(alta))


def producto(code, name, category, supplier, price):
    return (code, name, category, None, supplier, None, 10, M(price), None)


def pedido(code, customer, date, updated, estado="Entregado", entrega=None, esperada=None):
    return (code, customer, D(date) if date else None, D(esperada) if esperada else None,
            D(entrega) if entrega else None, estado, None, TS(updated))


def linea(order, line, code, qty, price):
    return (order, line, code, qty, M(price))


def pago(tx, customer, date, total, received, method="Tarjeta"):
    return (tx, customer, method, D(date) if date else None, M(total), TS(received))


def cambio(cid, customer, effective, name, city, country, limit, registered):
    return (cid, customer, D(effective), name, city, country, M(limit), TS(registered))


def hand_fixture(spark) -> Tables:
    """A made-up garden shop: padded and decomposed names, a blank city, a
    negative credit limit, a repeated line, an unknown product code, an
    order redelivered in two versions and a payment delivered twice."""
    return tables(
        spark,
        cliente=[cliente(1, " Vivero Sol ", "Madrid", "Spain", "3000.00"),
                 cliente(2, "Flores Ana", "\t ", "Spain", None),
                 cliente(3, "Jardín Río", "Lyon", "France", "-50.00")],
        categoria=[("Aromáticas", "Hierbas", None, None), ("Frutales", "Árboles", None, None),
                   ("Herramientas", None, None, None)],
        producto=[producto("FR-1", "Naranjo", " frutales", "Viveros Sur", "10.00"),
                  producto("he-1 ", "Pala", "Herramientas", None, "14.50")],
        pedido=[pedido(100, 1, "2008-12-31", "2009-01-01 10:00:00"),
                pedido(101, 2, "2009-01-14", "2009-01-10 09:00:00", "Pendiente"),
                pedido(101, 1, "2009-01-15", "2009-01-20 09:00:00"),
                pedido(102, 2, "2009-04-01", "2009-04-02 09:00:00"),
                pedido(103, 2, "2009-04-02", "2009-04-03 09:00:00")],
        detalle_pedido=[linea(100, 1, "FR-1", 3, "9.50"), linea(100, 2, " he-1", 1, "14.50"),
                        linea(101, 1, "FR-1", 2, "10.00"), linea(101, 1, "FR-1", 2, "10.00"),
                        linea(102, 1, "XX-9", 4, "2.25")],
        pago=[pago("P1", 1, "2009-01-15", "40.00", "2009-01-15 12:00:00"),
              pago("P2", 1, "2009-01-15", "3.00", "2009-01-16 12:00:00"),
              pago("P1", 1, "2009-01-15", "40.00", "2009-02-01 12:00:00"),
              pago("P3", 3, "2009-05-10", "5.00", "2009-05-10 12:00:00")],
        cliente_cambio=[cambio(1, 1, "2009-01-15", "Vivero Sol", "Sevilla", "Spain", "3000.00",
                               "2009-03-01 00:00:00")],
    )
