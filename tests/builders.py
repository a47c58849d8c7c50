"""Small literal tables with the declared source schemas, for hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rentflow.sources.schemas import SCHEMAS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name``'s schema; fields missing from a row are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def movement(row_id, asset, contract, direction, moved_on, seq=1, plan="T1", order_number=None):
    return {"row_id": row_id, "asset_id": asset, "contract_id": contract, "direction": direction,
            "moved_on": d(moved_on) if moved_on else None, "seq": seq, "plan": plan,
            "order_number": order_number}


def contract(cid, customer="C1", status="3", start=None, end=None, seller="Seller 1"):
    return {"contract_id": cid, "customer_id": customer, "status": status,
            "start_date": d(start) if start else None, "end_date": d(end) if end else None,
            "seller_id": "S1", "seller_name": seller}


def asset(aid, product="P1", status="Indisponível"):
    return {"asset_id": aid, "product_id": product, "description": f"Item {aid}", "serial": f"SN-{aid}",
            "status": status}


def price(row_id, cid, product, plan, unit, total=None, qty=1):
    return {"row_id": row_id, "contract_id": cid, "product_id": product, "plan": plan,
            "unit_price": money(unit), "line_total": money(total), "quantity": qty}


def invoice(row_id, cid, amount, issued, instalment=1, settled=None, customer="C1", name="Cliente Um",
            number=None):
    return {"row_id": row_id, "invoice_number": number or str(row_id), "instalment": instalment,
            "contract_id": cid, "customer_id": customer, "customer_name": name, "amount": money(amount),
            "issued_on": d(issued) if issued else None, "due_on": d(issued) if issued else None,
            "settled": settled}
