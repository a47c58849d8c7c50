"""Declared schemas of the source tables.

Reading with a declared schema skips schema inference (a job that opens
file footers, which over thousands of files is slow) and fixes the types
every operator relies on: business codes are text, money is decimal(18,2),
dates are dates and load times UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampType()
I, L, B = T.IntegerType(), T.LongType(), T.BooleanType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("product_id", S), ("description", S), ("product_group", S),
                        ("product_subgroup", S)),
    "contracts": _schema(("contract_id", S), ("customer_id", S), ("status", S), ("start_date", D),
                         ("end_date", D), ("seller_id", S), ("seller_name", S), ("changed_on", D),
                         ("loaded_at", TS)),
    "assets": _schema(("asset_id", S), ("product_id", S), ("description", S), ("serial", S),
                      ("status", S), ("loaded_at", TS)),
    "movements": _schema(("row_id", L), ("asset_id", S), ("contract_id", S), ("direction", S),
                         ("moved_on", D), ("seq", I), ("plan", S), ("order_number", L),
                         ("loaded_at", TS)),
    "price_lines": _schema(("row_id", L), ("contract_id", S), ("product_id", S), ("plan", S),
                           ("unit_price", MONEY), ("line_total", MONEY), ("quantity", I),
                           ("valid_from", D), ("valid_to", D), ("loaded_at", TS)),
    "invoices": _schema(("row_id", L), ("invoice_number", S), ("instalment", I), ("contract_id", S),
                        ("customer_id", S), ("customer_name", S), ("amount", MONEY),
                        ("issued_on", D), ("due_on", D), ("settled", S), ("document_type", S),
                        ("loaded_at", TS)),
    "payables": _schema(("row_id", L), ("invoice_number", S), ("contract_id", S), ("supplier_id", S),
                        ("supplier_name", S), ("amount", MONEY), ("issued_on", D), ("due_on", D),
                        ("expected_on", D), ("payment_batch", L), ("document_type", S),
                        ("expense_type", S), ("cost_center", S)),
    "asset_register": _schema(*[(c, S) for c in (
        "asset_id", "serial", "purchased_on", "entered_on", "purchase_month", "supplier",
        "description", "invoice_number", "total_cost", "purchase_cost", "parts_cost", "tax_cost",
        "instalment_amount", "contract_id", "life_months", "booked_depreciation", "booked_net",
        "payment_method", "note")]),
    "order_pages": _schema(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS)),
    "outbox": _schema(("request_id", S), ("customer", S), ("asset_id", S), ("service_type", S),
                      ("note", S), ("technician", S), ("planned_on", S), ("priority", S),
                      ("status", S), ("order_number", S), ("error", S), ("created_at", TS),
                      ("processed_at", TS)),
    "crm_contracts": _schema(("id", S), ("contract_number", S), ("start_date", D), ("end_date", D),
                             ("period_months", I), ("updated_at", TS)),
    "crm_assets": _schema(("id", S), ("name", S), ("serial_number", S), ("product_code", S),
                          ("contract_id", S), ("asset_status", S), ("updated_at", TS)),
}
