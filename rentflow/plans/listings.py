"""Jobs over landed listing pages: triage, service orders and other layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions.dates import parse_loose_date
from rentflow.functions.text import is_blank
from rentflow.operators import listings
from rentflow.plans.feeds import AS_OF, service_order_ingest
from rentflow.session import work_dir
from rentflow.sinks.files import write_dataset
from rentflow.sources.api_records import json_records, normalize_api_assets, rejected_payloads
from rentflow.sources.tables import Sources

# What the listing pages are asked for: orders newly opened, those of a range of customers, the visits of a
# range of technicians, and the assets bought from one supplier.
ORDER_REQUESTS = {
    "open": {"equals": {"status": "Aberta"}, "ranges": {"listed_on": (dt.date(2026, 8, 31), dt.date(2026, 9, 30))}},
    "customers": {"ranges": {"customer_number": (10003, 10007)}},
    "technicians": {"equals": {"type": ["Manutenção", "Visita técnica"]},
                    "ranges": {"technician": ("TEC-010", "TEC-029")}},
}
ASSET_REQUESTS = {
    "assets": {"equals": {"party": "Fornecedor 7"},
               "ranges": {"listed_on": (dt.date(2023, 1, 1), dt.date(2026, 9, 30))}},
}


def page_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    return listings.page_triage(Sources(spark, source_dir).order_pages)


def service_order_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service orders from the rows of every landed listing page, by cell position."""
    return listings.parse_service_orders(Sources(spark, source_dir).order_pages)


def open_service_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingested service orders opened in the last 60 days and still open."""
    return listings.open_orders(service_order_ingest(spark, source_dir), AS_OF, 60)


def api_asset_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asset rows from the landed API payloads; rejected payloads are written beside them with the reason."""
    payloads = Sources(spark, source_dir).table("api_payloads")
    root = work_dir(spark, "api-assets")
    rejected_payloads(payloads).write.parquet(f"{root}/rejected-payloads")
    return write_dataset(normalize_api_assets(json_records(payloads)), f"{root}/assets")


def listing_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both seven-cell layouts over every landed page, tagged with the layout name.

    The pages are parsed once; each parsed row is then read under both
    layouts, whose cells share positions and differ only in their names.
    """
    pages = Sources(spark, source_dir).order_pages
    rows = listings.parse_listing(pages, "assets")
    first = listings.LISTING_LAYOUTS["assets"]
    layouts = F.explode(F.array(*[F.lit(name) for name in listings.LISTING_LAYOUTS])).alias("layout")
    return rows.select(layouts, "page_id", "row_pos",
                       *[F.col(n).alias(f"c{i}") for i, n in enumerate(first)], "detail_url")


def listing_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows that answer each standing request on the service-order and asset listings."""
    s = Sources(spark, source_dir)
    code = F.trim("customer_code")
    orders = listings.parse_service_orders(s.order_pages).select(
        F.trim("number").alias("code"), F.trim("customer").alias("party"),
        parse_loose_date("opened_on").alias("listed_on"), F.trim("status").alias("status"),
        F.trim("type").alias("type"), F.trim("technician").alias("technician"),
        F.when(code.rlike(r"^[0-9]+\z"), code.try_cast("decimal(38,0)")).alias("customer_number"))
    assets = s.asset_register.where(~is_blank("asset_id")).select(
        F.trim("asset_id").alias("code"), F.trim("supplier").alias("party"),
        parse_loose_date("purchased_on").alias("listed_on"))
    columns = ["request", "code", "party", "listed_on"]
    return (listings.answer_requests(orders, ORDER_REQUESTS).select(columns)
            .unionByName(listings.answer_requests(assets, ASSET_REQUESTS).select(columns)))
