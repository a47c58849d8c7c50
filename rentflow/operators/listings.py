"""Service orders and listings read from landed HTML pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.dates import lit_date, trailing_window
from rentflow.sources.html import cell, html_table_rows

# Words whose presence marks a listing page as useful (case-sensitive).
PAGE_KEYWORDS = ("OS", "Cliente", "Status", "Técnico", "Abertura")
# Texts that mark an error or login page (any case).
ERROR_MARKERS = ("Sessão expirada", "erro", "login")
# Pages shorter than this are empty.
MIN_PAGE_CHARS = 500

# Service-order listing: cell positions from 0.
ORDER_CELLS = {"customer_code": 3, "customer": 4, "number": 7, "type": 9, "note": 10, "status": 12,
               "opened_on": 13, "asset_id": 14, "technician": 15, "closed_on": 16}
ORDER_COLUMNS = ("number", "customer_code", "customer", "type", "note", "status", "opened_on",
                 "asset_id", "technician", "closed_on")
MIN_ORDER_CELLS = 10

# The two seven-cell listing layouts: assets and service orders.
LISTING_LAYOUTS = {
    "assets": ("id", "code", "description", "serial", "customer", "contract", "status"),
    "orders": ("number", "type", "status", "customer", "description", "technician", "opened_on"),
}

# Statuses of an order that is still open.
OPEN_STATUSES = ("Aberta", "Em andamento")


def page_label(html: Column, error_markers=ERROR_MARKERS, min_chars: int = MIN_PAGE_CHARS) -> Column:
    """'empty' under ``min_chars`` characters, else 'error' if a marker occurs (any case), else 'usable'."""
    lower = F.lower(html)
    is_error = F.lit(False)
    for m in error_markers:
        is_error = is_error | lower.contains(m.lower())
    return (F.when(F.coalesce(F.length(html), F.lit(0)) < min_chars, F.lit("empty"))
             .when(is_error, F.lit("error")).otherwise(F.lit("usable")))


def page_triage(pages: DataFrame, keywords=PAGE_KEYWORDS, error_markers=ERROR_MARKERS,
                min_chars: int = MIN_PAGE_CHARS) -> DataFrame:
    """Label each page empty, error or usable; score usable pages by keywords present."""
    html = F.col("html")
    label = page_label(html, error_markers, min_chars)
    score = sum((F.when(html.contains(k), 1).otherwise(0) for k in keywords), F.lit(0))
    return pages.select("page_id", label.alias("label"),
                        F.when(label == "usable", score).otherwise(0).cast("int").alias("score"))


def parse_service_orders(pages: DataFrame) -> DataFrame:
    """Service orders from listing rows with 10+ cells and an all-digit cell 7."""
    rows = html_table_rows(pages, min_cells=MIN_ORDER_CELLS)
    orders = rows.where(F.get(F.col("cells"), ORDER_CELLS["number"]).rlike("^[0-9]+$"))
    return orders.select("page_id", "row_pos", *[cell(ORDER_CELLS[c]).alias(c) for c in ORDER_COLUMNS])


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order number: the one from the highest page, then the last row there."""
    w = Window.partitionBy("number").orderBy(F.col("page_id").desc(), F.col("row_pos").desc())
    return orders.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def open_orders(orders: DataFrame, as_of: str | dt.date = "2026-09-30", days: int = 60,
                statuses=OPEN_STATUSES) -> DataFrame:
    """Orders opened in the last ``days`` days that are still open."""
    opened = F.try_to_date(F.trim("opened_on"), "yyyy-MM-dd")
    return (orders.where(trailing_window(opened, days, as_of) & F.trim("status").isin(*statuses))
                  .select("number", "status", "customer", "asset_id", "opened_on"))


def parse_listing(pages: DataFrame, layout: str) -> DataFrame:
    """Rows of a seven-cell listing layout with each row's detail link."""
    names = LISTING_LAYOUTS[layout]
    rows = html_table_rows(pages).where(F.size("cells") > 0)
    return rows.select("page_id", "row_pos", *[cell(i).alias(n) for i, n in enumerate(names)],
                       F.coalesce("link", F.lit("")).alias("detail_url"))


def meets(equals: dict | None = None, ranges: dict | None = None) -> Column:
    """Whether a row's columns equal given values (or one of a list) and lie in given ranges; never NULL.

    A range is a (lowest, highest) pair with both ends included; None leaves a side open.
    """
    cond: Column = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c).isin(*v) if isinstance(v, (list, tuple, set)) else (F.col(c) == v))
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            cond = cond & (F.col(c) >= (lit_date(lo) if isinstance(lo, dt.date) else F.lit(lo)))
        if hi is not None:
            cond = cond & (F.col(c) <= (lit_date(hi) if isinstance(hi, dt.date) else F.lit(hi)))
    return F.coalesce(cond, F.lit(False))


def filter_listing(df: DataFrame, equals: dict | None = None,
                   ranges: dict | None = None) -> DataFrame:
    """Keep the rows that meet every condition (see :func:`meets`)."""
    return df.where(meets(equals, ranges))


def answer_requests(df: DataFrame, requests: dict[str, dict], name_col: str = "request") -> DataFrame:
    """One row per request and row that meets it; the listing is read once for all requests.

    ``requests`` maps a name to the arguments of :func:`meets`.
    """
    met = F.array_compact(F.array(*[F.when(meets(**r), F.lit(name)) for name, r in requests.items()]))
    return df.select(F.explode(met).alias(name_col), *df.columns)
