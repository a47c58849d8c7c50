"""Landed HTML listing pages turned into rows of positional cells.

Rows and cells are cut out with JVM regular expressions; the only Python is
an Arrow-batched helper that decodes HTML entities in cell texts.  Pages are
independent, so the whole parse is a narrow, shuffle-free projection.
"""

from __future__ import annotations

import html as _html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A row runs from its <tr> to the next <tr>, the end of the table, or the end of the page.
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|</table|\z)"
# A data cell runs to its closing tag, the next cell, or the end of the row.
CELL_PATTERN = r"(?is)<td\b[^>]*>(.*?)(?=</td|<td\b|<th\b|\z)"
LINK_PATTERN = r"""(?is)<a\b[^>]*?href\s*=\s*["']([^"']*)["']"""

_SPACE = re.compile(r"\s+")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _decode_cells(cells: pd.Series) -> pd.Series:
    """Decode entities and collapse white space in each cell's text."""
    def one(row):
        if row is None:
            return None
        return [None if c is None else _SPACE.sub(" ", _html.unescape(c)).strip() for c in row]
    return cells.map(one)


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"(?s)<[^>]*>", "")


def html_table_rows(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                    min_cells: int = 0) -> DataFrame:
    """One row per ``<tr>`` of every page: position, cell texts and first link.

    ``row_pos`` counts every ``<tr>`` of the page from 0, header rows
    included.  Header cells (``<th>``) are not data cells, so a header row
    has no cells.  Cell text has inner tags removed, entities decoded and
    white space collapsed.  Rows with fewer than ``min_cells`` cells are
    dropped.
    """
    rows = pages.select(id_col, F.posexplode(F.regexp_extract_all(html_col, F.lit(ROW_PATTERN), 1))
                        .alias("row_pos", "row_html"))
    raw_cells = F.transform(F.regexp_extract_all("row_html", F.lit(CELL_PATTERN), 1), strip_tags)
    link = F.nullif(F.regexp_extract("row_html", LINK_PATTERN, 1), F.lit(""))
    out = rows.select(id_col, F.col("row_pos").cast("int").alias("row_pos"),
                      raw_cells.alias("_raw"), link.alias("link"))
    if min_cells:
        out = out.where(F.size("_raw") >= min_cells)
    return out.select(id_col, "row_pos", _decode_cells("_raw").alias("cells"), "link")


def cell(i: int, cells: str = "cells") -> Column:
    """Cell ``i`` (from 0) as text; a missing cell is ''."""
    return F.coalesce(F.get(F.col(cells), i), F.lit(""))
