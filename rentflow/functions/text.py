"""String expressions shared by the operators.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key(c: ColumnOrName) -> Column:
    """A business code as a join key: text with surrounding spaces removed."""
    return F.trim(_col(c).cast("string"))


def strip_all(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines)."""
    return F.regexp_replace(_col(c).cast("string"), r"(?U)^\s+|\s+$", "")


def clean_text(c: ColumnOrName, max_len: int | None = None) -> Column:
    """Text cut to ``max_len`` characters, stripped, with NULL as ''."""
    s = _col(c).cast("string")
    if max_len is not None:
        s = F.substring(s, 1, max_len)
    return F.coalesce(strip_all(s), F.lit(""))


def blank_to_null(c: ColumnOrName, default: str | None = None) -> Column:
    """Trimmed text, with NULL or blank turned into NULL (or ``default``)."""
    s = F.nullif(F.trim(_col(c)), F.lit(""))
    return s if default is None else F.coalesce(s, F.lit(default))


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL or text that is empty after trimming."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))


def squash_whitespace(c: ColumnOrName) -> Column:
    """Collapse runs of Unicode white space to one space and trim."""
    return strip_all(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def upper_contains(c: ColumnOrName, word: str) -> Column:
    """NULL-safe: does the upper-cased text contain ``word``?  NULL is False."""
    return F.coalesce(F.upper(_col(c)).contains(word), F.lit(False))


def extract_order_number(c: ColumnOrName) -> Column:
    """The number after a word ``OS`` (any case) and any colons, spaces or '#'.

    Text without such a number gives 'N/A'.  No-break spaces count as spaces.  The leading word boundary keeps
    words that merely end in ``os`` from matching.
    """
    n = F.regexp_extract(_col(c), r"(?iU)\bOS[:\s#]*(\d+)", 1)
    return F.when(F.coalesce(n, F.lit("")) == "", F.lit("N/A")).otherwise(n)


def format_money(c: ColumnOrName, symbol: str = "R$") -> Column:
    """Currency text: symbol, thousands separators and two decimals."""
    return F.concat(F.lit(symbol + " "), F.format_number(_col(c).cast("double"), 2))


def decode(c: ColumnOrName, labels: dict[str, str], default: ColumnOrName | str | None = None) -> Column:
    """Label coded values through a lookup; unknown codes give ``default``.

    ``default`` may be a Column (for example the code itself) or a literal.
    """
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), _col(c))
    if default is None:
        return looked
    d = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(looked, d)
