"""The folder of source tables.

Every ERP, CRM and landing table is one Parquet dataset named after the table
under a common root.  :class:`Sources` opens them lazily, so a job reads only
the tables (and, through Catalyst's column pruning, only the columns) it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentflow.sources.schemas import SCHEMAS

# The rental back office's tables, in the order the sync cycle reads them.
TABLES = (
    "products", "contracts", "assets", "movements", "price_lines", "invoices",
    "payables", "asset_register", "order_pages", "outbox", "crm_contracts",
    "crm_assets",
)

# The ERP tables that feed the reports.
ERP_TABLES = ("products", "contracts", "assets", "movements", "price_lines", "invoices", "payables")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table as a DataFrame, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Sources:
    """Lazily opened source tables under one root folder.

    Tests and callers with tables already in hand use :meth:`of`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})
        self._given = set(self._frames)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        return cls(spark, None, frames)

    def with_tables(self, **frames: DataFrame) -> "Sources":
        """The same sources plus tables the caller derived (for example a written copy)."""
        return Sources(self.spark, self.root, {**self._frames, **frames})

    def provides(self, name: str) -> bool:
        """Whether ``name`` was handed in rather than read from the folder."""
        return name in self._given

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name!r}")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return TABLES


def open_sources(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)
