"""Reading remote tables in parallel: by pages of a web service, or by row-id ranges over JDBC."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import types as T

# The comparisons a service can be asked to make.
SIGNS = {source.EqualTo: "=", source.GreaterThan: ">", source.GreaterThanOrEqual: ">=",
         source.LessThan: "<", source.LessThanOrEqual: "<="}


class Condition(NamedTuple):
    """A comparison that the service makes for the reader, such as ``row_id > 500``."""

    column: str
    sign: str
    value: Any


@dataclass(frozen=True)
class PagedTable:
    """A remote table served in pages, and how to reach it.

    ``count(conditions)`` gives the number of rows that meet all conditions, and
    ``fetch(offset, limit, conditions)`` a page of them in a stable order, as
    mappings from column name to value; absent columns are NULL.  Both hold
    transport and credentials and run inside tasks or the planner, so they must
    be picklable.  Only columns in ``filterable`` are put into conditions.
    """

    schema: T.StructType
    count: Callable[[list[Condition]], int]
    fetch: Callable[[int, int, list[Condition]], Iterable[Mapping[str, Any]]]
    filterable: frozenset[str] = frozenset()
    page_size: int = 1000
    pages_per_task: int = 20


@dataclass
class PageRange(source.InputPartition):
    """The pages one task fetches; a task that is run again fetches the same ones."""

    first: int
    end: int


class PageReader(source.DataSourceReader):
    def __init__(self, table: PagedTable):
        self.table = table
        self.conditions: list[Condition] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterator[source.Filter]:
        """Leave to the service what it can compare; Spark applies the rest."""
        for f in filters:
            if type(f) in SIGNS and len(f.attribute) == 1 and f.attribute[0] in self.table.filterable:
                self.conditions.append(Condition(f.attribute[0], SIGNS[type(f)], f.value))
            else:
                yield f

    def partitions(self) -> list[PageRange]:
        pages, step = -(-self.table.count(self.conditions) // self.table.page_size), self.table.pages_per_task
        return [PageRange(i, min(i + step, pages)) for i in range(0, max(1, pages), step)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        names, size = self.table.schema.names, self.table.page_size
        for page in range(partition.first, partition.end):
            for row in self.table.fetch(page * size, size, self.conditions):
                yield tuple(row.get(name) for name in names)


def read_paged(spark: SparkSession, table: PagedTable) -> DataFrame:
    """A remote table as a DataFrame: ranges of pages are fetched in parallel, never through the driver.

    Filters on the result, such as a cursor on the row id, reach the service
    where it can apply them, so only the pages that remain are fetched.  This
    needs Spark's filter push-down for Python sources, which is turned on here.
    """
    class Pages(source.DataSource):
        @classmethod
        def name(cls) -> str:
            return "remote_pages"

        def schema(self) -> T.StructType:
            return table.schema

        def reader(self, schema: T.StructType) -> PageReader:
            return PageReader(table)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(Pages)
    return spark.read.format(Pages.name()).load()


def read_sql(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
             num_partitions: int, properties: dict[str, str] | None = None,
             schema: T.StructType | None = None) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of a numeric row id.

    Filters applied to the result (for example a cursor on the row id) are
    pushed into each range's query.  With ``schema`` the columns are cast to
    the declared types once, on ingest.
    """
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
          .option("partitionColumn", partition_column).option("lowerBound", str(lower))
          .option("upperBound", str(upper)).option("numPartitions", str(num_partitions))
          .options(**(properties or {})).load())
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
