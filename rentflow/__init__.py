"""Equipment-rental analytics on Spark.

The package turns the raw extracts of a rental back office (contracts, assets,
asset movements, price lines, receivables, payables, a fixed-asset spreadsheet,
landed HTML listings and a service-order queue) into the figures the business
runs on: where every asset is, what each contract earns per month, billing,
commission, backlog, cash and depreciation, plus the mirror tables that keep a
CRM current.

Layout:

* ``functions``  - reusable ``Column`` expressions (text, dates, money, codes).
* ``sources``    - readers: the table folder, JDBC, paged remote reads, JSON
  payloads and HTML listing pages.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``sinks``      - CSV snapshots, table exports, report bundles and batched
  delivery to a receiver.
* ``plans``      - whole jobs over a folder of source tables, each a function
  of ``(spark, source_dir)``.
* ``streaming``  - Structured Streaming versions of the incremental feeds.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
