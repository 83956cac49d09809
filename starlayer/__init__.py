"""starlayer: a medallion-architecture retail pipeline on Apache Spark.

Landed Parquet files are ingested incrementally into bronze, cleaned and enriched
into silver, and loaded into a gold star schema (a type-1 customer dimension, a
type-2 product dimension and an upserted order fact), with reports on top.

Subpackages:

* ``functions``: column expressions (dates, text, money) and named catalog functions.
* ``operators``: reusable DataFrame transforms (ranking, versions, keys, merge,
  slowly changing dimensions, quality rules, lookups).
* ``sources``: reading landed data, snapshot tables and catalog registration.
* ``streaming``: incremental file ingest and stream-fed dimension loading.
* ``plans``: the retail pipeline jobs and the analytic queries.
"""

__version__ = "0.1.0"
