"""craftmart: a Spark-native warehouse loader and incremental customer report.

The package loads raw marketplace extracts into a star schema (three
dimensions and one order fact), builds a monthly customer report over the
star, and keeps a customer mart current from a load-time bookmark.

Layout:

* ``sources``   -- reading and writing tables, the warehouse layout, audits.
* ``functions`` -- column expressions shared by the jobs.
* ``operators`` -- generic DataFrame operators: staging, surrogate keys,
  merges, per-group favourites, schema checks.
* ``plans``     -- the marketplace jobs: loading, reporting, refreshing.
* ``streaming`` -- Structured Streaming variants of the load and the report.
"""

__all__ = ["schemas"]
