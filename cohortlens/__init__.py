"""Masked person analytics on Spark.

Person records arrive as paged JSON responses from a person service. This package
plans and fetches those pages, unpacks them into typed records, lands them raw,
masks and de-duplicates them into a stored ``persons`` table, stages adults into
age bands, and reports email-provider adoption and data quality.

Layout:

* ``functions``  - ``Column -> Column`` building blocks (age, bands, masks, rules).
* ``operators``  - ``DataFrame -> DataFrame`` operators (survivor per key, ranks,
  shares, field profiles, checks).
* ``sources``    - reading and writing tables, planning and fetching pages.
* ``plans``      - composed jobs that read tables from a folder and return results.
* ``streaming``  - Structured Streaming versions of the load and monitor jobs.
* ``jobs``       - every job by name (also ``python -m cohortlens``).
* ``schemas``    - the schemas of the tables read and written.
* ``session``    - a local session with tested settings, and shipping code to executors.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
