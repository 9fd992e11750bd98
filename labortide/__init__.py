"""labortide: Spark jobs that relate AI model releases to labor-market trends.

The library cleans a release catalog, yearly occupational wage tables and daily
job-postings indexes, and derives gap-free monthly release pressure, wage and
employment growth against a base year, postings pivots, overlays and data
quality reports. Everything is expressed with the DataFrame API so that
Catalyst plans it and the work scales with the cluster.

Layout:

- ``functions``: ``Column -> Column`` helpers (trimming, date parsing, numbers).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (pivot, spine,
  rolling mean, baseline join, ranking, profiling).
- ``sources``: readers and writers for the raw tables, CSV outputs and workbooks.
- ``plans``: the jobs themselves, composed from the operators.
- ``streaming``: incremental versions of the jobs on Structured Streaming.
- ``jobs``: one ``(spark, tables_dir)`` callable per job.
"""

__all__ = ["config"]
