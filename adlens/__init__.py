"""adlens: ad-log analytics and user profiling on Spark DataFrames.

The package turns raw delimited ad logs into a typed log, reports request,
engagement and auction measures, derives weighted tag profiles per user,
resolves device ids into persons with connected components, and enriches
log coordinates with business areas from a geohash-keyed cache.

Layout:

* ``functions``  Column expressions: blank tests, number parsing, ids, tag rules,
  measures, geohash and string hashing.
* ``sources``    Readers and writers: tables, raw log text, dictionaries,
  geocoder responses, snapshots and SQL sinks.
* ``operators``  DataFrame-to-DataFrame jobs: reports, tagging, profiles,
  identity resolution, geo enrichment and approximate statistics.
* ``streaming``  Structured Streaming versions of the reports and profiles.
* ``plans``      One function per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
