"""Named jobs: one function per query, each taking ``(spark, tables_dir)``."""
