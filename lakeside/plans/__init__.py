"""Ready-made jobs over a folder of Parquet tables (one ``<name>.parquet`` per table).

Every function here takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that write (tables, text folders, sketches, stream sinks) write under the
session's shared scratch folder, in fresh folders and databases on every call.

Reference SQL constants (``*_SQL``) state exact results in DuckDB over the same tables,
registered as views under their table names; the tests compare the jobs with them.
"""
