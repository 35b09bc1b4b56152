"""lakeside: batch and streaming analytics jobs written on Spark DataFrames.

Modules by layer:

- ``sources``: table readers, text-line and tab-separated writers, catalog tables and a keyed
  upsert table kept as one folder per applied batch.
- ``functions``: column expressions shared by the jobs (strict integer and time parsing, marker
  words, stable positions).
- ``operators``: the jobs themselves, as functions from DataFrames to DataFrames.
- ``streaming``: Structured Streaming versions of the traffic and spend jobs.
- ``plans``: ready-made jobs over a folder of Parquet tables, one function per job.
"""

__version__ = "0.1.0"
