"""tessera: batch and streaming analytics jobs on Spark DataFrames.

Subpackages:

- ``sources``: typed readers for the raw tables and writers for the outputs.
- ``functions``: scalar column expressions and their SQL registration.
- ``operators``: reusable DataFrame-to-DataFrame operators (activity counts,
  feature profiles, graph algorithms, spatial joins, sampling, models, scores).
- ``plans``: end-to-end jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of the ingest and count jobs.
"""

__version__ = "0.1.0"
