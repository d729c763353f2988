"""End-to-end jobs. Each public job takes ``(spark, base)``, where ``base`` is a
folder of Parquet tables (``<base>/<table>.parquet``), and returns a DataFrame.
Jobs whose product is a written output write it under the session's working
folder (see ``tessera.session``) and return what they wrote.

Some modules also define DuckDB SQL constants (``*_SQL``) that state a job's
result independently; the tests compare the two.
"""
