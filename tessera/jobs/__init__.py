"""Runnable jobs: each takes a session and the folder holding the exported tables.

A job reads the tables it needs by name (``<folder>/<table>.parquet``), runs
one query from :mod:`tessera.plans` and returns the lazy result.  Jobs that
land data write under the session's shared folder (``spark.checkpoint.dir``).
Where a result can be stated in SQL, a ``*_SQL`` constant beside the job gives
it over the same tables registered as views; the tests compare the two.
"""
