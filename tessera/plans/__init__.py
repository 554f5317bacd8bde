"""Named jobs over the platform's tables: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``. The jobs
compose the operators of ``tessera.operators`` with the parameters the
platform uses; the write steps live in ``tessera.plans.jobs``.
"""
